"""A trie of conversations by their turns: which ones begin alike, and for how long.

Every distinct beginning of a conversation is a node. A conversation is held as
a path, one 128-bit hash per turn, so that sorting paths puts equal beginnings
side by side.

Sorted paths are dealt to partitions by range. In a partition, each pair of
neighbours is an edge as deep as the beginning they share. Union-find takes the
edges in descending depth: joining two components makes the node where they
branch, and the nodes between it and each component's top have one child each.

Nodes that reach the first or last path of a partition may go on in the next
one. The partition leaves them open: what hangs below each is contracted into
one row with its sums. These rows, a few for every partition however many
conversations it has, are joined to each other by the same union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubflow.llm.common import reshuffled, written

HASH = 16  # bytes of a path for each turn
# A task holds its part of the trie in memory, about half a kilobyte for each turn.
TURNS_PER_TASK = 200_000
ROWS_OUT = 10_000

# Nodes are complete, or open: contracted rows for the next round, with path and lengths.
_NODES = (
    "open boolean, key binary, parent_key binary, path binary, lengths array<int>, conv_id long, depth int,"
    " parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_conv_id long"
)
_NODES_ARROW = pa.schema(
    [
        ("open", pa.bool_()),
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("path", pa.binary()),
        ("lengths", pa.list_(pa.int32())),
        ("conv_id", pa.int64()),
        ("depth", pa.int32()),
        *((c, pa.int64()) for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_conv_id")),
    ]
)
_ROW = ("path", "lengths", "key", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_conv_id")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``path`` and the ``lengths`` of its texts in characters.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns go by ``turn``, NULL first, and where that is equal in an
    order that depends on their content alone. A NULL role or text counts as
    empty. Turns without a ``conv_id`` belong to no conversation.
    ``conversations`` may list further ids, so that those without turns count.

    Texts stay where they are read; hashes and lengths are gathered, 24 bytes a
    turn, so a conversation may be very long.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", key.alias("key"), F.char_length(text).alias("length")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("t"))
    found = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("turns"))
    path = F.unhex(F.array_join(F.col("turns.key"), "")).alias("path")
    return found.select("conv_id", path, F.col("turns.length").alias("lengths"))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    end = min(len(a), len(b))
    at = 0
    while at < end and a[at : at + HASH] == b[at : at + HASH]:
        at += HASH
    return at // HASH


class Node:
    """A beginning shared by the paths ``first`` to ``last``, with the sums of what lies below it."""

    __slots__ = ("depth", "first", "last", "key", "conv_id", "n", "children", "leaves", "saved", "ends", "up", "open")

    def __init__(self, depth: int, first: int, last: int):
        self.depth, self.first, self.last = depth, first, last
        self.n = self.children = self.leaves = self.saved = 0
        self.key = self.conv_id = self.ends = self.up = None
        self.open = False

    def add(self, n: int, conv_id: int | None, children: int, leaves: int, saved: int) -> None:
        self.n += n
        self.conv_id = min(filter(_is_known, (self.conv_id, conv_id)), default=None)
        self.children += children
        self.leaves += leaves
        self.saved += saved


def _is_known(value: object) -> bool:
    return value is not None


def forest(rows: list[dict], whole: bool) -> list[Node]:
    """All nodes above the sorted paths of ``rows``; none stays open if the rows are the whole trie."""
    nodes: list[Node] = []
    tops: list[Node] = []
    for i, row in enumerate(rows):
        node = Node(len(row["path"]) // HASH, i, i)
        node.key, node.ends = row["key"], row["ends_conv_id"]
        node.add(row["n_convs"], row["conv_id"], row["n_children"], row["n_leaves"], row["saved_tokens"])
        tops.append(node)
    nodes += tops
    of = list(range(len(rows)))

    def find(i: int) -> int:
        while of[i] != i:
            of[i] = i = of[of[i]]
        return i

    def complete(node: Node) -> None:
        node.open = not whole and (node.first == 0 or node.last == len(rows) - 1)
        if not node.open:
            node.leaves = node.leaves or 1
            if node.depth:
                node.saved += (node.n - 1) * rows[node.first]["lengths"][node.depth - 1]

    def lifted(node: Node, depth: int) -> Node:
        """The node at ``depth`` above a component's top, which no deeper edge can reach any more."""
        while node.depth > depth:
            complete(node)
            node.up = Node(node.depth - 1, node.first, node.last)
            if not node.open:
                node.up.add(node.n, node.conv_id, 1, node.leaves, node.saved)
            node = node.up
            nodes.append(node)
        return node

    depths = [_shared(a["path"], b["path"]) for a, b in zip(rows, islice(rows, 1, None))]
    for i in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
        a, b = find(i), find(i + 1)
        left, right = lifted(tops[a], depths[i]), lifted(tops[b], depths[i])
        left.add(right.n, right.conv_id, right.children, right.leaves, right.saved)
        left.last, left.key = right.last, left.key or right.key
        left.ends = min(filter(_is_known, (left.ends, right.ends)), default=None)
        right.up, right.depth = left, -1  # merged into the other
        of[b], tops[a] = a, left
    if rows:
        complete(lifted(tops[find(0)], 0))
    return nodes


def _emitted(rows: list[dict], whole: bool) -> Iterator[pa.RecordBatch]:
    nodes = forest(rows, whole)

    def above(node: Node) -> Node | None:
        up = node.up
        while up is not None and up.depth < 0:
            up = up.up
        return up

    def path_of(node: Node) -> bytes:
        return rows[node.first]["path"][: HASH * node.depth]

    for node in nodes:
        if node.open and node.depth >= 0 and node.n:
            node.key = md5(path_of(node)).digest()

    def out() -> Iterator[dict]:
        for node in nodes:
            if node.depth < 0 or (node.open and not node.n):
                continue
            row = {
                "open": node.open,
                "key": node.key,
                "conv_id": node.conv_id,
                "depth": node.depth,
                "n_convs": node.n,
                "n_children": node.children,
                "n_leaves": node.leaves,
                "saved_tokens": node.saved,
                "ends_conv_id": node.ends,
            }
            up = above(node)
            if node.open:
                row |= {"path": path_of(node), "lengths": rows[node.first]["lengths"][: node.depth]}
            elif up is not None:
                row |= {"parent_key": up.key} if up.open else {"parent_conv_id": up.conv_id}
            yield row

    found = out()
    while part := list(islice(found, ROWS_OUT)):
        yield pa.RecordBatch.from_pylist(part, _NODES_ARROW)


def _joined(sorted_rows: DataFrame, whole: bool) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _emitted([row for batch in batches for row in batch.to_pylist()], whole)

    return sorted_rows.select(*_ROW).mapInArrow(join, _NODES)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of conversation ``paths`` (see :func:`conversation_paths`).

    A node is a beginning of ``depth`` turns. Its row has

    * ``conv_id``, the smallest conversation that begins so, and
      ``parent_conv_id``, that of the node one turn shorter (NULL at the root);
    * ``n_convs``, the conversations that begin so;
    * ``n_children`` and ``n_leaves``, the nodes one turn longer and the childless
      nodes from here down;
    * ``saved_tokens``, the characters from here down that need not be
      processed again when each node's last text is processed once;
    * ``ends_conv_id``, the smallest conversation that ends here, NULL if none does.

    ``conv_id`` and ``depth`` identify a node. Without conversations there are no nodes.
    """
    alike = paths.groupBy("path").agg(
        F.any_value("lengths").alias("lengths"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    zero = F.lit(0).cast("long")
    rows = written(
        alike.withColumns({"n_children": zero, "n_leaves": zero, "saved_tokens": zero, "ends_conv_id": F.col("conv_id")}),
        "distinct-conversations",
    ).withColumn("key", F.lit(None).cast("binary"))
    n_turns = rows.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    tasks = max(n_turns // TURNS_PER_TASK + 1, int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = written(_joined(rows.repartitionByRange(tasks, "path").sortWithinPartitions("path"), False), "trie-parts")
    # A few rows for every partition.
    across = parts.where("open").repartition(1).sortWithinPartitions("path")
    shared = written(_joined(across, True), "trie-across")

    columns = [c for c in _NODES_ARROW.names[5:] if c != "parent_conv_id"]
    parents = shared.where(F.col("key").isNotNull()).select(F.col("key").alias("of"), F.col("conv_id").alias("above"))
    inner = parts.where(~F.col("open")).join(parents, reshuffled(F.col("parent_key"), F.col("of")), "left")
    inner = inner.select(*columns, F.coalesce("parent_conv_id", "above").alias("parent_conv_id"))
    return inner.unionByName(shared.select(*columns, "parent_conv_id"))


def equal_conversations(paths: DataFrame) -> DataFrame:
    """Groups of conversations with the same turns: ``first_conv_id`` and ``ids_sha256``.

    The digest is the lower-case SHA-256 of the group's ids in ascending order,
    in decimal, separated by commas. A group of any size is sorted over many
    tasks, packed, and streamed through its digest.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            packed = []
            for path, run in groupby(rows, itemgetter(0)):
                ids = [conv_id for _, conv_id in run]
                packed.append((path, ids[0], ",".join(map(str, ids))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packed)], ["path", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        groups = groupby(rows, itemgetter(0))

        def digests() -> Iterator[tuple[int, str]]:
            for _, run in groups:
                _, first, ids = next(run)
                total = sha256(ids.encode())
                for _, _, more in run:
                    total.update(b"," + more.encode())
                yield first, total.hexdigest()

        found = digests()
        while part := list(islice(found, ROWS_OUT)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["first_conv_id", "ids_sha256"])

    ordered = paths.select("path", F.col("conv_id").cast("long")).repartitionByRange("path", "conv_id")
    packed = ordered.sortWithinPartitions("path", "conv_id").mapInArrow(pack, "path binary, first long, ids string")
    grouped = packed.repartition("path").sortWithinPartitions("path", "first")
    return grouped.mapInArrow(digest, "first_conv_id long, ids_sha256 string")
