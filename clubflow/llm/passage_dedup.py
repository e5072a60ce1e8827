"""Removing repeated passages: word windows that already occur earlier.

A window is ``length`` consecutive words. Its Rabin-Karp hash is a polynomial
over 64-bit word hashes, rolled over the whole document with a few array
operations. A word goes if some window that covers it also starts earlier: in a
document with a smaller id, or further up in the same document.

Only hashes and positions are shuffled, packed by bucket of the hash. Each task
first keeps the earliest occurrence of a hash among its own rows and marks the
later ones itself, so a passage that a third of the corpus repeats reaches its
bucket once per task. Windows marked there travel by the part of their document,
over all tasks, and are passed on one packed row at a time. Marked windows
return to their documents as start positions and are merged into maximal
removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BASE = np.uint64(0x9E3779B97F4A7C15)
# Windows that a task holds at a time; sets the number of hash buckets. A word and its space take about six bytes.
WINDOWS_PER_BUCKET = 500_000
BYTES_PER_WORD = 6
# Text behind the buckets that one task goes through, one after the other.
BYTES_PER_TASK = 32 << 20
# Rows of text that one bundle of hashes is built from hold about this many bytes.
BUNDLE_BYTES = 8 << 20

# Positions of windows, packed: documents once for each run of their windows.
_PLACES = ("docs", "keys", "no_id", "runs", "starts")
_PACKED = "bucket int, hashes binary, " + ", ".join(f"{c} binary" for c in _PLACES)
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), *[(c, pa.binary()) for c in ("hashes", *_PLACES)]])
_ROUTED = "part int, " + ", ".join(f"{c} binary" for c in _PLACES)
_ROUTED_ARROW = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in _PLACES]])
_MARKED = "doc_id long, text_key int, starts array<int>"


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words (uint64); empty if there are fewer words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    # Doubling: hashes of 1, 2, 4, ... words, joined as the bits of the length ask.
    power = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span, total, covered = 1, None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & span:
                if total is None:
                    total = power
                else:
                    n = len(words) - covered - span + 1
                    total = total[:n] * _base_to(span) + power[covered : covered + n]
                covered += span
            if covered == length:
                return total
            power = power[:-span] * _base_to(span) + power[span:]
            span *= 2


def _base_to(exponent: int) -> np.uint64:
    return np.uint64(pow(int(BASE), exponent, 1 << 64))


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then the next ones, and so on: small numbers compress well so."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    octets = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(octets.T).view(kind).ravel()


def _pack(docs: np.ndarray, keys: np.ndarray, no_id: np.ndarray, starts: np.ndarray) -> dict[str, bytes]:
    """Positions by document, each run of a document once, ids and starts as gaps."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1]) | (no_id[1:] != no_id[:-1])
    at = np.flatnonzero(new)
    gaps = starts.astype(np.int32)
    gaps[1:] -= np.where(new[1:], 0, gaps[:-1])
    return {
        "docs": _planes(np.diff(docs[at], prepend=0)),
        "keys": keys[at].tobytes(),
        "no_id": no_id[at].tobytes(),
        "runs": _planes(np.diff(at, append=len(docs)).astype(np.int32)),
        "starts": _planes(gaps),
    }


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    """(docs, keys, no_id, starts) of a packed row."""
    runs = _numbers(row["runs"], np.int32)
    docs = np.cumsum(_numbers(row["docs"], np.int64))
    keys, no_id = np.frombuffer(row["keys"], np.int32), np.frombuffer(row["no_id"], np.uint8)
    gaps = _numbers(row["starts"], np.int32).astype(np.int64)
    total = np.cumsum(gaps)
    lead = np.cumsum(runs) - runs
    starts = (total - np.repeat(total[lead] - gaps[lead], runs)).astype(np.int32)
    return np.repeat(docs, runs), np.repeat(keys, runs), np.repeat(no_id, runs), starts


def _groups(docs: np.ndarray, keys: np.ndarray, no_id: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Marked windows as one row per document with its start positions."""
    order = np.lexsort((starts, keys, docs, no_id))
    docs, keys, no_id, starts = docs[order], keys[order], no_id[order], starts[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1]) | (no_id[1:] != no_id[:-1])
    at = np.flatnonzero(new)
    offsets = pa.array(np.append(at, len(docs)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(docs[at], mask=no_id[at].astype(bool)),
            pa.array(keys[at]),
            pa.ListArray.from_arrays(offsets, pa.array(starts.astype(np.int32))),
        ],
        ["doc_id", "text_key", "starts"],
    )


def _routed(docs: np.ndarray, keys: np.ndarray, no_id: np.ndarray, starts: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Marked windows packed by the part of the documents they belong to."""
    # The high bits of the product, so that evenly spaced ids of equal texts spread as well.
    part = (((docs + keys).astype(np.uint64) * BASE >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((starts, keys, docs, no_id, part))
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    rows = []
    for p in np.split(order, cuts[1:]) if len(order) else []:
        rows.append({"part": int(part[p[0]]), **_pack(docs[p], keys[p], no_id[p], starts[p])})
    yield pa.RecordBatch.from_pylist(rows, _ROUTED_ARROW)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of batches one by one, binary values as buffers that are not copied."""
    for batch in batches:
        for i in range(batch.num_rows):
            values = [column[i] for column in batch.columns]
            values = [v.as_buffer() if isinstance(v, pa.BinaryScalar) else v.as_py() for v in values]
            yield dict(zip(batch.schema.names, values))


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of sorted batches with the same number in ``column``."""
    return ((n, list(rows)) for n, rows in groupby(_rows(batches), itemgetter(column)))


def _later(hashes, docs, keys, starts, no_id) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose hash also starts earlier, and the rows to stand for their hash elsewhere."""
    order = np.argsort(hashes, kind="stable")
    h = hashes[order]
    again = np.zeros(len(h) + 1, bool)
    again[1:-1] = h[1:] == h[:-1]
    shared = again[:-1] | again[1:]
    alone, order = order[~shared], order[shared]
    order = order[np.lexsort((keys[order], starts[order], docs[order], no_id[order], hashes[order]))]
    h, d, s, n, k = hashes[order], docs[order], starts[order], no_id[order], keys[order]
    first = np.ones(len(h), bool)
    first[1:] = h[1:] != h[:-1]
    lead = np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))
    later = (d != d[lead]) | (s != s[lead]) | (n != n[lead])
    repeated = np.zeros(len(h), bool)  # the very same row again
    repeated[1:] = ~first[1:] & (k[1:] == k[:-1])
    return order[later], np.concatenate([alone, order[~later & ~repeated]])


def _bundle(held: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    hashes, docs, keys, starts, no_id = (np.concatenate([x[i] for x in held]) for i in range(5))
    held.clear()  # a second copy of every array
    later, first = _later(hashes, docs, keys, starts, no_id)
    bucket = ((hashes[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    # Position order inside a bucket keeps ids and starts compressible.
    order = np.lexsort((first, bucket))
    first, bucket = first[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for p in np.split(first, cuts[1:]) if len(first) else []:
        row = {
            "bucket": int((hashes[p[0]] >> np.uint64(32)) % np.uint64(buckets)),
            "hashes": hashes[p].tobytes(),
            **_pack(docs[p], keys[p], no_id[p], starts[p]),
        }
        yield pa.RecordBatch.from_pylist([row], _PACKED_ARROW)
    # Marked here already: rows without hashes, whose bucket is the part of their documents.
    for batch in _routed(docs[later], keys[later], no_id[later], starts[later], buckets):
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist([{"bucket": row.pop("part"), "hashes": b"", **row}], _PACKED_ARROW)


def repeated_windows(docs: DataFrame, length: int, buckets: int, tasks: int) -> DataFrame:
    """Start positions of windows that also start earlier: (doc_id, text_key, starts), one row per document that has any.

    Hashes are dealt to ``buckets``, which ``tasks`` tasks work through one by one.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, key, text in zip(*batch.columns):
                words = (text.as_py() or b"").split()
                hashes = window_hashes(words, length)
                n = len(hashes)
                if n:
                    doc = doc.as_py()
                    held.append(
                        (
                            hashes,
                            np.full(n, doc or 0, np.int64),
                            np.full(n, key.as_py(), np.int32),
                            np.arange(n, dtype=np.int32),
                            np.full(n, doc is None, np.uint8),
                        )
                    )
                    size += len(text.as_py())
                if size >= BUNDLE_BYTES:
                    yield from _bundle(held, buckets)
                    held, size = [], 0
        if held:
            yield from _bundle(held, buckets)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, run in groupby(_rows(batches), itemgetter("bucket")):
            rows = []
            for row in run:
                if row["hashes"].size:
                    rows.append(row)
                else:  # marked by the task that hashed them
                    yield pa.RecordBatch.from_pylist(
                        [{"part": bucket, **{c: row[c].to_pybytes() for c in _ROUTED_ARROW.names[1:]}}], _ROUTED_ARROW
                    )
            if not rows:
                continue
            hashes = np.concatenate([np.frombuffer(row["hashes"], np.uint64) for row in rows])
            ids, keys, no_id, starts = (np.concatenate(x) for x in zip(*map(_unpack, rows)))
            del rows, row
            later, _ = _later(hashes, ids, keys, starts, no_id)
            yield from _routed(ids[later], keys[later], no_id[later], starts[later], buckets)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _runs(batches, "part"):
            yield _groups(*(np.concatenate(x) for x in zip(*map(_unpack, rows))))

    rows = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("text_key"), F.col("text").cast("binary").alias("text")
    )
    packed = rows.mapInArrow(hash_windows, _PACKED).repartition(tasks, "bucket")
    marked = packed.sortWithinPartitions("bucket").mapInArrow(mark, _ROUTED).repartition(tasks, "part")
    return marked.sortWithinPartitions("part").mapInArrow(gather, _MARKED)


def covered_words(n_words: int, starts: np.ndarray, length: int) -> np.ndarray:
    """True for each word that lies in a window starting at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Each document without the words of windows that already occur earlier.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``text_key`` (32-bit hash of the text), ``n_words``, ``n_removed``,
    ``kept`` (kept words joined by one space) and ``removed`` (the maximal
    removed intervals as [first word, word after the last]).

    Windows are judged on the input. NULL and empty texts have no words, and
    documents shorter than a window lose none. Rows without an id come after
    all others. Rows that repeat an id count as one document, so an exactly
    repeated row does not remove its twin. An empty table gives an empty
    result.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(n_bytes // BYTES_PER_TASK + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    buckets = max(tasks, n_bytes // (BYTES_PER_WORD * WINDOWS_PER_BUCKET) + 1)
    marked = repeated_windows(docs, length, buckets, tasks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column(2)]
            packed = [pa.compress(text, codec="zstd", asbytes=True) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, texts), pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "text_key", "n_bytes", "packed"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, kept, removed = [], [], []
            for size, packed, starts in zip(*batch.columns[2:]):
                size = size.as_py()
                words = pa.decompress(packed.as_py(), size, "zstd", asbytes=True).split() if size else []
                n_words.append(len(words))
                if starts.is_valid:
                    gone = covered_words(len(words), np.asarray(starts.values), length)
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    removed.append(edges.reshape(-1, 2).tolist())
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                else:
                    removed.append([])
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(n_words, pa.int64()),
                    pa.array([n - sum(b - a for a, b in r) for n, r in zip(n_words, removed)], pa.int64()),
                    pa.array(kept, pa.string()),
                    pa.array(removed, pa.list_(pa.list_(pa.int32()))),
                ],
                ["doc_id", "text_key", "n_words", "n_kept", "kept", "removed"],
            )

    # Texts meet their marks in a shuffle; packed, they are two thirds of what Spark's own compression leaves.
    texts = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    of = marked.select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), "starts")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    return (
        texts.mapInArrow(pack, "doc_id long, text_key int, n_bytes long, packed binary")
        .join(of, same, "left")
        .select("doc_id", "text_key", "n_bytes", "packed", "starts")
        .mapInArrow(
            cut, "doc_id long, text_key int, n_words long, n_kept long, kept string, removed array<array<int>>"
        )
        .select("doc_id", "text_key", "n_words", (F.col("n_words") - F.col("n_kept")).alias("n_removed"), "kept", "removed")
    )
