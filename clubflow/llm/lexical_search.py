"""Ranked lexical search with pair bounds: the best documents for each item's words.

The index holds, for blocks of documents, the postings of every word that the
items use. Within a block each word has its greatest impact on a score. Words
that several items use together also get an intersection list with their joint
impacts, whose maximum is often well below the sum of the two single ones.

An item is answered block by block, keeping its best documents so far. Its word
pairs and single words are ordered by their bounds. Those at the lower end that
cannot reach the worst kept score together open no candidates; they are only
looked up for documents that the others found, until these can no longer catch
up. No document is left out that could belong to the result.

Weights: a word in ``df`` of ``N`` documents weighs floor(1000 ln((2N+2)/(2df+1))).
A document of ``n`` words, ``L`` being all documents' words, has the length norm
m = 75 + 25nN div L, and a word that it holds ``tf`` times adds its weight times
10^9 tf div (1000 tf + 12 m). Everything but the logarithm is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubflow.llm.common import shipped, written

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_KEPT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Limits of one index block; a longer document makes a block of its own.
DOCS_PER_BLOCK = 8192
POSTINGS_PER_BLOCK = 1 << 20
# Text of the items that are answered in one pass over the documents.
ITEM_BYTES = 4 << 20

_BLOCK = "ids array<long>, sizes array<long>, terms array<int>, dfs array<int>, places array<int>, tfs array<long>"
_BLOCK_ARROW = pa.schema(
    [
        ("ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.int32())),
        ("dfs", pa.list_(pa.int32())),
        ("places", pa.list_(pa.int32())),
        ("tfs", pa.list_(pa.int64())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_KEPT).lower().split()


@dataclass
class Items:
    """Items as words with their repeats, numbered by a shared vocabulary."""

    ids: list[int | None] = field(default_factory=list)
    words: list[dict[int, int]] = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def add(self, item_id: int | None, text: bytes | None) -> None:
        number = self.vocabulary.setdefault
        counts = Counter(words_of(text))
        self.ids.append(item_id)
        self.words.append({number(w, len(self.vocabulary)): n for w, n in counts.items()})

    def pairs(self) -> list[list[tuple[int, int]]]:
        """Disjoint word pairs of each item that other items have as well."""
        used = Counter(w for words in self.words for w in words)
        pairs = []
        for words in self.words:
            order = sorted(words, key=lambda w: (-used[w], w))
            pairs.append(list(zip(order[::2], order[1::2])))
        shared = Counter(p for found in pairs for p in found)
        return [[p for p in found if shared[p] > 1] for found in pairs]


def index_blocks(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Postings of the vocabulary's words, one row per block of documents."""
    terms = shipped(docs.sparkSession, vocabulary)

    def block(ids: list, sizes: list, terms: list, places: list, tfs: list) -> pa.RecordBatch:
        t, p, n = np.array(terms, np.int32), np.array(places, np.int32), np.array(tfs, np.int64)
        order = np.argsort(t, kind="stable")
        held, dfs = np.unique(t, return_counts=True)
        columns = (ids, sizes, held, dfs.astype(np.int32), p[order], n[order])
        return pa.RecordBatch.from_arrays(
            [pa.array([c], kind.type) for c, kind in zip(columns, _BLOCK_ARROW)], schema=_BLOCK_ARROW
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = cloudpickle.loads(terms.value).get
        ids, sizes, held, places, tfs = lists = ([], [], [], [], [])
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                words = words_of(text.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                places.extend(repeat(len(ids), len(counts)))
                held.extend(counts)
                tfs.extend(counts.values())
                ids.append(doc_id.as_py())
                sizes.append(len(words))
                if len(ids) >= DOCS_PER_BLOCK or len(held) >= POSTINGS_PER_BLOCK:
                    yield block(*lists)
                    for values in lists:
                        values.clear()
        if ids:
            yield block(*lists)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(build, _BLOCK)


class Block:
    """One index block with the impacts of its postings and its pair lists."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        self.ids = row["ids"]
        norms = [75 + 25 * n * n_docs // n_words for n in row["sizes"]]
        places, tfs = row["places"], row["tfs"]
        impacts = 1_000_000_000 * tfs // (1000 * tfs + 12 * np.array(norms, np.int64)[places])
        impacts *= np.repeat(weights[row["terms"]], row["dfs"])
        ends = np.cumsum(row["dfs"])[:-1]
        lists = zip(np.split(places, ends), np.split(impacts, ends)) if len(row["terms"]) else ()
        self.lists = dict(zip(row["terms"].tolist(), lists))
        self.most = {term: int(found.max()) for term, (_, found) in self.lists.items()}
        self.joint: dict[tuple[int, int], int] = {}

    def joint_most(self, a: int, b: int) -> int:
        """Greatest sum of both words' impacts on one document, from their intersection list."""
        if (a, b) not in self.joint:
            (at_a, of_a), (at_b, of_b) = self.lists[a], self.lists[b]
            _, i, j = np.intersect1d(at_a, at_b, assume_unique=True, return_indices=True)
            both = int((of_a[i] + of_b[j]).max()) if len(i) else 0
            self.joint[a, b] = max(both, self.most[a], self.most[b])
        return self.joint[a, b]

    def bounded(self, words: dict[int, int], pairs: list[tuple[int, int]]) -> list[tuple[int, tuple[int, ...]]]:
        """An item's pairs and single words in this block, each with a bound, the lowest first."""
        left = {w for w in words if w in self.most}
        units = []
        for a, b in pairs:
            if a in left and b in left:
                left -= {a, b}
                both = min(words[a], words[b])
                rest = (words[a] - both) * self.most[a] + (words[b] - both) * self.most[b]
                units.append((both * self.joint_most(a, b) + rest, (a, b)))
        units += [(words[w] * self.most[w], (w,)) for w in left]
        return sorted(units)

    def search(self, words: dict[int, int], pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that score at least ``least`` (which is above 0)."""
        units = self.bounded(words, pairs)
        below = np.cumsum([0, *(bound for bound, _ in units)])
        first = int(np.searchsorted(below, least)) - 1  # units before this one cannot reach it together
        scores = np.zeros(len(self.ids), np.int64)
        for _, terms in units[first:]:
            for term in terms:
                places, impacts = self.lists[term]
                scores[places] += words[term] * impacts
        found = np.flatnonzero(scores)
        for n in range(first - 1, -1, -1):
            found = found[scores[found] + below[n + 1] >= least]
            if not len(found):
                break
            for term in units[n][1]:
                places, impacts = self.lists[term]
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                scores[found] += np.where(places[at] == found, words[term] * impacts[at], 0)
        found = found[scores[found] >= least]
        return found, scores[found]


def _answer(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """(item, item_id, doc_id, score) of each item's best documents, ``k`` from every part of the index."""
    spark = docs.sparkSession
    index = written(index_blocks(docs, items.vocabulary), "search-index")
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    n_docs, n_words = index.agg(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.sum(sizes)).first()
    dfs = index.select(F.explode(F.arrays_zip("terms", "dfs")).alias("t")).groupBy("t.terms").agg(F.sum("t.dfs"))
    weights = np.zeros(len(items.vocabulary), np.int64)
    for term, df in dfs.collect():  # at most the items' words
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    state = shipped(spark, (items.ids, items.words, items.pairs(), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, words, pairs, weights = cloudpickle.loads(state.value)
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing, nothing)] * len(words)  # scores, whether the id is missing, ids
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].values for c in batch.schema.names}
                ids = row.pop("ids")
                row = {c: values.to_numpy() for c, values in row.items()}
                row["sizes"] = row["sizes"].tolist()
                row["ids"], no_id = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
                if not len(row["terms"]):
                    continue
                block = Block(row, weights, n_docs, n_words)
                for i, kept in enumerate(best):
                    least = int(kept[0][-1]) if len(kept[0]) == k else 1
                    places, scores = block.search(words[i], pairs[i], max(least, 1))
                    if len(places):
                        more = (scores, no_id[places], block.ids[places])
                        merged = [np.concatenate(x) for x in zip(kept, more)]
                        order = np.lexsort((merged[2], merged[1], -merged[0]))[:k]
                        best[i] = tuple(x[order] for x in merged)
        for i, (scores, no_id, ids) in enumerate(best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(scores), i, np.int32)),
                        pa.array([item_ids[i]] * len(scores), pa.int64()),
                        pa.array(ids.astype(np.int64), mask=no_id.astype(bool)),
                        pa.array(scores),
                    ],
                    ["item", "item_id", "doc_id", "score"],
                )

    return index.mapInArrow(search, "item int, item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Only scores above 0 count, equal ones go by
    ascending ``doc_id``, rows without an id last. Texts are read whole. NULL
    and empty documents have no words and are never found; NULL and empty items
    find nothing. Repeated documents are found once for each row. A repeated
    item is answered once; items that share an id but not a text are ranked each
    by itself. An empty table on either side gives an empty result.

    Items are answered in blocks of about ``ITEM_BYTES`` of text, each with one
    pass over all documents, so what is broadcast does not grow with either table.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).distinct()
    n_bytes = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = n_bytes // ITEM_BYTES + 1
    answers = []
    for n in range(passes):
        block = Items()
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        for row in part.sort("item_id", "text").toLocalIterator():
            block.add(*row)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = _answer(docs, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        answers.append(found.select("item_id", "rank", "doc_id", "score"))
        if passes > 1:
            answers[-1] = written(answers[-1], "search-answers")
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result
