"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint: each bit is the majority vote of that
bit over the hashes of the document's word shingles. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked.

Links are found with an inverted index over byte positions. Two fingerprints
that differ in at most k bits agree in at least 8 - k of their 8 bytes, so the
guaranteed count of shared positional bytes is 8 - k. Postings of single bytes
would hold a 256th of the corpus each; the index therefore posts every choice
of 8 - k byte positions as one entry. Sharing an entry is the same condition
as reaching the count, and a posting can hold only fingerprints that differ
within the k remaining bytes. Pairs from a posting are verified by their bit
distance.

Equal fingerprints are collapsed before the index, so thousands of copies, or
a third of the corpus being empty, cost one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubflow.llm.common import reshuffled, written
from clubflow.operators.components import connected_components
from clubflow.operators.lookup import never_broadcast

HASH_SEED = 42
# Shingles hashed at a time: bounds the memory a very long text needs.
SHINGLES_AT_ONCE = 1 << 18
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of one UTF-8 text as an unsigned 64-bit number; 0 without words."""
    words = (text or b"").lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros((8, 8), np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        cut = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[cut].tolist(), ends[cut].tolist())]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.bincount((octets + _BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    majority = (2 * ones.ravel() > len(starts)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_key, fp) for every row of ``docs``; ``fp`` is the fingerprint as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            fps = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fps], ["doc_id", "text_key", "fp"])

    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")
    )
    return rows.mapInArrow(per_batch, "doc_id long, text_key long, fp long")


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the fingerprints ``fp`` that differ in 1 to ``max_bits`` bits.

    A pair that shares several index entries appears once for each.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7: beyond that no shared byte is guaranteed")
    masks = []
    for chosen in combinations(range(8), 8 - max_bits):
        mask = sum(0xFF << (8 * byte) for byte in chosen)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    entries = F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)])
    index = distinct.select("fp", F.explode(entries).alias("e")).select("fp", "e.positions", "e.bytes")
    a, b = index.alias("a"), index.alias("b")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    same_entry = (F.col("a.positions") == F.col("b.positions")) & (F.col("a.bytes") == F.col("b.bytes"))
    return never_broadcast(a).join(b, same_entry & (F.col("a.fp") < F.col("b.fp")) & near).select(
        F.col("a.fp").alias("a"), F.col("b.fp").alias("b")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``) with its near-duplicate group.

    Returns ``doc_id``, ``text_key`` (hash of the text, which tells rows with a
    repeated id apart), ``fp`` (signed long), ``component_id`` (smallest id in
    the group of linked documents) and ``kept`` (this row is the group's
    smallest id, and of that id's texts the one with the smallest key).

    NULL and empty texts have fingerprint zero and form one group. Rows without
    an id take part; they come after every id, so ``component_id`` is NULL only
    where no row of the group has one. Exact repeats of a row share one
    result. Other columns are ignored. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    distinct = written(prints.groupBy("fp").agg(first.alias("first")), "simhash-distinct")
    groups = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    # Each of these joins has a row per fingerprint on both sides: more than the driver should hold.
    rooted = distinct.join(never_broadcast(groups.withColumnRenamed("node", "fp")), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    answer = rooted.select(F.col("fp").alias("of"), "root").join(never_broadcast(firsts), "root").select("of", "first")
    return prints.join(never_broadcast(answer), reshuffled(F.col("fp"), F.col("of"))).select(
        "doc_id",
        "text_key",
        "fp",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("kept"),
    )
