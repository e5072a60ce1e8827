"""Mixing sources to target weights.

Every source gets a budget of words; its documents are put in a random but
repeatable order and taken until the budget is used up, starting over
("another epoch") when the budget exceeds the source.

The order is the documents' hash. The hash range is cut into fixed slices, so
the sort within a source is spread over up to ``SLICES`` tasks however large
the source is, and a prefix sum over a source is the sum of the slices before a
document's own plus a running sum inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubflow.llm.common import word_count, written

# Slices of the hash range per source. A source with ten billion documents has 2.5 million in a slice.
SLICES = 1 << 12
ORDER_SEED = 20_240_101
MAX_REPEATS = 3


def _source_key(source: Column) -> Column:
    """Text that sorts like the source by code point, with NULL last, and joins by plain equality."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, over the sources in code point order.

    The sources are sorted by range into parts; a source's rank is the number
    of sources in the parts before its own plus its place in its part.
    """
    parts = written(
        sizes.repartitionByRange("source_key").withColumn("part", F.spark_partition_id()), "mix-sources"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("n"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("source_key"))
    return (
        parts.withColumn("place", place)
        .join(counts, "part")
        .withColumn("weight", ((F.col("n") + F.col("place") - 1) % cycle + 1).cast("double"))
        .drop("part", "place", "n")
    )


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to (source_key, source_size, weight): words the mix takes of each source.

    All words are shared by weight. A target stops at ``max_repeats`` times its
    source's size and what is left over is shared anew among the others, until
    no target is above its limit. Each round is one aggregation over the
    sources, and caps at least one further source or is the last.
    """
    limit = F.col("source_size") * max_repeats
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        capped = limit <= F.col("weight") * F.lit(share)
        left, weights = sizes.agg(
            F.lit(total) - F.coalesce(F.sum(F.when(capped, limit)), F.lit(0)),
            F.sum(F.when(~capped, F.col("weight"))),
        ).first()
        new_share = left / weights if weights else share
        if new_share <= share:
            break
        share = new_share
    return sizes.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(share)))


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns ``doc_id``, ``text_key`` (hash of the text), ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``taken``. A document is
    taken whole once per epoch; the one at the cut gives only the words that
    the budget still needs, so each source ends at its rounded target exactly.

    A NULL source is a source of its own, after all others. NULL and empty
    texts have size 0 and are never taken. Repeated rows are separate
    documents; their order among themselves does not matter. An empty table
    gives an empty result.
    """
    rows = written(
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_key"),
            F.col("source").cast("string"),
            _source_key(F.col("source")).alias("source_key"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(ORDER_SEED), F.col("doc_id").cast("long"), "text").alias("place"),
        ).withColumn("slice", F.floor(F.shiftrightunsigned("place", 32) / ((1 << 32) // SLICES)).cast("int")),
        "mix-sizes",
    )
    slices = written(rows.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    sizes = written(
        cyclic_weights(slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))), "mix-weights"
    )
    before = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .join(source_targets(sizes, max_repeats), "source_key")
        .select("source_key", "slice", "before", "source_size", "target")
    )
    inside = (
        Window.partitionBy("source_key", "slice")
        .orderBy("place", "doc_id", "text_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    budget = F.round("target").cast("long")
    return (
        rows.withColumn("upto", F.sum("size").over(inside))
        .join(offsets, ["source_key", "slice"])
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
        .select(
            "doc_id",
            "text_key",
            "source",
            "size",
            "source_size",
            "target",
            (
                F.col("epochs") * F.col("size")
                + F.least(F.col("size"), F.greatest(F.lit(0), F.col("rest") - F.col("start")))
            ).cast("long").alias("taken"),
        )
    )
