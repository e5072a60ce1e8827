"""Pairs of texts at most one edit apart, without comparing all with all.

Two texts are one edit apart when removing at most one character from each
leaves the same text. Every distinct text therefore sends a row for itself and
for each of its shortenings, and texts that meet in one are candidates. A
shortening is met by at most as many texts as there are characters to put back
in, whatever number of rows carries a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubflow.operators.lookup import never_broadcast


def one_edit_apart(texts: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) of the distinct texts in ``column`` that one insertion, deletion or replacement turns into the other.

    Each pair appears in both orders. NULL has no partner.
    """
    distinct = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
    distinct = distinct.withColumn("id", F.xxhash64("text"))
    # Hashes travel instead of texts, which are compared once candidates are known. Position 0 removes nothing.
    cut = F.expr(
        "explode(array_distinct(transform(sequence(0, char_length(text)), i ->"
        " xxhash64(if(i = 0, text, concat(substring(text, 1, i - 1), substring(text, i + 1)))))))"
    )
    cuts = distinct.select("id", cut.alias("cut"))
    met = never_broadcast(cuts.select(F.col("id").alias("a"), "cut")).join(cuts.select(F.col("id").alias("b"), "cut"), "cut")
    found = met.where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        of = distinct.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
        found = found.join(of, side)
    near = found.where(F.levenshtein("text_a", "text_b", 1) == 1)
    both = F.array(F.struct(F.col("text_a").alias("a"), F.col("text_b").alias("b")), F.struct(F.col("text_b").alias("a"), F.col("text_a").alias("b")))
    return near.select(F.inline(both))
