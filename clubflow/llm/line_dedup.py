"""Removing repeated lines, judged by windows of three consecutive lines that are not blank.

A single repeated line ("Yes.", a heading) says little; three in a row mean
copied text, whatever blank lines stand between them. All overlapping windows of a document are hashed, windows that
occur more than once in the corpus are found, and every occurrence but the
first loses its lines. Overlapping windows merge, since a line goes if any of
its windows does.

Everything here is DataFrame expressions. Window hashes are reduced to their
first occurrence before the shuffle, so a passage in a third of all documents
is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubflow.llm.common import written

WINDOW = 3
# Separates the lines of a window in its hash; no line holds it.
LINE_BREAK = "\n"


def line_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, start, stop, h1, h2) for every window; the two hashes make 96 bits.

    A window is ``window`` lines that follow each other when blank lines are left
    out; ``start`` and ``stop`` are the places of its first and last line among all.
    """
    numbered = F.transform(F.split("text", LINE_BREAK), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    lines = F.filter(numbered, lambda x: x["line"].rlike(r"[^\x00-\x20]"))
    joined = F.transform(
        F.sequence(F.lit(1), F.size("lines") - (window - 1)),
        lambda i: F.struct(
            F.col("lines")[i - 1]["at"].alias("start"),
            F.col("lines")[i + (window - 2)]["at"].alias("stop"),
            F.array_join(F.slice("lines", i, window)["line"], LINE_BREAK).alias("passage"),
        ),
    )
    return (
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), lines.alias("lines"))
        .where(F.size("lines") >= window)
        .select("doc_id", "text_key", F.explode(joined).alias("w"))
        .select(
            "doc_id", "text_key", "w.start", "w.stop", F.xxhash64("w.passage").alias("h1"), F.hash("w.passage").alias("h2")
        )
    )


def _flags(places: str) -> Column:
    """True at each of the sorted distinct ``places``, false between them, so that one line is one look-up."""
    before = F.concat(F.array(F.lit(-1)), F.slice(places, 1, F.size(places) - 1))
    return F.flatten(
        F.zip_with(places, before, lambda at, last: F.concat(F.array_repeat(F.lit(False), at - last - 1), F.array(F.lit(True))))
    )


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` without the lines of windows that already occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one. Blank lines inside a removed window go with it, those around it
    stay. Needs ``doc_id`` and ``text``; returns ``doc_id``, ``text_key``
    (hash of the original text), ``n_lines``, ``n_removed``, ``text`` (the kept
    lines, unchanged) and the columns named in ``keep``.

    A NULL text stays NULL with 0 lines; an empty one is a single empty line.
    Documents with fewer lines than a window, not counting blank ones, lose
    nothing. Rows without an id come after all others. Rows that repeat an
    id count as one document, so an exact repeat of a row does not empty its
    twin. Columns not named are ignored. An empty table gives an empty result.
    """
    windows = written(line_windows(docs, window), "line-windows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "start")
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select(F.col("h1").alias("r1"), F.col("h2").alias("r2"), "first")
    )
    same = (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2")) & (F.hash("h1") == F.hash("r1"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"])))
    later = (
        windows.join(repeated, same)
        .where(place != F.col("first"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        .select("doc_id", "text_key", F.array_sort(F.array_distinct(covered)).alias("gone"))
        .select(
            F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), F.size("gone").alias("n_gone"), _flags("gone").alias("is_gone")
        )
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text", *keep)
    lines = F.split("text", LINE_BREAK)
    kept = F.filter(lines, lambda line, i: ~F.coalesce(F.get("is_gone", i), F.lit(False)))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long")
    return (
        texts.join(
            later, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left"
        )
        .select(
            "doc_id",
            "text_key",
            n_lines.alias("n_lines"),
            F.coalesce("n_gone", F.lit(0)).cast("long").alias("n_removed"),
            F.when(F.col("n_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, LINE_BREAK)).alias("text"),
            *keep,
        )
    )
