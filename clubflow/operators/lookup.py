"""Left joins to lookup and snapshot tables.

Spark chooses how each join runs from table sizes: no side is broadcast by
hint. Where a key can be hot, ``reshuffled`` keeps the join splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reshuffled(left: Column, right: Column) -> Column:
    """An equality that makes a join shuffle both of its sides afresh.

    Adaptive execution splits a skewed join key only when a shuffle made for
    the join lies directly below each side. A side that was just grouped or
    ranked by the key brings its own partitioning and prevents that; a second,
    derived key that always agrees with the first needs a new shuffle.
    """
    return (left == right) & (F.hash(left) == F.hash(right))


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that always shuffles.

    Spark estimates the size of exploded rows from the rows before ``explode``.
    Below the broadcast limit it would gather all of them, many times the
    estimate, in the driver's memory.
    """
    return df.hint("merge")


def left_lookup(left: DataFrame, right: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """Left outer join that keeps every left row.

    NULL keys never match; a key repeated on the right repeats the left row,
    as SQL's LEFT JOIN does.
    """
    return left.join(right, on, "left")


def guarded_left_join(
    left: DataFrame, right: DataFrame, guard: Column, condition: Column
) -> DataFrame:
    """Left join in which only rows passing ``guard`` (a test on ``left`` alone) can match.

    Rows that fail the guard, or whose guard is NULL, keep NULL right-hand
    columns without taking part in the join, so they are never shuffled for
    it; the result equals ``left.join(right, guard & condition, "left")``.
    """
    can = F.coalesce(guard, F.lit(False))
    matched = left.where(can).join(right, guard & condition, "left")
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    rest = left.where(~can).select(*[left[c] for c in left.columns], *absent)
    return matched.unionByName(rest)
