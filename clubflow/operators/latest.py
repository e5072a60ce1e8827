"""Latest row per key: the snapshot of a log table.

``row_number() = 1`` over a window partitioned by the key is the form
Catalyst recognises: it plans a partial ``WindowGroupLimit`` before the
shuffle, so each map task sends at most one row per key. A key holding a
third of all rows therefore costs one row per map task in the shuffle, not a
third of the table in one reducer.

Ordering: the recency column descending with NULLs last, then the tie-break
column descending, so the result is deterministic even when recency ties.
Rows that are exact copies (replays) tie on everything and are interchangeable.
NULL keys form one group, as in SQL's PARTITION BY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Keep the first row of each key group under ``order`` (all descending, NULLs last)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    ordering = [
        (F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order
    ]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    rn = "__latest_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
