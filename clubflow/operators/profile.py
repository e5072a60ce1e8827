"""Distributed column profile of any DataFrame.

For every column: its type, the table's row count, missing values, distinct
values (exact or estimated) and, for orderable non-text columns, the minimum
and maximum as text. A table is profiled in one aggregation; Spark runs the
per-column aggregates with partial aggregation on the map side, and the one
result row is unpivoted with ``inline`` on the executors, so nothing is
collected to the driver.

Very wide tables are profiled in column batches (``batch_size``) so one
aggregation never plans hundreds of distinct counts at once; batches are
unioned, which keeps the result a single lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clubflow.functions.parsing import lit_sql, name_sql

PROFILE_SCHEMA = (
    "table_name string, column_name string, data_type string, total_rows bigint, "
    "null_count bigint, distinct_count bigint, min_value string, max_value string"
)

_RANGED = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType,
)


def has_range(dt: T.DataType) -> bool:
    """Whether the profile reports a minimum and maximum for this type."""
    return isinstance(dt, _RANGED)


def sketch_input_sql(e: str, dt: T.DataType) -> str:
    """The value as a type the HLL sketch accepts (text, integer or binary), distinct-preserving."""
    if isinstance(dt, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
        return e
    if isinstance(dt, (T.ByteType, T.ShortType)):
        return f"CAST({e} AS INT)"
    return f"CAST({e} AS STRING)"


def _profile_batch(
    df: DataFrame, table_name: str, fields: list[T.StructField], distinct: str, lg_k: int
) -> DataFrame:
    aggs = ["count(1) AS __rows"]
    entries = []
    distinct_name = "distinct_count" if distinct == "exact" else "distinct_estimate"
    distinct_type = "BIGINT" if distinct == "exact" else "DOUBLE"
    for i, f in enumerate(fields):
        e = name_sql(f.name)
        if distinct == "exact":
            d = f"count(DISTINCT {e})"
        else:
            d = f"hll_sketch_estimate(hll_sketch_agg({sketch_input_sql(e, f.dataType)}, {int(lg_k)}))"
        aggs += [f"count({e}) AS __n{i}", f"{d} AS __d{i}"]
        if has_range(f.dataType):
            aggs += [f"CAST(min({e}) AS STRING) AS __lo{i}", f"CAST(max({e}) AS STRING) AS __hi{i}"]
            lo, hi = f"__lo{i}", f"__hi{i}"
        else:
            lo = hi = "CAST(NULL AS STRING)"
        entries.append(
            f"named_struct('table_name', {lit_sql(table_name)}, 'column_name', {lit_sql(f.name)}, "
            f"'data_type', {lit_sql(f.dataType.simpleString())}, 'total_rows', __rows, "
            f"'null_count', __rows - __n{i}, '{distinct_name}', CAST(__d{i} AS {distinct_type}), "
            f"'min_value', {lo}, 'max_value', {hi})"
        )
    return df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(entries)}))")


def profile_table(
    df: DataFrame,
    table_name: str,
    *,
    distinct: str = "exact",
    lg_k: int = 14,
    batch_size: int = 64,
) -> DataFrame:
    """One profile row per column of ``df``, in column order.

    ``distinct`` is ``exact`` (``distinct_count``) or ``approx``
    (``distinct_estimate``): a mergeable HyperLogLog sketch per column with
    ``2**lg_k`` buckets. At the default 14 the relative standard error is about
    0.8% and a sketch is under 16 KB; small counts are kept exactly.
    """
    if distinct not in ("exact", "approx"):
        raise ValueError(f"distinct must be 'exact' or 'approx', not {distinct!r}")
    fields = list(df.schema.fields)
    batches = [fields[i : i + batch_size] for i in range(0, len(fields), batch_size)]
    parts = [_profile_batch(df, table_name, b, distinct, lg_k) for b in batches]
    return reduce(DataFrame.unionByName, parts)


def profile_tables(tables: dict[str, DataFrame], **options) -> DataFrame:
    """Profiles of several tables appended under one schema (UNION ALL)."""
    parts = [profile_table(df, name, **options) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
