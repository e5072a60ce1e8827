"""The column profile of the seven raw tables, kept current batch by batch.

Old raw rows are never read again. Per batch the job stores:

``stats``   per column: rows, non-missing values, minimum and maximum of the
            batch (typed by the profiling spec, minimum and maximum as text)
``values``  per column: the distinct non-missing values the batch added, i.e.
            its distinct values minus those of earlier batches

Totals are sums, ranges are the minimum of minimums and maximum of maximums
(compared in the column's type), and the exact distinct count is the number
of stored values. Everything is a grouped aggregation or an anti-join that
Spark partitions; only the handful of applied-batch markers reach the driver.
Rerunning an applied batch is a no-op; a batch interrupted mid-way is redone
from scratch because its partitions are overwritten and its marker comes last.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubflow.functions.parsing import lit_sql, name_sql
from clubflow.operators.profile import has_range
from clubflow.plans.profiling import conform_table
from clubflow.streaming import changelog

STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("present", T.LongType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
    ]
)
VALUES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _stats_root(root: str) -> str:
    return f"{root.rstrip('/')}/stats"


def _values_root(root: str) -> str:
    return f"{root.rstrip('/')}/values"


def batch_stats(table: str, typed: DataFrame) -> DataFrame:
    """One row per column: the batch's rows, present values and range."""
    aggs = ["count(1) AS __rows"]
    entries = []
    for i, f in enumerate(typed.schema.fields):
        e = name_sql(f.name)
        aggs.append(f"count({e}) AS __n{i}")
        if has_range(f.dataType):
            aggs += [f"CAST(min({e}) AS STRING) AS __lo{i}", f"CAST(max({e}) AS STRING) AS __hi{i}"]
            lo, hi = f"__lo{i}", f"__hi{i}"
        else:
            lo = hi = "CAST(NULL AS STRING)"
        entries.append(
            f"named_struct('table_name', {lit_sql(table)}, 'column_name', {lit_sql(f.name)}, "
            f"'position', {i}, 'data_type', {lit_sql(f.dataType.simpleString())}, "
            f"'rows', __rows, 'present', __n{i}, 'min_value', {lo}, 'max_value', {hi})"
        )
    return typed.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(entries)}))")


def batch_values(table: str, typed: DataFrame) -> DataFrame:
    """``(table, column, value)`` of every non-missing value of a batch, repeats included.

    Values are keyed by their text form, which is equal exactly when the
    typed values are equal (instants keep every fraction digit).
    """
    entries = ", ".join(
        f"named_struct('column_name', {lit_sql(f.name)}, 'value', CAST({name_sql(f.name)} AS STRING))"
        for f in typed.schema.fields
    )
    long = typed.selectExpr(f"inline(array({entries}))").where("value IS NOT NULL")
    return long.selectExpr(f"{lit_sql(table)} AS table_name", "column_name", "value")


def apply_batch(
    spark: SparkSession, root: str, batch_id: int, raw: Mapping[str, DataFrame]
) -> bool:
    """Fold one batch of raw rows (by table name) into the profile state.

    Returns False when the batch was already applied. Batches are applied in
    increasing id order.
    """
    if batch_id in changelog.applied_batches(spark, root):
        return False
    typed = {t: conform_table(df, t) for t, df in raw.items()}
    stats = reduce(DataFrame.unionByName, [batch_stats(t, df) for t, df in typed.items()])
    changelog.write_batch(stats, _stats_root(root), batch_id)
    # Made distinct after the union: the comparison with earlier values then needs no second shuffle.
    new_values = reduce(DataFrame.unionByName, [batch_values(t, df) for t, df in typed.items()]).distinct()
    earlier = changelog.read_batches(spark, _values_root(root), VALUES_SCHEMA, batch_id - 1)
    if earlier is not None:
        seen = earlier.drop(changelog.BATCH)
        new_values = new_values.join(seen, ["table_name", "column_name", "value"], "left_anti")
    changelog.write_batch(new_values, _values_root(root), batch_id)
    changelog.mark_applied(spark, root, batch_id)
    return True


def _typed_extreme(text: Column, data_type: Column, pick) -> Column:
    """Minimum or maximum of text values compared in their profile type."""
    as_num = pick(text.try_cast("bigint"))
    as_ts = pick(F.try_to_timestamp(text))
    as_bool = pick(text.try_cast("boolean"))
    as_double = pick(text.try_cast("double"))
    return (
        F.when(data_type.isin("bigint", "int", "smallint", "tinyint"), as_num.cast("string"))
        .when(data_type.isin("timestamp", "timestamp_ntz"), as_ts.cast("string"))
        .when(data_type == F.lit("boolean"), as_bool.cast("string"))
        .when(data_type.isin("double", "float"), as_double.cast("string"))
        .otherwise(pick(text))
    )


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile over every applied batch, in the column profile's schema."""
    batches = changelog.applied_batches(spark, root)
    stats = changelog.read_batches(spark, _stats_root(root), STATS_SCHEMA)
    values = changelog.read_batches(spark, _values_root(root), VALUES_SCHEMA)
    if stats is None or not batches:
        from clubflow.operators.profile import PROFILE_SCHEMA

        return spark.createDataFrame([], PROFILE_SCHEMA)
    stats = stats.where(F.col(changelog.BATCH).isin(*batches))
    keys = ["table_name", "column_name"]
    dtype = F.first("data_type")
    merged = stats.groupBy(*keys).agg(
        dtype.alias("data_type"),
        F.sum("rows").alias("total_rows"),
        (F.sum("rows") - F.sum("present")).alias("null_count"),
        _typed_extreme(F.col("min_value"), F.first("data_type"), F.min).alias("min_value"),
        _typed_extreme(F.col("max_value"), F.first("data_type"), F.max).alias("max_value"),
    )
    counts = (
        values.where(F.col(changelog.BATCH).isin(*batches))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return merged.join(counts, keys, "left").select(
        "table_name", "column_name", "data_type", F.col("total_rows").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value", "max_value",
    )
