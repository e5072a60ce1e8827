"""Reading exports delivered as header CSV folders.

Two readers, matching the two ways the exports are consumed:

* :func:`read_text_csv` declares every column as text, as the report job
  does; an empty field is NULL and everything else, ``null`` included, is kept.
* :func:`read_inferred_csv` infers each column's type from its non-missing
  values in one aggregation pass (bigint, else boolean, else timestamp, else
  text), as the profiling job does. Spark's own ``inferSchema`` knows only
  one missing-value token and its own timestamp shapes, so the inference is
  expressed as ordinary aggregates instead; only one row of flags per column
  reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubflow.functions import parsing as P
from clubflow.sources.csv_io import READ_OPTIONS, read_csv


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType, *, multi_line: bool = True) -> DataFrame:
    """Read a CSV folder with a declared all-text schema (see :func:`read_csv` for ``multi_line``)."""
    return read_csv(spark, path, schema, multi_line=multi_line)


def _header_columns(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**READ_OPTIONS).csv(path).columns


# "$" would also match before a final line break.
_INT_LITERAL = r"^[+-]?[0-9]+\z"


def _is_int(c: Column) -> Column:
    return c.rlike(_INT_LITERAL) & c.try_cast("bigint").isNotNull()


def _is_bool(c: Column) -> Column:
    return F.lower(c).isin("true", "false")


def infer_types(text: DataFrame, missing: Sequence[str] = P.MISSING_TOKENS) -> dict[str, str]:
    """Column name to inferred type, from one aggregation over the text values."""
    aggs = []
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        present = ~(c.isNull() | (c == F.lit("")) | c.isin(*missing))
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~_is_int(c)).alias(f"i{i}"),
            F.count_if(present & ~_is_bool(c)).alias(f"b{i}"),
            F.count_if(present & F.expr(f"({P.instant_sql(P.name_sql(name))}) IS NULL")).alias(f"t{i}"),
        ]
    flags = text.agg(*aggs).first()
    types = {}
    for i, name in enumerate(text.columns):
        if flags[f"n{i}"] == 0:
            types[name] = "string"
        elif flags[f"i{i}"] == 0:
            types[name] = "bigint"
        elif flags[f"b{i}"] == 0:
            types[name] = "boolean"
        elif flags[f"t{i}"] == 0:
            types[name] = "timestamp"
        else:
            types[name] = "string"
    return types


def _typed_column(name: str, type_name: str) -> Column:
    c = P.name_sql(name)
    if type_name == "bigint":
        return F.expr(f"try_cast({c} AS BIGINT)")
    if type_name == "boolean":
        return F.expr(f"lower({c}) = 'true'")
    if type_name == "timestamp":
        return F.expr(P.instant_sql(c))
    return F.col(c)


def read_inferred_csv(
    spark: SparkSession, path: str, missing: Sequence[str] = P.MISSING_TOKENS, *, multi_line: bool = True
) -> DataFrame:
    """Read a header CSV folder, missing tokens as NULL, each column typed by inference.

    See :func:`read_csv` for ``multi_line``.
    """
    names = _header_columns(spark, path)
    text = read_csv(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in names]), multi_line=multi_line)
    cleaned = text.select(
        *[
            F.when(~F.col(f"`{n}`").isin(*missing), F.col(f"`{n}`")).alias(n)
            for n in names
        ]
    )
    types = infer_types(cleaned, missing)
    return cleaned.select(*[_typed_column(n, types[n]).alias(n) for n in names])
