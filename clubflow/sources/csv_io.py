"""Header CSV input and output that round-trips values exactly.

Spark's CSV defaults trim white space when writing and escape quotes with a
backslash; the options here keep leading and trailing spaces, double quotes
the RFC 4180 way, write NULL as an empty field and read an empty field (quoted
or not) back as NULL, and allow quoted line breaks. Wall clocks are written as
``YYYY-MM-DD HH:MM:SS`` plus a fraction only when it is non-zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


def clock_text(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with milliseconds, or microseconds, only when needed."""
    micros = F.unix_micros(c.cast("timestamp_ntz").cast("timestamp")) % F.lit(1_000_000)
    return (
        F.when(micros == 0, F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
        .when(micros % 1000 == 0, F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS"))
        .otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    )


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = clock_text(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files under ``path``, replacing earlier output."""
    text, options = _as_text(df), WRITE_OPTIONS
    if len(df.columns) == 1:
        # A NULL alone would be an empty line, which readers skip; a pair of quotes is an empty field.
        name = df.columns[0]
        text = text.select(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(name))
        options = {**WRITE_OPTIONS, "emptyValue": '""'}
    text.write.mode("overwrite").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, *, multi_line: bool = True) -> DataFrame:
    """Read header CSV files with a declared schema (no inference pass).

    Quoted line breaks need ``multi_line``, which gives each file to one task;
    without it large files are split.
    """
    return spark.read.schema(schema).options(**{**READ_OPTIONS, "multiLine": str(multi_line).lower()}).csv(path)
