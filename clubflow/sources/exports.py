"""Reading the club's seven exports from a folder of header CSV files.

Each export is a file or a folder of files under its original name. Every field
is text in the files; log ids become 64-bit numbers here, so the tables look
like the stored raw tables and every job takes either.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clubflow.functions import parsing as P
from clubflow.sources.csv_io import READ_OPTIONS
from clubflow.sources.raw import FOOTERS_AT_ONCE, RAW_SCHEMAS, RawSchemaError

EXPORT_FILES: dict[str, str] = {t: f"{t}.csv" for t in RAW_SCHEMAS} | {"lead_logs": "lead_log.csv"}


def read_export(spark: SparkSession, folder: str, table: str, *, multi_line: bool = True) -> DataFrame:
    """One export with the columns and types of its raw table.

    Columns are found by their header names, file by file: files of one export
    may order them differently. A missing export or column stops the run. An
    empty field is NULL, and so is a log id that is no integer.

    Quoted line breaks need ``multi_line``, which gives each file to one task.
    Switch it off for exports without them, so that large files are split.
    """
    options = {**READ_OPTIONS, "multiLine": str(multi_line).lower(), "enforceSchema": "false"}
    path = f"{folder.rstrip('/')}/{EXPORT_FILES[table]}"
    reader = spark.read.options(**options)
    found = reader.csv(path)
    files = [unquote(f) for f in found.inputFiles()]
    by_header: dict[tuple[str, ...], list[str]] = {}
    if len(files) < 2:
        by_header[tuple(found.columns)] = [path]
    else:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            for file, header in zip(files, pool.map(lambda f: tuple(reader.csv(f).columns), files)):
                by_header.setdefault(header, []).append(file)
    names = RAW_SCHEMAS[table].names
    parts = []
    for header, paths in by_header.items():
        if not header:
            continue  # a file without even a header holds no rows
        if missing := set(names) - set(header):
            raise RawSchemaError(f"{EXPORT_FILES[table]} lacks the columns {', '.join(sorted(missing))}")
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        parts.append(spark.read.schema(schema).options(**options).csv(paths).select(*names))
    if not parts:
        raise RawSchemaError(f"{EXPORT_FILES[table]} has no header")
    return reduce(DataFrame.unionAll, parts).selectExpr(
        *[
            f"{P.int_sql(P.name_sql(f.name), 'BIGINT')} AS {P.name_sql(f.name)}"
            if isinstance(f.dataType, T.LongType)
            else P.name_sql(f.name)
            for f in RAW_SCHEMAS[table].fields
        ]
    )


def read_exports(spark: SparkSession, folder: str, *, multi_line: bool = True) -> dict[str, DataFrame]:
    """All seven exports by table name (see :func:`read_export`)."""
    return {t: read_export(spark, folder, t, multi_line=multi_line) for t in RAW_SCHEMAS}
