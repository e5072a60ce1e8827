"""Multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

from clubflow.sources.raw import RAW_TABLES


def duck_connection(data_dir: str, tables=RAW_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    return v


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    a, b = rows_of_spark(spark_df), rows_of_duck(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}; "
        f"only in spark: {list(only_a.items())[:limit]}; only in duckdb: {list(only_b.items())[:limit]}"
    )
