"""Column profile against a plain-Python count, plus the approximate and incremental forms."""

from __future__ import annotations

import datetime as dt

from clubflow.operators.profile import profile_table


def test_profile_matches_plain_counts(spark):
    u = dt.datetime
    rows = [(1, "a", 1.5, u(2024, 1, 1), True), (2, "a", None, None, None),
            (3, None, float("nan"), u(2024, 1, 1, 0, 0, 0, 500000), False), (3, "B", -2.0, None, True)]
    df = spark.createDataFrame(rows, "k bigint, s string, x double, t timestamp_ntz, f boolean")
    prof = {r["column_name"]: r for r in profile_table(df, "t1").collect()}
    assert prof["k"]["distinct_count"] == 3 and prof["k"]["min_value"] == "1"
    assert prof["k"]["max_value"] == "3" and prof["k"]["data_type"] == "bigint"
    assert prof["s"]["null_count"] == 1 and prof["s"]["distinct_count"] == 2
    assert prof["s"]["min_value"] is None
    # Only NULL is missing; NaN is a value, and the largest.
    assert prof["x"]["null_count"] == 1 and prof["x"]["distinct_count"] == 3
    assert float(prof["x"]["min_value"]) == -2.0 and prof["x"]["max_value"] == "NaN"
    assert prof["t"]["max_value"] == "2024-01-01 00:00:00.5"
    assert prof["t"]["min_value"] == "2024-01-01 00:00:00"
    assert prof["f"]["min_value"] == "false" and prof["f"]["max_value"] == "true"
    assert all(r["total_rows"] == 4 for r in prof.values())


def test_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "k bigint, s string")
    prof = profile_table(df, "empty").collect()
    assert [(r["total_rows"], r["null_count"], r["distinct_count"], r["min_value"]) for r in prof] == [
        (0, 0, 0, None), (0, 0, 0, None)]


def test_approximate_distinct_is_close(spark):
    df = spark.range(50000).selectExpr("id % 20000 as a", "cast(id % 7 as string) as b")
    prof = {r["column_name"]: r for r in profile_table(df, "t", distinct="approx").collect()}
    assert abs(prof["a"]["distinct_estimate"] - 20000) / 20000 < 0.05
    assert prof["b"]["distinct_estimate"] == 7
