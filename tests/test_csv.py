"""CSV output and input round trips."""

from __future__ import annotations

import datetime as dt

from clubflow.sources.csv_io import read_csv, write_csv
from clubflow.sources.csv_scan import read_inferred_csv, read_text_csv
from clubflow.sources.raw import RAW_SCHEMAS


def test_text_round_trip_keeps_awkward_values(spark, scratch):
    # Values made up for the test: commas, quotes, line breaks, spaces, accents.
    rows = [("a,b", ' lead "x" ', "", "2024-01-01T00:00:00Z"),
            (None, "line\nbreak", "  ", "null"),
            ("back\\slash\"", "Öya " * 500, "é", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    write_csv(df, scratch)
    back = read_text_csv(spark, scratch, df.schema)
    expected = sorted(
        (tuple(None if v == "" else v for v in r) for r in rows), key=lambda r: str(r)
    )
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: str(r)) == expected


def test_wall_clock_text_and_types_round_trip(spark, scratch):
    u = dt.datetime
    rows = [(1, u(2024, 5, 1, 5, 17, 31), True), (2, u(2024, 5, 1, 5, 17, 31, 250000), False),
            (3, u(2024, 5, 1, 5, 17, 31, 123456), None), (4, None, True)]
    df = spark.createDataFrame(rows, "n bigint, t timestamp_ntz, b boolean")
    write_csv(df, scratch)
    text = read_text_csv(spark, scratch, "n string, t string, b string")
    assert sorted(r["t"] or "" for r in text.collect()) == [
        "", "2024-05-01 05:17:31", "2024-05-01 05:17:31.123456", "2024-05-01 05:17:31.250"]
    back = read_csv(spark, scratch, "n bigint, t timestamp_ntz, b boolean")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_inferred_types(spark, scratch):
    rows = [(1, "r1", "null", "2024-01-01T00:00:00Z", "TRUE"),
            (2, "r2", None, "junk", "false"),
            (3, "N/A", "x", "2024-01-02", "null")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["user_referral_logs"])
    write_csv(df, scratch)
    back = read_inferred_csv(spark, scratch)
    types = {f.name: f.dataType.simpleString() for f in back.schema.fields}
    assert types == {"id": "bigint", "user_referral_id": "string", "source_transaction_id": "string",
                     "created_at": "string", "is_reward_granted": "boolean"}
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "r1", None, "2024-01-01T00:00:00Z", True), (2, "r2", None, "junk", False),
                   (3, None, "x", "2024-01-02", None)]


def test_one_column_keeps_its_nulls(spark, scratch):
    write_csv(spark.createDataFrame([("a",), (None,), ("b",)], "x string"), scratch)
    assert sorted(r.x or "" for r in read_text_csv(spark, scratch, "x string").collect()) == ["", "a", "b"]


def test_number_before_a_line_break_is_text(spark, scratch):
    write_csv(spark.createDataFrame([("5\n", "5"), ("6", "6")], "x string, y string"), scratch)
    types = {f.name: f.dataType.simpleString() for f in read_inferred_csv(spark, scratch).schema.fields}
    assert types == {"x": "string", "y": "bigint"}


def test_files_without_quoted_line_breaks_can_be_split(spark, scratch):
    write_csv(spark.range(2000).selectExpr("id", "uuid() AS u").coalesce(1), scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        parts = [read_text_csv(spark, scratch, "id string, u string", multi_line=m) for m in (True, False)]
        assert [p.count() for p in parts] == [2000, 2000]
        assert parts[0].rdd.getNumPartitions() == 1 < parts[1].rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
