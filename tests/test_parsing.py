"""Typing rules on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from clubflow.functions import parsing as P
from clubflow.functions.zones import is_valid_zone, localize


def one_column(spark, values, f, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(f("v")).collect()]


def test_int_rule(spark):
    values = ["4", " 4", "4.0", "4.9", "02", "-3", "+7", "x1", "null", None, "", "4 days",
              "99999999999", "1e3", ".5", "\t12\n"]
    got = one_column(spark, values, P.parse_int)
    assert got == [4, 4, 4, 4, 2, -3, 7, None, None, None, None, None, None, None, None, 12]


def test_num_rule_rejects_fractions(spark):
    values = ["4", " 4", "4.0", "4.00", "4.5", "02", "x1", None, "99999999999"]
    got = one_column(spark, values, P.parse_num)
    assert got == [4, 4, 4, 4, None, 2, None, None, 99999999999]


def test_leading_int(spark):
    got = one_column(spark, ["10 days", "7 Days", "25", "0", "null", None, " 15 days", "-2x"],
                     P.parse_leading_int)
    assert got == [10, 7, 25, 0, None, None, 15, -2]


def test_bool_rule(spark):
    got = one_column(spark, ["TRUE", "false", " True ", "FALSE", "null", None, "yes", "1"],
                     P.parse_bool)
    assert got == [True, False, True, False, None, None, None, None]


def test_ts_rule(spark):
    u = dt.datetime
    values = [
        "2024-05-01T05:17:31Z", "2024-05-01T05:17:31.25Z", "2024-05-01", "2024-05-01 05:17:31",
        "2024-05-01T05:17:31+07:00", "2024-05-01T05:17:31.123456Z", "2024-02-30T10:00:00Z",
        "2025-06-31", "31/05/2024 10:00", "N/A", "null", None, "2024-5-1", "2024-05",
        "2024-05-01T05:17:31.1234567Z", " 2024-05-01", "2024-02-29",
        "2024-01-01T00:00:00Z\n", "2024-01-01\r\n",
    ]
    got = one_column(spark, values, P.parse_instant)
    assert got == [
        u(2024, 5, 1, 5, 17, 31), u(2024, 5, 1, 5, 17, 31, 250000), u(2024, 5, 1),
        u(2024, 5, 1, 5, 17, 31), u(2024, 4, 30, 22, 17, 31), u(2024, 5, 1, 5, 17, 31, 123456),
        None, None, None, None, None, None, None, None, None, None, u(2024, 2, 29),
        None, None,
    ]


def test_title_rule(spark):
    # Names below are made up for the test.
    values = ["4-RATI WA", "ÖYA", "  loko öwide ", "null", None, "a\tb c", "MEKAR  SARI"]
    got = one_column(spark, values, P.title_case)
    assert got == ["4-rati Wa", "Öya", "  Loko Öwide ", "Null", None, "A\tb C", "Mekar  Sari"]


def test_missing_tokens(spark):
    values = ["null", "NULL", "NaN", "N/A", "", None, "none", " null", "x"]
    got = one_column(spark, values, P.null_if_missing)
    assert got == [None, None, None, None, None, None, "none", " null", "x"]


def test_zone_rule(spark):
    rows = [
        ("2025-08-20", "Asia/Jakarta"), ("2025-08-20", "asia/jakarta"), ("2025-08-20", "WIB"),
        ("2025-08-20", "Asia/Jakarta "), ("2025-08-20", None), (None, "Asia/Jakarta"),
        ("2025-07-01T12:00:00Z", "Europe/Amsterdam"), ("2025-01-01T12:00:00Z", "Europe/Amsterdam"),
        ("2025-01-01T12:00:00Z", "GMT+7x"),
    ]
    df = spark.createDataFrame(rows, "t string, z string")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = df.withColumn("i", P.parse_instant("t"))
    got = [r[0] for r in df.select(localize("i", "z", spark)).collect()]
    u = dt.datetime
    assert got == [u(2025, 8, 20, 7), None, None, None, None, None, u(2025, 7, 1, 14),
                   u(2025, 1, 1, 13), None]
    valid = [r[0] for r in df.select(is_valid_zone("z", spark)).collect()]
    assert valid[:5] == [True, False, False, False, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Makassar", "Australia/Sydney"])
def test_known_zones_are_valid(spark, zone):
    df = spark.createDataFrame([(zone,)], "z string")
    assert df.select(is_valid_zone("z", spark)).first()[0] is True


def test_rules_do_not_depend_on_literal_escaping(spark):
    values = ["\t12\n", " 4.0", "2024-05-01T05:17:31.25Z", "2024-5-1", " TRUE "]
    df = spark.createDataFrame([(v,) for v in values], "v string")

    def run():
        return df.select(P.parse_int("v"), P.parse_instant("v"), P.parse_bool("v")).collect()

    before = run()
    spark.conf.set("spark.sql.parser.escapedStringLiterals", "true")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.parser.escapedStringLiterals", "false")
    assert before == after
    assert [r[0] for r in before] == [12, 4, None, None, None]
