"""The command-line job runners write their outputs and fail loudly on bad input."""

from __future__ import annotations

import argparse
import os

import pytest

from clubflow.__main__ import run_clean, run_profile, run_quality, run_report
from clubflow.plans.report import DEFAULT_AS_OF, REPORT_SCHEMA
from clubflow.sources.csv_io import read_csv


def test_report_job_writes_csv(spark, small_dir, scratch):
    out = f"{scratch}/report"
    run_report(spark, argparse.Namespace(data=small_dir, out=out, as_of=DEFAULT_AS_OF, corrected=False, csv=False))
    back = read_csv(spark, out, REPORT_SCHEMA)
    assert back.count() > 0 and len(back.columns) == 22


def test_profile_job_writes_one_ordered_file(spark, small_dir, scratch):
    out = f"{scratch}/profile"
    run_profile(spark, argparse.Namespace(data=small_dir, out=out, approx=False, csv=False))
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(out, files[0]), encoding="utf-8").read().splitlines()
    assert lines[0].startswith("table_name,column_name") and len(lines) == 45
    assert lines[1].startswith("lead_logs,id,") and lines[-1].startswith("paid_transactions,transaction_type,")


def test_quality_job_writes_all_checks(spark, small_dir, scratch):
    run_quality(spark, argparse.Namespace(data=small_dir, out=scratch))
    for name in ("raw_schema_check", "cast_failures", "quarantine", "lookup_key_duplicates",
                 "unmatched_transactions", "orphan_referral_logs"):
        assert os.path.isdir(os.path.join(scratch, name)), name


def test_report_job_fails_on_missing_tables(spark, scratch):
    with pytest.raises(Exception):
        run_report(spark, argparse.Namespace(data=f"{scratch}/nothing", out=f"{scratch}/o",
                                             as_of=DEFAULT_AS_OF, corrected=False, csv=False))


def test_clean_job_writes_typed_tables_again(spark, small_dir, scratch):
    for _ in range(2):
        run_clean(spark, argparse.Namespace(data=small_dir, out=scratch))
    raw = spark.read.parquet(f"{small_dir}/user_referrals.parquet")
    typed = spark.read.parquet(f"{scratch}/user_referrals.parquet")
    assert typed.count() == raw.count() and dict(typed.dtypes)["user_referral_status_id"] == "int"
    assert len([f for f in os.listdir(scratch) if f.endswith(".parquet")]) == 7
