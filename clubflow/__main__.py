"""Command-line entry: run a job over a folder of raw tables and write its output.

    python -m clubflow report  --data DIR --out DIR [--as-of "YYYY-MM-DD HH:MM:SS"] [--corrected] [--csv]
    python -m clubflow profile --data DIR --out DIR [--approx | --csv]
    python -m clubflow clean   --data DIR --out DIR
    python -m clubflow quality --data DIR --out DIR

``spark-submit`` works the same way with the package on the Python path. Any
error propagates, so a failed run exits non-zero instead of exiting cleanly.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clubflow.plans import cleaning, profiling, quality, report
from clubflow.plans.report import DEFAULT_AS_OF
from clubflow.session import prepare_session
from clubflow.sources.csv_io import write_csv
from clubflow.sources.raw import read_raw_tables, table_path


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the report and write it as header CSV files."""
    if args.csv:
        rows = report.referral_report_from_csv(spark, args.data, args.as_of, corrected=args.corrected)
    else:
        job = report.referral_report_corrected if args.corrected else report.referral_report
        rows = job(spark, args.data, args.as_of)
    report.write_report(rows, args.out)


def run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the seven raw tables and write one ordered CSV file."""
    if args.approx:
        write_csv(profiling.profile_report_approx(spark, args.data).coalesce(1), args.out)
    else:
        job = profiling.profile_report_from_csv if args.csv else profiling.profile_report
        profiling.write_profile_csv(job(spark, args.data), args.out)


def run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the seven typed tables as ``<out>/<table>.parquet``, replacing earlier output."""
    prepare_session(spark)
    for name, raw in read_raw_tables(spark, args.data).items():
        cleaning.write_typed_table(cleaning.clean_table(raw, name), table_path(args.out, name))


def run_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the schema check, cast-failure counts (with quarantine) and key checks."""
    out = args.out.rstrip("/")
    write_csv(quality.raw_schema_check(spark, args.data), f"{out}/raw_schema_check")
    counts = quality.cast_failure_report(spark, args.data, quarantine_path=f"{out}/quarantine")
    write_csv(counts, f"{out}/cast_failures")
    write_csv(quality.lookup_key_duplicates(spark, args.data), f"{out}/lookup_key_duplicates")
    write_csv(quality.unmatched_transactions(spark, args.data), f"{out}/unmatched_transactions")
    write_csv(quality.orphan_referral_logs(spark, args.data), f"{out}/orphan_referral_logs")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job on a new session and stop the session."""
    parser = argparse.ArgumentParser(prog="clubflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, helptext in (("report", "referral validation report"), ("profile", "column profile"),
                           ("quality", "data-quality checks"), ("clean", "typed tables")):
        p = sub.add_parser(name, help=helptext)
        p.add_argument("--data", required=True, help="folder holding <table>.parquet files")
        p.add_argument("--out", required=True, help="output folder, replaced if present")
        source = p.add_mutually_exclusive_group() if name == "profile" else p
        if name in ("report", "profile"):
            source.add_argument("--csv", action="store_true", help="the folder holds the seven CSV exports instead")
        if name == "report":
            p.add_argument("--as-of", default=DEFAULT_AS_OF, help="wall-clock cut-off for membership")
            p.add_argument("--corrected", action="store_true", help="switch on the three corrections")
        if name == "profile":
            source.add_argument("--approx", action="store_true", help="estimate distinct counts")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clubflow-{args.job}").getOrCreate()
    try:
        {"report": run_report, "profile": run_profile, "quality": run_quality, "clean": run_clean}[args.job](spark, args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
