"""Physical plan shape of the report: no Python, no cartesian products, pruned scans."""

from __future__ import annotations

from clubflow.plans import report, rules


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_joins_by_key(spark, small_dir):
    plan = physical_plan(report.referral_report(spark, small_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan  # the status and reward lookups


def read_schemas(df) -> dict[str, set[str]]:
    """Columns that the plan's Parquet scans read, by table."""
    import re

    out = {}
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1000)  # whole paths
    scan = r"FileScan parquet \[([^\]]*)\].*?Location: [^\[]*\[[^\]]*/([a-z_]+)\.parquet"
    for columns, table in re.findall(scan, physical_plan(df), re.S):
        out.setdefault(table, set()).update(c.split("#")[0] for c in columns.split(","))
    return out


def test_scans_read_only_needed_columns(spark, small_dir):
    scans = read_schemas(report.referrer_verdict_counts(spark, small_dir))
    # The verdict needs the member's zone, expiry and deletion flag, not name or phone.
    assert scans["user_logs"] == {"id", "user_id", "timezone_homeclub", "membership_expired_date",
                                  "is_deleted"}
    assert "lead_logs" not in scans  # the verdict does not depend on the lead
    assert "referee_phone" not in scans["user_referrals"]


def test_no_query_evaluates_python_or_builds_cartesian_products(spark, small_dir):
    from test_against_duckdb import QUERIES

    for name, (query, _) in QUERIES.items():
        plan = physical_plan(query(spark, small_dir))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin", "PythonUDF"):
            assert banned not in plan, f"{name} plans {banned}"


def test_rules_join_only_what_they_read(spark, small_dir):
    always = {"user_referrals", "paid_transactions", "user_referral_statuses", "referral_rewards"}
    more = {
        "valid_rewarded": {"user_referral_logs", "user_logs"},
        "paid_without_reward": {"user_logs"},  # for the referral's wall clock
        "payment_before_referral": {"user_logs"},
    }
    for name in rules.RULE_NAMES:
        scans = read_schemas(getattr(report, f"rule_{name}")(spark, small_dir))
        assert set(scans) == always | more.get(name, set()), name
    for query in (report.rule_verdict, report.rule_firing_summary, report.referrer_verdict_counts):
        assert "lead_logs" not in read_schemas(query(spark, small_dir))
