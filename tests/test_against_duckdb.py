"""Each query against its DuckDB statement over the same raw tables, as multisets of rows."""

from __future__ import annotations

import os

import pytest

from clubflow.plans import (
    cleaning,
    duplicate_members,
    enrich,
    erasure,
    fraud,
    generations,
    grants,
    leads,
    quality,
    report,
    rings,
    settlement,
    snapshots,
    summary,
)
from clubflow.plans import sql_equivalents as sql
from compare import diff, duck_connection

QUERIES = {
    "clean_user_referrals": (cleaning.clean_user_referrals, sql.CLEAN_USER_REFERRALS_SQL),
    "clean_referral_logs": (cleaning.clean_referral_logs, sql.CLEAN_REFERRAL_LOGS_SQL),
    "clean_user_logs": (cleaning.clean_user_logs, sql.CLEAN_USER_LOGS_SQL),
    "clean_lead_logs": (cleaning.clean_lead_logs, sql.CLEAN_LEAD_LOGS_SQL),
    "clean_paid_transactions": (cleaning.clean_paid_transactions,
                                sql.CLEAN_PAID_TRANSACTIONS_PUBLIC_SQL),
    "clean_referral_statuses": (cleaning.clean_referral_statuses, sql.CLEAN_REFERRAL_STATUSES_SQL),
    "clean_referral_rewards": (cleaning.clean_referral_rewards, sql.CLEAN_REFERRAL_REWARDS_SQL),
    "cast_int_lenient": (cleaning.cast_int_lenient, sql.CAST_INT_LENIENT_SQL),
    "cast_boolean": (cleaning.cast_boolean, sql.CAST_BOOLEAN_SQL),
    "parse_timestamp": (cleaning.parse_timestamp, sql.PARSE_TIMESTAMP_SQL),
    "localize_own_zone": (cleaning.localize_own_zone, sql.LOCALIZE_OWN_ZONE_SQL),
    "latest_referral_log": (snapshots.latest_referral_log, sql.LATEST_REFERRAL_LOG_SQL),
    "latest_lead": (snapshots.latest_lead, sql.LATEST_LEAD_SQL),
    "latest_membership": (snapshots.latest_membership, sql.LATEST_MEMBERSHIP_SQL),
    "membership_active": (snapshots.membership_active, sql.MEMBERSHIP_ACTIVE_SQL),
    "join_latest_log": (enrich.join_latest_log, sql.JOIN_LATEST_LOG_SQL),
    "join_status": (enrich.join_status, sql.JOIN_STATUS_SQL),
    "join_reward": (enrich.join_reward, sql.JOIN_REWARD_SQL),
    "join_transaction": (enrich.join_transaction, sql.JOIN_TRANSACTION_SQL),
    "join_lead_guarded": (enrich.join_lead_guarded, sql.JOIN_LEAD_GUARDED_SQL),
    "join_referrer": (enrich.join_referrer, sql.JOIN_REFERRER_SQL),
    "enrich_referrals": (enrich.enrich_referrals, sql.ENRICH_REFERRALS_SQL),
    "title_case": (enrich.title_case_fields, sql.TITLE_CASE_SQL),
    "source_category": (enrich.source_category_of_referrals, sql.SOURCE_CATEGORY_SQL),
    "localize_joined_zone": (enrich.localize_joined_zone, sql.LOCALIZE_JOINED_ZONE_SQL),
    "same_calendar_month": (enrich.same_calendar_month, sql.SAME_CALENDAR_MONTH_SQL),
    "reward_days": (enrich.reward_days, sql.REWARD_DAYS_SQL),
    "referral_report": (report.referral_report, sql.REFERRAL_REPORT_SQL),
    "referral_report_corrected": (report.referral_report_corrected,
                                  sql.REFERRAL_REPORT_CORRECTED_SQL),
    "rule_verdict": (report.rule_verdict, sql.RULE_VERDICT_SQL),
    "rule_paid_without_reward": (report.rule_paid_without_reward,
                                 sql.single_rule_sql("paid_without_reward")),
    "rule_firing_summary": (report.rule_firing_summary, sql.RULE_FIRING_SUMMARY_SQL),
    "referrer_verdict_counts": (report.referrer_verdict_counts, sql.REFERRER_VERDICT_COUNTS_SQL),
    "referral_monthly_outcomes": (report.referral_monthly_outcomes,
                                  sql.REFERRAL_MONTHLY_OUTCOMES_SQL),
    "unmatched_transactions": (quality.unmatched_transactions, sql.UNMATCHED_TRANSACTIONS_SQL),
    "orphan_referral_logs": (quality.orphan_referral_logs, sql.ORPHAN_REFERRAL_LOGS_SQL),
    "lookup_key_duplicates": (quality.lookup_key_duplicates, sql.LOOKUP_KEY_DUPLICATES_SQL),
    "successful_referrals_without_reward": (quality.successful_referrals_without_reward,
                                            sql.SUCCESSFUL_REFERRALS_WITHOUT_REWARD_SQL),
    "parse_reward_value": (quality.parse_reward_value, sql.PARSE_REWARD_VALUE_SQL),
    "cast_failure_report": (quality.cast_failure_report, sql.CAST_FAILURE_REPORT_SQL),
    "raw_schema_check": (quality.raw_schema_check, sql.RAW_SCHEMA_CHECK_SQL),
    "csv_sink_report": (report.csv_sink_report, sql.REFERRAL_REPORT_SQL),
    "referral_rings": (rings.referral_rings, sql.REFERRAL_RINGS_SQL),
    "member_version_regressions": (snapshots.member_version_regressions,
                                   sql.MEMBER_VERSION_REGRESSIONS_SQL),
    "referrer_payment_zone_mismatch": (enrich.referrer_payment_zone_mismatch,
                                       sql.REFERRER_PAYMENT_ZONE_MISMATCH_SQL),
    "referral_fraud_signals": (fraud.referral_fraud_signals, fraud.REFERRAL_FRAUD_SIGNALS_SQL),
    "referral_bursts": (fraud.referral_bursts, fraud.REFERRAL_BURSTS_SQL),
    "referral_generations": (generations.referral_generations, generations.REFERRAL_GENERATIONS_SQL),
    "referral_programme_summary": (summary.referral_programme_summary, summary.REFERRAL_PROGRAMME_SUMMARY_SQL),
    "reward_settlement": (settlement.reward_settlement, settlement.REWARD_SETTLEMENT_SQL),
    "lead_status_at_referral": (leads.lead_status_at_referral, leads.LEAD_STATUS_AT_REFERRAL_SQL),
    "duplicate_members": (duplicate_members.duplicate_members, duplicate_members.DUPLICATE_MEMBERS_SQL),
    "reward_grant_audit": (grants.reward_grant_audit, grants.REWARD_GRANT_AUDIT_SQL),
    "erase_deleted_members": (erasure.erase_deleted_members, erasure.ERASE_DELETED_MEMBERS_SQL),
}


def _dirs(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck_connection(d) for d in _dirs(data_root)}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb(spark, connections, name):
    query, statement = QUERIES[name]
    for data_dir, con in connections.items():
        msg = diff(query(spark, data_dir), con, statement)
        assert not msg, f"{name} at {data_dir}: {msg}"


def test_source_monthly_outcomes(spark, connections):
    for data_dir, con in connections.items():
        msg = diff(report.referral_source_monthly_outcomes(spark, data_dir), con,
                   sql.REFERRAL_SOURCE_MONTHLY_OUTCOMES_SQL)
        assert not msg, msg


def test_reward_grant_latency_against_exact_quantiles(spark, small_dir):
    import collections

    rows = report.validated_rows(spark, small_dir).where(
        "is_reward_granted AND num_reward_days IS NOT NULL"
    ).select("homeclub", "num_reward_days").collect()
    per_club = collections.defaultdict(list)
    for club, days in rows:
        per_club[club].append(days)
    got = {r["referrer_homeclub"]: r for r in report.reward_grant_latency(spark, small_dir).collect()}
    assert set(got) == set(per_club)
    for club, values in per_club.items():
        values.sort()
        r = got[club]
        assert (r["granted_rows"], r["min_days"], r["max_days"]) == (len(values), values[0], values[-1])
        assert r["median_days"] in values and r["p90_days"] in values
        assert values.index(r["median_days"]) <= len(values) // 2 + 1
