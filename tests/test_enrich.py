"""Enrichment joins and snapshots on hand-built rows with the awkward cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clubflow.operators.latest import latest_per_key
from clubflow.plans.enrich import enrich_referrals_of, typed_inputs
from referral_rows import Tables


def enriched(spark, t: Tables):
    return {r["referral_id"]: r for r in enrich_referrals_of(typed_inputs(t.frames(spark))).collect()}


def test_lead_guard_and_source_category(spark):
    t = Tables()
    t.lead("L1", category="online")
    t.referral("lead_exact", source="Lead", referee="L1")
    t.referral("lead_lower", source="lead", referee="L1")
    t.referral("lead_space", source=" Lead", referee="L1")
    t.referral("signup_with_lead", source="User Sign Up", referee="L1")
    t.referral("lead_missing", source="Lead", referee="L9")
    t.referral("draft", source="Draft Transaction")
    t.referral("other", source="Referral Link")
    t.referral("null_text", source="null")
    rows = enriched(spark, t)
    assert rows["lead_exact"]["lead_id"] == "L1"
    assert rows["lead_exact"]["referral_source_category"] == "Online"
    for rid in ("lead_lower", "lead_space", "signup_with_lead"):
        assert rows[rid]["lead_id"] is None
    assert rows["lead_lower"]["referral_source"] == "Lead"  # title-cased after the guard
    assert rows["lead_lower"]["referral_source_category"] is None
    assert rows["signup_with_lead"]["referral_source_category"] == "Online"
    assert rows["lead_missing"]["referral_source_category"] is None
    assert rows["draft"]["referral_source_category"] == "Offline"
    assert rows["other"]["referral_source_category"] is None
    assert rows["null_text"]["referral_source"] == "Null"


def test_referrer_zone_and_daylight_saving(spark):
    t = Tables()
    t.member("NL", zone="Europe/Amsterdam")
    t.member("BAD", zone="asia/jakarta")
    t.referral("summer", referrer="NL", at="2025-07-01T12:00:00Z")
    t.referral("winter", referrer="NL", at="2025-01-01T12:00:00Z")
    t.referral("bad_zone", referrer="BAD")
    t.referral("unknown", referrer="nobody")
    t.referral("null_referrer", referrer=None)
    rows = enriched(spark, t)
    assert rows["summer"]["referral_at"] == dt.datetime(2025, 7, 1, 14)
    assert rows["winter"]["referral_at"] == dt.datetime(2025, 1, 1, 13)
    for rid in ("bad_zone", "unknown", "null_referrer"):
        assert rows[rid]["referral_at"] is None and rows[rid]["updated_at"] is None


def test_latest_member_version_and_ties(spark):
    t = Tables()
    t.member("U1", expiry="2025-01-01", version=10, name="old")
    t.member("U1", expiry="2026-01-01", version=11, name="tie low")
    t.member("U1", expiry="2026-01-01", version=12, name="tie high")
    t.member("U1", expiry="2025-06-01", version=13, name="newer id, earlier expiry")
    t.member("U1", expiry="junk", version=14, name="no expiry")
    t.referral("r", referrer="U1")
    assert enriched(spark, t)["r"]["name"] == "tie high"


def test_latest_log_by_time_not_id(spark):
    t = Tables()
    t.referral("r")
    t.log("r", at="2025-03-20T00:00:00Z", log_id=1)
    t.log("r", at="2025-03-12T00:00:00Z", log_id=2)  # arrives later, older time
    t.log("r", at="2025-03-20T00:00:00.000Z", log_id=3)  # same instant, higher id wins
    t.log("r", at="2025-03-20T00:00:00.000Z", log_id=3)  # exact replay
    t.log("r", at="junk", log_id=4)
    t.log("orphan", log_id=5)
    row = enriched(spark, t)["r"]
    assert row["referral_log_id"] == 3


def test_duplicate_payment_keys_multiply_rows(spark):
    t = Tables()
    t.referral("r", txn="T1")
    t.referral("s", txn="T2")
    t.referral("n", txn="null")
    t.payment("T1", status="PAID")
    t.payment("T1", status="REFUNDED")
    rows = enrich_referrals_of(typed_inputs(t.frames(spark))).collect()
    assert sorted(r["referral_id"] for r in rows) == ["n", "r", "r", "s"]
    unmatched = [r for r in rows if r["referral_id"] in ("s", "n")]
    assert all(r["transaction_status"] is None for r in unmatched)
    assert {r["transaction_id"] for r in unmatched} == {"T2", "null"}


def test_empty_tables(spark):
    t = Tables()
    t.referral("r")
    frames = t.frames(spark)
    assert frames["user_logs"].count() == 0
    rows = enrich_referrals_of(typed_inputs(frames)).collect()
    assert len(rows) == 1 and rows[0]["name"] is None


def test_latest_per_key_plan_limits_before_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    out = latest_per_key(df, "k", ["v"])
    assert sorted(r["v"] for r in out.collect()) == [997, 998, 999]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_latest_per_key_null_key_and_null_order(spark):
    df = spark.createDataFrame([(None, 1, 5), (None, None, 6), ("a", None, 9), ("a", 2, 1)],
                               "k string, t int, id int")
    out = {(r["k"], r["id"]) for r in latest_per_key(df, "k", ["t", "id"]).collect()}
    assert out == {(None, 5), ("a", 1)}
