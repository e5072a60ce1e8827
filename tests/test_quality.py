"""Data-quality checks on small hand-written tables with odd rows."""

from __future__ import annotations

import pytest

from clubflow.plans import quality
from referral_rows import Tables, write_tables


@pytest.fixture
def folder(spark, scratch):
    t = Tables()
    t.referral("r1", txn="T1")
    t.referral("r2", txn="T404")
    t.referral("r3", txn="null")
    t.referral("r4", txn="")
    t.referral("r5", txn=None, at="2024-02-30T10:00:00Z", reward="x1", status=" 2")
    t.payment("T1")
    t.payment("T1")  # exact replay
    t.payment("T1", status="REFUNDED")
    t.payment("T9", zone="Asia/Jakarta ", at="31/05/2024 10:00")
    t.log("r1", log_id=1)
    t.log("ghost", log_id=2, granted="TRUE", at="2025-01-02T00:00:00Z")
    t.log("ghost", log_id=3, granted="null", at="junk")
    t.log("ghost", log_id=3, granted="null", at="junk")  # replayed copy
    t.member("U1", zone="WIB", expiry="null", deleted="FALSE")
    t.rows["referral_rewards"].append(("4", "10", None, "1"))  # a second row for code 4
    return write_tables(t.frames(spark), scratch)


def test_unmatched_transactions(spark, folder):
    got = {tuple(r) for r in quality.unmatched_transactions(spark, folder).collect()}
    assert got == {("r2", "T404")}


def test_orphan_logs(spark, folder):
    rows = quality.orphan_referral_logs(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["user_referral_id"], r["log_rows"], r["granted_rows"]) == ("ghost", 3, 1)
    assert str(r["latest_log_at"]) == "2025-01-02 00:00:00"


def test_lookup_key_duplicates(spark, folder):
    got = {tuple(r) for r in quality.lookup_key_duplicates(spark, folder).collect()}
    assert got == {("paid_transactions", "T1", 3, 2), ("referral_rewards", "4", 2, 2)}


def test_cast_failures_and_quarantine(spark, folder, scratch):
    q = f"{scratch}/quarantine"
    counts = {(r[0], r[1]): (r[2], r[3], r[4]) for r in
              quality.cast_failure_report(spark, folder, quarantine_path=q).collect()}
    assert len(counts) == 19
    assert counts[("user_referrals", "referral_at")] == (5, 0, 1)
    assert counts[("user_referrals", "referral_reward_id")] == (5, 0, 1)
    assert counts[("user_referrals", "user_referral_status_id")] == (5, 0, 0)
    assert counts[("paid_transactions", "timezone_transaction")] == (4, 0, 1)
    assert counts[("paid_transactions", "transaction_at")] == (4, 0, 1)
    assert counts[("user_logs", "timezone_homeclub")] == (1, 0, 1)
    assert counts[("user_logs", "membership_expired_date")] == (1, 1, 0)
    assert counts[("user_referral_logs", "is_reward_granted")] == (4, 2, 0)
    assert counts[("referral_rewards", "created_at")] == (4, 1, 0)
    stored = {(r["table_name"], r["column_name"], r["raw_value"]) for r in spark.read.parquet(q).collect()}
    assert ("user_referrals", "referral_at", "2024-02-30T10:00:00Z") in stored
    assert ("paid_transactions", "timezone_transaction", "Asia/Jakarta ") in stored
    assert ("user_logs", "timezone_homeclub", "WIB") in stored


def test_raw_schema_check_and_stop(spark, scratch):
    t = Tables()
    frames = t.frames(spark)
    frames["user_logs"] = frames["user_logs"].drop("is_deleted").withColumn("extra", frames["user_logs"]["id"])
    frames["lead_logs"] = frames["lead_logs"].withColumn("id", frames["lead_logs"]["id"].cast("string"))
    folder = write_tables(frames, scratch)
    rows = {(r[0], r[1]): r for r in quality.raw_schema_check(spark, folder).collect()}
    assert rows[("user_logs", "is_deleted")]["present"] is False
    assert rows[("user_logs", "is_deleted")]["type_ok"] is None
    assert rows[("user_logs", "extra")]["expected"] is False
    assert rows[("lead_logs", "id")]["type_ok"] is False
    assert rows[("user_referrals", "referral_id")]["type_ok"] is True
    with pytest.raises(quality.RawSchemaError):
        quality.require_raw_schema(spark, folder)
