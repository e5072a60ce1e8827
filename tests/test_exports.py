"""The report and the profile from CSV exports equal those from the stored tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from referral_rows import Tables, write_tables

from clubflow.plans import report
from clubflow.sources.exports import read_export
from clubflow.sources.raw import RawSchemaError, read_raw


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def tables():
    # Names and ids are made up for the test.
    t = Tables()
    t.member("U1")
    t.payment("T1")
    t.payment("T1", status="Refunded")
    t.referral("R1", txn="T1", name=' Zoë "Z", Ann ')
    t.referral("R2", txn="null", source="Lead", referee="L1", reward=None, status="1")
    t.log("R1")
    t.lead("L1")
    return t.frames


def test_bad_log_id_is_null_and_missing_column_stops(spark, scratch):
    with open(os.path.join(scratch, "user_referral_logs.csv"), "w", encoding="utf-8") as f:
        f.write("id,user_referral_id,source_transaction_id,created_at,is_reward_granted\n5,007,,,\nx5,null,,,\n")
    rows = read_export(spark, scratch, "user_referral_logs").collect()
    assert [tuple(r)[:3] for r in rows] == [(5, "007", None), (None, "null", None)]
    with open(os.path.join(scratch, "referral_rewards.csv"), "w", encoding="utf-8") as f:
        f.write("id,reward_value\n1,10\n")
    with pytest.raises(RawSchemaError):
        read_export(spark, scratch, "referral_rewards")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_export(spark, scratch, "lead_logs")


def test_stored_table_without_a_column_stops(spark, tables, scratch):
    frames = tables(spark)
    write_tables({"user_referrals": frames["user_referrals"].drop("referrer_id")}, scratch)
    with pytest.raises(RawSchemaError, match="referrer_id"):
        read_raw(spark, scratch, "user_referrals")


def test_one_damaged_file_of_a_table_stops(spark, tables, scratch):
    refs = tables(spark)["user_referrals"]
    folder = f"{scratch}/user_referrals.parquet"
    refs.write.parquet(f"{folder}")
    assert read_raw(spark, scratch, "user_referrals").count() == refs.count()
    refs.drop("referrer_id").write.mode("append").parquet(folder)
    with pytest.raises(RawSchemaError, match="referrer_id"):
        read_raw(spark, scratch, "user_referrals")
    log_folder = f"{scratch}/user_referral_logs.parquet"
    for kind in ("long", "string"):
        logs = tables(spark)["user_referral_logs"]
        logs.withColumn("id", logs["id"].cast(kind)).write.mode("append").parquet(log_folder)
    with pytest.raises(RawSchemaError, match="id"):
        read_raw(spark, scratch, "user_referral_logs")


def test_files_of_one_export_order_their_columns_differently(spark, scratch):
    folder = os.path.join(scratch, "referral_rewards.csv")
    os.mkdir(folder)
    for name, text in (("a b", "id,reward_value,created_at,reward_type\n1,10,x,2\n"), ("c", "reward_type,created_at,id,reward_value\n3,y,2,20\n")):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    got = sorted(map(tuple, read_export(spark, scratch, "referral_rewards").collect()))
    assert got == [("1", "10", "x", "2"), ("2", "20", "y", "3")]


def test_verdict_changes_and_lead_conversion(spark, scratch):
    t = Tables()
    t.member("U1", expiry="2025-06-01")
    t.member("U2", expiry="2027-01-01")
    t.payment("T1")
    for rid, who in (("R1", "U1"), ("R2", "U2")):
        t.referral(rid, txn="T1", referrer=who)
        t.log(rid)
    t.lead("L1", category="online")
    t.lead("L1", category="Online", at="2025-03-02T00:00:00.000Z")
    t.lead("L2", category="Online")
    t.referral("R3", source="Lead", referee="L1", reward=None, status="1")
    t.referral("R4", source="lead", referee="L2", reward=None, status="1")
    stored = write_tables(t.frames(spark), scratch)
    changed = report.rule_verdict_changes(spark, stored).collect()
    assert [(r.referral_id, r.referrer_id, r.changed_rows, r.valid_at_first, r.valid_at_second) for r in changed] == [
        ("R1", "U1", 1, True, False)
    ]
    assert _rows(report.lead_conversion_by_source(spark, stored)) == {("Online", "2025-03", 3, 2, 2, 1, 1): 1}
