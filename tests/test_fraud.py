"""Fraud signs, bursts, settlement, leads and duplicate members on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from referral_rows import Tables, write_tables

from clubflow.operators.similar import one_edit_apart
from clubflow.plans.cleaning import clean_table
from clubflow.plans.duplicate_members import duplicates_of
from clubflow.plans.fraud import bursts_of, fraud_signals_of
from clubflow.plans.leads import lead_status_of
from clubflow.plans.settlement import reward_settlement


def test_fraud_signals(spark):
    t = Tables()
    t.referral("shared", referrer="U1", referee="E1", phone="P1", txn="T1")
    t.referral("again", referrer="U2", referee="E1", phone="P1", txn="T1")
    t.referral("by_id", referrer="U3", referee="U3", phone="null", txn=" NULL ")
    t.referral("by_phone", referrer="U1", referee="E9", phone="OLD", txn="T2")
    t.referral("nobody", referrer="null", referee="null", phone="", txn=None)
    t.referral("member", referrer=None, referee="U2", phone="P7", txn="null")
    t.member("U1", phone="OLD", deleted="true")
    t.member("U1", phone="NEW")
    t.member("U2", phone="null")
    t.member("null", phone="P7")
    f = t.frames(spark)
    got = {r[0]: tuple(r)[1:] for r in fraud_signals_of(f["user_referrals"], f["user_logs"]).collect()}
    assert got == {
        "shared": ("U1", 2, 2, 2, False, False),
        "again": ("U2", 2, 2, 2, False, False),
        "by_id": ("U3", 0, 1, 0, False, True),
        "by_phone": ("U1", 1, 1, 1, True, True),
        "nobody": ("null", 0, 0, 0, False, False),
        "member": (None, 0, 0, 0, True, False),
    }


def test_bursts(spark):
    t = Tables()
    times = ["00:00:00", "00:59:59.999", "01:59:59.998", "02:59:59.998", "03:10:00", "03:10:00", "09:00:00"]
    for i, at in enumerate(times):
        t.referral(f"R{i}", referrer="U1", referee=("E1", "null", f"E{i}")[min(i, 2)], at=f"2025-03-01T{at}Z")
    for i, at in enumerate(["2025-03-01T23:50:00Z", "2025-03-02T00:10:00Z", "junk"]):
        t.referral(f"N{i}", referrer="U2", at=at)
        t.referral(f"M{i}", referrer=" null", at=at)
    got = sorted(map(tuple, bursts_of(clean_table(t.frames(spark)["user_referrals"], "user_referrals")).collect()))

    def at(day, *clock):
        return dt.datetime(2025, 3, day, *clock)

    assert got == [
        ("U1", at(1, 0), at(1, 1, 59, 59, 998000), 3, 2),
        ("U1", at(1, 2, 59, 59, 998000), at(1, 3, 10), 3, 3),
        ("U2", at(1, 23, 50), at(2, 0, 10), 2, 1),
    ]


def test_settlement_counts_each_referral_once(spark, scratch):
    t = Tables()
    t.member("U1")
    t.payment("T1")
    t.payment("T1", status="REFUNDED")
    t.referral("earned", reward="1", txn="T1")
    t.referral("unpaid", reward="4", txn=None)
    t.referral("refused", reward="4", txn="T1")
    t.referral("no_days", reward="5", txn="T1")
    t.referral("next_month", reward="4", txn=None, referrer=None)
    for rid in ("earned", "unpaid", "no_days"):
        t.log(rid)
    t.log("refused", granted="false")
    t.log("next_month", at="2025-04-01T00:00:00Z")
    got = set(map(tuple, reward_settlement(spark, write_tables(t.frames(spark), scratch)).collect()))
    assert got == {("U1", "2025-03", 2, 20, 1, 10), (None, "2025-04", 1, 10, 0, 0)}


def test_lead_status_at_referral(spark):
    t = Tables()
    t.lead("L1", at="2025-01-01T00:00:00Z", status="Fresh")
    t.lead("L1", at="2025-03-10T05:00:00Z", status="Warm", log_id=90)
    t.lead("L1", at="2025-03-10T12:00:00+07:00", status="Maybe", log_id=80)  # the same instant, a lower id
    t.lead("L1", at="2025-03-10T05:00:01Z", status="Deal")
    t.lead("L1", at="junk", status="Appointment")
    t.lead("L2", at="2025-06-01T00:00:00Z", status="Fresh")
    t.referral("at", referee="L1", source="Lead")
    t.referral("between", referee="L1", source="Lead", at="2025-02-01T00:00:00Z")
    t.referral("before", referee="L2", source="Lead")
    t.referral("no_time", referee="L1", source="Lead", at="junk")
    t.referral("unknown", referee="L3", source="Lead")
    t.referral("other_source", referee="L1", source="lead")
    f = t.frames(spark)
    rows = lead_status_of(clean_table(f["user_referrals"], "user_referrals"), f["lead_logs"]).collect()
    got = {r.referral_id: (r.lead_log_id, r.status_at_referral, r.later_rows, r.latest_status) for r in rows}
    assert got == {
        "at": (90, "Warm", 1, "Deal"),
        "between": (1, "Fresh", 3, "Deal"),
        "before": (None, None, 1, "Fresh"),
        "no_time": (None, None, 0, "Deal"),
    }


def test_one_edit_apart_matches_comparing_all_pairs(spark):
    words = ["", "a", "b", "ab", "ba", "abc", "acb", "abd", "abcd", "xabcd", "ébc", "abcc", "aabb", "abab", None]
    edit = F.levenshtein("a", "b") == 1
    sides = [spark.createDataFrame([(w,) for w in words], f"{name} string") for name in ("a", "b")]
    want = set(map(tuple, sides[0].crossJoin(sides[1]).where(edit).collect()))
    got = list(map(tuple, one_edit_apart(sides[0].union(sides[0]), "a").collect()))
    assert len(got) == len(set(got)) and set(got) == want


def test_duplicate_members(spark):
    members = [
        ("1", "Ana  Putri", "MEKAR"), ("2", " ana putri\t", "MEKAR"), ("3", "ANA PUTRI", "null"), ("4", "Ana Putra", "MEKAR"),
        ("5", "Ana Putru", None), ("6", "Budi", "MEKAR"), ("7", "null", "MEKAR"), ("8", None, "MEKAR"), ("9", "NULL ", "MEKAR"),
    ]
    got = duplicates_of(spark.createDataFrame(members, "user_id string, name string, homeclub string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        "1": (2, 2, 2, "2"), "2": (2, 2, 2, "1"), "3": (2, 2, 0, "1"), "4": (0, 4, 2, "1"), "5": (0, 4, 0, "1"),
    }
