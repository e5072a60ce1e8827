"""Subtotals and payout times of made-up referrals."""

from __future__ import annotations

from referral_rows import Tables, write_tables

from clubflow.plans.report import reward_grant_latency
from clubflow.plans.summary import summary_of

SCHEMA = (
    "referral_id string, referrer_id string, referee_id string, referrer_homeclub string, "
    "referral_source_category string, referral_month string, is_business_logic_valid boolean"
)


def test_subtotals(spark):
    rows = [
        ("r1", "u1", "e1", "A", "Online", "2025-01", True),
        ("r1", "u1", "e1", "A", "Online", "2025-01", False),  # a second payment
        ("r2", "u1", "null", "A", None, "2025-02", True),
        ("r3", " NULL", "e1", None, "Online", "2025-01", False),
    ]
    got = {tuple(r)[:6]: tuple(r)[6:] for r in summary_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 3 + 3 + 2 + 3 + 2 + 2 + 2 + 1
    assert got[None, None, None, True, True, True] == (4, 2, 3, 1, 1)
    assert got["A", None, None, False, True, True] == (3, 2, 2, 1, 1)
    assert got["A", None, None, False, False, True] == (1, 1, 1, 1, 0)
    assert got[None, None, None, False, True, True] == (1, 0, 1, 0, 1)
    assert got[None, "Online", "2025-01", True, False, False] == (3, 1, 2, 1, 1)
    assert summary_of(spark.createDataFrame([], SCHEMA)).count() == 0


def test_subtotals_do_not_copy_rows_for_each_subset(spark):
    counted = summary_of(spark.createDataFrame([("r", "u", "e", "A", "Online", "2025-01", True)], SCHEMA))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_reward_grant_latency(spark, scratch):
    t = Tables()
    t.member("U1")
    t.member("U2", club="RATU")
    for day in range(1, 12):
        t.referral(f"r{day}")
        t.log(f"r{day}", at=f"2025-03-{10 + day}T05:00:00Z")
    t.referral("refused")
    t.log("refused", at="2025-06-01T00:00:00Z", granted="false")
    t.referral("other_club", referrer="U2")
    t.log("other_club", at="2025-03-10T06:00:00Z")
    got = set(map(tuple, reward_grant_latency(spark, write_tables(t.frames(spark), scratch)).collect()))
    assert got == {("MEKAR", 11, 1, 6, 10, 11), ("RATU", 1, 0, 0, 0, 0)}
