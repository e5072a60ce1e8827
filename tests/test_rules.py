"""The validity rules and verdict over one hand-built referral per case."""

from __future__ import annotations

from clubflow.plans.enrich import typed_inputs
from clubflow.plans.report import report_of, validated_of
from clubflow.plans.rules import RULE_NAMES, VERDICT
from referral_rows import Tables

AS_OF = "2025-07-01 00:00:00"


def base(t: Tables, rid: str, **changes):
    """Reward 10, successful, paid new membership an hour later, live referrer, granted log."""
    ref = dict(reward="4", status="2", txn=f"T{rid}", referrer=f"U{rid}")
    ref.update(changes.pop("ref", {}))
    t.referral(rid, **ref)
    if changes.pop("log", True):
        t.log(rid, granted=changes.pop("granted", "TRUE"))
    if changes.pop("member", True):
        t.member(f"U{rid}", expiry=changes.pop("expiry", "2026-01-01"),
                 deleted=changes.pop("deleted", "false"))
    pay = changes.pop("pay", {})
    if pay is not None:
        t.payment(f"T{rid}", **pay)
    assert not changes, changes


CASES = {
    "base": ({}, {"valid_rewarded"}, True),
    "rejoin": ({"pay": {"kind": "REJOIN"}}, set(), False),
    "next_month": ({"pay": {"at": "2025-04-10T06:00:00Z"}}, set(), False),
    "next_year": ({"pay": {"at": "2026-03-10T06:00:00Z"}}, set(), False),
    "same_instant": ({"pay": {"at": "2025-03-10T05:00:00Z"}}, set(), False),
    "expired": ({"expiry": "2025-06-30"}, set(), False),
    "deleted": ({"deleted": "true"}, set(), False),
    "not_granted": ({"granted": "FALSE"}, set(), False),
    "no_log": ({"log": False}, set(), False),
    "pending": ({"ref": {"status": "1"}}, {"reward_without_success"}, False),
    "no_transaction": ({"ref": {"txn": None}, "pay": None}, {"reward_without_transaction"}, False),
    "paid_before": ({"pay": {"at": "2025-03-10T04:00:00Z"}}, {"payment_before_referral"}, False),
    "reward_null": ({"ref": {"reward": None}}, {"paid_without_reward", "success_without_reward"},
                    False),
    "reward_text": ({"ref": {"reward": "1"}}, {"paid_without_reward", "success_without_reward"},
                    False),
    "reward_zero": ({"ref": {"reward": "5"}}, {"success_without_reward"}, False),
    "pending_clean": ({"ref": {"status": "1", "reward": None, "txn": None}, "pay": None},
                      {"valid_unrewarded"}, True),
    "failed_paid": ({"ref": {"status": "3", "reward": None}},
                    {"valid_unrewarded", "paid_without_reward"}, False),
    "pending_paid_before": ({"ref": {"status": "1", "reward": None},
                             "pay": {"at": "2025-03-10T04:00:00Z"}},
                            {"valid_unrewarded", "payment_before_referral"}, False),
    "pending_unknown_referrer": ({"ref": {"status": "1", "reward": None}, "member": False},
                                 {"valid_unrewarded"}, True),
    "pending_zero_no_txn": ({"ref": {"status": "1", "reward": "5", "txn": None}, "pay": None},
                            set(), False),
    "status_null": ({"ref": {"status": None, "reward": None, "txn": None}, "pay": None}, set(),
                    False),
    "null_text_txn": ({"ref": {"status": "1", "reward": None, "txn": "null"}, "pay": None},
                      {"valid_unrewarded"}, True),
}


def test_verdict_table(spark):
    t = Tables()
    for rid, (changes, _, _) in CASES.items():
        base(t, rid, **changes)
    rows = validated_of(typed_inputs(t.frames(spark)), AS_OF).collect()
    assert len(rows) == len(CASES)
    for r in rows:
        _, expected_true, expected_verdict = CASES[r["referral_id"]]
        fired = {n for n in RULE_NAMES if r[n] is True}
        assert fired == expected_true, (r["referral_id"], fired)
        assert r[VERDICT] is expected_verdict, r["referral_id"]


def test_unknown_referrer_makes_rule_terms_null(spark):
    t = Tables()
    base(t, "u", ref={"status": "1", "reward": None}, member=False)
    r = validated_of(typed_inputs(t.frames(spark)), AS_OF).first()
    assert r["referral_at"] is None
    assert r["paid_without_reward"] is None and r["payment_before_referral"] is None
    assert r[VERDICT] is True


def test_payment_fan_out_and_report_shape(spark):
    t = Tables()
    base(t, "a")
    t.payment("Ta", status="PENDING")  # a repeated payment id repeats the referral
    t.payment("Ta")  # an exact replay gives a second equal row
    report = report_of(validated_of(typed_inputs(t.frames(spark)), AS_OF))
    assert len(report.columns) == 22
    rows = report.collect()
    assert len(rows) == 3
    assert sorted(r["transaction_status"] for r in rows) == ["Paid", "Paid", "Pending"]
    assert all(r["is_business_logic_valid"] is not None for r in rows)
