"""Grant audit, erasure of deleted members and unpaid alerts on made-up rows."""

from __future__ import annotations

from referral_rows import Tables, write_tables

from clubflow.plans.erasure import erase_deleted_members
from clubflow.plans.grants import reward_grant_audit
from clubflow.sources.raw import table_path
from clubflow.streaming.unpaid_alerts import read_unpaid_alerts, run_unpaid_alerts


def test_grant_audit(spark, scratch):
    t = Tables()
    t.referral("r1", txn="T1")
    t.referral("r2", txn="null")
    t.payment("T1", at="2025-03-12T00:00:00Z")
    t.payment("T1", at="2025-03-01T00:00:00Z", status="PENDING")
    t.payment("null", at="2025-03-01T00:00:00Z")
    t.log("r1", at="2025-03-13T00:00:00Z", log_id=1)
    t.log("r1", at="2025-03-11T00:00:00Z", log_id=2)
    t.log("r1", at="2025-03-11T00:00:00Z", log_id=2)  # a replayed copy
    t.log("r1", at="2025-03-10T00:00:00Z", log_id=3, granted="false")
    t.log("r2", at="soon", log_id=4)
    t.log("gone", log_id=5)
    got = {r[0]: tuple(r)[3:] for r in reward_grant_audit(spark, write_tables(t.frames(spark), scratch)).collect()}
    assert got == {
        1: (True, True, True, True, False),
        2: (True, False, True, False, False),
        4: (True, False, False, False, False),
        5: (False, False, False, False, False),
    }


def test_erasure_keeps_rows_and_settles(spark, scratch):
    t = Tables()
    t.member("gone", expiry="2026-01-01", deleted="true", phone="P1")
    t.member("gone", expiry="2025-01-01", phone="P2")
    t.member("back", expiry="2025-01-01", deleted="true", phone="P3")
    t.member("back", expiry="2026-01-01", phone="P3")
    t.member("null", deleted="true", phone="null")
    t.referral("by_id", referee="gone", phone="P9")
    t.referral("by_old_phone", referee="E1", phone="P2")
    t.referral("other", referee="back", phone="P3")
    t.referral("nobody", referee="null", phone="null")
    first, second = f"{scratch}/first", f"{scratch}/second"
    rows = erase_deleted_members(spark, write_tables(t.frames(spark), f"{scratch}/raw"), first).collect()
    assert {r["row_id"] for r in rows if r["is_erased"]} == {"1", "2", "by_id", "by_old_phone"}
    assert all((r["phone"] is None) == r["is_erased"] == (r["person_name"] is None) for r in rows)
    assert len(rows) == 9
    erase_deleted_members(spark, first, second)
    for table in ("user_logs", "user_referrals"):
        once, twice = (spark.read.parquet(table_path(d, table)).drop("is_erased") for d in (first, second))
        assert set(once.columns) == set(t.frames(spark)[table].columns)
        assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_late_payment_withdraws_its_alert(spark, scratch):
    folders = [f"{scratch}/{x}" for x in ("referrals", "payments", "alerts", "checkpoint")]

    def arrive(t: Tables) -> set[str]:
        frames = t.frames(spark)
        frames["user_referrals"].coalesce(1).write.mode("append").parquet(folders[0])
        frames["paid_transactions"].coalesce(1).write.mode("append").parquet(folders[1])
        run_unpaid_alerts(spark, *folders)
        alerts = [r["referral_id"] for r in read_unpaid_alerts(spark, folders[2]).collect()]
        assert len(alerts) == len(set(alerts))
        return set(alerts)

    t = Tables()
    for name in ("last_moment", "too_late", "late_file", "refused"):
        t.referral(name, txn=name, at="2025-03-01T00:00:00Z")
    t.referral("no_payment", txn="null", at="2025-03-01T00:00:00Z")
    t.referral("not_due", txn="x", at="2025-11-20T00:00:00Z")
    t.referral("no_time", txn="y", at="soon")
    t.payment("last_moment", at="2025-03-31T00:00:00Z")
    t.payment("too_late", at="2025-03-31T00:00:01Z")
    t.payment("refused", at="2025-03-02T00:00:00Z", status="FAILED")
    t.payment("null", at="2025-03-02T00:00:00Z")
    t.payment("paid_before_referral_came", at="2025-03-02T00:00:00Z")
    assert arrive(t) == {"too_late", "late_file", "refused", "no_payment"}
    t = Tables()
    t.payment("late_file", at="2025-03-05T00:00:00Z")
    t.payment("late_file", at="2025-03-05T00:00:00Z")
    t.referral("r9", txn="paid_before_referral_came", at="2025-03-01T00:00:00Z")
    assert arrive(t) == {"too_late", "refused", "no_payment"}
