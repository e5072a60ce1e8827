"""Validation rules of the referral programme, as null-aware Column predicates.

Each rule reads one enriched row after title-casing and localisation. Terms
combine with SQL's three-valued AND/OR, so a rule may be NULL when a term it
needs is unknown. Two rules say a referral is valid, five say it is invalid.
The verdict is false when any invalid rule is true, otherwise true when a
valid rule is true, otherwise false; a NULL rule counts as not firing, so the
verdict is never NULL.

Text ``null`` is an ordinary value: a transaction id ``null`` is present.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubflow.plans.enrich import PAYMENT_INSTANT, REFERRAL_INSTANT

VALID_RULES = ("valid_rewarded", "valid_unrewarded")
INVALID_RULES = (
    "reward_without_success", "reward_without_transaction", "paid_without_reward",
    "success_without_reward", "payment_before_referral",
)
RULE_NAMES = VALID_RULES + INVALID_RULES
VERDICT = "is_business_logic_valid"

# Status descriptions that carry rule meaning (title-cased).
SUCCESS = "Berhasil"
PENDING_OR_FAILED = ("Menunggu", "Tidak Berhasil")


@dataclass(frozen=True)
class RuleClock:
    """Which times the rules compare: the two wall clocks, or the UTC instants."""

    payment: str = "transaction_at"
    referral: str = "referral_at"


WALL_CLOCKS = RuleClock()
UTC_INSTANTS = RuleClock(PAYMENT_INSTANT, REFERRAL_INSTANT)


_PAYMENT = frozenset(("transaction_id", "transaction_status"))
# Enriched columns that each rule reads, besides the two times of its clock.
RULE_INPUTS = {
    "valid_rewarded": _PAYMENT
    | {"reward_value", "status_description", "transaction_type", "membership_expired_date", "is_deleted", "is_reward_granted"},
    "valid_unrewarded": frozenset(("status_description", "reward_value")),
    "reward_without_success": frozenset(("status_description", "reward_value")),
    "reward_without_transaction": frozenset(("transaction_id", "reward_value")),
    "paid_without_reward": _PAYMENT | {"reward_value"},
    "success_without_reward": frozenset(("status_description", "reward_value")),
    "payment_before_referral": frozenset(),
}
TIMED_RULES = frozenset(("valid_rewarded", "paid_without_reward", "payment_before_referral"))


def inputs_of(names: Iterable[str], clock: RuleClock = WALL_CLOCKS) -> set[str]:
    """Enriched columns that the named rules read."""
    read = set()
    for name in names:
        read |= RULE_INPUTS[name]
        if name in TIMED_RULES:
            read |= {clock.payment, clock.referral}
    return read


def _same_month_and_year(a: Column, b: Column) -> Column:
    return (F.month(a) == F.month(b)) & (F.year(a) == F.year(b))


def rule_columns(as_of: Column, clock: RuleClock = WALL_CLOCKS) -> dict[str, Column]:
    """The seven rules, by name, over the enriched columns."""
    c = F.col
    reward = c("reward_value")
    status = c("status_description")
    paid_at, ref_at = c(clock.payment), c(clock.referral)
    positive = reward > F.lit(0)
    return {
        "valid_rewarded": (
            positive
            & (status == F.lit(SUCCESS))
            & c("transaction_id").isNotNull()
            & (c("transaction_status") == F.lit("Paid"))
            & (c("transaction_type") == F.lit("New"))
            & (paid_at > ref_at)
            & _same_month_and_year(paid_at, ref_at)
            & (c("membership_expired_date") > as_of)
            & (c("is_deleted") == F.lit(False))
            & (c("is_reward_granted") == F.lit(True))
        ),
        "valid_unrewarded": status.isin(*PENDING_OR_FAILED) & reward.isNull(),
        "reward_without_success": positive & (status != F.lit(SUCCESS)),
        "reward_without_transaction": positive & c("transaction_id").isNull(),
        "paid_without_reward": (
            reward.isNull()
            & c("transaction_id").isNotNull()
            & (c("transaction_status") == F.lit("Paid"))
            & (paid_at > ref_at)
        ),
        "success_without_reward": (status == F.lit(SUCCESS))
        & (reward.isNull() | (reward == F.lit(0))),
        "payment_before_referral": paid_at < ref_at,
    }


def fires(rule: Column) -> Column:
    """True only when the rule is true; NULL counts as not firing."""
    return F.coalesce(rule, F.lit(False))


def verdict(rules: dict[str, Column]) -> Column:
    """False if an invalid rule fires, else true if a valid rule fires, else false."""
    any_invalid = F.lit(False)
    for name in INVALID_RULES:
        any_invalid = any_invalid | fires(rules[name])
    any_valid = F.lit(False)
    for name in VALID_RULES:
        any_valid = any_valid | fires(rules[name])
    return F.when(any_invalid, F.lit(False)).when(any_valid, F.lit(True)).otherwise(F.lit(False))


def with_rules(enriched: DataFrame, as_of: Column, clock: RuleClock = WALL_CLOCKS) -> DataFrame:
    """Add the seven rule columns and the verdict to enriched rows."""
    rules = rule_columns(as_of, clock)
    df = enriched.withColumns(rules)
    return df.withColumn(VERDICT, verdict({n: F.col(n) for n in RULE_NAMES}))
