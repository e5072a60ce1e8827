"""Audit of every reward grant in the log, where the report looks only at each referral's newest log row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.operators.lookup import reshuffled
from clubflow.plans.cleaning import clean_table
from clubflow.plans.sql_equivalents import CLEAN_REFERRAL_LOGS_SQL, instant_of, present_of, title_of
from clubflow.session import prepare_session
from clubflow.sources.raw import read_raw


def audited_grants(logs: DataFrame, referrals: DataFrame, payments: DataFrame) -> DataFrame:
    """Grants among the typed ``logs`` with what is wrong with them; the other two tables are raw.

    A referral's first grant and a payment's first settlement are found by
    grouping, so a referral with very many log rows is never sorted in one task.
    """
    grants = logs.where("is_reward_granted").distinct()
    rank = F.struct(F.col("reward_granted_at").isNull(), "reward_granted_at", "referral_log_id")
    firsts = grants.groupBy(F.col("user_referral_id").alias("granted_to")).agg(F.min(rank)["referral_log_id"].alias("first_id"))
    paid = (
        payments.where(P.title_case("transaction_status") == "Paid")
        .groupBy(P.present("transaction_id").alias("paid_id"))
        .agg(F.min(P.parse_instant("transaction_at")).alias("paid_at"))
        .where("paid_id IS NOT NULL")
    )
    known = (
        referrals.select("referral_id", P.present("transaction_id").alias("payment")).distinct()
        .join(paid, reshuffled(F.col("payment"), F.col("paid_id")), "left")
    )
    of_grant = F.col("user_referral_id")
    own = P.present("source_transaction_id")

    def flag(sign: F.Column, name: str) -> F.Column:
        return F.coalesce(sign, F.lit(False)).alias(name)

    return (
        grants.join(firsts, reshuffled(of_grant, F.col("granted_to")), "left")
        .join(known, reshuffled(of_grant, F.col("referral_id")), "left")
        .select(
            "referral_log_id",
            "user_referral_id",
            F.col("reward_granted_at").alias("granted_at"),
            F.col("referral_id").isNotNull().alias("is_known_referral"),
            flag(F.col("referral_log_id") != F.col("first_id"), "is_repeat"),
            F.col("paid_id").isNotNull().alias("is_paid"),
            flag(F.col("paid_at") <= F.col("reward_granted_at"), "is_paid_at_grant"),
            flag(own != F.col("payment"), "is_other_payment"),
        )
    )


def reward_grant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grant in the log: repeated ones, and those without a proper payment."""
    prepare_session(spark)
    return audited_grants(
        clean_table(read_raw(spark, data_dir, "user_referral_logs"), "user_referral_logs"),
        read_raw(spark, data_dir, "user_referrals"),
        read_raw(spark, data_dir, "paid_transactions"),
    )


REWARD_GRANT_AUDIT_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM ({CLEAN_REFERRAL_LOGS_SQL}) l WHERE is_reward_granted),
     r AS (SELECT DISTINCT referral_id, {present_of('transaction_id')} AS payment FROM user_referrals),
     p AS (SELECT {present_of('transaction_id')} AS id, {instant_of('transaction_at')} AS paid_at
           FROM paid_transactions WHERE {title_of('transaction_status')} = 'Paid')
SELECT referral_log_id, user_referral_id, reward_granted_at AS granted_at, r.referral_id IS NOT NULL AS is_known_referral,
       row_number() OVER (PARTITION BY user_referral_id ORDER BY reward_granted_at NULLS LAST, referral_log_id) > 1 AS is_repeat,
       EXISTS (SELECT 1 FROM p WHERE p.id = r.payment) AS is_paid,
       EXISTS (SELECT 1 FROM p WHERE p.id = r.payment AND p.paid_at <= g.reward_granted_at) AS is_paid_at_grant,
       coalesce({present_of('source_transaction_id')} <> r.payment, FALSE) AS is_other_payment
FROM g LEFT JOIN r ON r.referral_id = g.user_referral_id
"""
