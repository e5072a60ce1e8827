"""Settlement of rewards: the days granted to each referrer, and those that the rules uphold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.plans.report import DEFAULT_AS_OF, validated_rows
from clubflow.plans.rules import VERDICT
from clubflow.plans.sql_equivalents import VALIDATED_CORRECTED_SQL


def settlement_of(validated: DataFrame) -> DataFrame:
    """Granted and earned reward days per referrer and month, from validated report rows.

    A referral has one row per payment. It counts once: its reward days are the
    greatest of its rows, and it is earned when any row is valid. Rows of
    referrals without a grant go before anything is shuffled.
    """
    month = F.date_format("reward_granted_at", "yyyy-MM").alias("reward_month")
    referrals = (
        validated.where("is_reward_granted")
        .groupBy("referral_id", "referrer_id", month)
        .agg(F.max("reward_value").alias("days"), F.bool_or(VERDICT).alias("is_earned"))
        .where("days > 0")
    )
    earned = F.col("is_earned")
    return referrals.groupBy("referrer_id", "reward_month").agg(
        F.count("*").alias("granted_referrals"),
        F.sum("days").alias("granted_days"),
        F.count_if(earned).alias("earned_referrals"),
        F.sum(F.when(earned, F.col("days")).otherwise(0)).alias("earned_days"),
    )


def reward_settlement(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reward days to pay out or claw back: granted and earned, per referrer and month of the grant."""
    columns = ["referral_id", "referrer_id", "reward_granted_at", "is_reward_granted", "reward_value"]
    return settlement_of(validated_rows(spark, data_dir, as_of, corrected=True, columns=columns))


REWARD_SETTLEMENT_SQL = f"""
WITH referrals AS (
  SELECT referral_id, referrer_id, strftime(reward_granted_at, '%Y-%m') AS reward_month,
         max(reward_value) AS days, bool_or(is_business_logic_valid) AS earned
  FROM ({VALIDATED_CORRECTED_SQL}) v WHERE is_reward_granted GROUP BY ALL HAVING max(reward_value) > 0)
SELECT referrer_id, reward_month, count(*) AS granted_referrals, CAST(sum(days) AS BIGINT) AS granted_days,
       count_if(earned) AS earned_referrals, CAST(sum(CASE WHEN earned THEN days ELSE 0 END) AS BIGINT) AS earned_days
FROM referrals GROUP BY ALL
"""
