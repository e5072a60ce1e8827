"""What state each referred lead was in when it was referred, and what became of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.operators.asof import as_of_join
from clubflow.operators.lookup import reshuffled
from clubflow.plans.cleaning import clean_table
from clubflow.plans.snapshots import latest_lead_of
from clubflow.plans.sql_equivalents import CLEAN_USER_REFERRALS_SQL, LATEST_LEAD_SQL, LEAD_INSTANTS_SQL
from clubflow.session import prepare_session
from clubflow.sources.raw import read_raw


def lead_status_of(referrals: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per typed referral of a known lead, from raw ``leads``; times are compared as instants."""
    typed = clean_table(leads, "lead_logs", extra={"at": P.instant_sql("created_at")})
    history = typed.select("lead_id", "at", "lead_log_id", "lead_status")
    referred = referrals.where("referral_source = 'Lead' AND referee_id IS NOT NULL").select(
        "referral_id", F.col("referee_id").alias("lead_id"), F.col("referral_at").alias("at")
    )
    n_rows = history.groupBy("lead_id").agg(F.count("at").alias("n_rows"))
    known = latest_lead_of(typed).join(n_rows, "lead_id")
    known = known.select(F.col("lead_id").alias("of"), F.col("lead_status").alias("latest_status"), "n_rows")
    return (
        as_of_join(referred, history, "lead_id", "at", "lead_log_id")
        .join(known, reshuffled(F.col("lead_id"), F.col("of")))
        .select(
            "referral_id",
            "lead_id",
            F.col("at").alias("referral_at"),
            F.col("state.lead_log_id").alias("lead_log_id"),
            F.col("state.lead_status").alias("status_at_referral"),
            F.col("state.at").alias("status_since"),
            F.coalesce(F.col("n_rows") - F.col("n_states"), F.lit(0)).alias("later_rows"),
            "latest_status",
        )
    )


def lead_status_at_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of each referred lead when it was referred, and its latest one, to see which leads referrals win."""
    prepare_session(spark)
    referrals = clean_table(read_raw(spark, data_dir, "user_referrals"), "user_referrals")
    return lead_status_of(referrals, read_raw(spark, data_dir, "lead_logs"))


LEAD_STATUS_AT_REFERRAL_SQL = f"""
WITH r AS (SELECT referral_id, referee_id AS lead_id, referral_at FROM ({CLEAN_USER_REFERRALS_SQL}) c
           WHERE referral_source = 'Lead'),
     l AS ({LEAD_INSTANTS_SQL})
SELECT r.referral_id, r.lead_id, r.referral_at, s.lead_log_id, s.lead_status AS status_at_referral,
       s.created AS status_since,
       (SELECT count(*) FROM l WHERE l.lead_id = r.lead_id AND l.created > r.referral_at) AS later_rows,
       n.lead_status AS latest_status
FROM r JOIN ({LATEST_LEAD_SQL}) n ON r.lead_id = n.lead_id
LEFT JOIN (SELECT r.referral_id, l.* FROM r JOIN l ON r.lead_id = l.lead_id AND l.created <= r.referral_at
           QUALIFY row_number() OVER (PARTITION BY r.referral_id ORDER BY created DESC, lead_log_id DESC) = 1) s
  ON r.referral_id = s.referral_id
"""
