"""Latest-row snapshots of the three log tables.

* reward log: newest row per referral by parsed log time (not by text and not
  by id, so a row arriving weeks late with a newer time still wins);
* lead history: newest row per lead by its localised creation time;
* member versions: the version with the furthest localised expiry per member,
  deleted members included.

Ties are broken by the highest row id, so results never depend on input order
or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubflow.operators.latest import latest_per_key
from clubflow.plans.cleaning import clean_table
from clubflow.session import prepare_session
from clubflow.sources.raw import read_raw


def latest_referral_log_of(typed_logs: DataFrame) -> DataFrame:
    """Newest typed log row per referral id (parsed time, then id)."""
    return latest_per_key(typed_logs, "user_referral_id", ["reward_granted_at", "referral_log_id"])


def latest_lead_of(typed_leads: DataFrame) -> DataFrame:
    """Newest typed lead row per lead id (localised creation time, then id)."""
    return latest_per_key(typed_leads, "lead_id", ["lead_created_at", "lead_log_id"])


def latest_membership_of(typed_users: DataFrame) -> DataFrame:
    """Member version with the furthest localised expiry per member (then highest id)."""
    return latest_per_key(typed_users, "user_id", ["membership_expired_date", "user_log_id"])


def latest_referral_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reward log row of each referral id cited in the log, granted or not."""
    prepare_session(spark)
    logs = clean_table(read_raw(spark, data_dir, "user_referral_logs"), "user_referral_logs")
    return latest_referral_log_of(logs)


def latest_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest history row of each lead, by its localised creation time."""
    prepare_session(spark)
    return latest_lead_of(clean_table(read_raw(spark, data_dir, "lead_logs"), "lead_logs"))


def latest_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, the version with the furthest localised membership expiry."""
    prepare_session(spark)
    return latest_membership_of(clean_table(read_raw(spark, data_dir, "user_logs"), "user_logs"))


def as_of_literal(as_of) -> F.Column:
    """A wall-clock cut-off as a ``TimestampNTZType`` literal."""
    return F.lit(str(as_of)).cast("timestamp_ntz")


def membership_active(
    spark: SparkSession, data_dir: str, as_of: str = "2025-07-01 00:00:00"
) -> DataFrame:
    """Whether each member's chosen version is unexpired at the wall-clock ``as_of``.

    True when the localised expiry is strictly after ``as_of``, false at or
    before it, NULL when the expiry is unknown. Deletion does not matter here.
    """
    members = latest_membership(spark, data_dir)
    return members.select(
        "user_id",
        "membership_expired_date",
        (F.col("membership_expired_date") > as_of_literal(as_of)).alias("is_active"),
    )


def member_version_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member versions whose localised expiry is earlier than the version before them.

    Versions are ordered by their id; a version counts when both its expiry and the
    previous version's are known and its own is strictly earlier. Such versions
    are why the report picks a member's furthest expiry rather than its newest
    version. ``lag`` over the member's versions reads one row back, so a member
    with very many versions needs no buffering of the whole group.
    """
    prepare_session(spark)
    users = clean_table(read_raw(spark, data_dir, "user_logs"), "user_logs")
    w = Window.partitionBy("user_id").orderBy("user_log_id")
    expiry = F.col("membership_expired_date")
    df = users.select(
        "user_id",
        F.lag("user_log_id").over(w).alias("previous_log_id"),
        "user_log_id",
        F.lag(expiry).over(w).alias("previous_expiry"),
        expiry.alias("membership_expired_date"),
    )
    return df.where(F.col("membership_expired_date") < F.col("previous_expiry"))
