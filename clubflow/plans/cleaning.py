"""Typing the raw exports for the referral report.

One declarative spec per table lists each output column with its source
column and typing rule, and one ``select`` is generated from it. Nothing is
filtered: every input row, repeated rows included, gives one output row.

Typing rules (see :mod:`clubflow.functions.parsing`):

``text``   passes the value, empty text becoming NULL
``id``     a stored 64-bit id, unchanged
``int``    the INT rule
``ts``     the TS rule, a UTC instant
``local``  the TS rule, then the ZONE rule with the zone column on the same row
``bool``   the BOOL rule
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clubflow.functions import parsing as P
from clubflow.functions.zones import localize_sql, valid_zone_sql
from clubflow.session import prepare_session
from clubflow.sources.raw import read_raw


@dataclass(frozen=True)
class Field:
    name: str
    source: str
    rule: str = "text"
    zone: str | None = None


# Output layout of each typed table: renamed columns, rules, zone columns.
CLEAN_SPECS: dict[str, tuple[Field, ...]] = {
    "user_referrals": (
        Field("referral_at", "referral_at", "ts"),
        Field("referral_id", "referral_id"),
        Field("referee_id", "referee_id"),
        Field("referee_name", "referee_name"),
        Field("referee_phone", "referee_phone"),
        Field("referral_reward_id", "referral_reward_id", "int"),
        Field("referral_source", "referral_source"),
        Field("referrer_id", "referrer_id"),
        Field("transaction_id", "transaction_id"),
        Field("updated_at", "updated_at", "ts"),
        Field("user_referral_status_id", "user_referral_status_id", "int"),
    ),
    "user_referral_logs": (
        Field("referral_log_id", "id", "id"),
        Field("user_referral_id", "user_referral_id"),
        Field("source_transaction_id", "source_transaction_id"),
        Field("reward_granted_at", "created_at", "ts"),
        Field("is_reward_granted", "is_reward_granted", "bool"),
    ),
    "user_logs": (
        Field("user_log_id", "id", "id"),
        Field("user_id", "user_id"),
        Field("name", "name"),
        Field("phone_number", "phone_number"),
        Field("homeclub", "homeclub"),
        Field("timezone_homeclub", "timezone_homeclub"),
        Field("membership_expired_date", "membership_expired_date", "local", "timezone_homeclub"),
        Field("is_deleted", "is_deleted", "bool"),
    ),
    "lead_logs": (
        Field("lead_log_id", "id", "id"),
        Field("lead_id", "lead_id"),
        Field("lead_source_category", "source_category"),
        Field("lead_created_at", "created_at", "local", "timezone_location"),
        Field("preferred_location", "preferred_location"),
        Field("timezone_location", "timezone_location"),
        Field("lead_status", "current_status"),
    ),
    "paid_transactions": (
        Field("transaction_id", "transaction_id"),
        Field("transaction_status", "transaction_status"),
        Field("transaction_at", "transaction_at", "local", "timezone_transaction"),
        Field("transaction_location", "transaction_location"),
        Field("timezone_transaction", "timezone_transaction"),
        Field("transaction_type", "transaction_type"),
    ),
    "user_referral_statuses": (
        Field("status_id", "id", "int"),
        Field("status_description", "description"),
        Field("status_created_at", "created_at", "ts"),
    ),
    "referral_rewards": (
        Field("reward_id", "id", "int"),
        Field("reward_value", "reward_value", "int"),
        Field("reward_created_at", "created_at", "ts"),
        Field("reward_type", "reward_type", "int"),
    ),
}


def typed_sql(f: Field, spark: SparkSession) -> str:
    """SQL text of one typed column."""
    src = P.name_sql(f.source)
    if f.rule == "text":
        out = P.empty_to_null_sql(src)
    elif f.rule == "id":
        out = f"CAST({src} AS BIGINT)"
    elif f.rule == "int":
        out = P.int_sql(src)
    elif f.rule == "ts":
        out = P.instant_sql(src)
    elif f.rule == "local":
        # Empty text is not a zone name, so the raw zone column can be tested directly.
        zone = P.name_sql(f.zone)
        out = localize_sql(P.instant_sql(src), zone, valid_zone_sql(zone, spark))
    elif f.rule == "bool":
        out = P.bool_sql(src)
    else:
        raise ValueError(f"unknown typing rule {f.rule!r}")
    return f"{out} AS {P.name_sql(f.name)}"


def clean_table(raw: DataFrame, name: str, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Type one raw table by its spec in a single projection.

    ``extra`` adds more columns, given as SQL text over the raw row, such as
    the UTC instant behind a localised wall clock.
    """
    spark = raw.sparkSession
    cols = [typed_sql(f, spark) for f in CLEAN_SPECS[name]]
    cols += [f"{sql} AS {P.name_sql(n)}" for n, sql in (extra or {}).items()]
    return raw.selectExpr(*cols)


def _clean_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        prepare_session(spark)
        return clean_table(read_raw(spark, data_dir, name), name)

    job.__name__ = f"clean_{name}"
    job.__doc__ = f"Typed ``{name}`` read from ``<data_dir>/{name}.parquet``."
    return job


clean_user_referrals = _clean_job("user_referrals")
clean_referral_logs = _clean_job("user_referral_logs")
clean_user_logs = _clean_job("user_logs")
clean_lead_logs = _clean_job("lead_logs")
clean_paid_transactions = _clean_job("paid_transactions")
clean_referral_statuses = _clean_job("user_referral_statuses")
clean_referral_rewards = _clean_job("referral_rewards")


def write_typed_table(df: DataFrame, path: str) -> None:
    """Write a typed table as Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def cast_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The referral table's reward and status codes under the INT rule, by referral."""
    prepare_session(spark)
    return clean_table(read_raw(spark, data_dir, "user_referrals"), "user_referrals").select(
        "referral_id", "referral_reward_id", "user_referral_status_id"
    )


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both flag columns under the BOOL rule: log rows' grant flag and member versions' deletion."""
    prepare_session(spark)
    logs = clean_table(read_raw(spark, data_dir, "user_referral_logs"), "user_referral_logs")
    users = clean_table(read_raw(spark, data_dir, "user_logs"), "user_logs")
    return logs.selectExpr(
        "'user_referral_logs' AS table_name", "referral_log_id AS row_id", "is_reward_granted AS flag"
    ).unionByName(
        users.selectExpr("'user_logs' AS table_name", "user_log_id AS row_id", "is_deleted AS flag")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The referral table's two times under the TS rule (UTC instants), by referral."""
    prepare_session(spark)
    return clean_table(read_raw(spark, data_dir, "user_referrals"), "user_referrals").select(
        "referral_id", "referral_at", "updated_at"
    )


def localize_own_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three times shown in the zone on their own row: lead creation, membership expiry
    and payment, each with its table, row key and zone."""
    prepare_session(spark)
    parts = [
        ("lead_logs", "CAST(lead_log_id AS STRING)", "timezone_location", "lead_created_at"),
        ("user_logs", "CAST(user_log_id AS STRING)", "timezone_homeclub", "membership_expired_date"),
        ("paid_transactions", "transaction_id", "timezone_transaction", "transaction_at"),
    ]
    out = None
    for table, key, zone, local in parts:
        typed = clean_table(read_raw(spark, data_dir, table), table)
        part = typed.selectExpr(
            f"'{table}' AS table_name", f"{key} AS row_key", f"{zone} AS zone", f"{local} AS local_time"
        )
        out = part if out is None else out.unionByName(part)
    return out
