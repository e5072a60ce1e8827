"""Enrichment: every referral joined to its log, lookups, payment, lead and referrer.

Join chain, all left outer equi-joins so no referral is dropped. Each condition
reads only referral columns and one other table, so the order does not change
the rows; the guarded lead join runs first so that only ``Lead`` referrals are
shuffled for it:

* newest lead row            only where the raw source is exactly ``Lead``, referee_id = lead_id
* newest reward log row      referral_id = user_referral_id
* status lookup              user_referral_status_id = status_id   (Spark broadcasts it by size)
* reward lookup              referral_reward_id = reward_id        (Spark broadcasts it by size)
* payments                   transaction_id, the referral's value kept; a payment id
                             present k times gives k rows
* chosen member version      referrer_id = user_id

Then the source category is derived from the raw source, seven text columns are
title-cased, and five times are shown on the referrer's home-club wall clock.

Scale notes: the four large joins each shuffle on their own key. The hot keys
of this data (the text ``null`` as transaction or referrer id, one referrer with
a tenth of all referrals) are left to adaptive execution, which splits skewed
shuffle partitions at run time; the log snapshot has already collapsed the
hottest referral's log rows to one row before its join.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.functions.zones import is_valid_zone, localize, localize_sql
from clubflow.operators.lookup import guarded_left_join, left_lookup, reshuffled
from clubflow.plans.cleaning import CLEAN_SPECS, clean_table
from clubflow.plans.snapshots import (
    latest_lead_of,
    latest_membership_of,
    latest_referral_log_of,
)
from clubflow.session import prepare_session
from clubflow.sources.raw import RAW_TABLES, read_raw_tables

TITLE_CASED = (
    "transaction_status", "transaction_location", "transaction_type", "status_description",
    "referee_name", "referral_source", "referral_source_category",
)
LOCALISED = ("referral_at", "updated_at", "reward_granted_at", "status_created_at", "reward_created_at")

ENRICHED_COLUMNS = (
    "referral_id", "referral_at", "referee_id", "referee_name", "referee_phone",
    "referral_reward_id", "referral_source", "referrer_id", "transaction_id", "updated_at",
    "user_referral_status_id", "referral_log_id", "user_referral_id", "source_transaction_id",
    "reward_granted_at", "is_reward_granted", "status_id", "status_description",
    "status_created_at", "reward_id", "reward_value", "reward_created_at", "reward_type",
    "transaction_status", "transaction_at", "transaction_location", "timezone_transaction",
    "transaction_type", "lead_log_id", "lead_id", "lead_source_category", "lead_created_at",
    "preferred_location", "timezone_location", "lead_status", "user_log_id", "user_id", "name",
    "phone_number", "homeclub", "timezone_homeclub", "membership_expired_date", "is_deleted",
    "referral_source_category",
)

# What each newest-row table adds. It has one row per key, so a join whose columns nobody wants can be left out.
LOG_COLUMNS = frozenset(f.name for f in CLEAN_SPECS["user_referral_logs"])
LEAD_COLUMNS = frozenset(("referral_source_category", *(f.name for f in CLEAN_SPECS["lead_logs"])))
MEMBER_COLUMNS = frozenset((*LOCALISED, *(f.name for f in CLEAN_SPECS["user_logs"])))

# Hidden columns carried for the corrected rules: the UTC instants behind the
# two wall clocks the rules compare.
REFERRAL_INSTANT = "_referral_at_utc"
PAYMENT_INSTANT = "_transaction_at_utc"


def typed_inputs(
    raw: Mapping[str, DataFrame], *, reward_rule: str = "int"
) -> dict[str, DataFrame]:
    """Type the raw tables for enrichment.

    ``reward_rule`` ``int`` keeps the report's typing, where ``10 days`` is
    NULL; ``leading`` takes the leading integer so ``10 days`` is 10.
    """
    typed = {n: clean_table(df, n) for n, df in raw.items() if n != "paid_transactions"}
    if "paid_transactions" in raw:
        typed["paid_transactions"] = clean_table(
            raw["paid_transactions"],
            "paid_transactions",
            extra={PAYMENT_INSTANT: P.instant_sql(P.name_sql("transaction_at"))},
        )
    if reward_rule == "leading" and "referral_rewards" in raw:
        lead = "__reward_leading"
        typed["referral_rewards"] = (
            clean_table(
                raw["referral_rewards"],
                "referral_rewards",
                extra={lead: P.leading_int_sql(P.name_sql("reward_value"))},
            )
            .withColumn("reward_value", F.col(lead))
            .drop(lead)
        )
    elif reward_rule != "int":
        raise ValueError(f"unknown reward rule {reward_rule!r}")
    return typed


def join_latest_log_of(refs: DataFrame, logs: DataFrame) -> DataFrame:
    """Referrals left-joined to the newest row of each referral's typed log."""
    latest = latest_referral_log_of(logs)
    return refs.join(latest, refs["referral_id"] == latest["user_referral_id"], "left")


def join_status_of(refs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Referrals left-joined to the status lookup by integer code."""
    return left_lookup(refs, statuses, refs["user_referral_status_id"] == statuses["status_id"])


def join_reward_of(refs: DataFrame, rewards: DataFrame) -> DataFrame:
    """Referrals left-joined to the reward lookup by integer code."""
    return left_lookup(refs, rewards, refs["referral_reward_id"] == rewards["reward_id"])


def join_transaction_of(refs: DataFrame, payments: DataFrame) -> DataFrame:
    """Referrals left-joined to payments by transaction id, keeping the referral's own id."""
    key = "__payment_key"
    pays = payments.withColumnRenamed("transaction_id", key)
    return refs.join(pays, refs["transaction_id"] == pays[key], "left").drop(key)


def join_lead_guarded_of(refs: DataFrame, leads: DataFrame) -> DataFrame:
    """Referrals left-joined to the newest lead row, only where the raw source is ``Lead``."""
    latest = latest_lead_of(leads)
    return guarded_left_join(
        refs, latest, refs["referral_source"] == F.lit("Lead"), reshuffled(refs["referee_id"], latest["lead_id"])
    )


def join_referrer_of(refs: DataFrame, users: DataFrame) -> DataFrame:
    """Referrals left-joined to the referrer's chosen member version."""
    latest = latest_membership_of(users)
    return refs.join(latest, reshuffled(refs["referrer_id"], latest["user_id"]), "left")


def source_category(source: Column, lead_category: Column) -> Column:
    """``User Sign Up`` is Online, ``Draft Transaction`` Offline, ``Lead`` the lead's own
    category; any other raw source, in any other case or spacing, has none."""
    return (
        F.when(source == F.lit("User Sign Up"), F.lit("Online"))
        .when(source == F.lit("Draft Transaction"), F.lit("Offline"))
        .when(source == F.lit("Lead"), lead_category)
    )


ZONE_OK = "__zone_ok"


def referrer_clock_sql(
    fallback_zone: str | None, zone_col: str = "timezone_homeclub"
) -> tuple[str, str]:
    """SQL for the zone to localise referral times in, and the test that it is usable.

    Without a fallback, a missing or invalid member zone leaves the times NULL;
    with one, such rows use the fallback zone instead.
    """
    zone = P.name_sql(zone_col)
    if fallback_zone is None:
        return zone, P.name_sql(ZONE_OK)
    return f"CASE WHEN {P.name_sql(ZONE_OK)} THEN {zone} ELSE {P.lit_sql(fallback_zone)} END", "true"


def localised_sql(columns, fallback_zone: str | None = None) -> dict[str, str]:
    """SQL for each column's wall clock in the referrer's zone (needs the zone test column)."""
    zone, ok = referrer_clock_sql(fallback_zone)
    return {c: localize_sql(P.name_sql(c), zone, ok) for c in columns}


def enrich_typed(
    typed: Mapping[str, DataFrame],
    *,
    fallback_zone: str | None = None,
    snapshots: Mapping[str, DataFrame] | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """All enrichment columns plus the two hidden UTC instants (lazy).

    ``columns`` names those that are wanted, if not all are: joins to the newest
    log, lead and member rows that add none of them are then left out. Payments
    and lookups are always joined, since a repeated id there repeats the row.

    ``snapshots`` may supply already computed latest rows of some log tables
    (by table name), for example ones persisted once for a stream of batches.
    """
    refs = typed["user_referrals"].withColumn(REFERRAL_INSTANT, F.col("referral_at"))
    spark = refs.sparkSession
    everything = (*ENRICHED_COLUMNS, REFERRAL_INSTANT, PAYMENT_INSTANT)
    wanted = set(everything if columns is None else columns)
    snap = dict(snapshots or {})
    for name, make, adds in (
        ("user_referral_logs", latest_referral_log_of, LOG_COLUMNS),
        ("lead_logs", latest_lead_of, LEAD_COLUMNS),
        ("user_logs", latest_membership_of, MEMBER_COLUMNS),
    ):
        if name not in snap and wanted & adds:
            snap[name] = make(typed[name])
    df = refs
    # Each join's condition reads only referral columns and its own table, so the
    # order does not change the rows. The guarded lead join goes first, on the raw
    # referral rows, so that only referrals with source exactly Lead are shuffled for it.
    if wanted & LEAD_COLUMNS:
        leads = snap["lead_logs"]
        df = guarded_left_join(
            refs, leads, refs["referral_source"] == F.lit("Lead"), reshuffled(refs["referee_id"], leads["lead_id"])
        )
    if wanted & LOG_COLUMNS:
        logs = snap["user_referral_logs"]
        df = df.join(logs, df["referral_id"] == logs["user_referral_id"], "left")
    df = join_status_of(df, typed["user_referral_statuses"])
    df = join_reward_of(df, typed["referral_rewards"])
    df = join_transaction_of(df, typed["paid_transactions"])
    localised = ()
    if wanted & MEMBER_COLUMNS:
        members = snap["user_logs"]
        df = df.join(members, reshuffled(df["referrer_id"], members["user_id"]), "left")
        df = df.withColumn(ZONE_OK, is_valid_zone("timezone_homeclub", spark))
        localised = [c for c in LOCALISED if c in wanted]
    if wanted & LEAD_COLUMNS:
        df = df.withColumn(
            "referral_source_category",
            source_category(F.col("referral_source"), F.col("lead_source_category")),
        )
    changes = {c: P.title_sql(P.name_sql(c)) for c in TITLE_CASED if c in df.columns}
    changes.update(localised_sql(localised, fallback_zone))
    df = df.withColumns({c: F.expr(sql) for c, sql in changes.items()})
    return df.select(*[c for c in everything if c in wanted])


def enrich_referrals_of(typed: Mapping[str, DataFrame], **options) -> DataFrame:
    """The enrichment columns without the hidden instants (see :func:`enrich_typed`)."""
    return enrich_typed(typed, **options).select(*ENRICHED_COLUMNS)


def load_typed(spark: SparkSession, data_dir: str, **options) -> dict[str, DataFrame]:
    """All seven raw tables, checked against their declared layouts, then typed."""
    prepare_session(spark)
    return typed_inputs(read_raw_tables(spark, data_dir, RAW_TABLES), **options)


def enrich_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every referral with its newest log row, lookups, payment(s), lead and referrer."""
    return enrich_referrals_of(load_typed(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    prepare_session(spark)
    return typed_inputs(read_raw_tables(spark, data_dir, names))


def join_latest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral with its newest reward log row (UTC instant, not localised)."""
    t = _typed(spark, data_dir, "user_referrals", "user_referral_logs")
    return join_latest_log_of(t["user_referrals"], t["user_referral_logs"]).select(
        "referral_id", "referral_log_id", "source_transaction_id", "reward_granted_at",
        "is_reward_granted",
    )


def join_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral's status code decoded to its description."""
    t = _typed(spark, data_dir, "user_referrals", "user_referral_statuses")
    return join_status_of(t["user_referrals"], t["user_referral_statuses"]).select(
        "referral_id", "user_referral_status_id", "status_id", "status_description",
        "status_created_at",
    )


def join_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral's reward value and type through its nullable reward code."""
    t = _typed(spark, data_dir, "user_referrals", "referral_rewards")
    return join_reward_of(t["user_referrals"], t["referral_rewards"]).select(
        "referral_id", "referral_reward_id", "reward_id", "reward_value", "reward_created_at",
        "reward_type",
    )


def join_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral with its payment rows; a repeated payment id repeats the referral."""
    t = _typed(spark, data_dir, "user_referrals", "paid_transactions")
    return join_transaction_of(t["user_referrals"], t["paid_transactions"]).select(
        "referral_id", "transaction_id", "transaction_status", "transaction_at",
        "transaction_location", "timezone_transaction", "transaction_type",
    )


def join_lead_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral with the referee's newest lead row, for raw source ``Lead`` only."""
    t = _typed(spark, data_dir, "user_referrals", "lead_logs")
    return join_lead_guarded_of(t["user_referrals"], t["lead_logs"]).select(
        "referral_id", "referral_source", "referee_id", "lead_log_id", "lead_id",
        "lead_source_category", "lead_created_at", "preferred_location", "timezone_location",
        "lead_status",
    )


def join_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral with its referrer's chosen member version."""
    t = _typed(spark, data_dir, "user_referrals", "user_logs")
    return join_referrer_of(t["user_referrals"], t["user_logs"]).select(
        "referral_id", "referrer_id", "user_log_id", "name", "phone_number", "homeclub",
        "timezone_homeclub", "membership_expired_date", "is_deleted",
    )


def title_case_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referee name and source as the report prints them."""
    t = _typed(spark, data_dir, "user_referrals")
    return t["user_referrals"].select(
        "referral_id",
        P.title_case("referee_name").alias("referee_name"),
        P.title_case("referral_source").alias("referral_source"),
    )


def source_category_of_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online or offline from the raw source; lead referrals take the lead's category."""
    t = _typed(spark, data_dir, "user_referrals", "lead_logs")
    df = join_lead_guarded_of(t["user_referrals"], t["lead_logs"])
    return df.select(
        "referral_id",
        "referral_source",
        F.initcap(
            source_category(F.col("referral_source"), F.col("lead_source_category"))
        ).alias("referral_source_category"),
    )


def localize_joined_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """A referral's own five times on the referrer's home-club wall clock."""
    t = _typed(
        spark, data_dir, "user_referrals", "user_referral_logs", "user_logs",
        "user_referral_statuses", "referral_rewards",
    )
    df = join_latest_log_of(t["user_referrals"], t["user_referral_logs"])
    df = join_status_of(df, t["user_referral_statuses"])
    df = join_reward_of(df, t["referral_rewards"])
    df = join_referrer_of(df, t["user_logs"])
    df = df.withColumn(ZONE_OK, is_valid_zone("timezone_homeclub", spark))
    clocks = localised_sql(LOCALISED)
    return df.selectExpr("referral_id", *[f"{sql} AS {c}" for c, sql in clocks.items()])


def _referrals_with_clocks(t: Mapping[str, DataFrame]) -> DataFrame:
    """Referrals with the referrer's zone attached (one row per referral)."""
    return join_referrer_of(t["user_referrals"], t["user_logs"])


def same_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each referral's payment lies in the referral's calendar month and year.

    Both wall clocks are used as they are, each in its own zone.
    """
    t = _typed(spark, data_dir, "user_referrals", "user_logs", "paid_transactions")
    df = join_transaction_of(_referrals_with_clocks(t), t["paid_transactions"])
    ref_at = localize("referral_at", "timezone_homeclub", spark)
    df = df.select("referral_id", "transaction_id", ref_at.alias("referral_at"), "transaction_at")
    same = (F.month("transaction_at") == F.month("referral_at")) & (
        F.year("transaction_at") == F.year("referral_at")
    )
    return df.withColumn("same_month", same)


def reward_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from a referral to its newest log row, on the referrer's wall clock."""
    t = _typed(spark, data_dir, "user_referrals", "user_referral_logs", "user_logs")
    df = join_latest_log_of(t["user_referrals"], t["user_referral_logs"])
    df = join_referrer_of(df, t["user_logs"])
    df = df.withColumn(ZONE_OK, is_valid_zone("timezone_homeclub", spark))
    clocks = localised_sql(("referral_at", "reward_granted_at"))
    df = df.selectExpr("referral_id", *[f"{sql} AS {c}" for c, sql in clocks.items()])
    return df.withColumn("num_reward_days", calendar_days(F.col("reward_granted_at"), F.col("referral_at")))


def calendar_days(end: Column, start: Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start).cast("int")


def referrer_payment_zone_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows whose payment zone differs from the referrer's home-club zone.

    The validity rules compare the payment's wall clock with the referral's wall
    clock in the referrer's zone; where the two zones differ (both present,
    compared as text), a payment seconds after a referral can read as before
    it. One row per enriched row with a matched payment and such a difference.
    """
    df = enrich_referrals(spark, data_dir)
    zones_differ = (
        F.col("timezone_transaction").isNotNull()
        & F.col("timezone_homeclub").isNotNull()
        & (F.col("timezone_transaction") != F.col("timezone_homeclub"))
    )
    return df.where(zones_differ).select(
        "referral_id", "transaction_id", "timezone_homeclub", "timezone_transaction",
        "referral_at", "transaction_at",
    )
