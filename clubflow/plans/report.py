"""The referral validation report and the queries built on its rows.

``referral_report`` is the flagship job: from the seven raw exports it flags
every referral (one row per referral per matching payment row) valid or
invalid in a 22-column report. The whole job is one lazy plan; the caller
decides whether to write it (:func:`write_report`) or aggregate it further.

``referral_report_corrected`` switches on three documented corrections:
numeric reward values read from text such as ``10 days``, a fallback zone for
referrers without a usable zone, and rule comparisons on true instants.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.operators.lookup import reshuffled
from clubflow.plans.enrich import calendar_days, enrich_typed, load_typed, typed_inputs
from clubflow.plans.rules import (
    RULE_NAMES,
    UTC_INSTANTS,
    VERDICT,
    WALL_CLOCKS,
    RuleClock,
    inputs_of,
    rule_columns,
    with_rules,
)
from clubflow.plans.snapshots import as_of_literal
from clubflow.session import prepare_session
from clubflow.sources.exports import read_exports

# Default reporting cut-off for membership expiry; callers pass their own.
DEFAULT_AS_OF = "2025-07-01 00:00:00"
FALLBACK_ZONE = "Asia/Jakarta"

REPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("referral_details_id", "referral_log_id"),
    ("referral_id", "referral_id"),
    ("referral_source", "referral_source"),
    ("referral_source_category", "referral_source_category"),
    ("referral_at", "referral_at"),
    ("referrer_id", "referrer_id"),
    ("referrer_name", "name"),
    ("referrer_phone_number", "phone_number"),
    ("referrer_homeclub", "homeclub"),
    ("referee_id", "referee_id"),
    ("referee_name", "referee_name"),
    ("referee_phone", "referee_phone"),
    ("referral_status", "status_description"),
    ("num_reward_days", "num_reward_days"),
    ("transaction_id", "transaction_id"),
    ("transaction_status", "transaction_status"),
    ("transaction_at", "transaction_at"),
    ("transaction_location", "transaction_location"),
    ("transaction_type", "transaction_type"),
    ("updated_at", "updated_at"),
    ("reward_granted_at", "reward_granted_at"),
    ("is_business_logic_valid", VERDICT),
)
REPORT_SCHEMA = (
    "referral_details_id bigint, referral_id string, referral_source string, "
    "referral_source_category string, referral_at timestamp_ntz, referrer_id string, "
    "referrer_name string, referrer_phone_number string, referrer_homeclub string, "
    "referee_id string, referee_name string, referee_phone string, referral_status string, "
    "num_reward_days int, transaction_id string, transaction_status string, "
    "transaction_at timestamp_ntz, transaction_location string, transaction_type string, "
    "updated_at timestamp_ntz, reward_granted_at timestamp_ntz, is_business_logic_valid boolean"
)


def validated_rows(
    spark: SparkSession,
    data_dir: str,
    as_of: str | Column = DEFAULT_AS_OF,
    *,
    corrected: bool = False,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Enriched rows with the seven rules, the verdict and ``num_reward_days`` (see :func:`validated_of`)."""
    typed = load_typed(spark, data_dir, reward_rule="leading" if corrected else "int")
    return validated_of(typed, as_of, corrected=corrected, columns=columns)


def validated_of(
    typed,
    as_of: str | Column = DEFAULT_AS_OF,
    *,
    corrected: bool = False,
    snapshots=None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Validated rows from already typed tables.

    With ``columns``, only these enriched columns come with the rules and the
    verdict, and joins that neither they nor the rules need are left out.
    """
    cut = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    clock: RuleClock = UTC_INSTANTS if corrected else WALL_CLOCKS
    enriched = enrich_typed(
        typed,
        fallback_zone=FALLBACK_ZONE if corrected else None,
        snapshots=snapshots,
        columns=None if columns is None else {*columns, *inputs_of(RULE_NAMES, clock)},
    )
    df = with_rules(enriched, cut, clock)
    if columns is not None:
        return df.select(*columns, *RULE_NAMES, VERDICT)
    return df.withColumn(
        "num_reward_days", calendar_days(F.col("reward_granted_at"), F.col("referral_at"))
    )


def report_of(validated: DataFrame) -> DataFrame:
    """The 22 report columns, in order, from validated rows."""
    return validated.select(*[F.col(src).alias(out) for out, src in REPORT_COLUMNS])


def referral_report(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The 22-column validation report over the raw tables in ``data_dir``."""
    return report_of(validated_rows(spark, data_dir, as_of))


def referral_report_from_csv(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, *, corrected: bool = False, multi_line: bool = True
) -> DataFrame:
    """The report over the seven CSV exports in ``folder``."""
    prepare_session(spark)
    typed = typed_inputs(
        read_exports(spark, folder, multi_line=multi_line), reward_rule="leading" if corrected else "int"
    )
    return report_of(validated_of(typed, as_of, corrected=corrected))


def referral_report_corrected(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The report with numeric reward text, a fallback zone and instant comparisons."""
    return report_of(validated_rows(spark, data_dir, as_of, corrected=True))


def rule_verdict(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every rule value and the verdict per enriched row, NULLs kept."""
    return validated_rows(spark, data_dir, as_of, columns=["referral_id"])


def _single_rule(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        enriched = enrich_typed(load_typed(spark, data_dir), columns={"referral_id", *inputs_of([name])})
        return enriched.select("referral_id", rule_columns(as_of_literal(as_of))[name].alias(name))

    job.__name__ = f"rule_{name}"
    job.__doc__ = f"The nullable ``{name}`` rule per enriched row."
    return job


rule_valid_rewarded = _single_rule("valid_rewarded")
rule_valid_unrewarded = _single_rule("valid_unrewarded")
rule_reward_without_success = _single_rule("reward_without_success")
rule_reward_without_transaction = _single_rule("reward_without_transaction")
rule_paid_without_reward = _single_rule("paid_without_reward")
rule_success_without_reward = _single_rule("success_without_reward")
rule_payment_before_referral = _single_rule("payment_before_referral")


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as header CSV files, replacing earlier output.

    See :func:`clubflow.sources.csv_io.write_csv` for the text format.
    """
    from clubflow.sources.csv_io import write_csv

    write_csv(report, path)


def rule_firing_summary(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """How often each rule and the verdict are true, false or NULL over all rows.

    One aggregation pass over the validated rows, then the single result row
    is turned into eight rows without leaving the executors.
    """
    rows = rule_verdict(spark, data_dir, as_of)
    names = (*RULE_NAMES, VERDICT)
    aggs = []
    for n in names:
        c = F.col(n)
        aggs += [
            F.count_if(c).alias(f"{n}__t"),
            F.count_if(~c).alias(f"{n}__f"),
            F.count_if(c.isNull()).alias(f"{n}__n"),
        ]
    totals = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("rule_name"),
                F.col(f"{n}__t").alias("true_rows"),
                F.col(f"{n}__f").alias("false_rows"),
                F.col(f"{n}__n").alias("null_rows"),
            )
            for n in names
        ]
    )
    return totals.select(F.inline(entries))


def _verdict_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    v = F.col("is_business_logic_valid")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(v).alias("valid_rows"),
        F.count_if(~v).alias("invalid_rows"),
    )


def referrer_verdict_counts(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Valid and invalid report rows per referrer id (NULL and ``null`` apart).

    A grouped count behind the referrer join, which may split a hot referrer
    over several tasks; each task then sends one partial count per referrer.
    """
    return _verdict_counts(validated_rows(spark, data_dir, as_of, columns=["referrer_id"]), "referrer_id")


def referral_monthly_outcomes(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Valid and invalid report rows per home club and local referral month (``YYYY-MM``)."""
    report = referral_report(spark, data_dir, as_of).withColumn(
        "referral_month", F.date_format("referral_at", "yyyy-MM")
    )
    return _verdict_counts(report, "referrer_homeclub", "referral_month")


def csv_sink_report(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, path: str | None = None
) -> DataFrame:
    """Write the report as header CSV files and return them read back with the report schema.

    Without ``path`` the files go to a fresh folder under the session's
    checkpoint root.
    """
    from clubflow.session import scratch_dir
    from clubflow.sources.csv_io import read_csv

    out = path or scratch_dir(spark, "report-csv")
    write_report(referral_report(spark, data_dir, as_of), out)
    return read_csv(spark, out, REPORT_SCHEMA)


def referral_source_monthly_outcomes(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Valid and invalid report rows per source category and local referral month.

    Shows which acquisition channel (online, offline, a lead's own category)
    produces invalid rewards, month by month.
    """
    report = referral_report(spark, data_dir, as_of).withColumn(
        "referral_month", F.date_format("referral_at", "yyyy-MM")
    )
    return _verdict_counts(report, "referral_source_category", "referral_month")


def rule_verdict_changes(
    spark: SparkSession,
    data_dir: str,
    first_as_of: str = "2025-01-01 00:00:00",
    second_as_of: str = "2026-01-01 00:00:00",
) -> DataFrame:
    """Referrals whose verdict differs between two cut-offs for membership expiry.

    The tables are joined once; both verdicts are taken from the same rows.
    ``changed_rows`` counts a referral's rows that differ, one per payment row.
    """
    rows = enrich_typed(load_typed(spark, data_dir))
    for name, as_of in (("valid_at_first", first_as_of), ("valid_at_second", second_as_of)):
        rows = with_rules(rows, as_of_literal(as_of)).withColumnRenamed(VERDICT, name).drop(*RULE_NAMES)
    return (
        rows.where(F.col("valid_at_first") != F.col("valid_at_second"))
        .groupBy("referral_id")
        .agg(
            F.min("referrer_id").alias("referrer_id"),
            F.min("membership_expired_date").alias("membership_expired_date"),
            F.count("*").alias("changed_rows"),
            F.min("valid_at_first").alias("valid_at_first"),
            F.min("valid_at_second").alias("valid_at_second"),
        )
    )


def lead_conversion_by_source(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Lead rows, and how many of their leads were referred and validly so, per source category and month.

    A lead counts as referred when a referral with the raw source ``Lead`` names
    it as referee. Rows are counted per lead first, so that distinct leads need
    no second shuffle of the history.
    """
    typed = load_typed(spark, data_dir)
    # Only referrals with the raw source Lead are joined to a lead.
    referred = (
        validated_of(typed, as_of)
        .where(F.col("lead_id").isNotNull())
        .groupBy(F.col("lead_id").alias("referred_id"))
        .agg(F.max(VERDICT).alias("valid"))
    )
    leads = (
        typed["lead_logs"]
        .groupBy(
            "lead_id",
            P.title_case("lead_source_category").alias("lead_source_category"),
            F.date_format("lead_created_at", "yyyy-MM").alias("lead_month"),
        )
        .agg(F.count("*").alias("n"))
    )
    is_referred = F.col("referred_id").isNotNull()
    return (
        leads.join(referred, reshuffled(F.col("lead_id"), F.col("referred_id")), "left")
        .groupBy("lead_source_category", "lead_month")
        .agg(
            F.sum("n").alias("lead_rows"),
            F.sum(F.when(is_referred, F.col("n")).otherwise(0)).alias("referred_rows"),
            F.count("*").alias("leads"),
            F.count_if(is_referred).alias("referred_leads"),
            F.count_if(F.col("valid")).alias("valid_leads"),
        )
    )


# Relative rank error of the latency percentiles: 1/10000 of the rows.
LATENCY_ACCURACY = 10_000


def reward_grant_latency(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Days from referral to a granted newest log row, per referrer home club.

    ``granted_rows`` counts report rows whose newest log row granted the reward
    and whose day count is known; the median and 90th percentile come from a
    bounded-memory quantile sketch, so a club holding a large share of the rows
    is summarised without gathering its values in one place.
    """
    rows = validated_rows(spark, data_dir, as_of).where(
        F.col("is_reward_granted") & F.col("num_reward_days").isNotNull()
    )
    days = F.col("num_reward_days")
    return rows.groupBy(F.col("homeclub").alias("referrer_homeclub")).agg(
        F.count(F.lit(1)).alias("granted_rows"),
        F.min(days).alias("min_days"),
        F.percentile_approx(days, 0.5, LATENCY_ACCURACY).alias("median_days"),
        F.percentile_approx(days, 0.9, LATENCY_ACCURACY).alias("p90_days"),
        F.max(days).alias("max_days"),
    )
