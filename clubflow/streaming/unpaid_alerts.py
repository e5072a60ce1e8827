"""Alerts for referrals that nobody paid in time, while referrals and payments stream in.

The stream appends two kinds of events to one table: every referral raises an
alert that falls due after the term, and a payment within the term withdraws
it. Withdrawals come from a join of the two streams, which waits for both
sides, so their order of arrival doesn't matter. The file sink and the
checkpoint write each event exactly once, also over a stop and restart.

The join looks for payments by id and by slice of time as long as the term, so
that a payment id with very many rows is spread over several tasks. Its state
is kept for good, on disk: a payment that arrives years late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.plans.sql_equivalents import CLEAN_USER_REFERRALS_SQL, instant_of, present_of, title_of
from clubflow.session import prepare_session, use_disk_state_store
from clubflow.streaming.ingest import raw_stream

ALERT_COLUMNS = ("referral_id", "referrer_id", "transaction_id", "due_at")
TERM_DAYS = 30
AS_OF = "2025-12-01 00:00:00"


def _slice(time: str, seconds: int) -> F.Column:
    return F.expr(f"floor(unix_micros({time}) / {seconds * 1_000_000}D)")


def alert_events(referrals: DataFrame, payments: DataFrame, term_days: int = TERM_DAYS) -> DataFrame:
    """Alerts raised by raw ``referrals`` and withdrawn by raw ``payments``, as streams or tables."""
    seconds = term_days * 86_400
    raised = referrals.select(
        "referral_id",
        P.empty_to_null("referrer_id").alias("referrer_id"),
        P.empty_to_null("transaction_id").alias("transaction_id"),
        P.present("transaction_id").alias("payment"),
        P.parse_instant("referral_at").alias("referral_at"),
    ).where("referral_at IS NOT NULL").withColumn("due_at", F.col("referral_at") + F.make_dt_interval(secs=F.lit(seconds)))
    waiting = raised.where("payment IS NOT NULL").withColumn(
        "slice", F.explode(F.sequence(_slice("referral_at", seconds), _slice("due_at", seconds)))
    )
    paid = (
        payments.where(P.title_case("transaction_status") == "Paid")
        .select(P.present("transaction_id").alias("paid_id"), P.parse_instant("transaction_at").alias("paid_at"))
        .where("paid_id IS NOT NULL AND paid_at IS NOT NULL")
        .withColumn("paid_slice", _slice("paid_at", seconds))
    )
    in_time = (
        (F.col("payment") == F.col("paid_id"))
        & (F.col("slice") == F.col("paid_slice"))
        & F.col("paid_at").between(F.col("referral_at"), F.col("due_at"))
    )
    withdrawn = waiting.join(paid, in_time)
    return raised.select(*ALERT_COLUMNS, F.lit(False).alias("is_withdrawn")).unionByName(
        withdrawn.select(*ALERT_COLUMNS, F.lit(True).alias("is_withdrawn"))
    )


def run_unpaid_alerts(
    spark: SparkSession,
    referrals_dir: str,
    payments_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    *,
    term_days: int = TERM_DAYS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the alert table up to date with every file now in the two source folders."""
    prepare_session(spark)
    use_disk_state_store(spark)
    sources = [
        raw_stream(spark, table, folder, max_files_per_trigger)
        for table, folder in (("user_referrals", referrals_dir), ("paid_transactions", payments_dir))
    ]
    query = (
        alert_events(*sources, term_days)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def standing_alerts(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Alerts that fell due by ``as_of`` (a UTC wall clock) and were not withdrawn."""
    due = events.where(F.col("due_at") <= F.lit(f"{as_of}Z").cast("timestamp"))
    return due.groupBy(*ALERT_COLUMNS).agg(F.bool_or("is_withdrawn").alias("paid")).where("NOT paid").drop("paid")


def read_unpaid_alerts(spark: SparkSession, sink_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The standing alerts of the table that the stream keeps."""
    return standing_alerts(spark.read.parquet(sink_dir), as_of)


UNPAID_REFERRAL_ALERTS_SQL = f"""
SELECT DISTINCT referral_id, referrer_id, transaction_id, referral_at + INTERVAL 720 HOUR AS due_at
FROM ({CLEAN_USER_REFERRALS_SQL}) r
WHERE referral_at + INTERVAL 720 HOUR <= TIMESTAMP '{AS_OF}' AND NOT EXISTS (
  SELECT 1 FROM (SELECT {present_of('transaction_id')} AS id, {instant_of('transaction_at')} AS paid_at
                 FROM paid_transactions WHERE {title_of('transaction_status')} = 'Paid') p
  WHERE p.id = r.transaction_id AND p.paid_at BETWEEN r.referral_at AND r.referral_at + INTERVAL 720 HOUR)
"""
