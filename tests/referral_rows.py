"""Builders for small hand-written raw referral tables (all values made up for tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubflow.sources.raw import RAW_SCHEMAS

STATUSES = [("1", "Menunggu", "2024-01-01T00:00:00Z"), ("2", "Berhasil", "2024-01-01T00:00:00Z"),
            ("3", "Tidak Berhasil", "2024-01-01T00:00:00Z")]
REWARDS = [("1", "10 days", "2024-01-01T00:00:00Z", "1"), ("4", "10", "2024-01-01T00:00:00Z", "1"),
           ("5", "0", "2024-01-01T00:00:00Z", "1")]


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


class Tables:
    """Accumulates raw rows for the seven tables."""

    def __init__(self):
        self.rows = {t: [] for t in RAW_SCHEMAS}
        self.rows["user_referral_statuses"] = list(STATUSES)
        self.rows["referral_rewards"] = list(REWARDS)
        self._id = 0

    def next_id(self) -> int:
        self._id += 1
        return self._id

    def referral(self, rid, *, at="2025-03-10T05:00:00Z", referee="E1", name="ana", reward="4",
                 source="User Sign Up", referrer="U1", txn=None, updated=None, status="2", phone="P1"):
        self.rows["user_referrals"].append(
            (at, rid, referee, name, phone, reward, source, referrer, txn, updated or at, status))

    def log(self, rid, *, at="2025-03-11T00:00:00Z", granted="TRUE", log_id=None):
        self.rows["user_referral_logs"].append(
            (log_id or self.next_id(), rid, "null", at, granted))

    def member(self, uid, *, zone="Asia/Jakarta", expiry="2026-01-01", deleted="false", name="Budi",
               version=None, club="MEKAR", phone="PH"):
        self.rows["user_logs"].append(
            (version or self.next_id(), uid, name, phone, club, zone, expiry, deleted))

    def payment(self, tid, *, at="2025-03-10T06:00:00Z", status="PAID", kind="NEW",
                zone="Asia/Jakarta", location="MEKAR"):
        self.rows["paid_transactions"].append((tid, status, at, location, zone, kind))

    def lead(self, lid, *, category="Online", at="2025-03-01T00:00:00.000Z", zone="Asia/Jakarta",
             status="Warm", log_id=None):
        self.rows["lead_logs"].append(
            (log_id or self.next_id(), lid, category, at, "MEKAR", zone, status))

    def frames(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: frame(spark, t, r) for t, r in self.rows.items()}


def write_tables(frames: dict[str, DataFrame], folder: str) -> str:
    """Write raw frames as ``<folder>/<table>.parquet`` and return the folder."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
