"""Erasure of deleted members' names and phones, which keeps every row for the report.

A member counts as deleted when the version that the report uses says so. All
versions of the member lose name and phone, and so do referrals that name the
member, or one of the member's phones, as the person referred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.operators.lookup import reshuffled
from clubflow.plans.cleaning import clean_table
from clubflow.plans.snapshots import latest_membership_of
from clubflow.plans.sql_equivalents import LATEST_MEMBERSHIP_SQL, present_of
from clubflow.session import prepare_session, scratch_dir
from clubflow.sources.raw import RAW_SCHEMAS, read_raw, table_path

# Per table: its row id, and the columns that hold a person's name and phone.
PERSONAL = {
    "user_logs": ("id", "name", "phone_number"),
    "user_referrals": ("referral_id", "referee_name", "referee_phone"),
}


def _marked(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with ``found``: whether ``listed`` (one column, distinct values) holds the row's ``key``."""
    (value,) = listed.columns
    joined = rows.join(listed, reshuffled(P.present(key), F.col(value)), "left")
    return joined.withColumn("found", F.col(value).isNotNull()).drop(value)


def _erased(rows: DataFrame, table: str, lost: F.Column) -> DataFrame:
    personal = PERSONAL[table][1:]
    kept = [F.when(~lost, F.col(c)).alias(c) if c in personal else F.col(c) for c in RAW_SCHEMAS[table].names]
    return rows.select(*kept, lost.alias("is_erased"))


def erased_tables(members: DataFrame, referrals: DataFrame) -> dict[str, DataFrame]:
    """Both raw tables after erasure, with ``is_erased`` for the rows that lost their values."""
    newest = latest_membership_of(clean_table(members, "user_logs"))
    deleted = newest.where("is_deleted").select(P.present("user_id").alias("deleted_id")).dropna().distinct()
    versions = _marked(members, "user_id", deleted)
    phones = versions.where("found").select(P.present("phone_number").alias("deleted_phone")).dropna().distinct()
    named = _marked(referrals, "referee_id", deleted).withColumnRenamed("found", "is_named")
    return {
        "user_logs": _erased(versions, "user_logs", F.col("found")),
        "user_referrals": _erased(_marked(named, "referee_phone", phones), "user_referrals", F.col("is_named") | F.col("found")),
    }


def write_erased_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write member history and referrals after erasure to the new folder ``out``, in the raw layout."""
    prepare_session(spark)
    for name, df in erased_tables(*[read_raw(spark, data_dir, t) for t in PERSONAL]).items():
        df.write.parquet(table_path(out, name))


def erase_deleted_members(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write both tables after erasure and list their rows with what is left of names and phones."""
    out = out or scratch_dir(spark, "erased")
    write_erased_tables(spark, data_dir, out)
    parts = [
        spark.read.parquet(table_path(out, table)).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"),
            F.col(name).alias("person_name"), F.col(phone).alias("phone"), "is_erased",
        )
        for table, (key, name, phone) in PERSONAL.items()
    ]
    return parts[0].unionByName(parts[1])


ERASE_DELETED_MEMBERS_SQL = f"""
WITH d AS (SELECT {present_of('user_id')} AS id FROM ({LATEST_MEMBERSHIP_SQL}) m WHERE is_deleted),
     u AS (SELECT *, coalesce({present_of('user_id')} IN (SELECT id FROM d WHERE id IS NOT NULL), FALSE) AS gone FROM user_logs),
     h AS (SELECT {present_of('phone_number')} AS phone FROM u WHERE gone),
     r AS (SELECT *, coalesce({present_of('referee_id')} IN (SELECT id FROM d WHERE id IS NOT NULL), FALSE)
                  OR coalesce({present_of('referee_phone')} IN (SELECT phone FROM h WHERE phone IS NOT NULL), FALSE) AS gone
           FROM user_referrals)
SELECT 'user_logs' AS table_name, CAST(id AS VARCHAR) AS row_id, CASE WHEN NOT gone THEN name END AS person_name,
       CASE WHEN NOT gone THEN phone_number END AS phone, gone AS is_erased FROM u
UNION ALL
SELECT 'user_referrals', referral_id, CASE WHEN NOT gone THEN referee_name END,
       CASE WHEN NOT gone THEN referee_phone END, gone FROM r
"""
