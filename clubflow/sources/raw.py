"""The seven raw exports of the referral programme and how to read them.

Each table is read with a declared schema, never an inferred one: every
column is text except the 64-bit ids of the three log tables. Declaring the
schema keeps a scan from sampling the data and lets Parquet prune columns and
push filters down.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw column layouts, in the order the exports deliver them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "user_referrals": _schema(
        ("referral_at", S), ("referral_id", S), ("referee_id", S), ("referee_name", S),
        ("referee_phone", S), ("referral_reward_id", S), ("referral_source", S),
        ("referrer_id", S), ("transaction_id", S), ("updated_at", S),
        ("user_referral_status_id", S),
    ),
    "user_referral_logs": _schema(
        ("id", L), ("user_referral_id", S), ("source_transaction_id", S),
        ("created_at", S), ("is_reward_granted", S),
    ),
    "user_logs": _schema(
        ("id", L), ("user_id", S), ("name", S), ("phone_number", S), ("homeclub", S),
        ("timezone_homeclub", S), ("membership_expired_date", S), ("is_deleted", S),
    ),
    "lead_logs": _schema(
        ("id", L), ("lead_id", S), ("source_category", S), ("created_at", S),
        ("preferred_location", S), ("timezone_location", S), ("current_status", S),
    ),
    "paid_transactions": _schema(
        ("transaction_id", S), ("transaction_status", S), ("transaction_at", S),
        ("transaction_location", S), ("timezone_transaction", S), ("transaction_type", S),
    ),
    "user_referral_statuses": _schema(("id", S), ("description", S), ("created_at", S)),
    "referral_rewards": _schema(
        ("id", S), ("reward_value", S), ("created_at", S), ("reward_type", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Order in which the column profile lists the tables.
PROFILE_TABLE_ORDER: tuple[str, ...] = (
    "lead_logs", "user_referrals", "user_referral_logs", "user_logs",
    "user_referral_statuses", "referral_rewards", "paid_transactions",
)


# File footers that the driver asks for at the same time.
FOOTERS_AT_ONCE = 32


class RawSchemaError(ValueError):
    """A raw table lacks an expected column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from ``<data_dir>/<name>.parquet`` with its declared schema.

    A scan gives NULL for a declared column that a file lacks, so the schema of
    every file is read first, and the run stops if a column is missing or mistyped.
    """
    stored = {f.name: f.dataType for f in stored_schema(spark, data_dir, name).fields}
    bad = [f.name for f in RAW_SCHEMAS[name].fields if stored.get(f.name) != f.dataType]
    if bad:
        raise RawSchemaError(f"{name} lacks these columns or stores them with another type: {', '.join(bad)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """The named raw tables as a name-to-DataFrame mapping; only their schemas are read yet."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(lambda n: read_raw(spark, data_dir, n), names)))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the types it is stored with (for schema checks and shared tables)."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """What all files of a table have in common, read from their footers.

    A column that any file lacks is left out. One that files store with different
    types has a type other than the declared one.
    """
    table = read_stored(spark, data_dir, name)
    files = table.inputFiles()
    if len(files) < 2:
        return table.schema
    reader = spark.read.option("basePath", table_path(data_dir, name))
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = set(pool.map(lambda f: reader.parquet(unquote(f)).schema, files))
    first, *others = schemas
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[name].fields}
    fields = []
    for f in first.fields:
        if all(f.name in s.names for s in others):
            types = [s[f.name].dataType for s in schemas]
            fields.append(T.StructField(f.name, next((t for t in types if t != declared.get(f.name)), f.dataType)))
    return T.StructType(fields)
