"""Data-quality checks on the raw referral exports.

These answer the questions a data team asks before trusting the report:
which referrals cite payments that do not exist, which log rows point at
referrals that do not exist, which lookup keys would multiply report rows,
which raw values fail typing (and where they are), and whether the raw tables
arrived with the expected columns at all.

All checks are set operations and grouped aggregations that Spark partitions
and pre-aggregates on the map side; none collects data to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubflow.functions import parsing as P
from clubflow.functions.zones import valid_zone_sql
from clubflow.plans.cleaning import clean_table
from clubflow.plans.enrich import join_reward_of, join_status_of
from clubflow.session import prepare_session, scratch_dir
from clubflow.sources.raw import RAW_SCHEMAS, RawSchemaError, read_raw, stored_schema


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals citing a transaction id that no payment row carries.

    Ids that are NULL, empty or the text ``null`` cite nothing and are skipped
    before the join, which also removes the hottest key from the shuffle.
    """
    prepare_session(spark)
    refs = read_raw(spark, data_dir, "user_referrals").select("referral_id", "transaction_id")
    tid = F.col("transaction_id")
    cited = refs.where(tid.isNotNull() & (tid != F.lit("")) & (tid != F.lit("null")))
    pays = read_raw(spark, data_dir, "paid_transactions").select("transaction_id")
    return cited.join(pays, "transaction_id", "left_anti").select("referral_id", "transaction_id")


def orphan_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows citing referral ids that no referral has, summarised per cited id.

    The log is aggregated first (partial aggregation on the map side collapses
    a referral with millions of log rows early), then anti-joined with the
    referral ids, so the join shuffles one row per cited id.
    """
    prepare_session(spark)
    logs = read_raw(spark, data_dir, "user_referral_logs")
    per_id = logs.groupBy("user_referral_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.expr(f"count_if(coalesce({P.bool_sql('is_reward_granted')}, false))").alias(
            "granted_rows"
        ),
        F.expr(f"max({P.instant_sql('created_at')})").alias("latest_log_at"),
    )
    refs = read_raw(spark, data_dir, "user_referrals").select(
        F.col("referral_id").alias("user_referral_id")
    )
    return per_id.join(refs, "user_referral_id", "left_anti")


# Lookup tables and the key that must be unique in each.
LOOKUP_KEYS = (
    ("paid_transactions", "transaction_id"),
    ("user_referral_statuses", "id"),
    ("referral_rewards", "id"),
)


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys present in more than one row, with their row and distinct-row counts."""
    k = F.col(key)
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.where(k.isNotNull())
        .groupBy(k.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows")
    )


def lookup_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup key (raw text) that occurs in more than one row of its table."""
    prepare_session(spark)
    parts = [duplicate_keys(read_raw(spark, data_dir, t), t, k) for t, k in LOOKUP_KEYS]
    return reduce(DataFrame.unionByName, parts)


def successful_referrals_without_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful referrals (status ``Berhasil``) whose reward value is NULL or 0.

    NULL arises from no reward code, an unknown code, or text like ``10 days``.
    """
    prepare_session(spark)
    refs = clean_table(read_raw(spark, data_dir, "user_referrals"), "user_referrals")
    statuses = clean_table(read_raw(spark, data_dir, "user_referral_statuses"), "user_referral_statuses")
    rewards = clean_table(read_raw(spark, data_dir, "referral_rewards"), "referral_rewards")
    df = join_reward_of(join_status_of(refs, statuses), rewards)
    value = F.col("reward_value")
    return df.where(
        (F.col("status_description") == F.lit("Berhasil")) & (value.isNull() | (value == F.lit(0)))
    ).select("referral_id", "referral_reward_id", "reward_value")


def parse_reward_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of reward read from text such as ``10 days`` (leading integer of the trimmed text)."""
    prepare_session(spark)
    rewards = read_raw(spark, data_dir, "referral_rewards")
    return rewards.select(
        P.parse_int("id").alias("reward_id"),
        F.col("reward_value"),
        P.parse_leading_int("reward_value").alias("reward_days"),
    )


@dataclass(frozen=True)
class TypedColumn:
    table: str
    column: str
    rule: str  # ts, int, bool or zone


# Raw columns the report types, with the rule each must pass.
CHECKED_COLUMNS: tuple[TypedColumn, ...] = (
    TypedColumn("user_referrals", "referral_at", "ts"),
    TypedColumn("user_referrals", "updated_at", "ts"),
    TypedColumn("user_referrals", "referral_reward_id", "int"),
    TypedColumn("user_referrals", "user_referral_status_id", "int"),
    TypedColumn("user_referral_logs", "created_at", "ts"),
    TypedColumn("user_referral_logs", "is_reward_granted", "bool"),
    TypedColumn("user_logs", "membership_expired_date", "ts"),
    TypedColumn("user_logs", "is_deleted", "bool"),
    TypedColumn("user_logs", "timezone_homeclub", "zone"),
    TypedColumn("lead_logs", "created_at", "ts"),
    TypedColumn("lead_logs", "timezone_location", "zone"),
    TypedColumn("paid_transactions", "transaction_at", "ts"),
    TypedColumn("paid_transactions", "timezone_transaction", "zone"),
    TypedColumn("user_referral_statuses", "id", "int"),
    TypedColumn("user_referral_statuses", "created_at", "ts"),
    TypedColumn("referral_rewards", "id", "int"),
    TypedColumn("referral_rewards", "reward_value", "int"),
    TypedColumn("referral_rewards", "created_at", "ts"),
    TypedColumn("referral_rewards", "reward_type", "int"),
)

# Column identifying a raw row in the quarantine table.
ROW_KEYS = {
    "user_referrals": "referral_id",
    "user_referral_logs": "id",
    "user_logs": "id",
    "lead_logs": "id",
    "paid_transactions": "transaction_id",
    "user_referral_statuses": "id",
    "referral_rewards": "id",
}


def _raw_missing_sql(e: str) -> str:
    t = P.strip_ws_sql(e)
    return f"({e} IS NULL OR {t} = '' OR lower({t}) = 'null')"


def _passes_sql(e: str, rule: str, spark: SparkSession) -> str:
    if rule == "ts":
        return f"({P.instant_sql(e)}) IS NOT NULL"
    if rule == "int":
        return f"({P.int_sql(e)}) IS NOT NULL"
    if rule == "bool":
        return f"({P.bool_sql(e)}) IS NOT NULL"
    if rule == "zone":
        return f"coalesce({valid_zone_sql(e, spark)}, false)"
    raise ValueError(f"unknown rule {rule!r}")


def _failed_sql(e: str, rule: str, spark: SparkSession) -> str:
    return f"(NOT {_raw_missing_sql(e)} AND NOT {_passes_sql(e, rule, spark)})"


def _checks_by_table() -> dict[str, list[TypedColumn]]:
    out: dict[str, list[TypedColumn]] = {}
    for tc in CHECKED_COLUMNS:
        out.setdefault(tc.table, []).append(tc)
    return out


def cast_failure_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Checked, missing and failed value counts per typed raw column (19 rows).

    One aggregation pass per table; each result row is unpivoted with
    ``inline`` on the executors.
    """
    parts = []
    for table, checks in _checks_by_table().items():
        df = raw[table]
        spark = df.sparkSession
        aggs = ["count(1) AS __rows"]
        entries = []
        for i, tc in enumerate(checks):
            e = P.name_sql(tc.column)
            aggs += [
                f"count_if({_raw_missing_sql(e)}) AS __m{i}",
                f"count_if({_failed_sql(e, tc.rule, spark)}) AS __f{i}",
            ]
            entries.append(
                f"named_struct('table_name', {P.lit_sql(table)}, "
                f"'column_name', {P.lit_sql(tc.column)}, 'checked_rows', __rows, "
                f"'missing_rows', __m{i}, 'failed_rows', __f{i})"
            )
        parts.append(df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(entries)}))"))
    return reduce(DataFrame.unionByName, parts)


def cast_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw value that is present but fails its typing rule, with its row key."""
    parts = []
    for table, checks in _checks_by_table().items():
        df = raw[table]
        spark = df.sparkSession
        entries = ", ".join(
            f"named_struct('column_name', {P.lit_sql(tc.column)}, "
            f"'raw_value', CAST({P.name_sql(tc.column)} AS STRING), "
            f"'failed', {_failed_sql(P.name_sql(tc.column), tc.rule, spark)})"
            for tc in checks
        )
        key = f"CAST({P.name_sql(ROW_KEYS[table])} AS STRING) AS row_key"
        long = df.selectExpr(key, f"inline(array({entries}))")
        parts.append(
            long.where("failed").select(
                F.lit(table).alias("table_name"), "column_name", "row_key", "raw_value"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_cast_failures(raw: dict[str, DataFrame], path: str) -> None:
    """Write the failing values to a Parquet table at ``path``, replacing earlier output."""
    cast_failures(raw).write.mode("overwrite").parquet(path)


def cast_failure_report(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Quarantine failing raw values, then return the per-column failure counts.

    Without ``quarantine_path`` the quarantine table goes to a fresh folder
    under the session's checkpoint root.
    """
    prepare_session(spark)
    require_raw_schema(spark, data_dir)
    raw = {t: read_raw(spark, data_dir, t) for t in ROW_KEYS}
    quarantine_cast_failures(raw, quarantine_path or scratch_dir(spark, "cast-quarantine"))
    return cast_failure_counts(raw)


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("expected", T.BooleanType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("actual_type", T.StringType(), True),
        T.StructField("type_ok", T.BooleanType(), True),
    ]
)


def schema_check_rows(actual: dict[str, T.StructType]) -> list[tuple]:
    """Expected-versus-actual rows for each table's columns (metadata only)."""
    rows = []
    for table, expected_schema in RAW_SCHEMAS.items():
        expected = {f.name: f.dataType for f in expected_schema.fields}
        present = {f.name: f.dataType for f in actual[table].fields} if table in actual else {}
        names = list(expected) + [n for n in present if n not in expected]
        for n in names:
            exp, pres = n in expected, n in present
            actual_type = present[n].simpleString() if pres else None
            ok = (actual_type == expected[n].simpleString()) if (exp and pres) else None
            rows.append((table, n, exp, pres, actual_type, ok))
    return rows


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per expected or found column of each raw table, with its stored type.

    Only the files' schemas are read, not their rows.
    """
    prepare_session(spark)
    actual = stored_schemas(spark, data_dir)
    return spark.createDataFrame(schema_check_rows(actual), _CHECK_SCHEMA)


def stored_schemas(spark: SparkSession, data_dir: str) -> dict[str, T.StructType]:
    """Stored schemas of the raw tables, read from file footers concurrently."""
    from concurrent.futures import ThreadPoolExecutor

    names = list(RAW_SCHEMAS)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        schemas = pool.map(lambda t: stored_schema(spark, data_dir, t), names)
        return dict(zip(names, schemas))


def require_raw_schema(spark: SparkSession, data_dir: str) -> None:
    """Stop before any processing when an expected raw column is missing or mistyped."""
    actual = stored_schemas(spark, data_dir)
    bad = [
        f"{t}.{c} ({'missing' if not pres else 'stored as ' + str(at)})"
        for t, c, exp, pres, at, ok in schema_check_rows(actual)
        if exp and ok is not True
    ]
    if bad:
        raise RawSchemaError("raw tables do not match their declared schemas: " + ", ".join(bad))

