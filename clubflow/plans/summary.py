"""Verdicts and people of the referral programme by club, source category and month, with all subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.plans.report import DEFAULT_AS_OF, validated_rows
from clubflow.plans.rules import VERDICT
from clubflow.plans.sql_equivalents import REFERRAL_REPORT_SQL
from clubflow.session import prepare_session

GROUPS = {"referrer_homeclub": "all_clubs", "referral_source_category": "all_sources", "referral_month": "all_months"}
PEOPLE = {"referral_id": "referrals", "referrer_id": "referrers", "referee_id": "referees"}


def _subsets(place: Column, types: dict[str, str]) -> Column:
    """``place`` as seen from every subset of the ``GROUPS``: left-out columns are NULL and flagged."""
    views = []
    for flags in product((False, True), repeat=len(GROUPS)):
        values = [(F.lit(None).cast(types[c]) if out else place[c]).alias(c) for c, out in zip(GROUPS, flags)]
        views.append(F.struct(*values, *[F.lit(out).alias(flag) for flag, out in zip(GROUPS.values(), flags)]))
    return F.array(*views)


def summary_of(rows: DataFrame) -> DataFrame:
    """Counts for every subset of the ``GROUPS`` of validated rows, down to the grand total.

    A column left out of a grouping is NULL and its flag is true; where the flag is
    false, NULL is a value like any other. Ids that name nobody are not counted.

    Each person is shuffled once, with the few places (values of ``GROUPS``) where
    they occur, and then counted once in every subset that has them. The rows
    themselves are counted by place in the same pass.
    """
    types = dict(rows.dtypes)
    place = F.struct(*GROUPS)
    nowhere = F.lit(None).cast(rows.select(place.alias("place")).dtypes[0][1])
    counted = [F.struct(F.lit("rows").alias("kind"), F.lit(None).cast("string").alias("id"), place.alias("at"))]
    for column in PEOPLE:
        counted.append(F.struct(F.lit(column).alias("kind"), P.present(column).alias("id"), nowhere.alias("at")))
    seen = (
        rows.select(place.alias("place"), VERDICT, F.inline(F.array(*counted)))
        .where("kind = 'rows' OR id IS NOT NULL")
        .groupBy("kind", "id", "at")
        .agg(F.collect_set("place").alias("places"), F.count("*").alias("n"), F.count_if(VERDICT).alias("valid"))
    )
    views = F.array_distinct(F.flatten(F.transform("places", lambda p: _subsets(p, types))))
    is_rows = F.col("kind") == "rows"
    return (
        seen.select("kind", "n", "valid", F.inline(views))
        .groupBy(*GROUPS, *GROUPS.values())
        .agg(
            F.sum(F.when(is_rows, F.col("n"))).alias("report_rows"),
            F.sum(F.when(is_rows, F.col("valid"))).alias("valid_rows"),
            *[F.count_if(F.col("kind") == column).alias(name) for column, name in PEOPLE.items()],
        )
    )


def referral_programme_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Report rows, valid ones and distinct people by club, source category and month, with subtotals."""
    prepare_session(spark)
    rows = validated_rows(
        spark, data_dir, as_of, columns=[*PEOPLE, "homeclub", "referral_source_category", "referral_at"]
    )
    month = F.date_format("referral_at", "yyyy-MM")
    return summary_of(rows.withColumnRenamed("homeclub", "referrer_homeclub").withColumn("referral_month", month))


def _people_sql(column: str) -> str:
    return rf"count(DISTINCT CASE WHEN lower(regexp_replace({column}, '^\s+|\s+$', '', 'g')) NOT IN ('', 'null') THEN {column} END)"


REFERRAL_PROGRAMME_SUMMARY_SQL = f"""
WITH r AS (SELECT *, strftime(referral_at, '%Y-%m') AS referral_month FROM ({REFERRAL_REPORT_SQL}) x)
SELECT referrer_homeclub, referral_source_category, referral_month,
       grouping(referrer_homeclub) = 1 AS all_clubs, grouping(referral_source_category) = 1 AS all_sources,
       grouping(referral_month) = 1 AS all_months, count(*) AS report_rows,
       count_if(is_business_logic_valid) AS valid_rows, {_people_sql('referral_id')} AS referrals,
       {_people_sql('referrer_id')} AS referrers, {_people_sql('referee_id')} AS referees
FROM r GROUP BY CUBE (referrer_homeclub, referral_source_category, referral_month) HAVING count(*) > 0
"""
