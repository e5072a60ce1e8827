"""How many people each referrer brought in over all levels.

Whoever refers people who refer others in turn is worth more to the club than
the direct referrals show. A person counts for the referrer of their earliest
referral, and through that one for everybody further up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.operators.descendants import descendants
from clubflow.plans.cleaning import clean_table
from clubflow.plans.sql_equivalents import CLEAN_USER_REFERRALS_SQL
from clubflow.session import prepare_session
from clubflow.sources.raw import read_raw


def parents_of(referrals: DataFrame) -> DataFrame:
    """Each referee (``node``) with the referrer of their earliest typed referral (``parent``).

    Referrals without a readable time come last; equal times go by referral id.
    """
    people = referrals.select(
        P.present("referee_id").alias("node"), P.present("referrer_id").alias("parent"), "referral_at", "referral_id"
    ).where("node != parent")
    place = F.struct(F.col("referral_at").isNull(), "referral_at", "referral_id")
    return people.groupBy("node").agg(F.min_by("parent", place).alias("parent"))


def referral_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """People brought in by each referrer: directly, over all levels, and how many levels there are."""
    prepare_session(spark)
    referrals = clean_table(read_raw(spark, data_dir, "user_referrals"), "user_referrals")
    return descendants(parents_of(referrals)).select(
        F.col("node").alias("referrer_id"),
        F.col("n_direct").alias("direct_referees"),
        F.col("n_all").alias("all_referees"),
        F.col("levels").alias("generations"),
        "in_circle",
    )


REFERRAL_GENERATIONS_SQL = rf"""
WITH RECURSIVE parents AS (
  SELECT referee_id AS node, arg_min(referrer_id, (referral_at IS NULL, coalesce(referral_at, TIMESTAMP '1970-01-01'), referral_id)) AS parent
  FROM ({CLEAN_USER_REFERRALS_SQL}) c
  WHERE referee_id <> referrer_id AND lower(trim(referee_id)) NOT IN ('', 'null') AND lower(trim(referrer_id)) NOT IN ('', 'null')
  GROUP BY referee_id),
ways AS (
  SELECT node, parent AS top, [node, parent] AS met FROM parents
  UNION ALL
  SELECT w.node, p.parent, list_append(w.met, p.parent) FROM ways w JOIN parents p ON w.top = p.node
  WHERE NOT list_contains(w.met, p.parent))
SELECT top AS referrer_id, count_if(len(met) = 2) AS direct_referees, count(*) AS all_referees,
       max(len(met) - 1) AS generations,
       coalesce(bool_or(node = (SELECT parent FROM parents q WHERE q.node = top)), FALSE) AS in_circle
FROM ways GROUP BY top
"""
