"""Members who seem to be registered under several ids, by equal or nearly equal names.

Rewards are for new memberships only, so a second registration is worth a look.
Members are counted by name and club first. Names are then compared with each
other, not members: a name that a third of all members share is one row, and
no pair of members is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.operators.lookup import reshuffled
from clubflow.operators.similar import one_edit_apart
from clubflow.plans.snapshots import latest_membership
from clubflow.plans.sql_equivalents import LATEST_MEMBERSHIP_SQL


def duplicates_of(members: DataFrame) -> DataFrame:
    """Members with a similar other member, from one row per member (``user_id``, ``name``, ``homeclub``).

    Names are compared in lower case, each run of white space as one space, and
    are similar when equal or one edit apart. Members without a name are left out.
    """
    squeezed = F.expr(f"regexp_replace({P.strip_ws_sql('lower(name)')}, {P.lit_sql(P.SPACES)}, ' ')")
    rows = members.where(P.present("name").isNotNull()).select(
        "user_id", squeezed.alias("name"), P.present("homeclub").alias("club")
    )
    # The two smallest ids of each name: a member's closest namesake is the first, or the second for the first itself.
    place = F.row_number().over(Window.partitionBy("name").orderBy("user_id"))
    two = rows.withColumn("place", place).where("place <= 2").groupBy("name")
    firsts = two.agg(F.min("user_id").alias("first"), F.max(F.when(F.col("place") == 2, F.col("user_id"))).alias("second"))
    names = rows.groupBy("name").agg(F.count("*").alias("n")).join(firsts, "name")
    clubs = rows.where("club IS NOT NULL").groupBy("name", "club").agg(F.count("*").alias("n"))

    near = one_edit_apart(names, "name")
    near_names = (
        near.join(names, F.col("b") == F.col("name"))
        .groupBy("a")
        .agg(F.sum("n").alias("n_near"), F.min("first").alias("nearest"))
    )
    near_clubs = near.join(clubs, F.col("b") == F.col("name")).select(F.col("a").alias("name"), "club", "n")
    same_club = clubs.unionByName(near_clubs).groupBy(F.col("name").alias("club_of"), F.col("club").alias("in_club"))
    same_club = same_club.agg(F.sum("n").alias("n_club"))
    similar = names.join(near_names, F.col("name") == F.col("a"), "left").where("n > 1 OR n_near > 0")
    similar = similar.select(F.col("name").alias("of"), "n", "first", "second", "n_near", "nearest")

    namesake = F.when(F.col("user_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    in_club = reshuffled(F.col("name"), F.col("club_of")) & (F.col("club") == F.col("in_club"))
    return (
        rows.join(similar, reshuffled(F.col("name"), F.col("of")))
        .join(same_club, in_club, "left")
        .select(
            "user_id",
            (F.col("n") - 1).alias("same_name_members"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("near_name_members"),
            F.coalesce(F.col("n_club") - 1, F.lit(0)).cast("long").alias("same_club_members"),
            F.coalesce(namesake, "nearest").alias("closest_user_id"),
        )
    )


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who seem to be registered under several ids, with the closest other id."""
    return duplicates_of(latest_membership(spark, data_dir))


DUPLICATE_MEMBERS_SQL = rf"""
WITH m AS (SELECT user_id, homeclub, regexp_replace(regexp_replace(lower(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name
           FROM ({LATEST_MEMBERSHIP_SQL}) u),
     p AS (SELECT a.user_id, b.user_id AS other, a.name = b.name AS same,
                  a.homeclub = b.homeclub AND lower(trim(a.homeclub)) NOT IN ('', 'null') AS club
           FROM m a JOIN m b ON a.user_id <> b.user_id AND abs(length(a.name) - length(b.name)) <= 1
            AND levenshtein(a.name, b.name) <= 1
           WHERE a.name NOT IN ('', 'null') AND b.name NOT IN ('', 'null'))
SELECT user_id, count_if(same) AS same_name_members, count_if(NOT same) AS near_name_members,
       count_if(club) AS same_club_members,
       coalesce(min(other) FILTER (same), min(other)) AS closest_user_id
FROM p GROUP BY user_id
"""
