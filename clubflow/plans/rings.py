"""Referral rings: groups of members linked by referring one another.

Members are the distinct ``user_id`` values of the member table. A referral
whose referrer and referee are both members, and differ, links the two;
direction and repeats are ignored. Rings are the connected groups of linked
members, found to the end however long the chains, and are candidates for
referral fraud.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.operators.components import connected_components
from clubflow.session import prepare_session
from clubflow.sources.raw import read_raw


def member_links(referrals: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct undirected member pairs ``(a, b)`` with ``a < b`` linked by a referral.

    Pairs are deduplicated before the member checks, so the repeated pairs of a
    busy referrer cost one row each in the joins.
    """
    r, e = F.col("referrer_id"), F.col("referee_id")
    pairs = (
        referrals.where(r.isNotNull() & e.isNotNull() & (r != e))
        .select(F.least(r, e).alias("a"), F.greatest(r, e).alias("b"))
        .distinct()
    )
    ids = members.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    pairs = pairs.join(ids.withColumnRenamed("user_id", "a"), "a", "left_semi")
    return pairs.join(ids.withColumnRenamed("user_id", "b"), "b", "left_semi").select("a", "b")


def rings_of(referrals: DataFrame, members: DataFrame) -> DataFrame:
    """Rings of two or more members from referral rows and member ids."""
    comps = connected_components(member_links(referrals, members), "a", "b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("member_id"), F.col("component").alias("ring_id"), "ring_size"
    )


def referral_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member in a ring of two or more: member, ring (smallest member id), size."""
    prepare_session(spark)
    refs = read_raw(spark, data_dir, "user_referrals").select("referrer_id", "referee_id")
    members = read_raw(spark, data_dir, "user_logs").select("user_id")
    return rings_of(refs, members)
