"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) needs O(log^2 n) rounds, however long the chains in the
graph, and each round is two grouped minimums and two joins: no group is ever
collected, so a node with millions of neighbours is handled by partial
aggregation and, in the joins, by adaptive skew splitting.

Edges are kept oriented from the larger node id to the smaller one. The loop
stops when every edge points at a root and no node has two parents, i.e. each
component is a star around its smallest node. Each round's edges are
checkpointed to the session's checkpoint folder, so lineage stays short and a
lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubflow.operators.lookup import reshuffled
from clubflow.session import checkpoint_root


def _oriented(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (v, p) pairs with p < v; self-loops and NULL ends dropped."""
    x, y = F.col(a), F.col(b)
    return (
        edges.where(x.isNotNull() & y.isNotNull() & (x != y))
        .select(F.greatest(x, y).alias("v"), F.least(x, y).alias("p"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    adj = e.select(F.col("v").alias("u"), F.col("p").alias("w")).unionByName(
        e.select(F.col("p").alias("u"), F.col("v").alias("w"))
    )
    mins = adj.groupBy("u").agg(F.min("w").alias("mw"))
    mins = mins.select(F.col("u").alias("hub"), F.least(F.col("u"), F.col("mw")).alias("m"))
    return (
        adj.join(mins, reshuffled(F.col("u"), F.col("hub")))
        .where(F.col("w") > F.col("u"))
        .select(F.col("w").alias("v"), F.col("m").alias("p"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("v").agg(F.min("p").alias("m")).withColumnRenamed("v", "hub")
    spokes = (
        e.join(mins, reshuffled(F.col("v"), F.col("hub")))
        .where(F.col("p") != F.col("m"))
        .select(F.col("p").alias("v"), F.col("m").alias("p"))
    )
    return spokes.unionByName(mins.select(F.col("hub").alias("v"), F.col("m").alias("p"))).distinct()


def _violations(e: DataFrame) -> int:
    """1 if some edge's parent has a parent or some node has two parents, else 0 (one job)."""
    children = e.select(F.col("v").alias("p")).distinct()
    chained = e.join(children, "p", "left_semi").select("v")
    forked = e.groupBy("v").count().where(F.col("count") > 1).select("v")
    return chained.unionByName(forked).limit(1).count()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with at least one edge.

    ``component`` is the smallest node id of the node's component under the
    column type's ordering (plain text order for strings).
    """
    checkpoint_root(edges.sparkSession)
    e = _oriented(edges, a, b).checkpoint(eager=True)
    while _violations(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    roots = e.select(F.col("p").alias("node"), F.col("p").alias("component")).distinct()
    return e.select(F.col("v").alias("node"), F.col("p").alias("component")).unionByName(roots)
