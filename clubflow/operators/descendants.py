"""How many others hang below each node, over all levels, when every node has at most one parent.

Links can be arbitrarily long chains and may end in circles, so levels are not
walked one by one. Pointers double: after r rounds a node points 2^r steps up,
and has the sums over all nodes less than 2^r steps below it. A chain of a
million takes twenty rounds, and no list of all ancestors is ever built.

A node on a circle has everybody else of its group below it. Circles are found
by doubling alone: once the nodes that pointers still reach no longer get
fewer, exactly the circles are left. Each is then put in order, which gives the
longest way around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubflow.operators.lookup import reshuffled
from clubflow.session import checkpoint_root


def _circle_nodes(parents: DataFrame) -> DataFrame | None:
    """Nodes (``on``) that are their own ancestors; None if there are none."""
    up, reached = parents, None
    while True:
        ends = up.select("parent").distinct()
        still = ends.count()
        if not still:
            return None
        if still == reached:
            return ends.withColumnRenamed("parent", "on").checkpoint()
        reached = still
        further = up.select(F.col("node").alias("from"), F.col("parent").alias("to"))
        up = up.join(further, reshuffled(F.col("parent"), F.col("from"))).select("node", F.col("to").alias("parent")).checkpoint()


def _circles(parents: DataFrame, on_circle: DataFrame) -> DataFrame:
    """Nodes on circles with the smallest of their circle (``leader``), the steps up to it, and the circle's length."""
    circle = parents.join(on_circle, F.col("node") == F.col("on"), "left_semi")
    found = circle.select("node", "parent", F.struct(F.col("node").alias("leader"), F.lit(0).cast("long").alias("steps")).alias("best"))
    span = 1
    while True:
        ahead = found.select(F.col("node").alias("from"), F.col("parent").alias("to"), F.col("best").alias("next"))
        further = F.struct(F.col("next.leader").alias("leader"), (F.col("next.steps") + span).alias("steps"))
        best = F.least("best", further)
        doubled = found.join(ahead, F.col("parent") == F.col("from")).select(
            "node", F.col("to").alias("parent"), best.alias("best"), (best != F.col("best")).alias("changed")
        )
        doubled = doubled.checkpoint()
        span *= 2
        if doubled.where("changed").isEmpty():
            return found.select("node", "best.leader", "best.steps")
        found = doubled.drop("changed")


def descendants(parents: DataFrame) -> DataFrame:
    """One row per node that has others below it, from distinct ``node`` with its one ``parent``.

    Returns ``node``, ``n_direct`` (nodes whose parent it is), ``n_all`` (nodes
    that reach it going up), ``levels`` (the most steps any of these takes) and
    ``in_circle``. A way up ends before it meets a node again.
    """
    checkpoint_root(parents.sparkSession)
    parents = parents.select("node", "parent").checkpoint()
    direct = parents.groupBy("parent").agg(F.count("*").alias("n_direct")).withColumnRenamed("parent", "of")
    on_circle = _circle_nodes(parents)

    # Circles are cut: their nodes become the roots of what hangs on them.
    links = parents if on_circle is None else parents.join(on_circle, F.col("node") == F.col("on"), "left_anti")
    nodes = parents.select("node").unionByName(parents.select(F.col("parent").alias("node"))).distinct()
    links = links.select(F.col("node").alias("from"), "parent")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    sums = nodes.join(links, F.col("node") == F.col("from"), "left").select(
        "node", "parent", one.alias("n"), zero.alias("levels")
    )
    sums, step = sums.checkpoint(), 1
    while not sums.where("parent IS NOT NULL").isEmpty():
        up = sums.where("parent IS NOT NULL")
        below = up.groupBy(F.col("parent").alias("of")).agg(F.sum("n").alias("more"), F.max("levels").alias("deeper"))
        ahead = up.select(F.col("node").alias("from"), F.col("parent").alias("to"))
        sums = (
            sums.join(below, F.col("node") == F.col("of"), "left")
            .join(ahead, reshuffled(F.col("parent"), F.col("from")), "left")
            .select(
                "node",
                F.col("to").alias("parent"),
                (F.col("n") + F.coalesce("more", zero)).alias("n"),
                F.greatest("levels", F.col("deeper") + step).alias("levels"),
            )
            .checkpoint()
        )
        step *= 2

    found = sums.join(direct, F.col("node") == F.col("of")).select("node", "n_direct", "n", "levels")
    if on_circle is None:
        return found.select("node", "n_direct", (F.col("n") - 1).alias("n_all"), "levels", F.lit(False).alias("in_circle"))

    circles = _circles(parents, on_circle).select(F.col("node").alias("on"), "leader", "steps")
    around = found.join(circles, F.col("node") == F.col("on"))
    circle = Window.partitionBy("leader")
    order, reach = circle.orderBy("steps"), F.col("levels") + F.col("steps")
    # Who is further from the leader comes up directly, the others pass the leader first.
    behind = F.max(reach).over(order.rowsBetween(0, Window.unboundedFollowing))
    ahead = F.max(reach).over(order.rowsBetween(Window.unboundedPreceding, -1)) + F.count("*").over(circle)
    around = around.select(
        "node",
        "n_direct",
        (F.sum("n").over(circle) - 1).alias("n_all"),
        (F.greatest(behind, ahead) - F.col("steps")).alias("levels"),
        F.lit(True).alias("in_circle"),
    )
    rest = found.join(on_circle, F.col("node") == F.col("on"), "left_anti")
    rest = rest.select("node", "n_direct", (F.col("n") - 1).alias("n_all"), "levels", F.lit(False).alias("in_circle"))
    return rest.unionByName(around)
