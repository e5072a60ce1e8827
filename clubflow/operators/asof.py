"""As-of join: the state that was current at each event.

The event and the state rows of a key meet in one ordered pass instead of a
range join, which would compare every event with every earlier state. Keys are
cut into time slices first, so that a key with very many rows is spread over
many tasks; the last state of each slice is handed on to the slices after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubflow.operators.lookup import reshuffled

# Length of a time slice.
SLICE_SECONDS = 86_400


def as_of_join(events: DataFrame, states: DataFrame, key: str, at: str, tie_break: str) -> DataFrame:
    """``events`` with ``state``, the newest row of ``states`` not after the event, and ``n_states``, how many there are.

    ``state`` is a struct, NULL if there is none.
    Both sides have ``key`` and the instant ``at``; of states with equal times
    the one with the greatest ``tie_break`` counts. Events and states without a
    key or a time match nothing; such events are kept.
    """
    time_slice = F.expr(f"unix_seconds({at}) DIV {SLICE_SECONDS}").alias("slice")
    state = F.struct(F.col(at).alias("at"), F.col(tie_break).alias("tie"), F.struct(*states.columns).alias("row"))
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    held = states.where(usable).select(F.col(key).alias("of"), time_slice, F.col(at).alias("at"), state.alias("state"))
    asked = events.where(usable).select(
        F.col(key).alias("of"), time_slice, F.col(at).alias("at"), F.struct(*events.columns).alias("event")
    )

    # The newest state of each slice, seen from the next slice that has rows.
    newest = held.groupBy("of", "slice").agg(F.max("state").alias("newest"), F.count("*").alias("n"))
    needed = newest.unionByName(asked.select("of", "slice").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        needed.groupBy("of", "slice")
        .agg(F.max("newest").alias("newest"), F.sum("n").alias("n"))
        .select(
            F.col("of").alias("to"),
            F.col("slice").alias("to_slice"),
            F.last("newest", ignorenulls=True).over(earlier).alias("before"),
            F.sum("n").over(earlier).alias("n_before"),
        )
        .where("before IS NOT NULL")
    )

    # Within a slice, states come before events of the same time.
    together = held.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("of", "slice").orderBy("at", F.col("event").isNotNull(), "state.tie")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    seen = {"seen": F.last("state", ignorenulls=True).over(so_far), "n_seen": F.count("state").over(so_far)}
    found = together.withColumns(seen).where("event IS NOT NULL")
    same = reshuffled(F.col("of"), F.col("to")) & (F.col("slice") == F.col("to_slice"))
    n_states = (F.col("n_seen") + F.coalesce("n_before", F.lit(0))).alias("n_states")
    matched = found.join(handed_on, same, "left").select("event.*", F.coalesce("seen", "before")["row"].alias("state"), n_states)
    return matched.unionByName(events.where(~usable), allowMissingColumns=True)
