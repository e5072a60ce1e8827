"""Operators against brute force on random small inputs with NULLs, ties and repeats."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clubflow.operators.latest import latest_per_key
from clubflow.operators.lookup import guarded_left_join, reshuffled
from clubflow.session import prepare_session

KEYS = st.sampled_from(["a", "b", "c", "null", None])
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)), max_size=25)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = collections.Counter(tuple(r) for r in latest_per_key(df, "k", ["t", "id"]).collect())
    best = {}
    for k, t, i in rows:
        rank = (t is not None, t if t is not None else -1, i)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, t, i))
    assert got == collections.Counter(v for _, v in best.values())


@SLOW
@given(left=st.lists(st.tuples(st.integers(0, 9), KEYS, st.sampled_from(["Lead", "lead", None, "x"])), max_size=20),
       right=st.lists(st.tuples(KEYS, st.integers(0, 3)), max_size=10))
def test_guarded_left_join_equals_plain_left_join(spark, left, right):
    lf = spark.createDataFrame(left, "rid int, key string, src string")
    rt = spark.createDataFrame(right, "rkey string, v int")
    guard = lf["src"] == F.lit("Lead")
    got = guarded_left_join(lf, rt, guard, lf["key"] == rt["rkey"])
    plain = lf.join(rt, guard & (lf["key"] == rt["rkey"]), "left")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, plain.collect()))


def test_hot_key_join_shuffles_both_sides_even_after_grouping(spark):
    left = spark.range(100).selectExpr("id % 3 as k", "id")
    right = left.groupBy("k").count().withColumnRenamed("k", "of")
    joined = left.hint("merge").join(right, reshuffled(left["k"], right["of"]), "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    # One shuffle for the grouping and one for each side of the join.
    assert plan.count("Exchange hashpartitioning") == 3
    assert joined.count() == 100


def test_frequent_key_is_split_before_one_task_reads_hundreds_of_megabytes(spark):
    prepare_session(spark)
    # Made-up payments: half have the text null as their id, about 75 MB in one of the tasks.
    left = spark.range(0, 2_400_000, 1, 8).selectExpr("if(id % 2 = 0, 'null', sha2(string(id), 256)) as k", "sha2(string(-id), 256) as v")
    right = spark.range(1000).selectExpr("sha2(string(id), 256) as of")
    joined = left.hint("merge").join(right, left["k"] == right["of"], "left").select(F.count("v"), F.count("of"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert joined.collect() == [(2_400_000, 500)]
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
