"""Top-k search and source mixing against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
from conftest import DOC_SCHEMA
from pyspark.sql import functions as F

from clubflow.llm import mixing, topk


def test_top_k_matches_brute_force(spark, small_dir, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 64)
    rng = np.random.default_rng(1)
    made = [(i, (rng.integers(-3, 3, 4) / 8).tolist()) for i in range(300)]  # many ties
    made += [(20, made[20][1]), (None, [0.5] * 4), (400, None), (420, [float("nan")] * 4), (440, [None, 1.0, 1.0, 1.0])]
    made += [(460, [1.0, 2.0]), (461, [3.0, -1.0]), (480, [1e9, 1e9, 0.0, -1e9]), (500, [1e7] * 5), (501, [1e7] * 5), (502, [])]
    table = [tuple(r)[:2] for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    for rows in (made, table):
        usable = [
            (i, [math.floor(64 * x) for x in v])
            for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
        ]
        want = []
        for n, (i, v) in enumerate(usable):
            if i % 20 == 0:
                scores = [
                    (-sum(a * b for a, b in zip(v, w)), j)
                    for m, (j, w) in enumerate(usable)
                    if m != n and len(w) == len(v)
                ]
                want += [(i, r + 1, j, -s) for r, (s, j) in enumerate(sorted(scores)[:20])]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = topk.top_k(frame, F.col("vec_id") % 20 == 0).collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_top_k_never_broadcasts_queries_repeated_for_each_block(spark, monkeypatch):
    plans, store = [], topk.written

    def noted(df, name):
        if name == "topk-best":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(topk, "BLOCK", 64)
    monkeypatch.setattr(topk, "written", noted)
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    assert topk.top_k(vectors, F.col("vec_id") % 20 == 0).count() == 200
    assert plans
    for plan in plans:
        assert re.search(r"SortMergeJoin \[dims#\d+, block#\d+\]", plan)


def test_top_k_of_an_empty_table(spark):
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>, block int"), F.lit(True)).count() == 0


def targets_by_hand(sizes):
    """Shares by weight, each at most three times its size, computed in fractions."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while len(capped) < len(names):
        left = total - sum(3 * sizes[s] for s in capped)
        share = Fraction(left, sum(weights[s] for s in names if s not in capped))
        over = {s for s in names if s not in capped and share * weights[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in capped else share * weights[s] for s in names}
        capped |= over
    return {s: 3 * sizes[s] for s in names}


def test_mix_meets_its_targets(spark, small_dir, odd_docs):
    uneven = [(i, "w " * (1 + i % 7), "en", f"s{i % 40 if i % 3 else 0:02}", 1) for i in range(900)]
    for rows in (odd_docs, uneven, [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]):
        got = mixing.mix(spark.createDataFrame(rows, DOC_SCHEMA).repartition(3)).collect()
        again = mixing.mix(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, again))
        assert len(got) == len(rows)
        sizes, taken = defaultdict(int), defaultdict(int)
        for r in rows:
            sizes[r[3]] += len((r[1] or "").encode().split())
        targets = targets_by_hand(sizes)
        for r in got:
            taken[r.source] += r.taken
            assert r.source_size == sizes[r.source]
            assert math.isclose(r.target, targets[r.source], abs_tol=1e-6)
            assert 0 <= r.taken <= 3 * r.size
        assert all(abs(taken[s] - targets[s]) <= 0.5 + 1e-6 for s in sizes)


def test_mix_of_an_empty_table_and_of_clashing_columns(spark):
    schema = "doc_id long, text string, source string, size int, slice int, target string, weight int"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    row = mixing.mix(spark.createDataFrame([(1, "a b", "s", 9, 9, "t", 9)], schema)).first()
    assert (row.size, row.taken, row.target) == (2, 2, 2.0)
