"""Referral rings against a union-find brute force."""

from __future__ import annotations

import random

from clubflow.plans.rings import rings_of


def brute_rings(pairs, members):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ms = set(members)
    for a, b in pairs:
        if a in ms and b in ms and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {(x, min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


def run(spark, pairs, members):
    refs = spark.createDataFrame(pairs, "referrer_id string, referee_id string")
    mem = spark.createDataFrame([(m,) for m in members], "user_id string")
    return {tuple(r) for r in rings_of(refs, mem).collect()}


def test_random_graph(spark):
    rnd = random.Random(7)
    members = [f"m{i:03d}" for i in range(120)]
    pairs = [(rnd.choice(members), rnd.choice(members)) for _ in range(90)]
    pairs += [("m001", "outsider"), (None, "m002"), ("m003", "m003"), ("m004", "m005"),
              ("m005", "m004")]
    assert run(spark, pairs, members) == brute_rings([p for p in pairs if None not in p], members)


def test_long_chain_and_hub(spark):
    members = [f"c{i:03d}" for i in range(150)] + [f"h{i:02d}" for i in range(40)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(149)]
    random.Random(3).shuffle(chain)
    hub = [("h00", f"h{i:02d}") for i in range(1, 40)] * 3
    pairs = chain + hub
    got = run(spark, pairs, members)
    assert got == brute_rings(pairs, members)
    assert {r[2] for r in got} == {150, 40}
