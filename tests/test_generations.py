"""Sums over all levels against walking up from every node."""

from __future__ import annotations

import random

import pytest

from clubflow.operators.descendants import descendants


def by_walking(parents):
    below, direct = {}, {}
    for node, parent in parents.items():
        direct[parent] = direct.get(parent, 0) + 1
        met, steps = {node}, 0
        while node in parents and parents[node] not in met:
            node, steps = parents[node], steps + 1
            met.add(node)
            below.setdefault(node, []).append(steps)
    ancestors_of_own_parent = set()
    for node in below:
        up, met = parents.get(node), set()
        while up is not None and up not in met:
            met.add(up)
            up = parents.get(up)
        if node in met:
            ancestors_of_own_parent.add(node)
    return {(n, direct[n], len(s), max(s), n in ancestors_of_own_parent) for n, s in below.items()}


CHAIN = {i: i + 1 for i in range(37)}
CIRCLES = {1: 2, 2: 1, 10: 11, 11: 12, 12: 13, 13: 14, 14: 10, 20: 12, 21: 20, 22: 21, 23: 10, 30: 31, 31: 32}
_RNG = random.Random(5)
MIXED = {i: p for i in range(150) if (p := _RNG.randrange(160)) != i}


@pytest.mark.parametrize("parents", [CHAIN, CIRCLES, MIXED, {}], ids=["chain", "circles", "mixed", "empty"])
def test_descendants_match_walking_up(spark, parents):
    rows = spark.createDataFrame(list(parents.items()), "node long, parent long")
    got = list(map(tuple, descendants(rows).collect()))
    assert len(got) == len(set(got)) and set(got) == by_walking(parents)
