"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from conftest import DOC_SCHEMA

from clubflow.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return Counter(WORD.findall((text or "").translate(LOWER)))


def ranked_by_hand(docs, items, k):
    held = [(doc_id, words_of(text)) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in df.items()}
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(n_words, 1)
            score = sum(
                n * weight[w] * (10**9 * counts[w] // (1000 * counts[w] + 12 * m))
                for w, n in words_of(text).items()
                if counts[w]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [
            (item_id, n, None if no_id else doc_id, -score)
            for n, (score, no_id, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(out, key=str)


@pytest.mark.parametrize("docs_per_block", [7, 8192])
def test_ranked_matches_scoring_every_document(spark, small_dir, odd_docs, monkeypatch, docs_per_block):
    monkeypatch.setattr(lexical_search, "DOCS_PER_BLOCK", docs_per_block)
    made = [(1, "w1 W2 w3 w3 w29 end"), (2, None), (3, "..."), (4, "line x number x x"), (5, "Ärger \U0001f600 w1 w2"),
            (None, "one two three"), (6, "nothing-matches"), (7, "w1 w2 w3 w4 one")]
    docs = spark.createDataFrame(odd_docs, DOC_SCHEMA)
    items = spark.createDataFrame([(i, t, 0) for i, t in made + made[:1]], "item_id long, text string, score int")
    got = lexical_search.ranked(docs, items, 4).collect()
    assert sorted(map(tuple, got), key=str) == ranked_by_hand([r[:2] for r in odd_docs], made, 4)

    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    got = lexical_search.ranked(docs, items).collect()
    want = ranked_by_hand(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 20)
    assert sorted(map(tuple, got), key=str) == want


def test_items_in_several_passes(spark, odd_docs, monkeypatch):
    docs = spark.createDataFrame(odd_docs, DOC_SCHEMA)
    items = spark.createDataFrame([(i, f"w{i} w{i + 1} line") for i in range(20)], "item_id long, text string")
    once = lexical_search.ranked(docs, items).collect()
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 100)
    assert sorted(lexical_search.ranked(docs, items).collect()) == sorted(once)


def test_empty_tables(spark, odd_docs):
    docs = spark.createDataFrame(odd_docs, DOC_SCHEMA)
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.ranked(docs.limit(0), items).count() == 0
    assert lexical_search.ranked(docs, items.limit(0)).count() == 0
    assert lexical_search.ranked(docs.where("text is null"), items).count() == 0
