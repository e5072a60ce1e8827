"""Piece segmentation against a public implementation, and exact round trips."""

from __future__ import annotations

import math
import random
import re

import pytest
import sentencepiece
from conftest import DOC_SCHEMA

from clubflow.llm import piece_encoding, pieces, token_counts

# Made-up texts with spaces, line breaks, markers, control characters and characters outside the vocabulary.
TEXTS = [
    "", " ", "  ", "a", " a", "a ", "Hello  world\n\nfoo ", "\n", "\n a\n", "tab\tand\x00nul", "Ärger über Öl \U0001f600\U0001f600!",
    "日本語のテキスト mixed", "x" * 500, "aaaa bbbb" * 40, "́combining", "1234567890 12,345.67", "​﻿", "the " * 100,
]


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_pieces(spark, pieces.default_model_path())


@pytest.fixture(scope="module")
def reference():
    """The same pieces and scores in a unigram model: a later field of the file overrides the model type."""
    with open(pieces.default_model_path(), "rb") as file:
        return sentencepiece.SentencePieceProcessor(model_proto=file.read() + b"\x12\x02\x18\x01")


def score(model, ids):
    return sum(model.scores[i] for i in ids)


def test_trie_holds_exactly_its_keys():
    rng = random.Random(5)
    keys = {"".join(rng.choices("abcdé▁", k=rng.randint(1, 6))): i for i in range(500)}
    trie = pieces.DoubleArrayTrie(keys)

    def lookup(word):
        state = 0
        for c in word:
            state = trie.step(state, c)
            if state < 0:
                return -1
        return trie.values[state]

    assert all(lookup(k) == v for k, v in keys.items())
    others = {"".join(rng.choices("abcdéz", k=rng.randint(1, 7))) for _ in range(2000)} - keys.keys()
    assert all(lookup(k) == -1 for k in others)


def test_words_match_the_public_library(spark, small_dir, model, reference):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if r.text]
    words = sorted({w for text in texts for w in re.split("[ \n]", text)[:500] if 0 < len(w) < 20})
    assert len(words) > 2000
    for word in words:
        # The library's list of best segmentations comes from its exact search.
        best = reference.nbest_encode(word, nbest_size=2)[0]
        got = [i for w in model.words(word) for i in model.segment(w)]
        assert got == best or math.isclose(score(model, got), score(model, best)), word


def test_no_segmentation_scores_below_the_public_library(spark, small_dir, model, reference):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if r.text]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = {r.doc_id: r.ids for r in piece_encoding.encode(docs, model).collect()}
    for i, text in enumerate(texts):
        assert score(model, encoded[i]) >= score(model, reference.encode(text)), text[:80]
        assert reference.decode(encoded[i]) == text


def test_round_trip_and_counts(spark, small_dir, model):
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "en", "s", 1), (99, None, "en", "s", 1)]
    for docs in (spark.createDataFrame(rows, DOC_SCHEMA), spark.read.parquet(f"{small_dir}/documents.parquet")):
        encoded = piece_encoding.encode(docs, model)
        back = piece_encoding.decode(encoded, model)
        assert {r.restored for r in piece_encoding.encode_checked(docs, model).collect()} <= {True, None}
        assert sorted(map(repr, back.collect())) == sorted(map(repr, docs.select("doc_id", "text").collect()))
        lengths = [(r.doc_id, len(r.ids or [])) for r in encoded.collect()]
        counts = [(r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()]
        assert sorted(map(repr, counts)) == sorted(map(repr, lengths))


def test_shared_prefixes_do_not_change_counts(model):
    words = {"▁" + w for w in ("in", "inter", "internal", "international", "interns", "i", "", "\U0001f600x", "\U0001f600")}
    assert token_counts.terminal_counts(words, model) == {w: len(model.segment(w)) for w in words}


def test_empty_table_and_clashing_columns(spark, model):
    for rows in ([], [(1, "a", "x", 3)]):
        docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
        assert piece_encoding.encode(docs, model).count() == len(rows)
        assert token_counts.count_tokens(docs, model).count() == len(rows)
