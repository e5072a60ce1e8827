"""Deduplication operators against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from conftest import DOC_SCHEMA
from pyspark.sql import functions as F

from clubflow.llm import embedding_dedup, line_dedup, mixing, passage_dedup, queries, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 1 << 62  # sorts rows without an id after all others


def table_rows(spark, folder, name):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def components(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    return [find(x) for x in range(n)]


def passages_by_hand(rows, length=20):
    words = [WORD.findall(r[1] or "") for r in rows]
    first = {}
    for r, ws in zip(rows, words):
        for s in range(len(ws) - length + 1):
            place = (LAST if r[0] is None else r[0], s)
            key = tuple(ws[s : s + length])
            first[key] = min(first.get(key, place), place)
    out = []
    for r, ws in zip(rows, words):
        gone = set()
        for s in range(len(ws) - length + 1):
            if first[tuple(ws[s : s + length])] < (LAST if r[0] is None else r[0], s):
                gone.update(range(s, s + length))
        kept = " ".join(w for i, w in enumerate(ws) if i not in gone)
        out.append((r[0], len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def simhash_by_hand(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


@pytest.mark.parametrize("length", [1, 2, 3, 7, 20])
def test_window_hashes_agree_for_equal_windows_only(length):
    words = [bytes([97 + i % 5]) for i in range(60)] + [b"z"] + [bytes([97 + i % 5]) for i in range(60)]
    hashes = passage_dedup.window_hashes(words, length)
    windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes.tolist(), windows))) == len(set(windows)) == len(set(hashes.tolist()))


def test_passages_match_brute_force(spark, small_dir, odd_docs):
    for rows in (odd_docs, table_rows(spark, small_dir, "documents")):
        docs = spark.createDataFrame(rows, DOC_SCHEMA)
        got = passage_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept").collect()
        got = [(r[0], r[1], r[2], hashlib.sha256(r[3].encode()).hexdigest()) for r in got]
        assert ordered(got) == ordered(passages_by_hand(rows))


def test_windows_marked_early_spread_over_all_buckets():
    n_docs, n_windows, buckets = 500, 40, 64
    copies = [
        (np.arange(n_windows, dtype=np.uint64), np.full(n_windows, 64 * doc), np.full(n_windows, 7, np.int32),
         np.arange(n_windows, dtype=np.int32), np.zeros(n_windows, np.uint8))
        for doc in range(n_docs)
    ]
    sent = defaultdict(int)
    for batch in passage_dedup._bundle(copies, buckets):
        for row in batch.to_pylist():
            sent[row["bucket"]] += len(row["starts"]) // 4
    assert sum(sent.values()) == n_docs * n_windows
    assert max(sent.values()) < 4 * n_docs * n_windows / buckets


def test_removed_passages_are_maximal_intervals(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, passage), (2, f"a {passage} b {passage}")], "doc_id long, text string")
    got = {r.doc_id: r.removed for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert got == {1: [], 2: [[1, 26], [27, 52]]}


def test_fingerprint_index_is_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    plan = simhash.linked_fingerprints(prints, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_many_documents_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "d e f")], "doc_id long, text string")
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_simhash_matches_brute_force(spark, small_dir, odd_docs):
    for rows in (odd_docs, table_rows(spark, small_dir, "documents")):
        got = simhash.near_duplicates(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
        prints = [simhash_by_hand(r[1]) for r in rows]
        links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
        smallest = defaultdict(lambda: LAST)
        groups = components(len(rows), links)
        for r, g in zip(rows, groups):
            smallest[g] = min(smallest[g], LAST if r[0] is None else r[0])
        want = [(r[0], p, None if smallest[g] == LAST else smallest[g]) for r, p, g in zip(rows, prints, groups)]
        assert ordered([(r.doc_id, r.fp % 2**64, r.component_id) for r in got]) == ordered(want)
        assert len({(r.doc_id, r.text_key) for r in got if r.kept}) == len(set(groups))


def test_every_pair_within_the_distance_is_linked(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(0, 64, 7)] + [base, base ^ 7]
    signed = sorted({x - 2**64 if x >= 2**63 else x for x in near})
    got = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long"), 2).distinct().collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert {tuple(r) for r in got} == want


def vectors_by_hand(rows):
    unit = {}
    for i, (_, v, label) in enumerate(rows):
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, np.float64)
            unit[i] = x / np.linalg.norm(x)
    links = [
        (i, j)
        for i in unit
        for j in unit
        if i < j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98
    ]
    count, smallest = [0] * len(rows), defaultdict(lambda: LAST)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    groups = components(len(rows), links)
    for r, g in zip(rows, groups):
        smallest[g] = min(smallest[g], r[0])
    return [(r[0], c, smallest[g]) for r, c, g in zip(rows, count, groups)]


def test_vector_groups_match_brute_force(spark, small_dir, monkeypatch):
    rng = np.random.default_rng(3)
    made = [(i, rng.normal(size=16).tolist(), i % 2) for i in range(40)]
    # One crowd around the same point, of which some are exact copies.
    made += [(100 + i, (1.0 + 0.08 * rng.normal(size=16)).tolist(), 1) for i in range(150)]
    made += [(300 + i, made[60][1], 1) for i in range(5)] + [(310, made[60][1], None), (311, made[60][1], 0)]
    made += [(320, None, 1), (321, [0.0] * 16, 1), (322, [float("nan")] * 16, 1), (323, [1.0, None], 1)]
    made += [(324, [], 1), (325, [1.0] * 8, 1), (326, [2.0] * 8, 1), (327, [float("inf")] + [1.0] * 15, 1)]
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)  # so that the crowd is compared in several blocks
    for rows in (made, table_rows(spark, small_dir, "embeddings")):
        got = embedding_dedup.near_duplicates(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        ).collect()
        assert ordered([(r.vec_id, r.n_links, r.component_id) for r in got]) == ordered(vectors_by_hand(rows))


def lines_by_hand(rows, window=3):
    first = {}
    texts = [None if r[1] is None else r[1].split("\n") for r in rows]
    spots = []
    for n, (r, lines) in enumerate(zip(rows, texts)):
        full = [i for i, line in enumerate(lines or []) if any(c > " " for c in line)]
        for at in zip(*[full[k:] for k in range(window)]):
            key = tuple(lines[i] for i in at)
            place = (LAST if r[0] is None else r[0], at[0])
            first[key] = min(first.get(key, place), place)
            spots.append((n, at, key, place))
    gone = defaultdict(set)
    for n, at, key, place in spots:
        if first[key] < place:
            gone[n].update(range(at[0], at[-1] + 1))
    return [
        (r[0], len(ls or []), len(gone[n]), None if ls is None else "\n".join(x for i, x in enumerate(ls) if i not in gone[n]))
        for n, (r, ls) in enumerate(zip(rows, texts))
    ]


def test_lines_match_brute_force(spark, small_dir, odd_docs):
    for rows in (odd_docs, table_rows(spark, small_dir, "documents")):
        got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOC_SCHEMA)).drop("text_key").collect()
        assert ordered(map(tuple, got)) == ordered(lines_by_hand(rows))


def test_blank_lines_do_not_make_a_short_line_a_passage(spark):
    copied = "One.\n\nTwo.\n \n\nThree."
    texts = {
        1: f"First text.\n\nIntroduction\n\nIts own words.\n\n{copied}",
        2: "Second text.\n\nIntroduction\n\nOther words.",
        3: f"Third text.\n\n{copied}\n\nIntroduction\n\nMore words.",
        4: "\n\n\n\n",
        5: "\n\n\n\nYes.\n\n",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in line_dedup.remove_repeated_lines(docs).collect()}
    want = {i: (0, text) for i, text in texts.items()}
    assert got == want | {3: (6, "Third text.\n\n\nIntroduction\n\nMore words.")}


def test_empty_tables_and_clashing_columns(spark):
    schema = "doc_id long, text string, source string, fp string, starts int, text_key string, gone string, lines int"
    for rows in ([], [(1, "a b c", "s", "x", 1, "k", "g", 1)]):
        docs = spark.createDataFrame(rows, schema)
        assert simhash.near_duplicates(docs).count() == len(rows)
        assert passage_dedup.remove_repeated_passages(docs).count() == len(rows)
        assert line_dedup.remove_repeated_lines(docs).count() == len(rows)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, class_id int")
    assert embedding_dedup.near_duplicates(none).count() == 0


def test_queries_return_one_row_per_input_row(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    for query in (queries.near_duplicate_documents, queries.repeated_lines, queries.repeated_passages):
        assert query(spark, small_dir).count() == n


def test_many_repeated_lines_of_one_document(spark):
    lines = [f"line {i}" for i in range(60_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["own", *lines[:-1], "", "end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: (0, rows[0][1]), 2: (59_999, "own\n\nend")}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_missing_texts_in_either_ansi_mode(spark, ansi):
    docs = spark.createDataFrame([(1, None, "a"), (2, "x y", "a")], "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = {r.doc_id: (r.n_lines, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
        words = {r.doc_id: (r.size, r.taken) for r in mixing.mix(docs).select("doc_id", "size", "taken").collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert lines == {1: (0, 0), 2: (1, 0)} and words == {1: (0, 0), 2: (2, 2)}
