"""The pipeline's stages on made-up and on generated documents."""

from __future__ import annotations

import corpus_pipeline
from conftest import DOC_SCHEMA


def test_each_stage_keeps_the_document_columns(spark, small_dir, odd_docs):
    tables = [spark.read.parquet(f"{small_dir}/documents.parquet"), spark.createDataFrame(odd_docs, DOC_SCHEMA)]
    tables += [spark.createDataFrame([], DOC_SCHEMA), tables[0].selectExpr("*", "1 as taken", "'x' as own_key", "2 as copy", "3 as n_lines")]
    for docs in tables:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(stage(spark, docs, small_dir), "stage-test")
            assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        last = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
        assert last.where("not restored").count() == 0
        assert last.count() == docs.count()


def test_copies_go_and_clean_documents_stay(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) > 200").limit(40)
    clean = corpus_pipeline.written(docs.dropDuplicates(["text"]), "clean-test")
    copies = clean.selectExpr("doc_id + 100000 as doc_id", "text", "lang", "source", "n_chars")
    both = corpus_pipeline.written(clean.union(copies), "copies-test")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    known = corpus_pipeline.keep_known_languages(spark, both, small_dir)
    assert ids(known) == ids(both)
    left = corpus_pipeline.drop_near_duplicates(spark, known, small_dir)
    assert all(i < 100000 for i in ids(left))


def test_mix_repeats_and_cuts_documents(spark):
    rows = [(i, f"a{i} b\tc d", "en", "big", 9) for i in range(50)] + [(100, "x y\nz", "en", "small", 5)]
    got = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOC_SCHEMA), "").collect()
    small = [r.text for r in got if r.source == "small"]
    assert small == ["x y\nz"] * 3
    assert sum(len(r.text.split()) for r in got) == 203
    assert all(r.n_chars == len(r.text) for r in got)
