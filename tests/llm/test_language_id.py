"""Language identification: held-out accuracy, evidence beside the text, odd rows."""

from __future__ import annotations

import os

import pytest
from conftest import DOC_SCHEMA
from pyspark.sql import functions as F

from clubflow.llm import language_id


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(docs):
    return language_id.fit(docs.where("doc_id % 2 = 0"))


def bare(docs):
    """Texts without any evidence beside them."""
    nothing = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").alias("id"), "text", *[nothing.alias(c) for c in ("declared", "host", "suffix")])


def test_held_out_accuracy_from_text_alone(docs, model):
    held_out = docs.where("doc_id % 2 = 1 and length(text) > 0")
    found = language_id.identify(bare(held_out), model).join(held_out, F.col("id") == F.col("doc_id"))
    right, total = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 400 and right > 0.98


def test_normal_documents_are_known_and_random_letters_are_not(spark, docs, model):
    import random

    rng = random.Random(2)  # made-up text without any language in it
    noise = [(i, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(60))) for i in range(10)]
    rows = bare(spark.createDataFrame(noise, "doc_id long, text string"))
    assert language_id.identify(rows, model).where("known").count() == 0
    found = language_id.document_languages(docs).where("not known").join(docs, "doc_id")
    assert [r.text for r in found.collect() if any(c.isalpha() for c in r.text or "")] == []


def test_priors_and_declarations_decide_short_texts(spark, docs, model):
    rows = [(i, r.text, r.lang, f"host.{r.lang}", r.lang) for i, r in enumerate(docs.where("length(text) > 200").limit(400).collect())]
    rows += [(1000 + i, "en", c, f"host.{c}", c) for i, c in enumerate(("de", "fr", "en"))]
    frame = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    got = {r.id: r.language for r in language_id.identify(frame, model).where("id >= 1000").collect()}
    assert got == {1000: "de", 1001: "fr", 1002: "en"}


def test_rare_labels_are_declarations_only(spark, docs, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 4)
    # Made-up labels, each on a single text.
    odd = F.when(F.col("doc_id") % 50 == 0, F.concat(F.lit("label "), F.col("doc_id").cast("string")))
    labelled = docs.withColumn("true_lang", F.col("lang")).withColumn("lang", F.coalesce(odd, "lang"))
    assert language_id.fit(labelled).languages == sorted(r[0] for r in docs.where("lang is not null").select("lang").distinct().collect())
    found = language_id.document_languages(labelled)
    assert found.count() == docs.count()
    rare = found.join(labelled.where("lang like 'label %' and length(text) > 100"), "doc_id")
    right, total = rare.agg(F.avg((F.col("language") == F.col("true_lang")).cast("int")), F.count("*")).first()
    assert total > 5 and right > 0.9


def test_odd_rows_and_empty_tables(spark, odd_docs):
    got = language_id.document_languages(spark.createDataFrame(odd_docs, DOC_SCHEMA)).collect()
    assert len(got) == len(odd_docs)
    assert {r.doc_id for r in got if not r.known} >= {3, 4, 6}
    assert language_id.document_languages(spark.createDataFrame([], DOC_SCHEMA + ", host int, fits int")).count() == 0


def test_pages_match_their_markup(spark, docs, model):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    declared = F.regexp_extract("html", '<html lang="([a-z]+)"', 1)
    found = language_id.page_languages(pages, model).join(pages, "page_id").where(declared != "")
    assert found.agg(F.avg((F.col("language") == declared).cast("int"))).first()[0] > 0.9
    none = [(1, None, None), (2, "not a url", ""), (3, "http://x.de/", "<html><script>var a = 'text'</script>")]
    got = language_id.page_languages(spark.createDataFrame(none, "page_id long, url string, html string"), model)
    assert {r.language for r in got.collect()} == {"und"}
