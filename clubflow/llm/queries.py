"""The corpus operators applied to the corpus tables, with the parameters used in production.

Each function takes the session and the folder that holds the tables as
Parquet, runs one operator over a whole table and returns its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.llm import (
    embedding_dedup,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    passage_dedup,
    piece_encoding,
    pieces,
    simhash,
    token_counts,
    topk,
)
from clubflow.llm import main_text as page_text
from clubflow.llm import personal_data as personal_data_search


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3, ... by source takes of each document."""
    return mixing.mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 20 words that already occur earlier, as counts and a digest."""
    found = passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of at least 0.98."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier run of three lines."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents")).drop("text_key")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece numbers of every document, and whether decoding them gives its text back."""
    docs = _table(spark, data_dir, "documents")
    model = pieces.load_pieces(spark, pieces.default_model_path())
    return piece_encoding.encode_checked(docs, model)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces and words of every document."""
    model = pieces.load_pieces(spark, pieces.default_model_path())
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), model)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data_search.find_personal_data(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    together = F.array_sort(F.concat("base", "learned"))
    return found.select(
        "doc_id",
        *map(count, personal_data_search.KINDS),
        F.sha2(personal_data_search.spelled(F.col("base")), 256).alias("base_sha256"),
        personal_data_search.spelled(together).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is in a known language at all."""
    return language_id.document_languages(_table(spark, data_dir, "documents")).drop("text_key")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page by its text, its declared language and its address."""
    model = language_id.fit(_table(spark, data_dir, "documents"))
    return language_id.page_languages(_table(spark, data_dir, "pages"), model).drop("text_key")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.ranked(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(_table(spark, data_dir, "pages"))
