"""From raw documents to encoded training data, in five stages.

1. Language identification: documents in no known language go.
2. Line deduplication: lines that repeat an earlier run of three lines go.
3. Near-duplicate removal by SimHash: one document of each group stays.
4. Mixing: documents are taken, repeated or left out to meet each source's share.
5. Encoding into piece numbers, checked by decoding.

``STAGES`` lists them as (name, function). A function takes the session, the
documents that the stage before it kept and the folder of the input tables.
All but the last return the columns of ``documents``, whatever else the table
holds; ``run`` stores each result as Parquet and reads it for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.llm import language_id, line_dedup, mixing, piece_encoding, pieces, simhash
from clubflow.llm.common import WORD_BREAK, written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keyed(docs: DataFrame) -> DataFrame:
    """The columns of documents, and the hash of the text that tells rows with one id apart."""
    return docs.select(*COLUMNS).withColumn("own_key", F.xxhash64("text"))


def _with_results(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Each document with its row of ``results`` (``doc_id``, ``text_key``, ...); results are made distinct."""
    of = results.withColumnRenamed("doc_id", "of_id").dropDuplicates(["of_id", "text_key"])
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("own_key") == F.col("text_key"))
    return _keyed(docs).join(of, same, how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a known language; ``lang`` becomes the language found.

    NULL and empty texts, and texts without letters, are in none.
    """
    found = language_id.document_languages(docs.select(*COLUMNS)).where("known").select("doc_id", "text_key", "language")
    return _with_results(docs, found).withColumn("lang", F.col("language")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which no word is left go. ``n_chars`` follows the text."""
    found = line_dedup.remove_repeated_lines(docs, keep=("lang", "source"))
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return found.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; exact repeats of a row are one document."""
    found = simhash.near_duplicates(docs, shingle=3, max_bits=2).where("kept").select("doc_id", "text_key")
    return _with_results(docs, found).dropDuplicates(["doc_id", "own_key"]).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them.

    A document taken one and a half times gives two rows: its whole text, and
    its first words up to the budget of its source.
    """
    taken = mixing.mix(docs).where("taken > 0").select("doc_id", "text_key", "size", "taken")
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    rows = _with_results(docs, taken).withColumn("copy", F.explode(copies))
    words = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    cut = F.array_join(F.slice(F.filter(F.split("text", WORD_BREAK), lambda w: w != ""), 1, words), " ")
    text = F.when(words == F.col("size"), F.col("text")).otherwise(cut)
    return rows.select("doc_id", text.alias("text"), "lang", "source").select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``restored`` (whether decoding gives the text back) of every row."""
    return piece_encoding.encode_checked(docs, pieces.load_pieces(spark, pieces.default_model_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
