"""Language identification by fusing several kinds of evidence.

For every text the posterior of each language is the product of

* the likelihood of its text, by byte trigrams;
* how often a declared language (markup or metadata) is declared for texts of that language;
* a prior of its host, smoothed towards the prior of the host's address suffix,
  which is smoothed towards the whole corpus.

The last two are grouped aggregations over all rows, weighted with the
posteriors that the texts alone give. One further class, "und", stands for
text in no known language: its trigrams are independent bytes.

Only the trigram tables are fitted on a sample: ``SAMPLE_PER_LANGUAGE`` texts of
each labelled language, of which the first ``SAMPLE_CHARS`` characters count.
Labels beyond the ``MAX_LANGUAGES`` most frequent get no table of their own and
serve as declarations only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubflow.llm.common import reshuffled, written

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 4_000
MAX_LANGUAGES = 500
SLOTS = 1 << 16
# Neighbouring trigrams repeat each other; no text counts for more evidence than this many.
MOST_TRIGRAMS = 200
UNKNOWN_PRIOR = 0.001
# A group's own counts outweigh the prior above it from this many texts on.
SMOOTHING = 20.0
BYTES_AT_ONCE = 1 << 20

# Everything but letters and bytes of longer characters becomes a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _slots(text: str | None) -> np.ndarray:
    """Trigram slots of a text's lower-case letters, one space between words."""
    letters = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())
    if not letters:
        return np.zeros(0, np.int64)
    octets = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.int64)
    return _slot(octets[:-2], octets[1:-1], octets[2:])


def _slot(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (a * 7919 + b * 263 + c) & (SLOTS - 1)


@dataclass
class TrigramModel:
    """Log likelihood of every trigram slot for each language; the last row is "und"."""

    languages: list[str]
    table: np.ndarray


def fit(labelled: DataFrame) -> TrigramModel:
    """Trigram tables from a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The most frequent labels get one, of equally frequent ones the first by name.
    """
    rows = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = dict(rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect())
    languages = sorted(sizes)
    # Thin out large languages by the hash of the id first, to about twice the sample, so that
    # the exact cut below sorts few rows however many partitions the table has.
    limits = [x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, 2 * SAMPLE_PER_LANGUAGE / sizes[lang])))]
    if limits:  # labels without a limit drop out here
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.create_map(*limits)[F.col("lang")] * (1 << 30))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), F.xxhash64("text"))
    sample = (
        rows.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE)
        .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    )
    counts = np.full((len(languages) + 1, SLOTS), 0.02)
    octets = np.zeros(256)
    for row in sample.toLocalIterator():
        counts[languages.index(row.lang)] += np.bincount(_slots(row.text), minlength=SLOTS)
        letters = b" ".join(row.text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
        octets += np.bincount(np.frombuffer(letters, np.uint8), minlength=256)
    used = np.flatnonzero(octets)
    if len(used):
        share = octets[used] / octets.sum()
        a, b, c = np.meshgrid(used, used, used, indexing="ij")
        weight = share[:, None, None] * share[None, :, None] * share[None, None, :]
        counts[-1] += np.bincount(_slot(a, b, c).ravel(), weight.ravel(), SLOTS) * 1e6
    return TrigramModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _likelihoods(rows: DataFrame, model: TrigramModel) -> DataFrame:
    """``rows`` (key columns, then ``text``) with ``text`` replaced by ``fits``, the log likelihoods."""
    shared = rows.sparkSession.sparkContext.broadcast(model.table)
    keys = [c for c in rows.columns if c != "text"]
    n_classes = len(model.languages) + 1

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            fits = np.zeros((batch.num_rows, n_classes))
            for i, text in enumerate(batch.column("text")):
                slots = _slots(text.as_py())
                for at in range(0, len(slots), BYTES_AT_ONCE):
                    part = slots[at : at + BYTES_AT_ONCE]
                    fits[i] += [row[part].sum(dtype=np.float64) for row in table]
                fits[i] *= min(1.0, MOST_TRIGRAMS / max(1, len(slots)))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * n_classes)
            lists = pa.ListArray.from_arrays(offsets, pa.array(fits.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in keys], lists], [*keys, "fits"])

    types = dict(rows.dtypes)
    return rows.select(*keys, "text").mapInArrow(
        per_batch, ", ".join(f"{k} {types[k]}" for k in keys) + ", fits array<double>"
    )


def _posterior(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    top = F.array_max(logs)
    weights = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x))


def _totals(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """Summed posteriors of each group, as an array ``total``."""
    sums = F.array(*[F.sum(F.col("alone")[i]) for i in range(n)]).alias("total")
    return rows.groupBy(*by).agg(sums) if by else rows.agg(sums)


def _smoothed(total: Column, above: Column) -> Column:
    """Shares of ``total``, drawn towards the shares ``above``."""
    size = F.aggregate(total, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(total, above, lambda t, p: (t + SMOOTHING * p) / (size + SMOOTHING))


def identify(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """The language of every row of ``texts``.

    ``texts`` has ``id``, ``text``, ``declared`` (a declared language or NULL),
    ``host`` and ``suffix`` (groups of addresses, or NULL). Returns ``id``,
    ``text_key`` (hash of the text), ``language``, ``probability`` and
    ``known``: whether the text is in some language at all.

    NULL texts and texts without letters are "und" with probability 1 and not
    known. A NULL host, suffix or declaration is a group of its own. Languages
    with equal posteriors go to the first in alphabetical order. Repeated rows
    count each. Other columns are ignored. An empty table gives an empty result.
    """
    names, n = [*model.languages, UNKNOWN], len(model.languages) + 1
    if n == 1:
        return texts.select(
            F.col("id").cast("long"), F.xxhash64("text").alias("text_key"), F.lit(UNKNOWN).alias("language"),
            F.lit(1.0).alias("probability"), F.lit(False).alias("known"),
        )

    def group(column: str) -> Column:
        return F.coalesce(F.lower(F.col(column).cast("string")), F.lit(""))

    rows = texts.select(
        F.col("id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        group("declared").alias("declared"),
        group("host").alias("host"),
        group("suffix").alias("suffix"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
        F.col("text").cast("string"),
    )
    start = [(1 - UNKNOWN_PRIOR) / (n - 1)] * (n - 1) + [UNKNOWN_PRIOR]
    logs = F.zip_with("fits", F.array(*[F.lit(float(np.log(p))) for p in start]), lambda a, b: a + b)
    scored = written(_likelihoods(rows, model).withColumn("alone", _posterior(logs)), "language-fits")
    used = scored.where("lettered")
    corpus = _totals(used, [], n).first()[0]
    overall = (np.array([x or 0.0 for x in corpus]) + 0.1) / (sum(x or 0.0 for x in corpus) + 0.1 * n)
    overall = F.array(*[F.lit(float(p)) for p in overall])
    suffixes = _totals(used, ["suffix"], n).select("suffix", _smoothed(F.col("total"), overall).alias("above"))
    hosts = (
        _totals(used, ["suffix", "host"], n)
        .join(suffixes, "suffix")
        .select(
            F.xxhash64("suffix", "host").alias("host_key"), _smoothed(F.col("total"), F.col("above")).alias("prior")
        )
    )
    # Share of each declaration among the texts of a language, drawn towards its share among all texts.
    declared = _totals(used, ["declared"], n)
    everything = F.array(*[F.lit(max(x or 0.0, 1e-9)) for x in corpus])
    size = F.aggregate(F.col("total"), F.lit(0.0), lambda a, x: a + x) / max(sum(x or 0.0 for x in corpus), 1e-9)
    reliability = declared.select(
        F.col("declared").alias("of_declared"),
        F.zip_with("total", everything, lambda t, c: (t + SMOOTHING * size) / (c + SMOOTHING)).alias("declares"),
    )
    keyed = scored.withColumn("own_key", F.xxhash64("suffix", "host"))
    fused = keyed.join(hosts, reshuffled(F.col("own_key"), F.col("host_key")), "left").join(
        reliability, reshuffled(F.col("declared"), F.col("of_declared")), "left"
    )
    evidence = F.transform(
        F.arrays_zip("fits", "prior", "declares"), lambda e: e["fits"] + F.log(e["prior"]) + F.log(e["declares"])
    )
    best = F.array_max("posterior")
    return (
        fused.withColumn("posterior", F.when(F.col("lettered"), _posterior(evidence)))
        .withColumn("at", F.array_position("posterior", best))
        .select(
            "id",
            "text_key",
            F.coalesce(F.element_at(F.array(*map(F.lit, names)), F.col("at").cast("int")), F.lit(UNKNOWN)).alias("language"),
            F.coalesce(best, F.lit(1.0)).alias("probability"),
        )
        .withColumn("known", F.col("language") != UNKNOWN)
    )


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    The text model is fitted on a bounded sample of the rows with a ``lang``,
    which then counts as a declaration; the source takes the place of a host.
    Returns ``doc_id`` and the columns of ``identify``.
    """
    # The suffix of a source name is what follows its last dot, as in a host name.
    source = F.col("source").cast("string")
    suffix = F.when(source.contains("."), F.substring_index(source, ".", -1))
    texts = docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), source.alias("host"), suffix.alias("suffix")
    )
    return identify(texts, fit(docs)).withColumnRenamed("id", "doc_id")


def page_languages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Languages of web ``pages`` (``page_id``, ``url``, ``html``) by text, ``lang`` attribute and address.

    Scripts, styles and tags are cut out of the text. Returns ``page_id`` and
    the columns of ``identify``; a page without text is "und".
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    declared = F.regexp_extract("html", r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]+)""", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"(?s)<[^<>]*>|&[a-zA-Z0-9#]+;", " ")
    texts = pages.select(
        F.col("page_id").alias("id"),
        text.alias("text"),
        F.when(declared != "", declared).alias("declared"),
        F.when(host != "", host).alias("host"),
        F.when(host != "", F.substring_index(host, ".", -1)).alias("suffix"),
    )
    return identify(texts, model).withColumnRenamed("id", "page_id")
