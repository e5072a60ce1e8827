"""Personal data in texts: identifiers with a fixed form, and others learned from their context.

Four kinds are found by form: e-mail addresses, IPv4 addresses, card numbers
and phone numbers. They are the seeds of a bootstrapping extractor: the words
in front of seeds become patterns, patterns are scored by how exclusively they
lead to identifiers of one kind, and strings that only trusted patterns lead to
become identifiers themselves, which in turn support further patterns.

All of it is DataFrame expressions. Positions come from a text's matches and
the gaps between them, added up by a window function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubflow.llm.common import reshuffled, written

KINDS = ("email", "ip", "card", "phone")
# Each pattern finds the leftmost matches of the plain form in its comment, in time linear in the text:
# runs are possessive, and a match may start only where a run does or the last match ended.
FORMS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Strings that could be an identifier of an unknown form: no space, and an @ or a digit.
OTHER = "other"
_OTHER_FORM = r"(?<![^\x00-\x20])[^\x00-\x200-9@]*+[0-9@][^\x00-\x20]*+"
# Digit groups with single spaces between them, as in 555 123 4567 or (0171) 123-4567; candidates like the above.
GROUPED = "grouped"
_DIGITS = r"\(?[0-9]++(?:[().-]{1,2}[0-9]++)*+\)?+"
_GROUPED_FORM = rf"(?<![^\x00-\x20]){_DIGITS}(?:\x20{_DIGITS}(?![\p{{L}}\p{{N}}@_]))++"
# Cheap tests that spare most texts the search for a form.
_NEEDS = {
    "email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", OTHER: r"[0-9@]",
    GROUPED: r"[0-9]\)?\x20\(?[0-9]",
}
CONTEXT_CHARS = 60
MIN_DIGITS = 5
# A string of unknown kind says this much against a pattern, a known identifier of another kind says 1.
UNLABELLED_WEIGHT = 0.2


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match meets the limits of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == "ip", match.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind.isin(OTHER, GROUPED), match.contains("@") | (F.length(digits) >= MIN_DIGITS))
        .otherwise(True)
    )


def _matches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, kind, start, end, value, context) of every valid match; positions in code points."""
    searches = []
    for kind, form in [*FORMS.items(), (OTHER, _OTHER_FORM), (GROUPED, _GROUPED_FORM)]:
        found = F.regexp_extract_all("text", F.lit(form), F.lit(0))
        gaps = F.transform(
            F.split("text", form, -1),
            lambda gap: F.struct(F.length(gap).alias("length"), F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).alias("before")),
        )
        pairs = F.when(F.col("text").rlike(_NEEDS[kind]), F.arrays_zip(gaps.alias("gap"), found.alias("value")))
        searches.append(F.struct(F.lit(kind).alias("kind"), pairs.alias("pairs")))
    rows = (
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
        .select("doc_id", "text_key", F.explode(F.array(*searches)).alias("search"))
        .select("doc_id", "text_key", "search.kind", F.posexplode("search.pairs").alias("n", "pair"))
        .select("doc_id", "text_key", "kind", "n", "pair.gap", "pair.value")
        .where(F.col("value").isNotNull())  # the gap after the last match has none
    )
    # Exact repeats of a row would add their gaps twice.
    once = rows.dropDuplicates(["doc_id", "text_key", "kind", "n"])
    before = Window.partitionBy("doc_id", "text_key", "kind").orderBy("n")
    end = F.sum(F.col("gap.length") + F.length("value")).over(before)
    last_word = F.regexp_extract("gap.before", r"([^\x00-\x20]+)[\x00-\x20]*$", 1)
    return (
        once.withColumn("end", end)
        .where(_valid(F.col("kind"), F.col("value")))
        .select(
            "doc_id", "text_key", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value",
            last_word.alias("context"),
        )
        .withColumn("kind", F.when(F.col("kind") == GROUPED, OTHER).otherwise(F.col("kind")))
    )


def _apart(found: DataFrame) -> DataFrame:
    """Rows of kind "other" that touch no match of a known kind in their document.

    The first group of a longer number loses its context, which speaks for the whole number.
    """
    base = F.col("kind") != OTHER
    order = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    ended = F.max(F.when(base, F.col("end"))).over(order)
    later = Window.partitionBy("doc_id", "text_key").orderBy(F.desc("start"), F.desc("end"))
    begins = F.min(F.when(base, F.col("start"))).over(later)
    longest = F.max("end").over(Window.partitionBy("doc_id", "text_key", "start"))
    return (
        found.withColumn("ended", F.coalesce(ended, F.lit(0)))
        .withColumn("begins", begins)
        .where((F.col("kind") == OTHER) & (F.col("ended") <= F.col("start")))
        .where(F.col("begins").isNull() | (F.col("begins") >= F.col("end")))
        .drop("ended", "begins")
        .withColumn("longest", longest)
        .withColumn("context", F.when(F.col("end") == F.col("longest"), F.col("context")).otherwise(""))
        .drop("longest")
    )


def learn_identifiers(
    instances: DataFrame, rounds: int = 3, min_confidence: float = 0.9, min_support: int = 5
) -> DataFrame:
    """(value, kind) of the strings that trusted patterns lead to.

    ``instances`` has ``value``, ``context`` and ``kind`` ("other" for unlabelled
    strings). A pattern's confidence for a kind is the summed score of the
    distinct values it leads to, over that sum plus the evidence against it plus
    one. Values known as another kind are full evidence against a pattern, those
    of unknown kind count ``UNLABELLED_WEIGHT``. Only patterns with
    ``min_support`` values and ``min_confidence`` teach. A value's score is the
    confidence of the best of them that leads to it, whatever else it follows;
    seeds keep score one.
    """
    edges = written(
        instances.where("context != ''").select("value", "context", "kind").distinct()
        .select("value", "context", *[(F.col("kind") == k).cast("double").alias(k) for k in KINDS], "kind"),
        "identifier-patterns",
    )
    scores = edges

    def against(kind: str) -> Column:
        return F.greatest(*[F.col(k) for k in KINDS if k != kind], (1 - F.col(kind)) * UNLABELLED_WEIGHT)

    for _ in range(rounds):
        patterns = scores.groupBy("context").agg(
            F.count("*").alias("support"),
            *[(F.sum(k) / (F.sum(F.col(k) + against(k)) + 1)).alias(f"{k}_trust") for k in KINDS],
        )
        trusted = patterns.where((F.col("support") >= min_support) & (F.greatest(*[f"{k}_trust" for k in KINDS]) >= min_confidence))
        values = (
            edges.where(F.col("kind") == OTHER)
            .join(trusted.withColumnRenamed("context", "of"), reshuffled(F.col("context"), F.col("of")))
            .groupBy("value")
            .agg(*[F.max(f"{k}_trust").alias(f"{k}_score") for k in KINDS])
        )
        values = written(values, "identifier-scores")
        scores = edges.join(values.withColumnRenamed("value", "of"), reshuffled(F.col("value"), F.col("of")), "left").select(
            "context", *[F.greatest(F.col(k), F.coalesce(f"{k}_score", F.lit(0.0))).alias(k) for k in KINDS]
        )
    best = F.greatest(*[f"{k}_score" for k in KINDS])
    kind = reduce(lambda rest, k: F.when(F.col(f"{k}_score") == best, k).otherwise(rest), reversed(KINDS), F.lit(None))
    return values.where(best >= min_confidence).select("value", kind.alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_key`` (hash of the text), ``base`` (matches by
    form) and ``learned`` (strings found by context that touch no match by
    form), both arrays of (kind, start, end) ordered by kind as in ``KINDS``
    and start. Positions count code points, ends are exclusive.

    Matches of one kind never overlap, those of different kinds may. NULL and
    empty texts have none. Exact repeats of a row get the same result, and count
    once when patterns are scored. Other columns are ignored. An empty table
    gives an empty result.
    """
    found = written(_matches(docs), "identifiers")
    others = written(_apart(found), "identifier-candidates")
    learned = learn_identifiers(found.where(F.col("kind") != OTHER).unionByName(others)).select(
        F.col("value").alias("of"), F.col("kind").alias("learned_kind")
    )
    # Of a number and its groups only the number counts.
    longer_first = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end"))
    ended = F.max("end").over(longer_first.rowsBetween(Window.unboundedPreceding, -1))
    extra = (
        others.join(learned, reshuffled(F.col("value"), F.col("of")))
        .withColumn("ended", F.coalesce(ended, F.lit(0)))
        .where(F.col("ended") <= F.col("start"))
        .select("doc_id", "text_key", F.col("learned_kind").alias("kind"), "start", "end", F.lit(False).alias("by_form"))
    )
    spans = found.where(F.col("kind") != OTHER).select("doc_id", "text_key", "kind", "start", "end", F.lit(True).alias("by_form"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(place.alias("place"), "start", "end", "kind")
    per_doc = (
        spans.unionByName(extra)
        .groupBy("doc_id", "text_key")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("by_form"), span))).alias("base"),
            F.sort_array(F.collect_list(F.when(~F.col("by_form"), span))).alias("learned"),
        )
        .select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), "base", "learned")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    none = F.array().cast("array<struct<place:bigint,start:bigint,end:bigint,kind:string>>")
    return rows.join(per_doc, same, "left").select(
        "doc_id", "text_key", *[F.coalesce(c, none).alias(c) for c in ("base", "learned")]
    )


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
