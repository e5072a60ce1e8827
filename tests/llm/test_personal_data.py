"""Personal data by form against plain patterns, and identifiers learned from context."""

from __future__ import annotations

import hashlib
import re

from conftest import DOC_SCHEMA

from clubflow.llm import personal_data, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def by_hand(text):
    out = []
    for kind, form in PLAIN.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((kind, m.start(), m.end()))
    return out


# Made-up identifiers and near misses.
ODD = [
    "a@b.c_d@e.f x@y z@w..v \U0001f600 q@w.e.r.", "1.2.3.4.5.6.7.8 256.1.1.1 0000255.1.1.001 1.2.3 1..2.3.4 99999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 0000000000000000000", "+1 (729) 555-7725+1 (729) 555-7725 +12 +1 2.-( 3",
    "9" * 5000, "a" * 30000 + "@", "a." * 5000 + "@b.c", "+1" * 4000, "+1" + "(" * 3000, "1 " * 4000, "x@" * 3000 + "y.z", "", None, "é+4912345678é",
]


def test_forms_match_plain_patterns(spark, small_dir, odd_docs):
    odd = [(i, t, "en", "s", 1) for i, t in enumerate(ODD)] + [(100 if r[0] is None else 100 + r[0], *r[1:]) for r in odd_docs]
    for rows in (odd, [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]):
        got = personal_data.find_personal_data(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
        want = sorted((r[0], by_hand(r[1])) for r in rows)
        assert sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.base]) for r in got) == want


def test_context_reveals_identifiers_of_another_form(spark):
    rows = [(i, f"some words, mailto: user{i}@example.com and more", "en", "s", 1) for i in range(30)]
    rows += [(100, "some words, mailto: user77(at)example(dot)com12345 and more", "en", "s", 1)]
    rows += [(101, "the year 123456 is a number", "en", "s", 1), (102, None, "en", "s", 1)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, DOC_SCHEMA)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[100].learned] == [("email", 20, 50)]
    assert not any(r.learned for i, r in got.items() if i != 100)
    assert len(got) == len(rows)


def test_context_reveals_numbers_written_in_groups(spark):
    # Made-up phone numbers.
    rows = [(i, f"phone: +1 729 555 {1000 + i} and more") for i in range(30)]
    texts = ["phone: 555 123 4567, or later", "phone: (0171) 123-4567.", "phone: 01711 234567 now", "some 01711 people", "1 " * 4000]
    rows += [(100 + i, text) for i, text in enumerate(texts)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.learned] for r in found if r.learned}
    assert got == {100: [("phone", 7, 19)], 101: [("phone", 7, 22)], 102: [("phone", 7, 19)]}


def learned(spark, rows, **settings):
    instances = spark.createDataFrame(rows, "value string, context string, kind string")
    return {r.value: r.kind for r in personal_data.learn_identifiers(instances, **settings).collect()}


def test_other_contexts_and_unseen_strings_do_not_hide_identifiers(spark):
    # Made-up addresses.
    rows = [(f"user{i}@example.com", "mailto:", "email") for i in range(30)]
    rows += [(f"user{i}(at)example12345", "mailto:", "other") for i in range(3)]
    rows += [("user0(at)example12345", f"word{i}", "other") for i in range(20)]
    assert learned(spark, rows) == {f"user{i}(at)example12345": "email" for i in range(3)}
    # A word that mostly leads to strings of unknown kind, or to several kinds, teaches nothing.
    rows = [(f"user{i}@example.com", "the", "email") for i in range(30)] + [(f"{i + 10000}", "the", "other") for i in range(60)]
    rows += [(f"user{i}@example.com", "at", "email") for i in range(30)] + [(f"10.0.0.{i}", "at", "ip") for i in range(10)]
    assert learned(spark, [*rows, ("12345", "at", "other")]) == {}


def test_learned_identifiers_reveal_further_contexts(spark):
    # Made-up addresses; the last one only follows a word that no address of the plain form follows.
    rows = [(f"user{i}@example.com", "mailto:", "email") for i in range(60)]
    rows += [(f"user{i}(at)example12345", c, "other") for i in range(15) for c in ("mailto:", "contact:")]
    rows += [("last(at)example12345", "contact:", "other")]
    assert "last(at)example12345" not in learned(spark, rows, rounds=1)
    assert learned(spark, rows, rounds=2)["last(at)example12345"] == "email"


def test_digests(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in queries.personal_data(spark, small_dir).collect():
        spans = by_hand(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in spans) for k in PLAIN)
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOC_SCHEMA + ", kind string, start int, value int")
    assert personal_data.find_personal_data(docs).count() == 0
