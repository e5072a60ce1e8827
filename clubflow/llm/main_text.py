"""The main text of web pages, found by the distribution of text over lines.

Markup is stripped, and each block of a page becomes one line. The text lengths
of every three neighbouring lines are summed. Where such a sum leaves zero the
text surges, where it falls back to zero it dives, and the lines between are a
stretch of running text. The main text is the densest stretch of the page, with
every other stretch at least a third as dense.

Menus, adverts, forms and other page furniture are recognised by the names of
their elements, classes and ids. Their lines stay in the distribution, without
text; links outside an article count as no text either. Furniture within an
article leaves no line, so an advert does not cut the article in two.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Neighbouring lines whose text lengths are summed.
WINDOW = 3
# A stretch is kept if its densest window has this share of the page's densest.
KEPT_SHARE = 1 / 3

# Comments, elements that hold no text for readers, and single tags, each closed by the end of the page at the latest.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|template|iframe|noscript|svg|math|select|object|audio|video|canvas)"
    r"(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_PARTS = re.compile(r"[a-z]+")

# Elements that end a line before and after them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an element of the same name closes.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())
ARTICLES = frozenset(("article", "main"))
FURNITURE = frozenset("nav aside footer form dialog menu head button".split())
# Words in class, id and role that name page furniture, and those that name content.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu"
    " modal nav navbar navigation newsletter notice pagination pager popup promo related search share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
COMMENT_WORDS = frozenset(("comment", "comments", "disqus"))

SHOWN, HEADER, HIDDEN = range(3)


def _is_furniture(name: str, attributes: str) -> bool:
    if name in FURNITURE:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    words = {w for value in NAMED.findall(attributes) for w in NAME_PARTS.findall(value.lower())}
    if words & COMMENT_WORDS:
        return True
    return bool(words & FURNITURE_WORDS) and not words & CONTENT_WORDS


def lines_of(html: str) -> Iterator[tuple[str, int]]:
    """Lines of a page as (text, length that counts for the distribution)."""
    open_elements: list[tuple[str, int, bool]] = []  # name, state, within an article
    count: Counter[str] = Counter()
    state, article, link, furnished = SHOWN, False, False, False
    texts: list[str] = []
    weight = at = 0

    def line() -> Iterator[tuple[str, int]]:
        nonlocal weight, furnished
        text = " ".join("".join(texts).split())
        if text or (furnished and not article):
            yield text, weight
        texts.clear()
        weight, furnished = 0, False

    def close(name: str) -> None:
        nonlocal state, article
        while count[name]:
            last = open_elements.pop()[0]
            count[last] -= 1
            if last == name:
                break
        state, article = open_elements[-1][1:] if open_elements else (SHOWN, False)

    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            piece = html[at : mark.start()]
            if state == SHOWN:
                piece = unescape(piece)
                texts.append(piece)
                if article or not link:
                    weight += len(piece.strip())
            elif not piece.isspace():
                furnished = True
        at = mark.end()
        if not mark[3]:
            continue
        closing, name, attributes = mark[2], mark[3].lower(), mark[4]
        if name == "a":
            link = not closing
        elif name == "br":
            texts.append(" ")
        if name in BLOCKS:
            yield from line()
            link = False
            if not closing and open_elements and open_elements[-1][0] == "p":
                close("p")
        if closing:
            if count[name]:
                was_article = article
                close(name)
                if was_article and not article:
                    yield from (("", 0),) * WINDOW
        elif name not in VOID:
            if name in SELF_CLOSING and open_elements and open_elements[-1][0] == name:
                close(name)
            if name in ARTICLES and not article and state == SHOWN:
                yield from (("", 0),) * WINDOW
                article = True
            if state == HEADER and name in HEADINGS:
                state = SHOWN
            elif state != HIDDEN and _is_furniture(name, attributes):
                state = HIDDEN
            elif state == SHOWN and name == "header":
                state = HEADER if article else HIDDEN
            open_elements.append((name, state, article))
            count[name] += 1
    if at < len(html) and state == SHOWN:
        texts.append(unescape(html[at:]))
        weight += len(texts[-1].strip())
    yield from line()


def extract(html: str | None) -> str:
    """The main text of one page, its blocks separated by line breaks; empty if there is none."""
    lines = list(lines_of(html or ""))
    stretches, best = [], 0  # [first line, line after the last, densest window]
    for i, (_, length) in enumerate(lines):
        if not length:
            continue
        if not stretches or i - stretches[-1][1] >= WINDOW:
            stretches.append([i, i, 0])
        stretch = stretches[-1]
        stretch[1] = i + 1
        stretch[2] = max(stretch[2], sum(n for _, n in lines[max(stretch[0], i + 1 - WINDOW) : i + 1]))
        best = max(best, stretch[2])
    kept = (text for a, b, peak in stretches if peak >= best * KEPT_SHARE for text, _ in lines[a:b])
    return "\n".join(filter(None, kept))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in characters.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    White space within a block becomes one space, blocks are separated by one
    line break, and character references are decoded. NULL, empty and textless
    pages give an empty text, repeated rows give equal results, and an empty
    table gives an empty one. Pages are read whole, each by itself, in time
    proportional to its length.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(extract)

    found = pages.select("page_id", "url", extracted("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
