"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from clubflow.llm.main_text import extract, main_text

PARAGRAPH = "A paragraph of running text that is long enough to count."

PAGES = {
    # Unclosed elements, an advert inside the article, character references and inline markup.
    "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
    f"<article><h1>Title</h1><p><b>{PARAGRAPH}<br><p>Fish&nbsp;&amp;  <i>chi</i>ps.\n</p><div class='ad'>Buy</div>"
    "<p>End.</article><footer>&copy; us</footer>": f"Title\n{PARAGRAPH}\nFish & chips.\nEnd.",
    # No article element: menus, forms, notices and reader comments go by name.
    f'<div id="menu"><a>One</a><a>Two</a></div><div class="post"><p>{PARAGRAPH}</p><p>Short.</p></div>'
    f'<form>Name <input></form><div class="cookie-notice">{PARAGRAPH}</div><div id="comments"><p>{PARAGRAPH}</p></div>':
        f"{PARAGRAPH}\nShort.",
    # Text in two halves with a long menu between them.
    f"<p>{PARAGRAPH}</p><ul>" + "<li><a href=x>Link</a>" * 5 + f"</ul><p>{PARAGRAPH}</p>": f"{PARAGRAPH}\n{PARAGRAPH}",
    # Far from the article, a stretch with little text.
    f"<article><p>{PARAGRAPH}</p></article><hr><div>Imprint</div>": PARAGRAPH,
    "<script>var a = '<p>no</p>';</script><!-- <p>no</p> --><p>yes</p><script>": "yes",
    "<article><header><h1>Head</h1><p>By someone</p></header><p>x < y</p></article>": "Head\nx < y",
    "plain text": "plain text",
    "<p>cut off <a href='": "cut off",
    "<nav>only a menu</nav>": "",
    " \n": "",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_extract(html):
    assert extract(html) == PAGES[html]


def test_main_text_of_odd_rows(spark):
    long = f"<p>{PARAGRAPH}</p>" * 20_000
    rows = [(1, "u", "<p>Ä\U0001f600</p>", "x", 5), (1, "u", "<p>Ä\U0001f600</p>", "x", 5), (None, None, None, None, None), (2, "v", long, "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = sorted(main_text(pages).collect(), key=lambda r: r.page_id or 0)
    assert [(r.page_id, r.url, r.n_chars) for r in got] == [
        (None, None, 0), (1, "u", 2), (1, "u", 2), (2, "v", 20_000 * (len(PARAGRAPH) + 1) - 1)
    ]
    assert main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ['<a "', "<div>", "</b>", "<!--", "<script ", '<a b="', "<", "<p class=", "&amp"])
def test_broken_markup_takes_linear_time(piece):
    extract(piece * 100_000)
