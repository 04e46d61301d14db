"""Main-text extraction on small pages written for these tests."""

from __future__ import annotations

import pytest

from ledgerlens.llm.main_text import extract_main_text, extract_pages

LONG = "Rivers carry sand and silt to the sea, where waves sort the grains by weight."

CASES = {
    "article with everything around it": (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><header><h1>Site</h1></header>"
        f"<nav><a href=/>Home</a></nav><div class='cookie-notice'><p>{LONG} {LONG}</p></div><article><header><h1>Sand &amp; silt</h1></header><p>{LONG}</p>"
        f"<aside>More</aside><ul><li>One<li>Two</ul></article><section id=comments><article class=comment><p>{LONG} {LONG} {LONG}</p></article></section><footer>&copy;</footer></body></html>",
        f"Sand & silt\n\n{LONG}\n\nOne\n\nTwo",
    ),
    "no article element": (
        f"<body class=no-sidebar><ul><li><a href=1>Link one</a><li><a href=2>Link two</a></ul><div><h1>Sand</h1><i>May</i><div><p>{LONG}<p>{LONG}</div></div><form>Search <input></form>",
        f"Sand\n\n{LONG}\n\n{LONG}",
    ),
    "text in two parts": (f"<body><div><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p><p>{LONG}</p></div></div>", "\n\n".join([LONG] * 4)),
    "broken markup": ("<article><p><b>First<br>line <i>here<br><p>Second &lt;b&gt; &eacute;&nbsp;x</p><p>Third</article><footer>f", "First line here\n\nSecond <b> é x\n\nThird"),
    "open menu before the article": (f"<nav>Menu<article>{LONG}</article>", LONG),
    "text only": ("Just  text", "Just text"),
    "table": ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"),
    "nothing but a menu": ("<body><nav><a href=/>Home</a></nav></body>", ""),
    "script only": ("<script>var x = '<p>no</p>'", ""),
    "null": (None, ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("html,text", CASES.values(), ids=list(CASES))
def test_extracts_the_article(html, text):
    assert extract_main_text(html) == text


def test_deep_and_long_pages_finish():
    assert extract_main_text("<div><b>" * 50_000 + "deep") == "deep"
    assert len(extract_main_text("<article>" + f"<p>{LONG}</p>" * 60_000 + "</article>")) == 60_000 * (len(LONG) + 2) - 2


def test_rows_are_judged_alone(spark):
    rows = [(1, "u", "<p>a b</p>", 3), (1, "u", "<p>a b</p>", 4), (None, None, None, 5)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long"))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", "a b", 3), (1, "u", "a b", 3), (None, None, "", 0)]
    assert extract_pages(found.selectExpr("page_id", "url", "text html").limit(0)).count() == 0
