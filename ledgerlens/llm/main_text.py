"""The main text of web pages, found by composite text density over the document tree."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.llm.text_batches import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends these open elements first, unless one of the second set lies in between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
}
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form head iframe input math menu nav noscript object "
    "script select style svg template textarea title video".split()
)
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that name something beside the article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
NEGATIONS = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOT = 0
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 500


class _Page(HTMLParser):
    """The elements of one page in opening order, and its pieces of text."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = [""], [ROOT], [frozenset()]
        self.texts: list[tuple[int, int, str]] = []  # (element, block, text)
        self.open, self.block = [ROOT], 0
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._end({"p"}, {"button", "td", "th", "table", "object"})
        if tag in ("article", "main"):
            self._end({"nav"}, set())
        for _ in range(2 if tag == "tr" else 1):
            if tag in IMPLIED_ENDS:
                self._end(*IMPLIED_ENDS[tag])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(_names(attrs) if attrs else frozenset())
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if tag not in ("html", "body"):
            self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))


def _names(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """The words of class and id that say what an element is, and "hidden" or "role" marks."""
    found = set()
    for key, value in attrs:
        if key in ("class", "id"):
            for name in (value or "").split():
                words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
                if words and words[0].lower() not in NEGATIONS:
                    found.update(w.lower() for w in words)
        elif key == "hidden" or (key == "role" and (value or "").lower() in DROPPED_ROLES):
            found.add("hidden")
    return frozenset(found)


def _beside_article(page: _Page) -> list[bool]:
    """Whether each element is, or lies in, something other than article text.

    A name in class or id doesn't count for an element that holds the page's
    main part or an article, nor a header inside an article.
    """
    n = len(page.tags)
    holds = [tag in ("main", "article") and not names & DROPPED_NAMES for tag, names in zip(page.tags, page.names)]
    for node in range(n - 1, 0, -1):
        holds[page.parents[node]] |= holds[node]
    inside, dropped = [False] * n, [False] * n
    for node in range(1, n):
        parent, tag, names = page.parents[node], page.tags[node], page.names[node]
        inside[node] = inside[parent] or tag in ("article", "main")
        named = bool(names & DROPPED_NAMES) and not holds[node] and tag not in ("html", "body")
        page_header = tag == "header" and not inside[parent] and not holds[node]
        dropped[node] = dropped[parent] or tag in DROPPED or named or page_header or "hidden" in names
    return dropped


def _densities(chars: list[int], link_chars: list[int], tags: list[int], link_tags: list[int]) -> list[float]:
    """Characters per tag of every element, lowered where much of its text or many of its tags are links."""
    page_links = link_chars[ROOT] / max(chars[ROOT], 1)
    out = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
        if not c:
            out.append(0.0)
            continue
        t = max(t, 1)
        base = math.log(c * lc / max(c - lc, 1) + page_links * c + math.e)
        out.append(max(c / t * math.log(c / max(lc, 1) * t / max(lt, 1)) / math.log(base), 0.0) if base > 1.0000001 else c / t)
    return out


def extract_main_text(html: str | None) -> str:
    """The article of a page: blocks of text in page order, joined by an empty line; "" if there is none."""
    if not html:
        return ""
    page = _Page(html)
    n, parents, dropped = len(page.tags), page.parents, _beside_article(page)
    pieces = [(node, block, text) for node, block, text in page.texts if not dropped[node]]
    in_link = [False] * n
    chars, link_chars, tags, link_tags = ([0] * n for _ in range(4))
    for node in range(1, n):
        in_link[node] = in_link[parents[node]] or page.tags[node] == "a"
    for node, _, text in pieces:
        size = len(text) if len(text) > 1 or not text.isspace() else 0
        chars[node] += size
        link_chars[node] += size * in_link[node]
    headings = [c if tag in HEADINGS else 0 for c, tag in zip(chars, page.tags)]
    for node in range(n - 1, 0, -1):
        if page.tags[node] in HEADINGS:
            headings[node] = chars[node]
        for total in (chars, link_chars, tags, link_tags, headings):
            total[parents[node]] += total[node]
        if not dropped[node]:
            tags[parents[node]] += 1
            link_tags[parents[node]] += in_link[node]

    density, sums = _densities(chars, link_chars, tags, link_tags), [0.0] * n
    for node in range(n - 1, 0, -1):
        sums[parents[node]] += density[node]
    # The best element below every element, itself included; the outer and the earlier one among equals.
    best = list(range(n))
    for node in range(n - 1, 0, -1):
        own, other = best[node], best[parents[node]]
        if sums[own] > sums[other] or (sums[own] == sums[other] and other != parents[node]):
            best[parents[node]] = own
    path = [best[ROOT]]
    while path[-1] != ROOT:
        path.append(parents[path[-1]])
    threshold = min(density[node] for node in path)

    # Every element as dense as the path from the body contributes its best part; a title stands above the best one.
    chosen, reached = [False] * n, [True] * n
    for node in range(n):
        reached[node] = reached[parents[node]] and density[node] >= threshold
        if reached[node]:
            chosen[_whole_article(page, best[node], chars, headings)] = True
        chosen[node] |= page.tags[node] == "h1" and parents[node] in path
    for node in range(1, n):
        chosen[node] |= chosen[parents[node]]
    return _blocks([piece for piece in pieces if chosen[piece[0]]])


def _whole_article(page: _Page, node: int, chars: list[int], headings: list[int]) -> int:
    """The outermost article, else the main part, around an element; else the widest element that adds nothing but headings."""
    around = {}
    at = node
    while at != ROOT:
        around[page.tags[at]] = at
        at = page.parents[at]
    if "article" in around or "main" in around:
        return around.get("article") or around["main"]
    while node != ROOT:
        parent = page.parents[node]
        if chars[parent] - chars[node] > headings[parent] - headings[node]:
            break
        node = parent
    return node


def _blocks(pieces: list[tuple[int, int, str]]) -> str:
    blocks: dict[int, list[str]] = {}
    for _, block, text in pieces:
        blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in joined if text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments go by their elements, roles and names; of the rest, the part
    with the densest text is kept whole.  Null and empty pages, and pages without
    text, give an empty text.  Each row is judged alone, so ids may be missing or
    repeat, and other columns are ignored.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [extract_main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(spark.read.parquet(os.path.join(data_dir, "pages.parquet")))
