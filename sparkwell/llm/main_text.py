"""Main text of web pages from text-to-tag ratios.

A streaming parser turns a page into lines, one per block element, each with
its text and the number of tags around it.  Article text has many characters
per tag; menus and link lists have few.  The logarithms of the ratios, up to that
of ordinary prose, are smoothed along the page with a Gaussian and cut half way to
prose, so long paragraphs can't outweigh others.  A region of neighbouring lines
that reaches this is kept whole, short paragraphs included.  Where a page marks an
article, that adds to the level of the text in it.  Text in links doesn't count, and
lists of links are regions of their own.  Elements that are never article text
(menus, forms, scripts, adverts, comments) split regions and are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.texts import text_function
from sparkwell.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
NOT_TEXT = frozenset(
    "aside button canvas dialog footer form iframe menu nav noscript object script select style svg template textarea title".split()
)
#: An open element of this kind ends where one of the named elements starts.
ENDS_BEFORE = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
#: Words in class, id or role that mark an element as not part of the article.
NOT_ARTICLE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that make such a name say how a page is laid out, as in ``with-sidebar`` or ``comments-open``.
LAYOUT = frozenset("closed disabled enabled has hide is no not on off open show with without".split())
WORD = re.compile(r"[a-z]+")
SMOOTHING = 1.0
#: Characters per tag from which text counts as prose, and the level that a region must reach.
PROSE = 100
THRESHOLD = np.log1p(PROSE) / 2
#: What an article's mark adds to the level of text in it: enough for short paragraphs that stand alone.
ARTICLE = THRESHOLD
#: Neighbouring lines of nothing but links that make a list.
LIST_LINES = 3


class _Lines(HTMLParser):
    """Collects ``lines``: text, its length outside links, tags, region and whether the page marks it as its article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.text: list[str] = []
        self.unlinked: list[str] = []
        self.tags = 0
        self.region = 0
        #: Open elements: tag, whether inside something left out, inside an article, inside a link.
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        #: Places of the open block elements in it, and how often each tag is open.
        self.open_blocks: list[int] = []
        self.open_tags: Counter[str] = Counter()

    def parse_marked_section(self, i, report=1):
        """Skip any ``<![...``; browsers take it for a comment."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            unlinked = " ".join("".join(self.unlinked).split())
            # Signs between links don't make them text.
            length = len(unlinked) if unlinked == text or any(map(str.isalnum, unlinked)) else 0
            self.lines.append((text, length, self.tags, self.region, self.open[-1][2]))
            self.tags = 0
        self.text, self.unlinked = [], []

    def handle_starttag(self, tag, attrs):
        self._count_tag()
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
            self.unlinked.append(" ")
        self._end_open(tag)
        if tag in VOID:
            return
        _, out, article, link = self.open[-1]
        inside = article or tag in ("article", "main") or ("role", "main") in attrs
        drop = tag in NOT_TEXT or tag == "header" and not article or self._marked(tag, attrs)
        if drop and not out:
            self.end_line()
            self.region += 1
        elif inside and not article:
            self.region += 1
        # A block in a link is a card or follows a link that was never closed: its text counts.
        link = tag not in BLOCKS and (link or tag == "a" and any(name == "href" for name, _ in attrs))
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open))
        self.open_tags[tag] += 1
        self.open.append((tag, out or drop, inside, link))

    def _count_tag(self) -> None:
        """Tags in what is left out say nothing about the text after it."""
        self.tags += not self.open[-1][1]

    def _end_open(self, tag) -> None:
        """Close elements that ``tag`` ends without an end tag, with all that is open in them."""
        while self.open_blocks and tag in ENDS_BEFORE.get(self.open[self.open_blocks[-1]][0], ()):
            self._close(self.open_blocks[-1])

    def _close(self, at: int) -> None:
        """Close the open element at this place and all in it."""
        self.open_tags.subtract(element[0] for element in self.open[at:])
        del self.open[at:]
        while self.open_blocks and self.open_blocks[-1] >= at:
            self.open_blocks.pop()

    @staticmethod
    def _marked(tag, attrs) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower().split()
        return any(not NOT_ARTICLE.isdisjoint(found) and LAYOUT.isdisjoint(found) for found in map(WORD.findall, names))

    def handle_endtag(self, tag):
        self._count_tag()
        if tag in BLOCKS:
            self.end_line()
        if not self.open_tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                _, out, article, _ = self.open[at - 1]
                if self.open[at][1] != out or self.open[at][2] != article:
                    self.end_line()
                    self.region += 1
                self._close(at)
                break

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.text.append(data)
            if not self.open[-1][3]:
                self.unlinked.append(data)


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing; lines near an end are averaged over the neighbours that they have."""
    reach = max(1, round(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total, there = (np.convolve(np.pad(row, reach), weights, mode="valid") for row in (ratios, np.ones(len(ratios))))
    return total / there


def _regions(lines: list[tuple[str, int, int, int, bool]]) -> list[tuple[int, int]]:
    """Region of each line; a list of links in one is a region of its own."""
    found: list[tuple[int, int]] = []
    for (region, linked), own in groupby(lines, key=lambda line: (line[3], not line[1])):
        n = len(list(own))
        found += [(region, len(found) + 1 if linked and n >= LIST_LINES else 0)] * n
    return found


def main_text(html: str) -> str:
    """Blocks of the page's article joined by blank lines; empty if there are none.

    Malformed markup never fails: unknown declarations are skipped, unclosed elements end with the page.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    levels = np.concatenate([
        smoothed(np.log1p([min(PROSE, length / max(1, tags)) for _, length, tags, *_ in own])) + ARTICLE * article
        for article, own in ((article, list(own)) for article, own in groupby(lines, key=lambda line: line[4]))
    ])
    regions = _regions(lines)
    best: dict[tuple[int, int], float] = {}
    for (_, length, *_), region, level in zip(lines, regions, levels):
        best[region] = max(best.get(region, 0.0), level if length else 0.0)
    threshold = min(THRESHOLD, max(best.values()))
    return "\n\n".join(text for (text, *_), region in zip(lines, regions) if best[region] >= threshold)


def main_text_function():
    """Column function: html to its main text.  NULL and empty pages give the empty text."""
    return text_function(lambda: lambda pages: pa.array([main_text(page) for page in pages], pa.string()), "string", pa.string())


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text_function()(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
