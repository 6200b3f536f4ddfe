"""The main text of web pages, by classifying flat text blocks.

A page is read as a flat list of text blocks. Each block is described by its
number of words and its link density, by those of the blocks before and after
it, and by whether its markup names it furniture (menu, footer, advert, reader
comment) or main content. A decision tree, trained by Spark on a small table of
labelled blocks, decides which blocks belong to the article. Names decide where
markup has them; elsewhere the counts of a block and its neighbours do.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from costlens.llm import trees

_BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
# Elements whose end tag is often left out, and the elements that end them.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
             "th": {"td", "th", "tr", "tbody", "tfoot"}, **{tag: _BLOCKS for tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6")}}
_SILENT = set("""script style title noscript template iframe object svg math select option datalist button textarea
    audio video canvas""".split())
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "search"}
# Last words of class names, ids and roles that name furniture, once words for its shape and place are left out.
_FURNITURE_NAMES = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
    commentlist complementary contentinfo cookie cookies consent copyright disclaimer disqus footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion
    related replies reply respond search share sharing sidebar signup skyscraper social sponsor sponsored subscribe
    subscription toolbar widget widgets""".split())
_SHAPES = set("""area bar block body bottom box button buttons col column container content desktop fixed global group
    holder icons inner item items left link links list main mobile outer page panel primary right row secondary section site
    slot sticky text thread top unit wrap wrapper""".split())
_MAIN_NAMES = set("article articlebody content entry main post story".split())

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "main"]

# Parts of web pages: how often they come in a row, their words, and the share of linked words in percent.
_TITLE, _MENU, _TRAIL = (1, 2, 1, 6, 0, 100), (3, 10, 1, 5, 100, 100), (0, 1, 2, 7, 50, 100)
_NOTICE, _LINKED_AD = (0, 1, 8, 50, 0, 20), (0, 2, 3, 40, 60, 100)
_HEADLINE, _LEAD, _TEXT, _SHORT = (1, 1, 1, 20, 0, 0), (1, 2, 20, 90, 0, 10), (1, 5, 15, 200, 0, 30), (0, 2, 1, 12, 0, 0)
_TEASERS, _COMMENTS, _IMPRINT = (2, 8, 3, 14, 90, 100), (0, 5, 1, 120, 0, 20), (1, 3, 1, 12, 0, 100)
_ARTICLE = [_HEADLINE, _LEAD, _SHORT, _TEXT, _SHORT, _TEXT]
# Where markup names the article, whole paragraphs of it may be links.
_NAMED_ARTICLE = [_HEADLINE, (0, 2, 2, 14, 90, 100), _LEAD, _SHORT, _TEXT, (0, 1, 2, 14, 90, 100), _SHORT, _TEXT]
# Layouts: for each part whether markup names it furniture or main content, and whether it belongs to the article.
LAYOUTS = [
    # Everything is named.
    [(_TITLE, 1, 0, 0), (_MENU, 1, 0, 0), (_NOTICE, 1, 0, 0), *[(part, 0, 1, 1) for part in _NAMED_ARTICLE],
     (_TEASERS, 1, 1, 0), (_COMMENTS, 1, 0, 0), (_IMPRINT, 1, 0, 0)],
    [(_MENU, 1, 0, 0), (_COMMENTS, 1, 0, 0), (_HEADLINE, 0, 1, 1), (_SHORT, 0, 1, 1), (_COMMENTS, 1, 1, 0), (_IMPRINT, 1, 0, 0)],
    # Only furniture is named, or only the article.
    [(_MENU, 1, 0, 0), (_NOTICE, 1, 0, 0), *[(part, 0, 0, 1) for part in _ARTICLE], (_COMMENTS, 1, 0, 0), (_IMPRINT, 1, 0, 0)],
    [(_TITLE, 0, 0, 0), (_MENU, 0, 0, 0), *[(part, 0, 1, 1) for part in _NAMED_ARTICLE], (_TEASERS, 0, 0, 0), (_IMPRINT, 0, 0, 0)],
    # Nothing is named.
    [(_MENU, 0, 0, 0), (_TRAIL, 0, 0, 0), (_LINKED_AD, 0, 0, 0), *[(part, 0, 0, 1) for part in _ARTICLE], (_LINKED_AD, 0, 0, 0),
     (_TEXT, 0, 0, 1), (_TEASERS, 0, 0, 0), (_IMPRINT, 0, 0, 0)],
    [(_LINKED_AD, 0, 0, 0), *[(part, 0, 0, 1) for part in _ARTICLE]],
    [(_TEXT, 0, 0, 1)],
]
PAGES_OF_A_LAYOUT = 60


def labelled_pages() -> list[list[tuple]]:
    """Labelled pages to start from: (words, link density, furniture, main, article) of each block in order.

    The counts are drawn from ``LAYOUTS``, always alike. Replace them by those of pages that people have labelled.
    """
    pick, pages = random.Random(5), []
    for layout in LAYOUTS:
        for _ in range(PAGES_OF_A_LAYOUT):
            pages.append([
                (pick.randint(fewest, most), pick.randint(unlinked, linked) / 100, *labels)
                for (least, highest, fewest, most, unlinked, linked), *labels in layout
                for _ in range(pick.randint(least, highest))])
    return pages


def with_neighbours(blocks: list[tuple]) -> list[tuple]:
    """``FEATURES`` of each (words, links, furniture, main) of a page, in order."""
    around = [(0, 0.0), *[(words, links) for words, links, *_ in blocks], (0, 0.0)]
    return [(words, links, *around[n], *around[n + 2], furniture, main)
            for n, (words, links, furniture, main) in enumerate(blocks)]


def train(spark: SparkSession, pages: list[list[tuple]] | None = None) -> trees.Tree:
    """Train the decision tree on labelled pages (see ``labelled_pages``)."""
    rows = [(*map(float, features), float(block[4])) for page in pages or labelled_pages()
            for features, block in zip(with_neighbours([block[:4] for block in page]), page)]
    labelled = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in [*FEATURES, "article"]))
    return trees.fit(DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=5, seed=1), labelled, FEATURES, "article")[0]


class _Page(HTMLParser):
    """Collects the blocks of a page: text, words, link density, furniture, main."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple]] = []
        self._text: list[str] = []
        self._linked = 0
        # How many elements were open when a link began; it ends with the element around it at the latest.
        self._link: int | None = None
        self._silent: str | None = None
        self._ends = Counter(re.findall("</(" + "|".join(_SILENT) + ")", html.lower()))
        self._open: list[tuple[str, bool, bool]] = [("", False, False)]
        self.feed(html)
        self.close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments, whatever they say."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._silent = None
        if self._silent:
            return
        if tag in _SILENT:
            # One that is never closed hides nothing.
            self._silent = tag if self._ends[tag] > 0 else None
        elif tag in _BLOCKS:
            self._end_block()
            while tag in _ENDED_BY.get(self._open[-1][0], ()):
                self._leave(len(self._open) - 1)
            if tag != "hr":
                self._open.append((tag, *self._kind(tag, dict(attrs))))
        elif tag == "a":
            self._link = len(self._open)
        elif tag == "br":
            self._text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in _SILENT:
            self._ends[tag] -= 1
        if self._silent:
            if tag == self._silent:
                self._silent = None
        elif tag == "a":
            self._link = None
        elif tag in _BLOCKS:
            self._end_block()
            depth = next((n for n in range(len(self._open) - 1, 0, -1) if self._open[n][0] == tag), None)
            if depth:
                self._leave(depth)

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)
            if self._link is not None:
                self._linked += len(data.split())

    def _leave(self, depth: int) -> None:
        del self._open[depth:]
        if self._link is not None and self._link > depth:
            self._link = None

    def _kind(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, bool]:
        _, furniture, main = self._open[-1]
        names = [re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
                 for key in ("class", "id", "role", "itemprop") for name in (attrs.get(key) or "").split()]
        last = {([word for word in name if word not in _SHAPES] or [""])[-1] for name in names}
        furniture = (furniture or bool(last & _FURNITURE_NAMES) or tag in _FURNITURE or "hidden" in attrs
                     or tag == "header" and not main)
        named_main = any(word in _MAIN_NAMES for name in names for word in name)
        return furniture, main or tag in ("article", "main") or named_main

    def _end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            _, furniture, main = self._open[-1]
            self.blocks.append((" ".join(words), (len(words), min(1.0, self._linked / len(words)), furniture, main)))
        self._text, self._linked = [], 0


def main_text(html: str, tree: trees.Tree) -> str:
    """The article's blocks in page order, one per line."""
    page = _Page(html)
    described = with_neighbours([block for _, block in page.blocks])
    return "\n".join(text for (text, _), row in zip(page.blocks, described) if trees.predict(tree, row))


def extract(tree: trees.Tree, html: str = "html") -> Column:
    """The main text of every whole page; null, empty and text-free pages give the empty text."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree) for page in pages], dtype=object)
    return texts(F.coalesce(F.col(html), F.lit("")))
