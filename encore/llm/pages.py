"""Main text of web pages by the ratio of text to tags.

The standard library's parser reads a page as a stream of events. Block elements
part it into lines; each line knows its text, how many tags it held, how much of the
text is links, and the container it stands in. The ratio of text to tags is high in
an article and low in menus. Smoothing the ratios with a Gaussian lets short lines
of an article share in their neighbours' weight, and the lines above a threshold
form content regions.

A region's lines name the article's container: the article or main element around
them, or else the smallest container around all of them. All its lines are the
page's text, so that short headings and paragraphs stay. What is no content by its
element (menus, forms, scripts) or by a word of its class, id or role (advert,
sidebar, comment) is left out throughout. Such a word may also describe the layout
around an article ("has-sidebar"), so it hides no element that holds the page's article
or main element or most of its unlinked text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import table

# Elements whose whole content is left out.
NO_CONTENT = frozenset("""aside button canvas dialog footer form head header iframe input menu nav noscript
    object script select style svg template textarea title""".split())
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
ARTICLES = frozenset(("article", "main"))
# Elements that an article without an element of its own may stand in.
CONTAINERS = frozenset("body div section td".split())
# Words of a class, id or role that mark what is no content.
MARKS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|
    cookies?|disclaimer|footer|header|login|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|
    promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget
    )(?=$|[\s_-])""", re.X | re.I)
SMOOTHING = 2.0
THRESHOLD = 0.5
SPACE = re.compile(r"\s+")


@dataclass
class Line:
    inside: tuple[int, ...]
    tags: int = 0
    linked: int = 0
    parts: list[str] = field(default_factory=list)
    text: str = ""


class PageLines(HTMLParser):
    """Collects the lines of a page from the parser's events. Elements are hidden by
    their marks unless their number, in order of start tags, is in ``shown``."""

    def __init__(self, shown: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Name, whether its kind hides it, and its number if its marks do.
        self.open: list[tuple[str, bool, int]] = []
        self.path: tuple[int, ...] = ()
        self.names: list[str] = []
        self.hidden = self.links = self.articles = self.started = 0
        self.line = Line(())
        self.shown = shown
        self.marked: list[int] = []
        self.around_article: set[int] = set()
        self.around_marked_article: set[int] = set()
        self.in_article: set[int] = set()
        self.article_shown = self.article_in_main = False
        self.unlinked = 0
        self.unlinked_in: dict[int, int] = {}

    def wrongly_hidden(self) -> frozenset[int]:
        """Elements that their marks hid although they hold the page's article. Beside an
        article that is shown, even long comments are not taken for it."""
        around = self.around_article
        if not around and not self.article_shown:
            around = self.around_marked_article
        most = {e for e, n in self.unlinked_in.items() if 2 * n > self.unlinked}
        if self.article_shown:
            most &= self.in_article
        if self.article_in_main:
            most -= self.in_article
        return frozenset(around | most)

    def end_line(self) -> None:
        self.line.text = SPACE.sub(" ", "".join(self.line.parts)).strip()
        if self.line.text:
            self.lines.append(self.line)
        self.line = Line(self.path)

    def close_top(self) -> None:
        name, hides, mark = self.open.pop()
        self.hidden -= hides
        if mark:
            self.marked.pop()
        self.links -= name == "a"
        self.articles -= name in ARTICLES
        if name not in INLINE:
            self.path = self.path[:-1]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.line.parts.append(" ")
        if tag == "body":
            while (self.hidden or self.marked) and self.open:
                self.close_top()
        if tag not in INLINE:
            self.end_line()
            # A paragraph ends where the next block begins, a list item with the next item.
            names = [name for name, _, _ in self.open]
            for inner in ("p", tag if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else "p"):
                limit = max((i for i, x in enumerate(names) if x in ("ul", "ol", "dl", "table", "article", "div", "section")
                             and x != inner), default=-1)
                if inner in names[limit + 1:]:
                    while self.open and len(self.open) > limit + 1 + names[limit + 1:].index(inner):
                        self.close_top()
                    names = names[:len(self.open)]
        self.line.tags += 1
        self.started += 1
        if tag in VOID:
            return
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        marked = bool(marks and MARKS.search(marks))
        shown = tag in ("html", "body") or tag in ARTICLES
        hides = not shown and (tag in NO_CONTENT or any(k == "hidden" for k, _ in attrs))
        if tag in ARTICLES and not self.hidden:
            if self.articles:
                self.article_in_main |= not self.marked
            else:
                self.article_shown |= not self.marked
                (self.around_marked_article if marked and tag != "main" else self.around_article).update(self.marked)
        mark = self.started if marked and not (shown or hides or self.started in self.shown) else 0
        if mark:
            self.marked.append(mark)
            if self.articles:
                self.in_article.add(mark)
        self.open.append((tag, hides, mark))
        self.hidden += hides
        self.links += tag == "a"
        self.articles += tag in ARTICLES
        if tag not in INLINE:
            self.names.append(tag)
            self.path += (len(self.names) - 1,)
            self.line.inside = self.path

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.line.tags += 1
        if any(name == tag for name, _, _ in self.open):
            while self.open[-1][0] != tag:
                self.close_top()
            self.close_top()
            if tag not in INLINE:
                self.line.inside = self.path

    def handle_data(self, data):
        if self.hidden:
            return
        if not self.links:
            length = len(data.strip())
            self.unlinked += length
            for element in self.marked:
                self.unlinked_in[element] = self.unlinked_in.get(element, 0) + length
        if not self.marked:
            self.line.parts.append(data)
            self.line.linked += len(data) if self.links else 0


def read_page(html: str, shown: frozenset[int] = frozenset()) -> PageLines:
    page = PageLines(shown)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def content_lines(lines: list[Line]) -> np.ndarray:
    """Which lines stand in a content region: smoothed ratios of unlinked text to
    tags above a share of their standard deviation."""
    ratio = np.array([max(len(x.text) - x.linked, 0) / max(x.tags, 1) for x in lines])
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= min(THRESHOLD * ratio.std(), smooth.max())


def main_text(html: str | None) -> str:
    """The article of a page: one line for each of its blocks, white space within a
    block as single spaces. Empty for a null or empty page and one without an article.
    Unclosed and misplaced tags are read as browsers do, broadly."""
    if not html:
        return ""
    page = read_page(html)
    if shown := page.wrongly_hidden():
        page = read_page(html, shown)
    if not page.lines:
        return ""
    weight: dict[int, int] = {}
    total = 0
    for line, content in zip(page.lines, content_lines(page.lines)):
        if content:
            total += len(line.text)
            for element in line.inside:
                weight[element] = weight.get(element, 0) + len(line.text)
    named = [e for e in weight if page.names[e] in ARTICLES]
    outer = [e for e in named if not any(e in x.inside and set(named) & set(x.inside[:x.inside.index(e)])
                                         for x in page.lines)]
    if outer:
        best = max(outer, key=lambda e: weight[e])
    else:
        # Elements are numbered in order, so of those around everything the last is the smallest.
        best = max((e for e, w in weight.items() if w == total and page.names[e] in CONTAINERS), default=None)
    return "\n".join(x.text for x in page.lines if best is None or best in x.inside)


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``text`` (replacing
    a column of that name)."""
    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in column], pa.string())
    return pages.withColumn(text, extracted(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder`` and its length in code points."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
