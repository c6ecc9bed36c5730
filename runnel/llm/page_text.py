"""The main text of web pages, by composite text density.

Each page becomes a tree of its elements. Menus, footers, adverts and other
parts that their tag or name gives away are left out. For every other element
the density is its characters for each tag, lowered where much of them is link
text. The element whose children have the largest sum of densities is the core
of the article. The smallest density between it and the body is the least that
other parts of the page need to count as text too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import ship_package
from runnel.sources.tables import read_table

#: A comment, declaration or tag. In a tag, ">" may stand inside a quoted value.
_MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|[\s"'/])(?:hidden(?=[\s=/]|$)|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rt rp s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
#: Start tags that end an open element of the given tags, up to the nearest element of the others.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that never belong to an article.
DROPPED = RAW | frozenset(
    "head nav footer aside form button select option fieldset noscript template svg canvas object audio video dialog menu".split()
)
#: Parts of class, id and role names of what stands around an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices disclaimer comment comments disqus reply replies "
    "respond related recommended share sharing social newsletter subscribe subscription signup login popup modal overlay widget widgets "
    "pagination pager toolbar skip copyright complementary contentinfo search".split()
)
#: With one of these, a name says what the page has or lacks, not what the element is.
_DESCRIBES = frozenset("has with without no".split())
#: Any other start tag ends the head of a page.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are text themselves, however little of it they hold.
TEXT = HEADINGS | INLINE | frozenset("p blockquote pre figure".split())
ARTICLE = frozenset(("article", "main"))


def _surrounds(tag: str, attributes: str) -> bool:
    """True if the tag or the names of an element tell that it is no part of an article."""
    if tag in DROPPED:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name in " ".join(map("".join, _NAMES.findall(attributes))).split():
        parts = {p.lower() for p in _NAME_PARTS.findall(name)}
        if parts & SURROUNDINGS and not parts & _DESCRIBES:
            return True
    return bool(_HIDDEN.search(attributes))


class _Page:
    """The elements of a page in page order, as parallel lists; element 0 holds all others."""

    def __init__(self, html: str) -> None:
        self.tag, self.parent, self.surrounds = ["body"], [-1], [False]
        self.texts: list[tuple[int, str]] = []  # element and text; a space of its own wherever a block begins or ends
        self.open, self.held = [0], Counter()  # the elements not yet closed, and how many of each tag
        at = 0
        while found := _MARKUP.search(html, at):
            self._text(html[at : found.start()])
            at = found.end()
            if not found["tag"]:
                continue
            tag = found["tag"].lower()
            if found["end"]:
                self._end(tag)
                continue
            self._start(tag, found["attributes"])
            if tag in RAW:
                close = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
                at = close.start() if close else len(html)
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self.open[-1], unescape(text) if "&" in text else text))

    def _gap(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1], " "))

    def _leave(self, depth: int) -> None:
        self.held.subtract(self.tag[i] for i in self.open[depth:])
        del self.open[depth:]

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self.held[t] for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in tags:
                self._leave(depth)
                return
            if tag in within:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if self.tag[self.open[-1]] == "head" and tag not in IN_HEAD:
            self._end("head")
        if tag in ("html", "body"):
            return
        if tag == "a":
            self._end("a")
        elif tag not in INLINE and tag != "br":
            self._close({"p"}, {"td", "th", "button", "object"})
            if tag in CLOSES:
                self._close(*CLOSES[tag])
        self._gap(tag)
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.surrounds.append(_surrounds(tag, attributes))
        if tag not in VOID:
            self.open.append(len(self.tag) - 1)
            self.held[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the nearest open element ``tag``; an inline one only within its block."""
        if not self.held[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.tag[self.open[depth]]
            if found == tag:
                self._gap(tag)
                self._leave(depth)
                return
            if tag in INLINE and found not in INLINE:
                return

    def left_out(self) -> list[bool]:
        """Which elements are no part of the article, by their own tag and names or those above."""
        tag, parent, surrounds = self.tag, self.parent, self.surrounds
        inside, beside, paragraphs = [False] * len(tag), [False] * len(tag), [int(t == "p") for t in tag]
        for i in range(1, len(tag)):
            inside[i] = inside[parent[i]] or tag[parent[i]] in ARTICLE
            beside[i] = beside[parent[i]] or tag[i] in ("aside", "footer", "nav")
        for i in range(len(tag) - 1, 0, -1):
            paragraphs[parent[i]] += paragraphs[i]
        # What holds the article itself stays, as does a form around most of a page that marks none.
        article = next((i for i, t in enumerate(tag) if t in ARTICLE and not surrounds[i] and not beside[i]), 0)
        stays = set() if article else {i for i, t in enumerate(tag) if t == "form" and 2 * paragraphs[i] > paragraphs[0]}
        while article > 0:
            stays.add(article)
            article = parent[article]
        titled = {parent[i] for i, t in enumerate(tag) if t in HEADINGS}
        out = [False] * len(tag)
        for i in range(1, len(tag)):
            own = surrounds[i] or (tag[i] == "header" and not (i in titled and inside[i]))
            out[i] = out[parent[i]] or (own and i not in stays)
        return out


def _sums(page: _Page, out: list[bool]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Characters, tags, link characters and link tags in each element, itself included."""
    tag, parent = page.tag, page.parent
    chars, tags = [0] * len(tag), [int(not o) for o in out]
    for i, text in page.texts:
        if not out[i]:
            chars[i] += len("".join(text.split()))
    link_chars, link_tags = [0] * len(tag), [int(t == "a" and not o) for t, o in zip(tag, out)]
    for i in range(len(tag) - 1, 0, -1):
        if tag[i] == "a":
            link_chars[i] = chars[i]
        for sums in (chars, tags, link_chars, link_tags):
            sums[parent[i]] += sums[i]
    return chars, tags, link_chars, link_tags


def densities(chars: list[int], tags: list[int], link_chars: list[int], link_tags: list[int]) -> list[float]:
    """Composite text density: characters for each tag, on a logarithmic scale that links shrink."""
    of_links = link_chars[0] / max(chars[0], 1)
    return [
        c / max(t, 1) * log(max(c, 1) / max(lc, 1) * t / max(lt, 1) + 1) / log(log(c / max(c - lc, 1) * lc + of_links * c + e) + e) if c else 0.0
        for c, t, lc, lt in zip(chars, tags, link_chars, link_tags)
    ]


def main_text(html: str | None) -> str:
    """The article of a page, each run of white space as one space; empty if there is none."""
    if not html:
        return ""
    page = _Page(html)
    out = page.left_out()
    tag, parent = page.tag, page.parent
    chars, tags, link_chars, link_tags = _sums(page, out)
    if not chars[0]:
        return ""
    density = densities(chars, tags, link_chars, link_tags)
    total = [0.0] * len(tag)
    for i in range(1, len(tag)):
        total[parent[i]] += density[i]
    marked = [t in ARTICLE and c > 0 for t, c in zip(tag, chars)]
    for i in range(1, len(tag)):
        marked[i] |= marked[parent[i]]
    core = max((i for i, m in enumerate(marked) if m) if any(marked) else range(len(tag)), key=total.__getitem__)
    path = [core]
    while path[-1] > 0:
        path.append(parent[path[-1]])
    least = min(density[i] for i in path)
    # Where a page marks its article, that is where the article ends.
    region = next((i for i in reversed(path) if tag[i] == "article"), next((i for i in path if tag[i] == "main"), core))
    above = set(path[path.index(region) + 1 :])
    inside = [False] * len(tag)
    inside[0] = region == 0
    for i in range(1, len(tag)):
        if out[i]:
            continue
        if inside[parent[i]] or i == region:
            menu = tag[i] not in TEXT and link_tags[i] > 2 and link_chars[i] * 10 > chars[i] * 9
            inside[i] = not menu
        elif parent[i] in above and i not in above:
            inside[i] = tag[i] == "h1" or (tag[region] not in ARTICLE and (density[i] >= least or tag[i] in HEADINGS))
    # Texts of elements that are left out part the blocks around them.
    return " ".join("".join(text if inside[i] else " " if text.isspace() else "" for i, text in page.texts).split())


def page_text(spark: SparkSession, html: Column) -> Column:
    """The main text of each page; empty for null, empty and text-free pages."""
    ship_package(spark)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(html.as_py()) for html in batch], pa.string())

    return extracted(html)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address, main text and its length for every page; repeated rows are kept."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text(spark, F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
