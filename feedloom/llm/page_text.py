"""Main text of web pages: the element that holds the running text, whole.

A page is a tree of elements with blocks of text.  What markup itself names as not being the
article (navigation, forms, scripts, adverts, comments and the like) never takes part, unless
it surrounds the article.  The
article is the smallest element with more than half of the remaining running text (blocks
with punctuation), widened to the ``article`` or ``main`` around it.  Where a page has neither,
it is widened as long as that adds headings, lists, tables or captions and not mostly links.
All blocks in it belong to the text, however short.

An article may also go on outside that element.  There, text length and punctuation are
summed per tag path and divided by the number of blocks, smoothed with those of the enclosing
element, multiplied, and compared with a share of the page's best path: running text has long
blocks with many marks, menus and notices have short ones with few.

Defined cases: null or empty html, and pages without such text, give an empty string.  Markup
that isn't closed is closed where the next block begins.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedloom.session import read_table

#: Elements without content of their own.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)

#: Elements without text of a page.
NEVER = set("head title style script noscript template iframe object svg math canvas button select option textarea input".split())

#: Elements that may stand in an unclosed head.
HEAD = set("title style script noscript template base link meta".split())

#: Elements that usually stand beside the article.
APART = set("nav footer aside menu dialog form".split())

#: Words in an element's class, id or role that mark it as beside the article.
BESIDE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|"
    r"notice|alert|popup|modal|newsletter|subscri\w*|share|social|search|login|complementary|contentinfo"
)

#: Words that mark texts which may be longer than the article.
LONG = re.compile(r"comments?|replies|disqus|cookies?|consent|related")

#: Words that make a name describe the page's layout, such as has-sidebar or comments-open.
LAYOUT = set("has no with without enabled disabled open closed".split())

PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

#: Elements that are part of an article when they stand beside its paragraphs.
PARTS = set("h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre".split())

#: Outside the article's element, paths whose fused ratio is below this share of the page's best are left out.
SHARE = 0.05


class Mark(IntEnum):
    """What an element's own markup says about it."""

    NONE = 0
    HEADER = 1
    BESIDE = 2
    LONG = 3
    NEVER = 4


class Element(NamedTuple):
    tag: str
    parent: int
    mark: Mark


class Block(NamedTuple):
    element: int
    text: str
    linked: int


def own_mark(tag: str, names: str, in_article: bool) -> Mark:
    """The mark of an element by its tag and names; a header inside an article is part of it."""
    if tag in NEVER:
        return Mark.NEVER
    if tag in ("html", "body", "article", "main"):
        return Mark.NONE
    words = [set(re.split("[_-]+", name)) for name in names.lower().split()]
    words = {word for parts in words if not parts & LAYOUT for word in parts}
    if any(LONG.fullmatch(word) for word in words):
        return Mark.LONG
    if tag in APART or any(BESIDE.fullmatch(word) for word in words):
        return Mark.BESIDE
    return Mark.HEADER if not in_article and (tag == "header" or "header" in words) else Mark.NONE


class Page(HTMLParser):
    """Collects a page's elements, each after the one around it, and its blocks of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, Mark.NONE)]
        self.open: list[int] = []
        self.blocks: list[Block] = []
        self.words: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            around = next((e for e in reversed(self.open) if self.elements[e].tag not in INLINE), 0)
            self.blocks.append(Block(around, text, min(self.linked, len(text))))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open and self.elements[self.open[-1]].tag == "head" and tag not in HEAD:
            self.leave("head")
        if tag not in INLINE:
            self.end_block()
            names = [self.elements[e].tag for e in self.open]
            closes = {"li": "li", "tr": "tr", "td": "td", "th": "td", "dd": "dt", "dt": "dd", "option": "option"}.get(tag, "p")
            if "p" in names:
                self.leave("p")
            elif closes in names and not {"ul", "ol", "table"} & set(names[len(names) - names[::-1].index(closes) :]):
                self.leave(closes)
        if tag == "br":
            self.words.append(" ")
        if tag not in VOID:
            # a heading's id is often made from its words
            marks = " ".join(value or "" for name, value in attrs if name in ("class", "role") or name == "id" and not re.fullmatch("h[1-6]", tag))
            around = self.open[-1] if self.open else 0
            never = self.elements[around].mark == Mark.NEVER
            in_article = any(self.elements[e].tag in ("article", "main") for e in self.open)
            self.open.append(len(self.elements))
            self.elements.append(Element(tag, around, Mark.NEVER if never else own_mark(tag, marks, in_article)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(self.elements[e].tag == tag for e in self.open):
            self.leave(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost open element of that name and all in it."""
        while self.elements[self.open.pop()].tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        around = [self.elements[e] for e in reversed(self.open)]
        inline = takewhile(lambda element: element.tag in INLINE, around)
        if not (around and around[0].mark == Mark.NEVER) and not any(element.mark for element in inline):
            self.words.append(data)
            if any(element.tag == "a" for element in around):
                self.linked += len(data.strip())


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    page.end_block()
    return page


def totals(elements: list[Element], blocks: list[Block], values: list[float]) -> list[float]:
    """For each element, the sum of its blocks' values."""
    out = [0.0] * len(elements)
    for block, value in zip(blocks, values):
        out[block.element] += value
    for e in range(len(elements) - 1, 0, -1):
        out[elements[e].parent] += out[e]
    return out


def running_lengths(blocks: list[Block]) -> list[float]:
    """The blocks' lengths; text without punctuation counts little."""
    return [len(b.text) * (1 if PUNCTUATION.search(b.text) else 0.1) for b in blocks]


def set_apart(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Whether each element is beside the article.

    A mark doesn't count on an element with most of the page's running text that holds its
    headline or article, or all text there is: such names belong to the page's layout.  A header
    with the page's only headline is the article's.
    """
    one_headline = sum(e.tag == "h1" for e in elements) == 1
    headline, article = ([e.tag in tags for e in elements] for tags in (("h1", "main"), ("article",)))
    for e in range(len(elements) - 1, 0, -1):
        headline[elements[e].parent] |= headline[e]
        article[elements[e].parent] |= article[e]
    long, marked = [False], [False]
    for e, (_, parent, mark) in enumerate(elements[1:], 1):
        long.append(not headline[e] and (mark == Mark.LONG or long[parent]))
        marked.append(mark != Mark.NONE or marked[parent])
    lengths = running_lengths(blocks)
    running = totals(elements, blocks, [0 if long[b.element] else n for b, n in zip(blocks, lengths)])
    unmarked = sum(n for b, n in zip(blocks, lengths) if not marked[b.element])
    out = [False]
    for e, (tag, parent, mark) in enumerate(elements[1:], 1):
        layout = 2 * running[e] > running[0] and (headline[e] or article[e] or not unmarked)
        layout |= mark == Mark.HEADER and headline[e] and one_headline
        free = tag == "main" or tag == "article" and (headline[e] or running[e] > unmarked)
        out.append(long[e] or (mark != Mark.NONE and not layout) or (out[parent] and not free))
    return out


def article_element(elements: list[Element], blocks: list[Block]) -> int:
    """The element that holds the article."""
    running = totals(elements, blocks, running_lengths(blocks))
    found = max(e for e, n in enumerate(running) if n > running[0] / 2 or e == 0)
    around = found
    while around and elements[around].tag not in ("article", "main"):
        around = elements[around].parent
    if around:
        return around
    length = totals(elements, blocks, [len(b.text) for b in blocks])
    linked = totals(elements, blocks, [b.linked for b in blocks])
    parts = totals(elements, blocks, [not PARTS.isdisjoint((elements[b.element].tag, elements[elements[b.element].parent].tag)) for b in blocks])
    around = found
    while around:
        around = elements[around].parent
        if parts[around] > parts[found] and 2 * (linked[around] - linked[found]) < length[around] - length[found]:
            found = around
    return found


def running_paths(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Whether each block stands on a path with much running text."""
    paths: list[tuple[str, ...]] = [()]
    for tag, parent, _ in elements[1:]:
        paths.append(paths[parent] if tag in INLINE else (*paths[parent], tag))
    sizes = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        path, marks = paths[block.element], len(PUNCTUATION.findall(block.text))
        for place in (path, (*path[:-1], "*")):
            for k, n in enumerate((1, len(block.text), marks)):
                sizes[place][k] += n

    def ratio(path: tuple[str, ...]) -> float:
        own, around = sizes[path], sizes[(*path[:-1], "*")]
        length = own[1] / own[0] + around[1] / around[0]
        marks = own[2] / own[0] + around[2] / around[0]
        return length * (marks + 0.1)

    ratios = {path: ratio(path) for path in {paths[b.element] for b in blocks}}
    least = SHARE * max(ratios.values(), default=0)
    return [ratios[paths[b.element]] >= least for b in blocks]


def main_text(html: str) -> str:
    """The blocks of the page's article, one in a line."""
    page = read_page(html)
    apart = set_apart(page.elements, page.blocks)
    blocks = [b for b in page.blocks if not apart[b.element]]
    article = article_element(page.elements, blocks)
    inside = [e == article for e in range(len(page.elements))]
    for e in range(article + 1, len(inside)):
        inside[e] = inside[page.elements[e].parent]
    running = running_paths(page.elements, blocks)
    return "\n".join(b.text for b, runs in zip(blocks, running) if runs or inside[b.element])


def extract_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in the column ``to``."""

    @arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return pages.withColumn(to, text.asNondeterministic()(html_col))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
