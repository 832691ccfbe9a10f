"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read into text blocks.  A small classifier gives every block the cost
of either label from its nearest telling container (an ``article``, a ``nav``,
a class such as ``sidebar``), its share of link text and its length.  The costs
are the terminal capacities of a graph; neighbouring blocks, and blocks under
the same parent, are joined by smoothness edges.  The minimum cut labels all
blocks at the least total cost, so a short paragraph between long ones stays
and a wordy notice inside a menu goes.

A form or a class name can also wrap the whole page, and then says nothing about
the text in it.  Such wrappers are found on a first reading and passed over.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

# Elements whose text is never shown as text.
HIDDEN = frozenset(["head", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "select",
                    "textarea", "button", "audio", "video"])
# Elements without an end tag.
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
# Elements that stay inside a block.
INLINE = frozenset(["a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
                    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
                    "sup", "time", "tt", "u", "var", "wbr"])
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {"p": frozenset(["p", "div", "ul", "ol", "dl", "table", "section", "article", "aside", "nav", "header",
                            "footer", "form", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "hr"]),
            "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
            "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
            "option": frozenset(["option"])}
CONTENT_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset(["nav", "header", "footer", "aside", "form", "menu", "dialog"])
CONTENT_NAMES = re.compile(r"(?:^|[-_\s])(?:article|content|post|entry|story|main|body)(?:$|[-_\s])")
OTHER_NAMES = re.compile(
    r"(?:^|[-_\s])(?:nav\w*|menu\w*|header|footer|sidebar|aside|ads?|adv\w*|sponsor\w*|promo\w*|banner|cookies?|consent|"
    r"notices?|alert|popup|modal|comments?|replies|respond|discussion|disqus|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|signup|login|search|breadcrumbs?|pagination|pager|tags|widget|copyright|legal|toolbar)"
    r"(?:$|[-_\s])")
# Before such a name stands what the page has or lacks, not what the element is: has-sidebar, no-comments.
FEATURE_NAMES = re.compile(r"(?:^|(?<=[-_\s]))(?:has|have|no|not|with|without)[-_][^\s]*")
# The ids of an article's sections name their subjects; only these mark what readers or the site add to it.
ADDED_NAMES = re.compile(r"(?:^|[-_\s])(?:comments?|replies|respond|discussion|disqus|share|sharing|related|recommended|newsletter|"
                         r"subscribe|ads?|sponsor\w*|promo\w*)(?:$|[-_\s])")
# Cost units: a telling container, the links' share, and text length; then the two kinds of edges.
CONTAINER, LINKS, WORDS = 6.0, 4.0, 2.0
ADJACENT, SIBLING = 0.5, 1.0


class Block(NamedTuple):
    text: str
    links: float
    container: int
    parent: int


class _Reader(HTMLParser):
    """Collects blocks; the stack holds (tag, container label, element number, hidden, wrapper).

    Forms and elements with a telling name are possible wrappers, as long as no
    other boilerplate element is around them.  Those in ``wrappers`` get no label.
    An element's place among them is the innermost around it: 0 if there is none,
    None inside other boilerplate.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.blocks: list[Block] = []
        # The possible wrapper around each block, and around each possible wrapper.
        self.around: list[int | None] = []
        self.outer: dict[int, int] = {}
        self.forms: set[int] = set()
        self.with_article: set[int] = set()
        self.stack: list[tuple[str, int, int, bool, int | None]] = [("", 0, 0, False, 0)]
        self.elements = self.open_links = 0
        self.parts: list[str] = []
        self.link_parts: list[str] = []

    def close_from(self, depth: int) -> None:
        self.open_links -= sum(x[0] == "a" for x in self.stack[depth:])
        del self.stack[depth:]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, label, parent, _, around = next(x for x in reversed(self.stack) if x[0] not in INLINE)
            self.around.append(around)
            self.blocks.append(Block(text, len(" ".join("".join(self.link_parts).split())) / len(text), label, parent))
        self.parts.clear()
        self.link_parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            for depth in range(len(self.stack) - 1, 0, -1):
                if tag in ENDED_BY.get(self.stack[depth][0], ()):
                    self.close_from(depth)
                elif self.stack[depth][0] not in INLINE:
                    break
        if tag == "br":
            self.parts.append("\n")
        if tag in VOID:
            return
        if tag == "body":  # an unclosed head ends here
            self.stack = [x for x in self.stack if x[0] != "head"]
        self.elements += 1
        _, label, _, hidden, around = self.stack[-1]
        telling = [(k, (v or "").lower()) for k, v in attrs if k in ("class", "id", "role") and tag not in ("html", "body")]
        names = " ".join(v for k, v in telling if k != "id" or label < 1 or ADDED_NAMES.search(v))
        names = FEATURE_NAMES.sub("", names)
        title = tag == "header" and label == 1  # an article's own heading
        if tag in OTHER_TAGS and tag != "form" and not title or any(k == "hidden" for k, _ in attrs):
            label, around = -1, None
        elif (tag == "form" or OTHER_NAMES.search(names)) and self.elements not in self.wrappers:
            label = -1
            if around is not None:
                self.outer[self.elements] = around
                around = self.elements
            if tag == "form":
                self.forms.add(self.elements)
        elif tag in CONTENT_TAGS or CONTENT_NAMES.search(names):
            label = 1 if label >= 0 else label
            if tag in CONTENT_TAGS:
                self.with_article.add(around or 0)
        self.open_links += tag == "a"
        self.stack.append((tag, label, self.elements, hidden or tag in HIDDEN, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                self.close_from(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][3]:
            self.parts.append(data)
            if self.open_links:
                self.link_parts.append(data)


    def page_wrappers(self) -> frozenset[int]:
        """The possible wrappers that hold the page's content.

        These are forms around an article; elements around an article where the page
        has no content and less text outside of boilerplate; and elements around all
        text that is not in other boilerplate.
        """
        inside: Counter[int] = Counter()
        for block, around in zip(self.blocks, self.around):
            if around is not None:
                inside[around] += len(block.text)
        outside, total = inside[0], inside.total()
        with_article = set(self.with_article)
        # Elements are numbered as they open, so those within come after those around them.
        for element in sorted(self.outer, reverse=True):
            inside[self.outer[element]] += inside[element]
            if element in with_article:
                with_article.add(self.outer[element])
        content = any(b.container > 0 for b in self.blocks)
        return frozenset(e for e in self.outer if inside[e] and (inside[e] == total or e in with_article and (
            e in self.forms or not content and inside[e] > outside)))


def _read(html: str, wrappers: frozenset[int] = frozenset()) -> _Reader:
    reader = _Reader(wrappers)
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space folded; markup errors never fail."""
    reader = _read(html)
    wrappers = reader.page_wrappers()
    return _read(html, wrappers).blocks if wrappers else reader.blocks


def content_preference(block: Block) -> float:
    """Cost of calling the block boilerplate minus the cost of calling it content."""
    return (CONTAINER * block.container - LINKS * (block.links > 0.5)
            + (WORDS * (1 + min(1.0, len(block.text) / 80)) / 2 if any(map(str.isalnum, block.text)) else -WORDS / 2))


def minimum_cut(preferences: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """For every node, whether it lies on the source (content) side of the minimum cut.

    ``preferences`` are capacities from the source where positive and to the sink
    where negative; ``edges`` join two nodes with one capacity in both directions.
    Each source in turn sends its flow along shortest paths.  Where no path is left,
    none can ever lead through the nodes it still reaches, so they are not searched
    again.
    """
    left = list(preferences)
    room: list[dict[int, float]] = [{} for _ in left]
    for (a, b), capacity in edges.items():
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + capacity
    closed: set[int] = set()
    for source in range(len(left)):
        while left[source] > 1e-9 and source not in closed:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                n = queue.popleft()
                for m, capacity in room[n].items():
                    if capacity > 1e-9 and m not in came and m not in closed:
                        came[m] = n
                        queue.append(m)
                        if left[m] < -1e-9:
                            sink = m
                            break
            if sink is None:
                closed.update(came)
                break
            path = [sink]
            while came[path[-1]] != path[-1]:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[source], -left[sink], *(room[a][b] for a, b in steps))
            left[source] -= flow
            left[sink] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    # Everything that a source with flow to spare still reaches is on its side.
    side = [c > 1e-9 for c in left]
    queue = deque(n for n, c in enumerate(side) if c)
    while queue:
        for m, capacity in room[queue.popleft()].items():
            if capacity > 1e-9 and not side[m]:
                side[m] = True
                queue.append(m)
    return side


def main_text(html: str | None) -> str:
    """The page's content blocks joined by blank lines; empty for null, empty and content-free pages."""
    blocks = read_blocks(html or "")
    edges = {(i, i + 1): ADJACENT for i in range(len(blocks) - 1)}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0.0) + SIBLING
        last[block.parent] = i
    keep = minimum_cut([content_preference(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_text(html: Column | str) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return (pages.select("page_id", "url", extract_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
