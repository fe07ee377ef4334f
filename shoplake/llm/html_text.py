"""Extract the main text of web pages by composite text density.

Every node of the page's tree gets the number of characters per tag, adjusted for characters in links.
The node whose children have the largest sum of densities holds the article. The lowest density on its
path to the body is the threshold: parts beside the path belong to the article if they are as dense and
not mostly links; a heading goes with what follows it. Sections, paragraphs and lists in the same wrapper as
the article need not be as dense, and an ``<article>`` element around that node counts whole. Parts that are no article text by their element or
by words in their class, id or role (menus, adverts, notices, comments, ...) are left out before, unless
they hold most of the page's text, as a layout wrapper named "has-sidebar" does.

White space inside a block becomes one space; blocks are joined by one space in page order. A missing or
empty page, or one without text, gives an empty text; an empty table gives an empty result. Broken markup
never fails: open elements end with their parent, and the head ends where the body's content begins.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "head title script style noscript template iframe object svg canvas audio video nav menu header footer aside "
    "button select textarea dialog".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark parts outside the article.
OUTSIDE = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|dialog|"
    r"disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|"
    r"search|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[^a-z])"
)
#: Elements that hold one paragraph, and not an article.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = INLINE | HEADINGS | frozenset("p li dt dd pre figcaption".split())
#: Elements that hold parts of a text rather than of the page's layout.
TEXT_PARTS = PARAGRAPHS | frozenset("blockquote dl figure ol section table ul".split())
#: Elements that may stand in the head; any other one begins the body.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that hold other markup than HTML, in which ``<x/>`` is a whole element.
FOREIGN = frozenset("math svg".split())
#: Elements that a new element of the same set closes.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table body article section div main blockquote".split())
ENDS_PARAGRAPH = frozenset("address article blockquote div dl fieldset figure h1 h2 h3 h4 h5 h6 hr main ol p pre section table ul".split())


class _Page(HTMLParser):
    """The page as parallel lists of nodes in page order; text is kept as (node, text) pieces."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.outside, self.marked = ["body"], [-1], [False], [False]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        #: The places in ``open`` of the elements of each name, and of all containers.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.containers = [0]

    def end_from(self, place: int) -> None:
        """End the open elements from a place in ``open`` on."""
        while len(self.open) > place:
            self.places[self.tags[self.open.pop()]].pop()
        while self.containers[-1] >= place:
            self.containers.pop()

    def end_head(self) -> None:
        if self.places["head"]:
            self.end_from(self.places["head"][0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.tags[self.open[-1]] == "head" and tag not in IN_HEAD:
            self.end_head()
        if tag in ("html", "body"):
            return
        ended = ENDS.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        for name in ended:
            while self.places[name] and self.places[name][-1] > self.containers[-1]:
                self.end_from(self.places[name][-1])
        parent = self.open[-1]
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        self.tags.append(tag)
        self.parents.append(parent)
        self.outside.append(self.outside[parent] or tag in SKIPPED or hidden)
        self.marked.append(tag == "form" or bool(marks and OUTSIDE.search(marks)))
        if tag not in INLINE:
            self.pieces.append((parent, " "))
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in CONTAINERS:
                self.containers.append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(self.places[name] for name in FOREIGN):
            self.end_from(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self.end_from(self.places[tag][-1])
            if tag not in INLINE:
                self.pieces.append((self.open[-1], " "))

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self.end_head()
        if not self.outside[self.open[-1]]:
            self.pieces.append((self.open[-1], data))


def leave_out_marked(page: _Page) -> None:
    """Put marked nodes outside, except those whose elements hold most of the page's text.

    Text in links does not count, nor does a marked node's own text, as wrappers have none. The second pass no longer counts what the first one left out, so an
    article's wrapper stays even where long comments outweigh the article.
    """
    own, in_link = [0] * len(page.tags), [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        in_link[node] = page.tags[node] == "a" or parent >= 0 and in_link[parent]
    for node, text in page.pieces:
        if not in_link[node]:
            own[node] += len("".join(text.split()))
    for _ in range(2):
        held = [0 if out else n for n, out in zip(own, page.outside, strict=True)]
        for node in range(len(held) - 1, 0, -1):
            held[page.parents[node]] += held[node]
        for node in range(1, len(held)):
            page.outside[node] = page.outside[node] or page.outside[page.parents[node]] or page.marked[node] and 2 * (held[node] - own[node]) <= held[0]


def densities(page: _Page) -> tuple[list[int], list[int], list[float]]:
    """Characters, link characters and composite text density of every node."""
    count = len(page.tags)
    chars, linked, tags, links = [0] * count, [0] * count, [0] * count, [0] * count
    for node, text in page.pieces:
        if not page.outside[node]:
            chars[node] += len("".join(text.split()))
    for node in range(count - 1, -1, -1):
        if page.tags[node] == "a":
            linked[node], links[node] = chars[node], links[node] + 1
        if node and not page.outside[node]:
            up = page.parents[node]
            chars[up] += chars[node]
            linked[up] += linked[node]
            tags[up] += tags[node] + 1
            links[up] += links[node]
    overall = linked[0] / max(1, chars[0])
    density = []
    for c, lc, t, lt in zip(chars, linked, tags, links, strict=True):
        base = math.log(c / max(1, c - lc) * lc + overall * c + math.e)
        spread = max(1.0, c / max(1, lc) * max(1, t) / max(1, lt))
        density.append(c / max(1, t) * math.log(spread) / math.log(max(base, 1.0001)) if c and base > 1 else c / max(1, t) * math.log(spread + 1))
    return chars, linked, density


def article_node(page: _Page, density: list[float]) -> int:
    """The node that holds the article."""
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        if not page.outside[node]:
            sums[page.parents[node]] += density[node]
    best = max(range(len(sums)), key=lambda n: (sums[n], -n))
    if not sums[best]:
        return 0
    while best and page.tags[best] in PARAGRAPHS:
        best = page.parents[best]
    node = best
    while node:
        node = page.parents[node]
        if page.tags[node] == "article":
            best = node
    return best


def article_parts(page: _Page) -> tuple[set[int], set[int]]:
    """The nodes that belong to the article with all they hold, and those of which only the loose text does.

    Loose text is a node's own text with its inline elements.
    """
    chars, linked, density = densities(page)
    path = [article_node(page, density)]
    while path[-1]:
        path.append(page.parents[path[-1]])
    least = min(density[n] for n in path)
    whole, loose, on_path = {path[0]}, set(), set(path)
    blocks = {n: [] for n in path[1:]}
    for node in range(1, len(page.tags)):
        if page.parents[node] in blocks and page.tags[node] not in INLINE and not page.outside[node]:
            blocks[page.parents[node]].append(node)
    for parent, children in blocks.items():
        if 2 * (linked[parent] - sum(linked[n] for n in children)) <= chars[parent] - sum(chars[n] for n in children):
            loose.add(parent)
        follows = False
        for node in reversed(children):
            if node not in on_path and chars[node]:
                beside = parent and page.tags[node] in TEXT_PARTS
                dense = (beside or density[node] >= least) and 2 * linked[node] <= chars[node]
                follows = follows if page.tags[node] in HEADINGS else dense
                if follows:
                    whole.add(node)
            elif node in on_path:
                follows = True
    return whole, loose


def main_text(html: str | None) -> str:
    """The article's text."""
    page = _Page()
    page.feed(html or "")
    page.close()
    leave_out_marked(page)
    whole, loose = article_parts(page)
    inside = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        within = parent >= 0 and (inside[parent] or parent in loose and page.tags[node] in INLINE)
        inside[node] = not page.outside[node] and (node in whole or within)
    return " ".join("".join(text for node, text in page.pieces if inside[node] or node in loose or text == " ").split())


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (its code points)."""
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, f"page_id {kind}, url string, text string, n_chars bigint")
