"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks. A classifier gives each block a cost for being
called content or boilerplate, which is its capacity to one of two terminals.
Neighbouring blocks, the more the closer they are in the element tree, are tied
by edges. The maximum flow between the terminals finds the labelling with the
lowest total cost, so that a short paragraph goes with the article around it and
a long advert with its sidebar.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements without an end tag, elements whose text is never shown as such, and elements that start a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style head title noscript template svg math iframe object select option datalist "
                   "textarea button canvas audio video".split())
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                  "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table "
                  "tbody td tfoot th thead tr ul".split())
# An open element of the key is closed by the start of one of these.
CLOSED_BY = {"p": BLOCK - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}, "head": {"body"}}

# Costs in favour of content (positive) or boilerplate, by element and by words of class, id and role.
BY_ELEMENT = {"article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0,
              "dialog": -12.0}
CONTENT_NAMES = frozenset("article content entry main post story body text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination pager popup promo promoted recommended related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription tags toolbar widget widgets".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# "has-sidebar" says what a container holds, not what it is.
ABOUT = frozenset(("has", "with", "no", "without"))
SPACE = re.compile(r"\s+")
# Weight of the tie between neighbouring blocks of one parent; it falls with the square of their distance in the tree.
TIE = 2.0


@dataclass
class Element:
    tag: str
    depth: int
    parent: "Element | None"
    cost: float
    silent: bool


@dataclass
class Block:
    text: str
    parent: Element
    linked: int  # characters inside links


class _Blocks(HTMLParser):
    """Collects the text blocks of a page in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = Element("", 0, None, 0.0, False)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.links = 0

    def _flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            parent = self.top
            while parent.parent and parent.tag not in BLOCK:
                parent = parent.parent
            self.blocks.append(Block(text, parent, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self._flush()
            self._close_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true"
                     or name == "style" and re.search(r"display\s*:\s*none", value or "") for name, value in attrs)
        self.top = Element(tag, self.top.depth + 1, self.top, self.top.cost + _own_cost(tag, attrs, self.top),
                           self.top.silent or tag in SILENT or hidden)
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def _close_implied(self, tag: str) -> None:
        at = self.top
        while at.parent and (at.tag in CLOSED_BY or at.tag not in BLOCK):
            if tag in CLOSED_BY.get(at.tag, ()):
                self._leave(at)
                return
            at = at.parent

    def _leave(self, element: Element) -> None:
        while self.top is not element.parent:
            self.links -= self.top.tag == "a"
            self.top = self.top.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._flush()
        at = self.top
        while at.parent and at.tag != tag:
            if tag not in BLOCK and at.tag in BLOCK:
                return  # a stray end tag of an inline element closes no block
            at = at.parent
        if at.parent:
            self._leave(at)

    def handle_data(self, data: str) -> None:
        if not self.top.silent:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0

    def close(self) -> None:
        super().close()
        self._flush()


def _own_cost(tag: str, attrs: list[tuple[str, str | None]], parent: Element) -> float:
    """What an element adds to the cost of the blocks inside."""
    cost = BY_ELEMENT.get(tag, 0.0)
    if tag == "header":  # that of an article holds its title
        cost = 0.0 if parent.cost > 0 else -12.0
    names = [word.lower() for name, value in attrs if name in ("class", "id", "role") and value for word in NAME.findall(value)]
    names = [word for before, word in zip(["", *names], names) if before not in ABOUT]
    if tag not in ("html", "body", "main", "article") and not BOILERPLATE_NAMES.isdisjoint(names):
        return min(cost, 0.0) - 12.0
    return cost + (2.0 if not CONTENT_NAMES.isdisjoint(names) else 0.0)


def content_cost(block: Block) -> float:
    """How much dearer it is to call a block boilerplate than content; negative the other way round."""
    words = block.text.count(" ") + 1
    cost = -1.0 + min(words, 40) / 10 + 0.5 * min(3, len(re.findall(r"[.,;:!?。，]", block.text)))
    cost -= 4.0 * block.linked / len(block.text)
    if block.parent.tag in ("h1", "h2", "h3"):
        cost += 1.0
    return cost + block.parent.cost


def _distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels with the lowest cost: ``-cost`` or ``cost`` lost where a node goes against its sign, and cut edges.

    A node whose cost outweighs all its edges has its label already; what its
    edges pull is added to its neighbours. Flow is sent only among the rest:
    from each node with supply to the nearest with demand, until none is
    reachable. What is then reachable from a supply is content.
    """
    excess, near = list(costs), [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    label: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(excess[i]) >= sum(near[i].values()):
            label[i] = excess[i] > 0
            for j, weight in near[i].items():
                excess[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    for i in range(len(costs)):
        while label[i] is None and excess[i] > 0:
            came, queue, end = {i: i}, deque([i]), None
            while queue and end is None:
                a = queue.popleft()
                for b, room in near[a].items():
                    if room > 1e-12 and b not in came and label[b] is None:
                        came[b] = a
                        if excess[b] < 0:
                            end = b
                            break
                        queue.append(b)
            if end is None:  # no way out of here, now or later
                for a in came:
                    label[a] = True
                break
            path = [end]
            while path[-1] != i:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(excess[i], -excess[end], *(near[a][b] for a, b in steps))
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
            excess[i] -= flow
            excess[end] += flow
    return [bool(x) for x in label]


def main_text(html: str | None) -> str:
    """The content blocks of a page, one a line; empty if there are none.

    Character references are decoded, white space inside a block (also a line
    break) becomes one space. Null and empty pages give an empty text.
    """
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    blocks = page.blocks
    edges = [(i, i + 1, 4 * TIE / max(2, _distance(a.parent, b.parent)) ** 2) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):  # the next block under the same grandparent, over what lies between
        above = id(block.parent.parent or block.parent)
        if above in last and last[above] < i - 1:
            edges.append((last[above], i, TIE / 2))
        last[above] = i
    keep = minimum_cut([content_cost(block) for block in blocks], edges)
    return "\n".join(block.text for block, content in zip(blocks, keep) if content)


def extracted(html: Column) -> Column:
    """``main_text`` of a column of pages."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())
    return extract(html)
