"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  Each block costs something under either label:
a logistic classifier judges its text, and elements and class names around it
speak for or against it.  Neighbouring blocks cost something if their labels
differ, more so the closer they stand in the document tree.  The labels with the
least total cost are a minimum cut, found by maximum flow.

The classifier is trained on the pages themselves: blocks inside articles, and
inside navigation, footers and asides, serve as examples.  It sees only what
blocks look like, so it also helps where pages have no such elements.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.llm.tables import pieces

# Comments; tags; text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)",
    re.S,
)
# Elements that hold no text for readers; the first two also when nothing closes them.
_CODE = ("script", "style")
_UNREAD = {
    tag: re.compile(rf"</{tag}\s*>", re.I)
    for tag in (*_CODE, "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "title")
}
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_CONTENT = frozenset("article main".split())
_BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
# Boilerplate in which even an article is no content.  A form may wrap a whole page.
_CLOSED = _BOILERPLATE - {"form"}
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted promotion related"
    " respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# A class or id that begins so is a list of comments, each of which may be an article.
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|respond)(?![a-z])", re.I)

STRUCTURE_COST = 6.0
SMOOTHING = 0.6
_FEATURES = 7


@dataclass
class Block:
    """Text between two borders of blocks, and where it stands.

    ``apart`` counts the elements between it and the block before, and
    ``parent`` is the element around the one that holds it.
    """

    text: str
    apart: int
    parent: int
    tag: str
    linked: int
    evidence: float
    example: int = 0


@dataclass
class _Open:
    tag: str
    number: int
    evidence: float
    example: int
    place: int = 0
    block: _Open | None = None
    named: int = 0
    content: bool = False
    hidden: bool = False
    linked: bool = False
    closed: bool = False


class _Names:
    """Elements with boilerplate names.

    Whole pages are wrapped in such elements too.  One is a wrapper if it holds
    more than half of the page's text, or an article on a page without any
    article elsewhere.  All others are boilerplate, with what is in them.
    """

    def __init__(self):
        self.above, self.size, self.article = [0], [0], [False]
        self.free_article = False

    def add(self, above: int) -> int:
        self.above.append(above)
        self.size.append(0)
        self.article.append(False)
        return len(self.above) - 1

    def meet_article(self, named: int) -> None:
        self.free_article |= not named
        while named and not self.article[named]:
            self.article[named] = True
            named = self.above[named]

    def boilerplate(self) -> list[bool]:
        for name in range(len(self.size) - 1, 0, -1):
            self.size[self.above[name]] += self.size[name]
        out = [False]
        for name in range(1, len(self.size)):
            wrapper = 2 * self.size[name] > self.size[0] or self.article[name] and not self.free_article
            out.append(not wrapper or out[self.above[name]])
        return out


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order; hidden elements and comments are left out.

    Takes time in proportion to the page, however deeply its elements are nested.
    """
    found: list[Block] = []
    named: list[int] = []
    names = _Names()
    root = _Open("", 0, 0.0, 0)
    root.block = root
    stack = [root]
    count: dict[str, int] = {}
    unclosed: set[str] = set()
    # The element around each one, and its depth, blocks only.
    above, depth = [0], [0]
    text: list[str] = []
    linked = at = last = 0

    def close_block() -> None:
        nonlocal linked, last
        joined = " ".join(unescape("".join(text)).split()) if text else ""
        if joined:
            top = stack[-1]
            a, b, apart = top.block.number, last, 0
            while a != b:
                if depth[a] >= depth[b]:
                    a = above[a]
                else:
                    b = above[b]
                apart += 1
            last = top.block.number
            found.append(Block(joined, apart, above[last], top.block.tag, linked, top.evidence, top.example))
            named.append(top.named)
            names.size[top.named] += len(joined)
        text.clear()
        linked = 0

    def close_from(place: int) -> None:
        for element in stack[place:]:
            count[element.tag] -= 1
        del stack[place:]

    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        if token[4] is not None:
            if not stack[-1].hidden:
                text.append(token[4])
                linked += len(token[4].strip()) if stack[-1].linked else 0
            continue
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in _UNREAD and not token[1]:
            if tag == "svg" and token[3].endswith("/"):
                continue
            end = None if tag in unclosed else _UNREAD[tag].search(html, at)
            if end:
                at = end.end()
            elif tag in _CODE:
                break
            else:
                unclosed.add(tag)
            continue
        if tag in _EMPTY:
            text.append(" " if tag == "br" else "")
            if tag == "hr":
                close_block()
            continue
        if tag not in _INLINE:
            close_block()
        if token[1]:
            if count.get(tag):
                close_from(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        holder = stack[-1].block
        if tag in _SELF_CLOSING and holder.tag == tag:
            close_from(holder.place)
        element = _opened(tag, token[3], len(above), stack[-1], names)
        element.place = len(stack)
        if tag in _INLINE:
            element.block = stack[-1].block
        else:
            element.block = element
            above.append(stack[-1].block.number)
            depth.append(depth[above[-1]] + 1)
        count[tag] = count.get(tag, 0) + 1
        stack.append(element)
    close_block()
    dropped = names.boilerplate()
    for block, name in zip(found, named):
        if dropped[name]:
            block.evidence, block.example = -1.0, 0
    return found


def _opened(tag: str, attributes: str, number: int, above: _Open, names: _Names) -> _Open:
    evidence, example, hidden = above.evidence, above.example, above.hidden or tag == "head"
    closed, named = above.closed or tag in _CLOSED, above.named
    if tag in _CONTENT and not closed:
        evidence, example = 1.0, 1
        names.meet_article(named)
    elif tag in _BOILERPLATE or tag == "header" and not above.content:
        evidence, example = -1.0, -1
    if attributes.strip():
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name in ("class", "id", "role"):
                words = {x.lower() for x in _WORD.findall(value)}
                if words & _BOILERPLATE_NAMES and tag not in ("body", "html", *_CONTENT):
                    if _COMMENTS.search(value):
                        evidence, example, closed = -1.0, -1, True
                    elif named == above.named:
                        named = names.add(named)
                elif words & _CONTENT_NAMES and evidence == 0:
                    evidence = 0.5
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                hidden = True
            elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                hidden = True
    content = above.content or tag in _CONTENT
    linked = above.linked or tag == "a"
    return _Open(tag, number, evidence, example, named=named, content=content, hidden=hidden, linked=linked, closed=closed)


def features(block: Block) -> list[float]:
    """What a block looks like, whatever stands around it."""
    text = block.text
    words = text.count(" ") + 1
    return [
        1.0,
        min(block.linked / len(text), 1.0),
        np.log1p(words) / 3,
        min(sum(map(text.count, ".,;:!?")) / words, 1.0),
        float(text[-1] in ".!?"),
        float(block.tag in ("p", "h1", "h2", "h3", "pre", "blockquote", "figcaption")),
        float(block.tag in ("li", "td", "option", "label")),
    ]


@dataclass
class BlockClassifier:
    """Weights of a logistic regression; positive sums speak for content."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_FEATURES))

    def odds(self, found: list[Block]) -> list[float]:
        """Log odds of content, limited so that no block outweighs all others."""
        return np.clip(np.array([features(x) for x in found]) @ self.weights, -3, 3).tolist()


def train(pages: list[str]) -> BlockClassifier:
    """Fitted to the example blocks of ``pages``; neutral if there are none."""
    examples = [x for page in pages for x in blocks(page) if x.example]
    labels = np.array([x.example > 0 for x in examples], float)
    if not len(labels) or labels.min() == labels.max():
        return BlockClassifier()
    x = np.array([features(e) for e in examples])
    share = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    weights = np.zeros(_FEATURES)
    for _ in range(30):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - labels)) + 0.01 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(_FEATURES)
        weights -= np.linalg.solve(curve, slope)
    return BlockClassifier(weights)


def content_side(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with content.

    A positive gain is what a node loses as boilerplate, a negative one what it
    loses as content; an edge costs its weight if it is cut.
    """
    source, sink = len(gains), len(gains) + 1
    head: list[list[int]] = [[] for _ in range(len(gains) + 2)]
    to: list[int] = []
    room: list[float] = []

    def link(a: int, b: int, forth: float, back: float) -> None:
        head[a].append(len(to))
        head[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for node, gain in enumerate(gains):
        if gain > 0:
            link(source, node, gain, 0.0)
        elif gain < 0:
            link(node, sink, -gain, 0.0)
    for a, b, weight in edges:
        link(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in head[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [node in level for node in range(len(gains))]
        place = [0] * len(head)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[cut] ^ 1]
                del path[cut:]
                continue
            while place[at] < len(head[at]):
                e = head[at][place[at]]
                if room[e] > 1e-9 and level.get(to[e], -1) == level[at] + 1:
                    break
                place[at] += 1
            if place[at] < len(head[at]):
                path.append(head[at][place[at]])
                at = to[path[-1]]
            elif path:
                at = to[path.pop() ^ 1]
                place[at] += 1
            else:
                break


def main_text(html: str | None, classifier: BlockClassifier) -> str:
    """The blocks labelled content, joined by one space."""
    found = blocks(html or "")
    if not found:
        return ""
    gains = [o + STRUCTURE_COST * x.evidence for o, x in zip(classifier.odds(found), found)]
    if min(gains) < 0 < max(gains):
        edges = []
        latest: dict[int, int] = {}
        for i, block in enumerate(found):
            if i:
                edges.append((i - 1, i, SMOOTHING * 2 / (1 + block.apart)))
            before = latest.get(block.parent)
            if before is not None and before < i - 1:
                edges.append((before, i, SMOOTHING))
            latest[block.parent] = i
        kept = content_side(gains, edges)
    else:
        kept = [gain > 0 for gain in gains]
    return " ".join(x.text for x, keep in zip(found, kept) if keep)


def extract(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html", sample: int = 500
) -> DataFrame:
    """``pages`` without their html, with ``text`` and ``n_chars`` added.

    A null page has an empty text.  The classifier is trained on about
    ``sample`` pages, chosen by a hash of their id; all pages are extracted.
    Input columns of the new names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    count = pages.count()
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1_000_000))
    some = pages.where(draw < int(1_000_000 * min(1.0, sample / max(count, 1)))).limit(2 * sample)
    classifier = train(sorted(row[0] or "" for row in some.select(html_column).collect()))
    left = [f for f in pages.schema if f.name != html_column]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in left] + ["text string, n_chars long"])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, html_column):
            texts = [main_text(html, classifier) for html in batch.column(html_column).to_pylist()]
            columns = {f.name: batch.column(f.name) for f in left}
            columns |= {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return pages.mapInArrow(extracted, schema)
