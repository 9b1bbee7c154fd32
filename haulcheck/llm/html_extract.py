"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks. A linear classifier gives each block a cost for
being called content and one for being called boilerplate, from its tags, class
names, links and length. Blocks that follow each other or share a parent should
get the same label, at a price that falls with their distance in the page tree.
The cheapest labelling is a minimum cut between content and boilerplate, found
by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import map_batches

#: Elements whose content is never shown as text.
_HIDDEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that start a new block of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table
tbody td tfoot th thead tr ul""".split())
#: Elements closed by the next element of their kind; ``p`` by any block.
_SELF_CLOSED = frozenset("li dt dd tr td th".split())
_ARTICLES = frozenset(("article", "main"))
_BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog head".split())
_BOILERPLATE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
comments consent cookie cookies copyright disclaimer disqus footer header login masthead menu modal nav navbar navigation
newsletter notice notices notification pagination popup promo promoted related replies reply respond search share sharing
sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
_CONTENT_NAMES = frozenset("article content entry main post story text".split())

# Weights of the classifier, in log-odds for content.
_BIAS, _IN_ARTICLE, _CONTENT_NAME, _BOILERPLATE, _PROSE_TAG, _LINKS, _WORDS, _MOST_WORDS = -1.0, 4.0, 2.0, -12.0, 1.0, -4.0, 0.1, 3.0
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd figcaption".split())


@dataclass
class _Element:
    tag: str
    names: list[set[str]]
    parent: "_Element | None"
    depth: int
    evidence: float = 0.0
    chars: int = 0
    mains: int = 0


@dataclass
class Block:
    """Text between two block tags, with its place in the page tree."""

    element: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _names(attributes: str) -> list[set[str]]:
    """The words of each class, id and role."""
    return [{p.lower() for p in _PART.findall(name)}
            for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]


def _evidence(e: _Element, frame: bool) -> float:
    """What an element adds to its text's score, its ancestors included.

    A name like ``with-sidebar`` can also tell what is beside the text. It counts
    for nothing on a frame of the main text or next to a content name. A header
    inside an article is a part of it.
    """
    in_article = e.parent.evidence >= _IN_ARTICLE
    own = 0.0
    if e.tag in _ARTICLES:
        own = _IN_ARTICLE
    elif e.tag in _BOILERPLATE_TAGS or (e.tag == "header" and not in_article):
        own = _BOILERPLATE
    if e.names:
        unwanted = _BOILERPLATE_NAMES - {"header"} if in_article else _BOILERPLATE_NAMES
        bad = [n for n in e.names if n & unwanted]
        content = any(n & _CONTENT_NAMES and n not in bad for n in e.names)
        if bad and e.tag not in _ARTICLES:
            if not frame and (not content or any(n <= unwanted for n in bad)):
                own = _BOILERPLATE
        elif content:
            own += _CONTENT_NAME
    return own + e.parent.evidence


def _weigh(page: _Element, elements: list[_Element], blocks: list[Block]) -> None:
    """Set the evidence of all elements of a page, given in order.

    A frame holds every ``main`` of the page. Without any, it holds every article
    that is not inside another one or in plain boilerplate, and most of the text;
    so a list of comments or of related articles is none.
    """
    mains, closed = [e for e in elements if e.tag == "main"], set()
    if not mains:
        for e in elements:
            if id(e.parent) in closed:
                closed.add(id(e))
            elif e.tag == "article":
                mains.append(e)
                closed.add(id(e))
            elif e.tag in _BOILERPLATE_TAGS or any(n and n <= _BOILERPLATE_NAMES for n in e.names):
                closed.add(id(e))
        for b in blocks:
            b.element.chars += sum(len(p) for p in b.parts if not p.isspace())
    for e in mains:
        e.mains = 1
    for e in reversed(elements):
        e.parent.mains += e.mains
        e.parent.chars += e.chars
    for e in elements:
        e.evidence = _evidence(e, 0 < len(mains) == e.mains and 2 * e.chars >= page.chars)


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; missing end tags are filled in as browsers do."""
    root = top = _Element("", [], None, 0)
    elements, blocks, link = [], [Block(top)], False
    for m in _TOKEN.finditer(page):
        text = m[5]
        if text is not None:
            text = html.unescape(text) if "&" in text else text
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text) if link else 0
            continue
        tag = (m[3] or "").lower()
        if tag == "a":
            link = not m[2]
        elif tag == "br":
            blocks[-1].parts.append("\n")
        elif tag in _BLOCKS:
            if m[2]:
                at = top
                while at.parent and at.tag != tag:
                    at = at.parent
                top = at.parent or top
            else:
                if top.tag == "p" or (top.tag == tag and tag in _SELF_CLOSED):
                    top = top.parent
                if tag != "hr":
                    top = _Element(tag, _names(m[4]) if m[4] and tag not in ("html", "body") else [], top, top.depth + 1)
                    elements.append(top)
            blocks.append(Block(top))
            link = False
    _weigh(root, elements, blocks)
    return [b for b in blocks if any(not p.isspace() for p in b.parts)]


def block_score(block: Block) -> float:
    """Log-odds that a block is content."""
    text = "".join(block.parts)
    return (_BIAS + block.element.evidence + _PROSE_TAG * (block.element.tag in _PROSE)
            + _LINKS * block.linked / len(text) + min(_WORDS * (text.count(" ") + 1), _MOST_WORDS))


def _steps(a: _Element, b: _Element) -> int:
    """Steps between two elements in the page tree."""
    n = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        n += 1
    return n


def smoothness(blocks: list[Block]) -> list[dict[int, float]]:
    """Price of different labels for neighbours and for the last two blocks under one parent."""
    edges: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        near = {i - 1} if i else set()
        parent = id(b.element.parent)
        near |= {last[parent]} if parent in last else set()
        last[parent] = i
        for j in near:
            edges[i][j] = edges[j][i] = 2.0 / (1 + _steps(b.element, blocks[j].element))
    return edges


def minimum_cut(score: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """The cheapest labelling: which nodes stay with the source (content).

    A node pays ``abs(score)`` for a label against its sign, an edge its weight
    for different labels. A node whose score outweighs all its edges keeps its
    sign in every minimum cut; such nodes are settled first, and flow runs only
    through the others.
    """
    score, edges = list(score), [dict(e) for e in edges]
    label: list[bool | None] = [None] * len(score)
    todo = deque(range(len(score)))
    while todo:
        i = todo.popleft()
        if label[i] is None and abs(score[i]) > sum(edges[i].values()):
            label[i] = score[i] > 0
            for j, w in edges[i].items():
                score[j] += w if label[i] else -w
                del edges[j][i]
                todo.append(j)
            edges[i] = {}
    open_ = [i for i, x in enumerate(label) if x is None]
    sources = [i for i in open_ if score[i] > 0]
    while True:
        came = {i: i for i in sources if score[i] > 1e-12}
        queue, sink = deque(came), None
        while queue and sink is None:
            i = queue.popleft()
            for j, w in edges[i].items():
                if w > 1e-12 and j not in came:
                    came[j] = i
                    if score[j] < -1e-12:
                        sink = j
                        break
                    queue.append(j)
        if sink is None:
            for i in open_:
                label[i] = i in came
            return label
        path = [sink]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        push = min(score[path[-1]], -score[sink], *(edges[a][b] for b, a in zip(path, path[1:])))
        score[path[-1]] -= push
        score[sink] += push
        for b, a in zip(path, path[1:]):
            edges[a][b] -= push
            edges[b][a] = edges[b].get(a, 0.0) + push


def main_text(page: str | None) -> str:
    """The content blocks of a page, white space inside each turned into single blanks, one per line."""
    blocks = page_blocks(page or "")
    keep = minimum_cut([block_score(b) for b in blocks], smoothness(blocks))
    lines = (" ".join("".join(b.parts).split()) for b, k in zip(blocks, keep) if k)
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; null, empty or textless pages have an empty text."""

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                             "text": [main_text(p) for p in batch["html"]]})

    found = map_batches(pages.select("page_id", "url", pages[html_col].alias("html")), run,
                        "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
