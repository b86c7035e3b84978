"""Main text of web pages: a minimum cut between blocks of content and boilerplate.

A page is cut into text blocks. A classifier's log odds, from a block's text and from the
elements around it, tie each block to one of two terminals; edges between neighbours in the page and under one parent make parting them
cost something. The minimum cut labels all blocks at once.

Rows without an id are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 400
SMOOTHNESS = 0.5
#: The most that a block's text and the elements around it may add to its log odds. Text
#: can outweigh the elements and, with edges of at most 4 * SMOOTHNESS, its neighbours too.
TEXT_ODDS, PLACE_ODDS = 4.0, 1.75
#: How strongly each feature's weight is held near 0: kinds of element more than links, as a
#: site that has lists only in its menus tells little about a list in an article.
HELD = np.array([5, 5, 50, 0.1, 5, 15, 15, 15])
#: Comments, declarations and tags. As browsers do, quotes count only after an equals sign, a
#: "<" before anything but a name is text, and what the page's end cuts off is dropped.
MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)", re.S)
#: Elements whose content is no markup, and none of the page's text.
RAW = frozenset("script style title textarea".split())
#: Other elements whose content is never text of the page.
HIDDEN = frozenset("template noscript iframe svg math select button object".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Start tags that end an open paragraph, list item or cell.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "option": ("option",)}
#: Elements and names that tell what a part of a page is for.
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
BAD_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|menu|nav\w*|breadcrumbs?|sidebar|footer|header|comments?|replies|related|share|social|widget|pagination|login|search)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Block:
    """White-space-normalised text, its linked characters, and where in the page it stands."""

    text: str
    linked: int
    tag: str
    parent: int
    depth: int
    place: int  # of the nearest telling element: 1 content, -1 boilerplate, 0 unknown
    named: int  # the nearest element around it, up to its article, named like boilerplate; 0: none
    hint: int = 0  # what the elements around it tell: 1 content, -1 boilerplate, 0 unknown or in doubt


class Element(NamedTuple):
    """An open element and what it passes on to those inside it."""

    tag: str
    serial: int
    place: int = 0
    named: int = 0
    hidden: bool = False
    link: bool = False
    block: str = ""  # the nearest element that is not inline, its number, its parent's, and their depth
    own: int = 0
    parent: int = 0
    depth: int = 1


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order; missing end tags and a page that breaks off do no harm.

    An article or main element starts afresh: names around it, such as a layout's
    "right-sidebar", tell nothing about it. Only a later article in a part for
    boilerplate, such as a comment among comments, stays what that part is.
    Time grows with the page's length, however deep its elements lie.
    """
    stack, open_tags, out, parts, linked = [Element("", 0)], Counter(), [], [], 0
    around, holders = [0], set()  # each element's nearest named one outside it; elements that hold an article

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            out.append(Block(text, linked, top.block, top.parent, top.depth, top.place, top.named))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].hidden:
            parts.append(text)
            linked += len(text) * stack[-1].link

    def close(tag: str) -> None:
        while True:
            last = stack.pop().tag
            open_tags[last] -= 1
            if last == tag:
                return

    at = 0
    while m := MARKUP.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, end = m[2].lower(), bool(m[1])
        if tag in RAW:
            if not end:
                last = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = last.end() if last else len(page)
            continue
        if tag == "br":
            add(" ")
            continue
        if end:
            top = stack[-1]
            if tag not in INLINE and not top.hidden:
                flush()
            if open_tags[tag]:
                close(tag)
                if top.hidden and not stack[-1].hidden and tag not in HIDDEN:  # it ended more than the hidden element
                    flush()
            continue
        if tag == "body":  # ends whatever was left open before it
            flush()
            while len(stack) > 1 and stack[-1].tag != "html":
                open_tags[stack.pop().tag] -= 1
        top = stack[-1]
        if tag not in INLINE and tag not in HIDDEN and not top.hidden:
            flush()
            if any(x.tag == "p" for x in stack[-4:]):
                close("p")
        if tag in EMPTY or tag in ("svg", "math") and m[3].endswith("/"):
            continue
        if stack[-1].tag in CLOSES.get(tag, ()):
            close(stack[-1].tag)
        top, serial = stack[-1], len(around)
        place, named = top.place, top.named
        around.append(named)
        telling = m[3] and tag not in ("html", "body", "main") and any(BAD_NAMES.search("".join(filter(None, x))) for x in NAMES.findall(m[3]))
        if tag in CONTENT and not top.hidden and not (holders and (place < 0 or telling and named)):
            place, named = 1, 0
            for x in reversed(stack):
                if x.serial in holders:
                    break
                holders.add(x.serial)
        elif tag in BOILERPLATE or tag == "header" and place <= 0:
            place = -1
        elif telling:
            named = serial
        kind = (top.block, top.own, top.parent, top.depth) if tag in INLINE else (tag, serial, top.own, top.depth + 1)
        stack.append(Element(tag, serial, place, named, top.hidden or tag in HIDDEN, top.link or tag == "a", *kind))
        open_tags[tag] += 1
    add(page[at:])
    flush()
    doubts = [0]  # by element: named ones from it outwards that hold no article, 2 for more
    for serial in range(1, len(around)):
        doubts.append(min(2, doubts[around[serial]] + (serial not in holders)))
    for b in out:
        b.hint = max(-1, b.place - doubts[b.named])
    return out


def features(blocks: list[Block]) -> np.ndarray:
    """What a block's own text tells: length, links, sentence marks, kind and neighbours' length."""
    size = np.array([math.log1p(len(b.text)) for b in blocks])
    near = np.convolve(size, [0.5, 0, 0.5], "same") if len(size) > 2 else size
    own = [(b.linked / max(1, len(b.text)), sum(map(b.text.count, ".,;:!?")) / len(b.text) * 10, b.tag == "p", b.tag in ("li", "td"), b.tag[:1] == "h" and b.tag[1:].isdigit()) for b in blocks]
    return np.column_stack([np.ones(len(blocks)), size - 4, near - 4, np.array(own, float)])


def train(pages: list[str | None]) -> np.ndarray:
    """Logistic weights of the features, then the weight of the elements around a block.

    The features learn from blocks known to be article text or boilerplate. The elements
    weigh as much as the features bear them out, but at most PLACE_ODDS.
    """
    found = [blocks_of(p) for p in pages if p]
    found = [b for b in found if b]
    if not found:
        return np.append(np.zeros(len(HELD)), PLACE_ODDS)
    x, y = np.concatenate([features(b) for b in found]), np.array([b.hint for own in found for b in own])
    x, y = x[y != 0], (y[y != 0] > 0).astype(float)
    weights = np.zeros(len(HELD))
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -15, 15)))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x + np.diag(HELD), x.T @ (y - p) - HELD * weights)
    agreed = ((x @ weights > 0) == (y > 0)).sum()
    return np.append(weights, np.clip(math.log((agreed + 1) / (len(y) - agreed + 1)), 0, PLACE_ODDS))


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: positive gains tie to it, negative ones to the sink.

    Each round pushes flow along all shortest open paths at once, until none is left.
    """
    left, room = list(gain), [{} for _ in gain]
    for a, b, c in edges:
        room[a][b] = room[a].get(b, 0) + c
        room[b][a] = room[b].get(a, 0) + c
    beside = [list(r) for r in room]
    while True:
        layer = [k for k, g in enumerate(left) if g > 1e-9]
        starts, far, step, found = layer, dict.fromkeys(layer, 0), 0, False
        while layer and not found:
            step, after = step + 1, []
            for k in layer:
                for other in beside[k]:
                    if other not in far and room[k][other] > 1e-9:
                        far[other] = step
                        after.append(other)
                        found = found or left[other] < -1e-9
            layer = after
        if not found:
            return [k in far for k in range(len(gain))]
        tried = dict.fromkeys(far, 0)  # neighbours of each node that lead nowhere any more
        for start in starts:
            path = [start]
            while path and left[start] > 1e-9:
                k = path[-1]
                if left[k] < -1e-9:
                    flow = min(left[start], -left[k], *(room[a][b] for a, b in zip(path, path[1:])))
                    left[start] -= flow
                    left[k] += flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [start]
                elif tried[k] == len(beside[k]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    other = beside[k][tried[k]]
                    if room[k][other] > 1e-9 and far.get(other) == far[k] + 1:
                        path.append(other)
                    else:
                        tried[k] += 1


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The page's content blocks, one a line; null and empty pages have none."""
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    odds = np.clip(features(blocks) @ weights[:-1], -TEXT_ODDS, TEXT_ODDS) + weights[-1] * np.array([b.hint for b in blocks])
    edges, last = [], {}
    for k, b in enumerate(blocks):
        if k:
            edges.append((k - 1, k, SMOOTHNESS / (1 + abs(b.depth - blocks[k - 1].depth))))
        if b.parent in last:
            edges.append((last[b.parent], k, SMOOTHNESS))
        last[b.parent] = k
    return "\n".join(b.text for b, keep in zip(blocks, minimum_cut(odds.tolist(), edges)) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; the classifier learns from TRAINING_PAGES pages."""
    sample = pages.select("page_id", "html").orderBy(F.xxhash64("page_id")).limit(TRAINING_PAGES)
    weights = train([r.html for r in sample.collect()])

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_text(p, weights) for p in batch.html]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": found, "n_chars": [len(t) for t in found]})

    return pages.select("page_id", "url", "html").filter("page_id is not null").mapInPandas(texts, "page_id long, url string, text string, n_chars long")


def main_texts_of_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the whole pages table."""
    return extract(spark.read.parquet(f"{tables}/pages.parquet"))
