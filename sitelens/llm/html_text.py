"""The main text of web pages.

A page is cut into a flat list of text blocks.  A decision tree decides for
each one whether it belongs to the main text, from its number of words and the
share of them in links, those of its two neighbours, and where it stands: in
an article, in a menu or the like, or elsewhere.  The tree is trained on the
invented ``PAGES``; each of its answers rests on at least ``LEAST`` of their blocks.

NULL and empty pages have an empty text; unclosed tags and comments end with
the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(title|script|style|noscript|template|svg|iframe|textarea|select|object|annotation(?:-xml)?)(?=[\s/>])"
    r"(?:(?:/|\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*?(?<=[\s\"'])/)>|.*?(?:</\1\s*>|\Z))"  # closed in itself, or by an end tag
    r"|<(/?)([a-z][^\s>/]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
#: Tags that don't end a block
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr math semantics maction menclose merror mfrac mi mmultiscripts "
                   "mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd "
                   "mtext mtr munder munderover".split())
HOLDERS = frozenset("nav header footer aside form dialog menu article main section div ul ol table body".split())
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu "
                        "breadcrumb breadcrumbs footer sidebar comment comments disqus cookie cookies consent notice "
                        "notices alert share sharing social related recommended subscribe newsletter popup modal overlay "
                        "login signup search widget toolbar masthead pagination copyright".split())
MAIN_NAMES = frozenset("article main content post entry story".split())
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"\shidden(?:[\s=/]|\Z)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
EMPTY = re.compile(r"(?:\A|[\s\"'])/\Z")  # attributes of an element closed in itself; a bare address may end with a slash
STATES = frozenset("has no with without".split())  # "has-sidebar" tells of another element
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Invented pages to learn from, a block each: ``a`` in an article, ``m`` in a menu or the like or beside an article, ``o``
#: elsewhere; its words; after a slash the percentage of them in links; ``+`` for main text.
PAGES = """
m3/100- m1/100- m2/100- a8+ a120+ a90+ a45/10+ a4+ a60+ a25+ m12- m60- m5-
m1/100- m1/100- a5+ a1+ a2+ a3+ a40+ a1+ a60+ a2/100- a3/100- a4/100- a2/100- m23- m22- m4/100-
m12- a9+ a35+ a6/100+ a50+ a70+ a6/100+ a80+ a12/50+ a3+ a5/100- a6/100- a7/100- a9/90- m150/10- m90- m25/40-
m40- m30- m22- a7+ a22+ a23+ a18+ a11+ a15/30+ a30/20+ a10+ m18- m200- m9-
a6+ a2+ a3+ a5+ a4+ a2+ a6+ a1+ a3+ m8- m16- m33-
a12/100- a14/100- a11/95- a8/100- a5+ a55+ a28/5+ a16+ a10/100- a9/100- a13/100- a15/90- m70- m110-
a4+ a65+ a20/80- a25/85- a30/90- a22/100- a18/100- a40+ a75+ a8+ m45/50- m28-
a3/100- a3/100- a2/100- a10+ a150+ a5/100+ a130+ a95+ a2/100- a1/100- a2/100- m6- m14- m21-
a9+ a31+ a8/100+ a44+ a52+ a4/100+ a38+ a60+ a7/100+ a90+ a3/100- a3/100- m24- m75-
o2/100- o1/100- o3/100- o6+ o90+ o70+ o40/10+ o35+ o2/100- o4/100-
o3/100- o2/100- o7+ o60+ o25+ o80+ o5+ o50+ o45+ o120+
o1/100- o2/100- o9+ o60/10+ o30+ o3+ o35+ o70+ o150+ o3- o2/100- o4-
o4/100- o2/100- o12+ o55+ o22/5+ o45+ o18+ o6+ o28+ o16+ o2- o3- o5/100-
o5/100- o20/90- o18/80- o22/85- o8+ o100+ o65+ o200+ o6- o4- o3-
o30/60- o25/70- o28/60- o35/70- o60+ o23+ o33+ o5- o2/100- o3/100-
o6- o2/100- o3/100- o4- o3- o2/100- o8/30- o5- o4- o3- o5-
o2- o3- o4- o1- o5- o2- o6- o3/100- o2/100- o4- o2-
o10+ o130+ o4+ o85+ o5+ o95+ o7+ o40+ o3+ o75+
o8+ o26+ o31+ o17+ o21+ o24+ o38+ o29+ o3/100- o3/100-
a7+ a50+ a3/100- a2/100- a4/100- a60+ a2/100- a3/100- a2/100- a90+ a5/100- a2/100- m80- m45-
a5+ a70+ a2/100- a2/100- m60- a40+ a3/100- a4/100- a3/100- a110+ a6/100+ a45+ a3/100- a2/100- m200-
o2/100- o3/100- o2/100- o50+ o80+ o3/100- o2/100- o60+ o4/100- o3/100- o90+ o45+
o3/100- o4+ o13+ o15+ o3+ o14+ o20+ o2+ o12+ o5+ o16+ o1+ o14+ o3- o4-
o1/100- o5+ o110+ o2/100- o2/100- o6+ o140+ o3/100- o4/100-
o40/80- o55/90- o60/75- o45/100- o15/100- o9+ o48+ o27/15+ o36/20+ o58/25+
"""
PLACES = {"a": 1, "m": -1, "o": 0}
LEAST = 5


def place_of(tag: str, attributes: str) -> int:
    """-1 for an element beside the main text, 1 for one that holds it, 0 for others.

    Names on the body, the main element and articles describe the page, so they don't count.
    """
    if tag == "body":
        return 0
    if tag in ASIDE_TAGS or HIDDEN.search(attributes):
        return -1
    if tag in ("article", "main"):
        return 1
    words = [NAME.findall(w) for a in ATTRIBUTE.findall(attributes) for w in a.split()]
    names = {n.lower() for w in words if w and w[0].lower() not in STATES for n in w}
    if names & ASIDE_NAMES:
        return -1
    return int(bool(names & MAIN_NAMES))


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page and their features (see ``with_neighbours``)."""
    texts: list[str] = []
    rows: list[tuple[int, int, float]] = []
    held: list[tuple[str, int]] = []  # open elements with their place
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            n = len(text.split())
            rows.append((held[-1][1] if held else 0, n, min(1.0, linked / n)))
            texts.append(text)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for found in PART.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        empty = bool(tag) and EMPTY.search(found[4]) is not None
        if tag in ("br", "mtd"):
            parts.append(" ")
        elif tag == "a":
            in_link = not found[2] and not empty
        elif found[1] or tag and tag not in INLINE:
            close()
        if tag in HOLDERS and not empty:
            if not found[2]:
                own, outer = place_of(tag, found[4]), held[-1][1] if held else 0
                if tag == "header" and outer <= 0:
                    own = -1  # of the page, not of an article
                # the main element holds the text even if a name on an outer element says otherwise
                held.append((tag, own if tag == "main" else -1 if -1 in (own, outer) else own or outer))
            elif any(t == tag for t, _ in held):
                while held.pop()[0] != tag:
                    pass
    add(page[at:])
    close()
    if not rows:
        return [], np.zeros((0, 7))
    own = np.array(rows, float)
    if (own[:, 0] == 1).any():
        own[own[:, 0] == 0, 0] = -1  # beside the article
    return texts, with_neighbours(own)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Place, words and share in links of each block, then words and share of the one before and the one after."""
    none = np.zeros((1, 2))
    return np.column_stack([own, np.vstack([none, own[:-1, 1:]]), np.vstack([own[1:, 1:], none])])


def examples() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of ``PAGES``."""
    rows, labels = [], []
    for page in PAGES.split("\n"):
        found = re.findall(r"([amo])(\d+)(?:/(\d+))?([+-])", page)
        if found:
            rows.append(with_neighbours(np.array([(PLACES[p], int(n), int(x or 0) / 100) for p, n, x, _ in found])))
            labels += [mark == "+" for *_, mark in found]
    return np.vstack(rows), np.array(labels, float)


class Tree:
    """A decision tree that splits by Gini impurity into leaves of at least ``LEAST`` rows."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray) -> None:
        self.answer = bool(labels.mean() >= 0.5)
        self.column: int | None = None
        best = len(labels) * labels.mean() * (1 - labels.mean())
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                left = rows[:, column] <= limit
                if min(left.sum(), (~left).sum()) < LEAST:
                    continue
                cost = sum(m.sum() * labels[m].mean() * (1 - labels[m].mean()) for m in (left, ~left))
                if cost < best - 1e-9:
                    best, self.column, self.limit = cost, column, limit
        if self.column is not None:
            left = rows[:, self.column] <= self.limit
            self.low, self.high = Tree(rows[left], labels[left]), Tree(rows[~left], labels[~left])

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(rows), self.answer)
        return np.where(rows[:, self.column] <= self.limit, self.low.decide(rows), self.high.decide(rows))


def main_text(page: str | None, tree: Tree) -> str:
    texts, rows = blocks(page or "")
    return "\n".join(t for t, keep in zip(texts, tree.decide(rows)) if keep)


def extract(page: Column) -> Column:
    """The main text of a column of HTML pages."""
    tree = Tree(*examples())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(x, tree) for x in pages], dtype=object)

    return extracted.asNondeterministic()(page)  # or each use of the text would extract it again
