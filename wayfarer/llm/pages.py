"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either part of the article or not. What a
node looks like (its tag, the words of its class, id and role, how much text it has, how
much of that is linked) speaks for one of the two, and each parent speaks for its children
and they for it. Messages passed up the tree and down again give every node's exact
probability, and the text of the likely ones is the article. All factors are counted from
labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from math import exp, log

from pyspark.sql import DataFrame

from wayfarer.llm.example_pages import example_pages
from wayfarer.llm.tables import map_texts

# Elements that are never shown as text, read up to their end tag.
HIDDEN = ("script", "style", "template", "noscript", "title", "textarea", "svg", "select", "iframe", "object")
# Elements that flow within a line; all others are blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that end a paragraph left open, and those that end an earlier one of their kind.
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                    "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_ENDS_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
              "th": ("td", "th"), "option": ("option",)}
_SCOPE = frozenset("ul ol dl table body article section div main aside nav".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>"
    r"|<(" + "|".join(HIDDEN) + r")(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


class Node:
    __slots__ = ("parent", "tag", "marks", "within", "words", "linked")

    def __init__(self, parent: int, tag: str, marks: list[str], words: int = 0, linked: int = 0,
                 around: Node | None = None):
        self.parent, self.tag, self.marks, self.words, self.linked = parent, tag, marks, words, linked
        self.within = around.within | {m[:6] for m in around.marks} if around else frozenset()


def read_page(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and ``(node, text)`` pieces in page order.

    Unclosed and wrongly nested tags are read as browsers do in the common cases. A line break
    is white space.
    """
    nodes, pieces = [Node(-1, "html", [])], []
    opened = [("html", 0)]  # tag and the node that holds its text
    links = at = 0

    def text(raw: str) -> None:
        if raw:
            node = opened[-1][1]
            pieces.append((node, unescape(raw) if "&" in raw else raw))
            count = raw.count(" ") + (not raw.isspace())
            nodes[node].words += count
            nodes[node].linked += count if links else 0

    def close(tags: Iterable[str], within: frozenset[str]) -> None:
        nonlocal links
        for i in range(len(opened) - 1, 0, -1):
            if opened[i][0] in tags:
                links -= sum(t == "a" for t, _ in opened[i:])
                del opened[i:]
                return
            if opened[i][0] in within:
                return

    for found in _TOKEN.finditer(html):
        text(html[at:found.start()])
        at = found.end()
        if found[3] is None:
            continue
        tag = found[3].lower()
        if found[2]:
            close((tag,), frozenset() if tag not in INLINE else _SCOPE)
        elif tag in VOID:
            if tag != "wbr":  # where a word may be broken, not a space
                pieces.append((opened[-1][1], " "))
        elif tag in INLINE:
            opened.append((tag, opened[-1][1]))
            links += tag == "a"
        else:
            if tag in _ENDS_P:
                close(("p",), _SCOPE)
            elif tag in _ENDS_SAME:
                close(_ENDS_SAME[tag], _SCOPE)
            marks = [w for m in _MARKS.findall(found[4]) for w in _WORDS.findall("".join(m).lower())] if found[4] else []
            nodes.append(Node(opened[-1][1], tag, marks, around=nodes[opened[-1][1]]))
            opened.append((tag, len(nodes) - 1))
    text(html[at:])
    return nodes, pieces


def _features(node: Node) -> list[str]:
    """What speaks for or against a node; six letters of a mark tell ``advert`` from ``comment``.

    The marks of the elements around it count too: a long comment looks like any paragraph.
    """
    found = [f"tag {node.tag}", *(f"mark {m[:6]}" for m in node.marks), *(f"within {m}" for m in sorted(node.within))]
    if node.words:
        found.append(f"words {min(node.words, 200).bit_length()}")
        found.append(f"{node.tag} linked {round(2 * node.linked / node.words)}")
    return found


class PageModel:
    """Factors of the tree, as odds of being in the article."""

    def __init__(self, pages: Iterable[list[tuple[int, bool, str, list[str], int, int]]], doubt: float = 0.5):
        """Count from labelled pages, see :func:`example_pages`. ``doubt`` is added to every count."""
        seen, kinds, pairs = Counter(), Counter(), Counter()
        for page in pages:
            nodes: list[Node] = []
            for parent, inside, tag, marks, words, linked in page:
                kinds[inside] += 1
                nodes.append(Node(parent, tag, marks, words, linked, nodes[parent] if parent >= 0 else None))
                seen.update((inside, f) for f in _features(nodes[-1]))
                if parent >= 0:
                    pairs[page[parent][1], inside] += 1
        self.odds = {f: log((seen[True, f] + doubt) / (kinds[True] + 2 * doubt)) - log(
            (seen[False, f] + doubt) / (kinds[False] + 2 * doubt)) for _, f in seen}
        # P(child in the article | parent in it or not).
        self.inherit = [(pairs[p, True] + doubt) / (pairs[p, True] + pairs[p, False] + 2 * doubt) for p in (False, True)]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being in the article, by messages up the tree and down."""
        out, kept = self.inherit  # of a child in the article, its parent outside or inside
        belief = [exp(max(-30.0, min(30.0, sum(self.odds.get(f, 0.0) for f in _features(n))))) for n in nodes]
        upward = [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            upward[i] = (kept * belief[i] + 1 - kept) / (out * belief[i] + 1 - out)
            belief[nodes[i].parent] = min(1e30, max(1e-30, belief[nodes[i].parent] * upward[i]))
        for i in range(1, len(nodes)):
            above = belief[nodes[i].parent] / upward[i]  # what the parent knows from elsewhere
            belief[i] = min(1e30, max(1e-30, belief[i] * (above * kept + out) / (above * (1 - kept) + 1 - out)))
        return [b / (1 + b) for b in belief]

    def main_text(self, html: str) -> str:
        nodes, pieces = read_page(html)
        inside = [p >= 0.5 for p in self.marginals(nodes)]
        parts, last = [], -1
        for node, text in pieces:
            if inside[node]:
                if node != last:
                    parts.append(" ")
                parts.append(text)
                last = node
            elif node != last:
                last = -1
        return " ".join("".join(parts).split())


def extract_pages(pages: DataFrame, model: PageModel | None = None, html: str = "html", key: str = "page_id",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, *keep, text, n_chars`` of every row: its article's text and the length in code points.

    White space is one space within and between blocks. A null or empty page, or one without
    an article, has an empty text. Without a ``model``, one is counted from the example pages.
    """
    known = model or PageModel(example_pages())

    def extract(found: list[str]) -> dict[str, list]:
        texts = [known.main_text(h) for h in found]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return map_texts(pages, lambda: extract, "text string, n_chars long", html, (key, *keep))
