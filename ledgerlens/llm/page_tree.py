"""A small HTML tree: block elements with their text runs and per-node features."""

from __future__ import annotations

import functools
import html
import re

import numpy as np

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript title textarea select option svg iframe object head".split())
"""Elements whose text is never shown as page text."""
RAW = frozenset("script style title textarea noscript iframe template svg select object".split())
"""Hidden elements that are skipped up to their end tag."""
CLOSED_BY_BLOCK = frozenset(["p"])
SIBLING_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
"""Start tags that end an open element of the first set, looked for up to an element of the second."""

TAGS = (
    "article main section div p h1 h2 h3 h4 ul ol li dl table td blockquote pre figure figcaption nav header footer aside form "
    "button fieldset details dialog address body html"
).split()
WORDS = (
    "article content main body entry post story text page prose nav navigation menu breadcrumb breadcrumbs sidebar side aside "
    "widget rail footer foot header head masthead banner logo cookie consent notice alert gdpr privacy popup modal overlay ad ads "
    "advert advertisement sponsor sponsored promo comment comments reply discussion disqus respond form search subscribe "
    "newsletter signup login share social related recommended more tags meta author byline pager pagination copyright legal toc"
).split()
"""Words of class, id and role values that become features."""

_TAG = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

STATS = (
    "depth text_log block_text_log words_per_run link_share tag_density mark_share child_log sibling_log same_siblings place "
    "sibling_text_share page_text_share runs_log"
).split()
_TAG_AT = {t: i for i, t in enumerate(TAGS)}
_WORD_AT = {w: len(TAGS) + i for i, w in enumerate(WORDS)}
NAMED = len(TAGS) + len(WORDS)
FEATURES = [*TAGS, *WORDS, *[f"inside {x}" for x in (*TAGS, *WORDS)], *STATS]


class Node:
    __slots__ = ("tag", "parent", "runs", "children", "named", "inside", "depth", "text", "links", "tags", "marks", "n_runs", "own")

    def __init__(self, tag: str, parent: int, named: np.ndarray, inside: np.ndarray, depth: int):
        self.tag, self.parent, self.named, self.inside, self.depth = tag, parent, named, inside, depth
        self.runs: list[int] = []
        self.children: list[int] = []
        self.text = self.links = self.marks = self.n_runs = self.own = 0
        self.tags = 1


@functools.lru_cache(maxsize=20_000)
def named_features(tag: str, attributes: str) -> np.ndarray:
    """Tag and attribute-word indicators of one start tag."""
    row = np.zeros(NAMED, np.float32)
    if tag in _TAG_AT:
        row[_TAG_AT[tag]] = 1
    for values in _NAMES.findall(attributes):
        for word in _PARTS.findall("".join(values)):
            if (at := _WORD_AT.get(word.lower())) is not None:
                row[at] = 1
    return row


@functools.lru_cache(maxsize=20_000)
def _joined(a: bytes, b: bytes) -> np.ndarray:
    return np.maximum(np.frombuffer(a, np.float32), np.frombuffer(b, np.float32))


def parse(page: str) -> tuple[list[Node], list[str]]:
    """Nodes in page order (each after its parent) and the text runs they hold.

    A run is the text between two block boundaries, character references
    decoded and white space reduced to single spaces.  Inline elements do not
    interrupt it; missing end tags of paragraphs, list items and table cells
    are supplied.
    """
    nothing = np.zeros(NAMED, np.float32)
    nodes = [Node("", -1, nothing, nothing, 0)]
    runs: list[str] = []
    stack: list[tuple[str, int]] = [("", 0)]  # open elements with the node they belong to
    pieces: list[str] = []
    links, link_from = 0, None
    piece_length = at = 0

    def end_run() -> None:
        nonlocal links, link_from, piece_length
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                node = nodes[stack[-1][1]]
                node.runs.append(len(runs))
                node.own += len(text)
                node.links += links + (piece_length - link_from if link_from is not None else 0)
                node.marks += text.count(".") + text.count(",")
                runs.append(text)
            pieces.clear()
        links, piece_length = 0, 0
        link_from = 0 if link_from is not None else None

    def close(down_to: int) -> None:
        end_run()
        del stack[down_to:]

    search, size = _TAG.search, len(page)
    while at < size:
        match = search(page, at)
        until = match.start() if match else size
        if until > at:
            pieces.append(page[at:until])
            piece_length += until - at
        if not match:
            break
        at = match.end()
        name = match[2]
        if name is None:
            continue
        tag = name.lower()
        if match[1]:
            if tag == "a" and link_from is not None:
                links, link_from = links + piece_length - link_from, None
            if tag in INLINE:
                continue
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
            continue
        if tag == "svg" and match[3].endswith("/"):
            pieces.append(" ")  # empty: only foreign elements can close themselves
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else size
            pieces.append(" ")
            continue
        if tag == "a":
            link_from = piece_length
        if tag in INLINE or tag in VOID:
            if tag in ("br", "img", "wbr", "input"):
                pieces.append(" ")
            elif tag == "hr":
                end_run()
            continue
        end_run()
        if stack[-1][0] in CLOSED_BY_BLOCK:
            stack.pop()
        ends, scope = SIBLING_ENDS.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in scope:
                break
            if stack[i][0] in ends:
                del stack[i:]
        parent = stack[-1][1]
        above = nodes[parent]
        inside = _joined(above.inside.tobytes(), above.named.tobytes())
        above.children.append(len(nodes))
        stack.append((tag, len(nodes)))
        nodes.append(Node(tag, parent, named_features(tag, match[3]), inside, above.depth + 1))
    end_run()
    for i in range(len(nodes) - 1, 0, -1):
        node, above = nodes[i], nodes[nodes[i].parent]
        node.text += node.own
        node.n_runs += len(node.runs)
        above.text += node.text
        above.links += node.links
        above.tags += node.tags
        above.marks += node.marks
        above.n_runs += node.n_runs
    nodes[0].text += nodes[0].own
    return nodes, runs


def features(nodes: list[Node]) -> np.ndarray:
    """One row of :data:`FEATURES` per node."""
    rows = np.empty((len(nodes), len(FEATURES)), np.float32)
    counts = []
    whole = max(nodes[0].text, 1)
    for i, node in enumerate(nodes):
        rows[i, :NAMED] = node.named
        rows[i, NAMED : 2 * NAMED] = node.inside
        above = nodes[max(node.parent, 0)]
        siblings = len(above.children)
        counts.append(
            (node.depth, node.text, node.own, node.n_runs, node.links, node.tags, node.marks, len(node.children), siblings, above.text, whole)
        )
    place, same = np.zeros(len(nodes)), np.zeros(len(nodes))
    for node in nodes:
        tags = [nodes[c].tag for c in node.children]
        for k, child in enumerate(node.children):
            place[child] = (k + 0.5) / len(tags)
        if len(tags) > 1:
            number = {t: tags.count(t) for t in set(tags)}
            for child, tag in zip(node.children, tags, strict=True):
                same[child] = number[tag] / len(tags)
    c = np.array(counts, np.float64).T
    text = np.maximum(c[1], 1)
    stats = [
        c[0], np.log1p(c[1]), np.log1p(c[2]), c[1] / np.maximum(c[3], 1), np.minimum(c[4] / text, 1), c[5] / text, c[6] / text,
        np.log1p(c[7]), np.log1p(c[8]), same, place, c[1] / np.maximum(c[9], 1), c[1] / c[10], np.log1p(c[3]),
    ]
    rows[:, 2 * NAMED :] = np.stack(stats, axis=1)
    return rows
