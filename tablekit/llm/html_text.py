"""Main text of web pages by composite text density.

A page becomes a tree. A node is dense when it holds much text for few tags and little of
it in links. The densest child sums lie in the article; nodes on the way to it from the
body set the threshold for what else belongs to it.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that start and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
# Elements that never hold article text.
DROPPED = {
    "aside", "button", "canvas", "datalist", "dialog", "embed", "footer", "form", "frame", "head", "iframe", "input",
    "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
DROPPED_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
# Words of class and id names that mark page furniture and reader comments.
FURNITURE = re.compile(
    r"(?:^|(?<=[\s_-]))(?:ads?(?:box|slot|space|unit)?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|"
    r"consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|(?:main|side|site|sub|top)?nav(?:bar|igation|links)?|"
    r"newsletter|notices?|overlay|pager|pagination|popup|promos?|promoted|recommended|related|replies|respond|share|"
    r"sharing|sidebar|social|sponsored|sponsor|subscribe|toolbar|"
    r"widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
# By how much such a name lowers a node's density. Adverts, notices of cookies and comments
# are prose like the article, so their names count for more.
LOWERED, PROSE_LOWERED = 0.5, 0.1
PROSE = re.compile(r"ad|comment|consent|cookie|disqus|gdpr|newsletter|promo|repl|respond|sponsor|subscribe")
# A start tag of the key closes an open element of the value, up to the nearest of LIMITS.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LIMITS = {"article", "body", "div", "dl", "html", "main", "ol", "section", "table", "ul"}


class _Node:
    __slots__ = ("name", "parent", "children", "dropped", "named", "clear", "words", "weight", "chars", "link_chars", "tags", "link_tags", "density", "sum")

    def __init__(self, name: str, parent: _Node | None):
        self.name, self.parent = name, parent
        self.children: list[_Node | str] = []
        # dropped: furniture by its element or role; named: only by its class or id, which
        # have these words of FURNITURE.
        # clear: neither this node nor any above it is named any more.
        self.dropped = self.named = self.clear = False
        self.words: set[str] = set()

    def above(self):
        node = self.parent
        while node:
            yield node
            node = node.parent


def _furniture_words(attributes: dict[str, str | None]) -> set[str]:
    """The words of class and id that say so; ``cookieNotice`` reads as two words."""
    names = (re.sub(r"(?<=[a-z])(?=[A-Z])", "-", attributes.get(a) or "") for a in ("class", "id"))
    return {word.lower() for name in names for word in FURNITURE.findall(name)}


class _TreeBuilder(HTMLParser):
    """The tree of a page, closing elements that the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("#page", None)
        # The open elements, and for each name the places in that list that have it, so that
        # many elements left open cost no walk up the tree.
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}
        self.limits = [0]

    def _last(self, name: str) -> int:
        return self.places[name][-1] if self.places.get(name) else -1

    def _close(self, place: int) -> None:
        """Close the open element at ``place`` and all that were opened in it."""
        while len(self.open) > place:
            name = self.open.pop().name
            self.places[name].pop()
            if name in LIMITS:
                self.limits.pop()
        self.at = self.open[-1]

    def parse_marked_section(self, i, report=1):
        """Declarations such as <![if IE]> are comments up to the next >, as in browsers."""
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag, attrs):
        closed = CLOSED_BY.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        nearest = max(map(self._last, closed), default=-1)
        if nearest > self.limits[-1]:
            self._close(nearest)
        child, attributes = _Node(tag, self.at), dict(attrs)
        child.dropped = (
            tag in DROPPED
            or (attributes.get("role") or "").lower() in DROPPED_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            # An article's own header holds its headline.
            or (tag == "header" and max(self._last("article"), self._last("main")) < 0)
        )
        if tag not in ("html", "body", "main", "article"):
            child.words = _furniture_words(attributes)
            child.named = bool(child.words)
        if tag in ("main", "h1"):  # a layout "with-sidebar" around the article is no sidebar
            for node in child.above():
                if node.clear:
                    break
                node.named, node.words, node.clear = False, set(), True
        self.at.children.append(child)
        if tag not in VOID:
            self.at = child
            self.places.setdefault(tag, []).append(len(self.open))
            if tag in LIMITS:
                self.limits.append(len(self.open))
            self.open.append(child)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self._last(tag) > 0:
            self._close(self._last(tag))

    def handle_data(self, data):
        self.at.children.append(data)


def _in_order(root: _Node) -> list[_Node]:
    """All nodes that are kept, parents before children, in page order."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting.extend(c for c in reversed(node.children) if isinstance(c, _Node) and not (c.dropped or c.named))
    return nodes


def _measure(nodes: list[_Node]) -> None:
    """Characters, tags and the same of links below each node; then its composite text
    density and the sum of its children's."""
    for node in reversed(nodes):
        below = [c for c in node.children if isinstance(c, _Node) and not (c.dropped or c.named)]
        node.chars = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(c.chars for c in below)
        node.tags = sum(c.tags + 1 for c in below)
        node.link_chars = node.chars if node.name == "a" else sum(c.link_chars for c in below)
        node.link_tags = sum(c.link_tags + (c.name == "a") for c in below)
    share = nodes[0].link_chars / max(1, nodes[0].chars)
    for node in reversed(nodes):
        node.density, links = 0.0, max(1, node.link_chars)
        if node.chars > node.link_chars:
            unlinked = node.chars / links * max(1, node.tags) / max(1, node.link_tags)
            base = math.log(node.chars / (node.chars - node.link_chars) * links + share * node.chars + math.e)
            node.density = max(0.0, node.chars / max(1, node.tags) * math.log(unlinked, base))
        node.sum = sum(c.density for c in node.children if isinstance(c, _Node) and not (c.dropped or c.named))


def _clear_names(root: _Node) -> None:
    """Take back ``named`` where the text says otherwise.

    A name lowers the density of all that is below it. What then still has the greatest
    density sum holds the article, so the names on it, on what is around it and on what
    makes up most of it mark no furniture beside it. (Inside a "with-sidebar" the sidebar is
    still one.) Other named nodes stay if they are as dense as the article even so.
    """
    found, waiting = False, [(root, 1.0)]
    while waiting:
        node, weight = waiting.pop()
        if node.named:
            found = True
            weight = min(weight, PROSE_LOWERED if any(map(PROSE.match, node.words)) else LOWERED)
            node.named = False
        node.weight = weight
        waiting.extend((c, weight) for c in node.children if isinstance(c, _Node) and not c.dropped)
    if not found:
        return
    nodes = _in_order(root)
    _measure(nodes)

    def lowered(node: _Node) -> float:
        return node.density * node.weight

    below = {id(n): [c for c in n.children if isinstance(c, _Node) and not c.dropped] for n in nodes}
    sums = {id(n): sum(map(lowered, below[id(n)])) for n in nodes}
    heart = max(nodes, key=lambda n: sums[id(n)])
    most = set().union(*(c.words for c in below[id(heart)]))
    most = {w for w in most if 2 * sum(lowered(c) for c in below[id(heart)] if w in c.words) > sums[id(heart)]}
    # For each node around the article, the harmless names further in; others take those of
    # the innermost such node that they are in.
    harmless = {}
    for node in (heart, *heart.above()):
        harmless[id(node)] = most
        most = most | node.words if node.words else most
    for node in nodes:
        if id(node) not in harmless:
            harmless[id(node)] = harmless[id(node.parent)]
            node.named = bool(node.words) and not node.words <= harmless[id(node)] and lowered(node) < heart.density


def _content(nodes: list[_Node]) -> _Node:
    """The node that holds the article.

    It is the node with the greatest density sum, or what wraps it together with its
    headline: the article element around it or, without one, each node on the path to
    the body that is at least as dense as the body.
    """
    heart = max(nodes, key=lambda n: n.sum)
    if not heart.sum:
        return nodes[0]
    path = [heart, *heart.above()]
    marked = next((n for n in path if n.name in ("article", "main")), None)
    if marked:
        return marked
    body = next((i for i, n in enumerate(path) if n.name in ("body", "html", "#page")), 0)
    for node in path[1:body]:
        if node.density < path[body].density:
            break
        heart = node
    return heart


def _blocks(root: _Node) -> list[str]:
    """The text below ``root``, one string a block, white space turned into one space."""
    blocks, now, waiting = [], [], [root]
    while waiting:
        item = waiting.pop()
        if item is None:
            blocks.append(" ".join("".join(now).split()))
            now = []
        elif isinstance(item, str):
            now.append(item)
        elif not (item.dropped or item.named):
            edge = [None] if item.name in BLOCKS else []
            waiting += edge + item.children[::-1] + edge
            if item.name == "br":
                now.append(" ")
    blocks.append(" ".join("".join(now).split()))
    return [b for b in blocks if b]


def main_text_of(html: str | None) -> str:
    """The main text of a page, blocks joined by line ends; empty if it has none."""
    if not html:
        return ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _clear_names(builder.root)
    nodes = _in_order(builder.root)
    _measure(nodes)
    return "\n".join(_blocks(_content(nodes)))


def main_text(html: Column) -> Column:
    """The main text of a column of whole pages.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out; nothing else is dropped or cut. Class and id names help to tell
    them, but never decide against the densest text or an article element. Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by one
    line end in page order. NULL, empty and text-free pages give an empty string.
    """

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text_of)

    return extract(html)
