"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold a page's article.
SKIPPED = frozenset("script style noscript template head title nav footer aside button select textarea "
                    "iframe object svg canvas audio video dialog menu".split())
# Words in a class, id or role that mark what stands around an article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted recommended related reply replies share sharing sidebar social sponsor sponsored subscribe "
    "subscription toolbar widget complementary contentinfo search".split())
# Of these, names that parts of an article have too; there the text decides.
SHARED_NAMES = frozenset("header masthead menu nav navbar navigation pagination recommended related search share sharing social "
                         "toolbar widget".split())
# Unlinked characters that such an element needs outside of an article.
PROSE_CHARS = 80
# Of these, names of what can be longer than the article and still isn't part of it.
OTHER_TEXTS = frozenset("comment comments consent cookie cookies disqus replies reply".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag of the first kind ends an open element of the second, up to the third.
CLOSED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
             "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select"),
             "tbody": ("thead tbody tr td th", "table"), "tfoot": ("thead tbody tr td th", "table")}
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                     "h6 header hr main menu nav ol p pre section table ul".split())
P_SCOPE = frozenset("body html table td th caption button object".split())
SPACE = re.compile(r"\s+")
# Name parts such as "has-sidebar" speak of the page around the element, not of the element.
ABOUT_OTHERS = frozenset("has no with without".split())
# An element of these kinds is set aside only for these names.
CONTAINERS, CONTAINER_NAMES = ("article", "main"), frozenset("ad advert comment comments promo related reply sponsored".split())


def surrounding_names(value: str, names: frozenset[str] = SKIPPED_NAMES) -> list[str]:
    """What a class, id or role holds that, as a whole or by its first or last part, is one of ``names``."""
    found = []
    for name in value.lower().split():
        parts = re.split(r"[-_:]+", name)
        if (name in names or parts[0] in names or parts[-1] in names) and ABOUT_OTHERS.isdisjoint(parts):
            found.append(name)
    return found


class Node:
    """An element: its texts and children in page order, and the counts of its whole subtree.

    ``names`` are those that mark it as standing around the article, if the page
    as a whole bears them out (`set_aside`).  A ``doubtful`` one has a name that
    articles use as well.
    """

    __slots__ = ("tag", "parent", "content", "skipped", "names", "doubtful", "inside", "linked", "linked_chars", "code", "nodes", "plain_chars", "own_chars", "chars", "tags", "link_chars", "link_tags",
                 "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.content: list[Node | str] = []
        self.names: list[str] = []
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.code = tag in ("pre", "code") or (parent is not None and parent.code)
        self.doubtful, self.inside = tag == "header", parent is not None and (parent.inside or parent.tag in CONTAINERS)
        self.nodes, self.plain_chars, self.linked_chars = 1, 0, 0
        self.own_chars = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0

    @property
    def plain_density(self) -> float:
        return (self.chars - self.link_chars) / max(self.tags, 1)


class TreeBuilder(HTMLParser):
    """Builds the node tree, closing what authors leave open as browsers do.

    ``path`` has the open elements, and ``places`` where in it each tag stands,
    so that a tag is matched without a walk through the tree.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", None, False)
        self.order, self.path = [self.root], [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks = [0]

    def close_from(self, place: int) -> None:
        while len(self.path) > place:
            node = self.path.pop()
            self.places[node.tag].pop()
            if node.tag not in INLINE:
                self.blocks.pop()

    def close_within(self, tags: Iterable[str], stops: Iterable[str]) -> None:
        """Close the outermost open element of ``tags`` that has none of ``stops`` inside."""
        stop = max((self.places[tag][-1] for tag in stops if self.places[tag]), default=0)
        found = [self.places[tag][bisect_right(self.places[tag], stop)] for tag in tags
                 if self.places[tag] and self.places[tag][-1] > stop]
        if found:
            self.close_from(min(found))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and tag in {n.tag for n in self.order[:8]}:
            return
        if tag in CLOSES_P:
            self.close_within(["p"], P_SCOPE)
        elif tag in CLOSED_BY:
            tags, stops = CLOSED_BY[tag]
            self.close_within(tags.split(), stops.split())
        above = self.path[-1]
        node = Node(tag, above, above.skipped or tag in SKIPPED)
        if not node.skipped and tag not in ("html", "body"):
            self.mark(node, attrs)
        above.content.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.path))
            if tag not in INLINE:
                self.blocks.append(len(self.path))
            self.path.append(node)

    def mark(self, node: Node, attrs: list[tuple[str, str | None]]) -> None:
        """Skip a hidden element or one with others' texts; note the names that may set it aside."""
        if node.tag == "form" and not self.places["form"]:
            node.names.append(f"form {len(self.order)}")  # every form stands for itself
        names = CONTAINER_NAMES if node.tag in CONTAINERS else SKIPPED_NAMES
        for key, value in attrs:
            if key == "hidden" or (key == "aria-hidden" and value == "true"):
                node.skipped = True
            elif key in ("class", "id", "role") and value and node.tag not in INLINE and not node.code:
                node.names += surrounding_names(value, names - SHARED_NAMES if node.tag not in CONTAINERS else names)
                node.doubtful |= node.tag not in CONTAINERS and bool(surrounding_names(value, SHARED_NAMES))
                node.skipped |= bool(surrounding_names(value, names & OTHER_TEXTS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag] and (tag not in INLINE or self.places[tag][-1] > self.blocks[-1]):
            self.close_from(self.places[tag][-1])  # a stray inline end tag doesn't close the block around it

    def handle_data(self, data: str) -> None:
        if not self.path[-1].skipped:
            self.path[-1].content.append(data)


def set_aside(nodes: list[Node]) -> None:
    """Skip the elements whose names mark them as standing around the article.

    Layouts give such names to the whole page too, and page builders to each
    part of an article.  So a name doesn't count on a page where its elements
    together hold most of the unlinked text, or where hardly any would be left
    without them.  A doubtful element goes if links make up half of it, and
    outside of an article also if it is short, unless it holds the only headline.
    ``nodes`` has each element right before its subtree.
    """
    for node in reversed(nodes):
        if not node.skipped:
            chars = sum(len(text) for text in node.content if isinstance(text, str) and not text.isspace())
            node.plain_chars += 0 if node.linked else chars
            node.linked_chars += chars if node.linked else 0
        if node.parent:
            node.parent.nodes += node.nodes
            node.parent.plain_chars += node.plain_chars
            node.parent.linked_chars += node.linked_chars
    headlines = [i for i, node in enumerate(nodes) if node.tag == "h1" and not node.skipped]
    for i, node in enumerate(nodes):
        if node.doubtful and not node.skipped:
            headline = len(headlines) == 1 and i < headlines[0] < i + node.nodes
            long_enough = node.inside or headline or node.plain_chars >= PROSE_CHARS
            node.skipped = node.linked_chars >= node.plain_chars or not long_enough
    marked = [(i, node) for i, node in enumerate(nodes) if node.names and not node.skipped]
    held, ends = Counter(), {}
    for i, node in marked:
        for name in node.names:
            if i >= ends.get(name, 0):
                held[name] += node.plain_chars
                ends[name] = i + node.nodes
    while held:
        left, end, most = nodes[0].plain_chars, 0, max(held.values())
        for i, node in marked:
            if i >= end and not held.keys().isdisjoint(node.names):
                left, end = left - node.plain_chars, i + node.nodes
        if 2 * most <= nodes[0].plain_chars and 10 * left >= most:
            break
        held = Counter({name: chars for name, chars in held.items() if chars < most})
    for node in nodes[1:]:
        node.skipped |= node.parent.skipped or not held.keys().isdisjoint(node.names)


def measure(nodes: list[Node]) -> None:
    """Composite density of every block: characters per block in it, lowered by the share of links.

    ``nodes`` has parents before their children.  A block's sum adds up the
    densities of the blocks in it; text straight in it counts as one more.
    """
    for node in reversed(nodes):
        if node.skipped:
            continue
        node.own_chars += sum(len(text) for text in node.content if isinstance(text, str) and not text.isspace())
        node.chars += node.own_chars
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, 1
        if up := node.parent:
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            if node.tag in INLINE:
                up.own_chars += node.own_chars
                up.chars -= node.own_chars
            else:
                up.tags += node.tags + 1
    page_links = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        if not node.chars or node.skipped or node.tag in INLINE:
            continue
        plain = max(node.chars - node.link_chars, 1)
        base = log(node.chars / plain * node.link_chars + page_links * node.chars + e)
        ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * log(max(ratio, 1) + e) / base
        node.density_sum += node.own_chars
        if node.parent:
            node.parent.density_sum += node.density


def main_node(nodes: list[Node]) -> Node:
    """The subtree to keep.

    The block whose densities sum highest marks the text; of equal ones the
    innermost.  An ``article`` around it is taken whole.  Elsewhere the fewest
    unlinked characters per block on the path up to the body are the threshold,
    and the subtree grows to its parent while another block there reaches it.
    """
    best = nodes[0]
    for node in nodes:
        if not node.skipped and node.density_sum >= best.density_sum and node.tag not in INLINE:
            best = node
    path, node = [], best
    while node and node.tag not in ("body", "html"):
        path.append(node)
        node = node.parent
    if articles := [n for n in path if n.tag == "article"] or [
            n for n in nodes if n.tag == "article" and n.chars and not n.skipped and not path]:
        return articles[-1] if path else max(articles, key=lambda n: n.density_sum)
    threshold = min((n.plain_density for n in path), default=0.0)
    while path and best.tag != "main" and best.parent and best.tag not in ("body", "html") and any(
            isinstance(c, Node) and c is not best and not c.skipped and c.plain_density >= threshold for c in best.parent.content):
        best = best.parent
    return best


def blocks(node: Node) -> list[str]:
    """Texts of the blocks below a node, in page order; white space is one space."""
    found, line, waiting = [], [], [node]
    while waiting:
        item = waiting.pop()
        if item is None or (isinstance(item, Node) and item.tag not in INLINE):
            found.append("".join(line))
            line = []
        if isinstance(item, str):
            line.append(item)
        elif isinstance(item, Node) and not item.skipped:
            if item.tag == "br":
                line.append(" ")
            waiting += [*([None] if item.tag not in INLINE else []), *reversed(item.content)]
    found.append("".join(line))
    return [text for block in found if (text := SPACE.sub(" ", block).strip())]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, joined by an empty line."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    set_aside(builder.order)
    measure(builder.order)
    return "\n\n".join(blocks(main_node(builder.order)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; NULL, empty or article-free html gives an empty text.

    Each page is read whole and on its own, so no data moves between tasks.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return (pages.select("page_id", "url", extract.asNondeterministic()("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
