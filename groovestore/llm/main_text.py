"""The main text of web pages by belief propagation over their element trees.

Every element belongs to the frame of the page, to its article or to the
surroundings: menus, adverts, comments and the like. A child tends to be what its
parent is. Where an article or its surroundings begin, the element's name and the
share of its text that is links tell so. Sum-product messages, first from the
leaves up and then from the root down, turn this into the probability of each
state. The potentials are counted on pages that mark their article themselves.

What an element is called counts wherever it stands, while a paragraph or a list
is whatever it stands in. A page on which nothing reads as an article consists of
its frame, less the surroundings.

Scripts, styles and comments are never text. Character references are decoded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.tables import read_table

# Fitting reads at most this many pages, in hash order.
SAMPLE_PAGES = 400
FRAME, CONTENT, AROUND = range(3)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style noscript template head title svg iframe object select textarea button".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements that an opening tag of the same group closes.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
# Words in tags, classes and ids by which pages name what surrounds an article.
SURROUNDINGS = set(
    "nav menu menubar navbar navigation breadcrumb breadcrumbs header footer masthead aside sidebar notice cookie cookies consent banner ad ads "
    "advert adverts advertisement sponsor sponsored promo promotion form search login signup subscribe newsletter share social related "
    "comment comments reply replies discussion popup modal toolbar pagination pager copyright".split()
)
ARTICLE_TAGS = {"article", "main"}
ARTICLE = ARTICLE_TAGS | {"content", "post", "entry", "story"}


@dataclass
class Node:
    tag: str
    names: tuple[str, ...]
    parent: int
    parts: list[str | int] = field(default_factory=list)
    called: str = ""
    chars: int = 0
    linked: int = 0


class _Tree(HTMLParser):
    """Builds the element tree; a part of a node is a piece of text or the number of a child."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", (), -1)]
        self.at = 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and tag not in VOID:
            # A paragraph ends where another block begins, whatever inline markup is still open in it.
            at = self.at
            while self.nodes[at].tag in INLINE:
                at = self.nodes[at].parent
            if self.nodes[at].tag == "p":
                self.at = self.nodes[at].parent
        for group in SIBLINGS:
            if tag in group and self.nodes[self.at].tag in group:
                self.at = self.nodes[self.at].parent
        # A page "with-sidebar" is no sidebar.
        names = re.sub("(has|with|no)-[a-z]+", "", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        node = Node(tag, tuple(re.findall("[a-z]+", names)), self.at)
        node.called = self._called(node)
        self.nodes[self.at].parts.append(len(self.nodes))
        self.nodes.append(node)
        if tag not in VOID:
            self.at = len(self.nodes) - 1

    def _called(self, node: Node) -> str:
        """What the outermost name says that applies to an element: "around", "article" or nothing."""
        above = self.nodes[node.parent].called
        words = {node.tag, *node.names}
        if above == "around" or node.tag in ("html", "body") or node.tag in INLINE:
            return above
        return "around" if words & SURROUNDINGS else "article" if words & ARTICLE else above

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        at = self.at
        while at and self.nodes[at].tag != tag:
            at = self.nodes[at].parent
        if at:
            self.at = self.nodes[at].parent

    def handle_data(self, data):
        self.nodes[self.at].parts.append(data)


def parse(html: str | None) -> list[Node]:
    """The nodes of a page in document order, the first being the root above all elements."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    for node in reversed(tree.nodes):
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) if node.tag not in UNSEEN else 0
        node.chars += own
        node.linked = node.chars if node.tag == "a" else node.linked
        if node.parent >= 0 and node.tag not in UNSEEN:
            tree.nodes[node.parent].chars += node.chars
            tree.nodes[node.parent].linked += node.linked
    return tree.nodes


def evidence(nodes: list[Node], i: int) -> tuple[str, bool]:
    """The name that begins with an element, if any, and whether its text is mostly links."""
    node = nodes[i]
    new = node.parent < 0 or node.called != nodes[node.parent].called
    return node.called if new else "", node.linked * 2 > node.chars


def mark(nodes: list[Node]) -> list[int] | None:
    """The state of each element on a page that marks its article by a tag; None for other pages."""
    if not any(n.tag in ARTICLE_TAGS and n.called == "article" for n in nodes):
        return None
    out = [AROUND] * len(nodes)
    for i, n in enumerate(nodes):
        if n.called != "around" and (n.tag in ARTICLE_TAGS or n.parent >= 0 and out[n.parent] == CONTENT):
            out[i] = CONTENT
    for i in range(len(nodes) - 1, -1, -1):
        above = nodes[i].parent
        if out[i] != AROUND and above >= 0 and out[above] == AROUND:
            out[above] = FRAME
    return out


@dataclass(frozen=True)
class TreeModel:
    """For each evidence, the weight of every pair of parent and child states."""

    pairs: dict[tuple[str, bool], list[list[float]]]

    def beliefs(self, nodes: list[Node]) -> list[list[float]]:
        """The marginal probabilities of the states of every element, by sum-product messages; the root is frame."""
        states = range(3)
        pair = [self.pairs[evidence(nodes, i)] for i in range(len(nodes))]
        below = [[1.0, 1.0, 1.0] for _ in nodes]
        below[0] = [1.0, 0.0, 0.0]
        up = [[1.0, 1.0, 1.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            x, y, z = below[i]
            up[i] = [a * x + b * y + c * z for a, b, c in pair[i]]
            into = below[nodes[i].parent]
            for s in states:
                into[s] *= up[i][s]
            total = sum(into)
            into[:] = [max(v / total, 1e-200) if v else 0.0 for v in into]
        out = [below[0]]
        for i in range(1, len(nodes)):
            # What the parent believes without this child's own message.
            rest = [p / u for p, u in zip(out[nodes[i].parent], up[i], strict=True)]
            own = [below[i][s] * sum(rest[r] * pair[i][r][s] for r in states) for s in states]
            total = sum(own)
            out.append([v / total for v in own])
        return out

    def text(self, html: str | None) -> str:
        """The blocks of content in page order, joined by an empty line."""
        nodes = parse(html)
        state = [max(range(3), key=b.__getitem__) for b in self.beliefs(nodes)]
        wanted = CONTENT if CONTENT in state else FRAME
        blocks, current = [], []

        def close() -> None:
            if block := " ".join("".join(current).split()):
                blocks.append(block)
            current.clear()

        stack: list[tuple[int, int]] = [(0, 0)]
        while stack:
            i, k = stack.pop()
            node = nodes[i]
            if k == 0 and node.tag not in INLINE and node.tag not in VOID:
                close()
            if node.tag == "br":
                current.append(" ")
            if k < len(node.parts):
                stack.append((i, k + 1))
                part = node.parts[k]
                if isinstance(part, int):
                    if nodes[part].tag not in UNSEEN:
                        stack.append((part, 0))
                elif state[self._block(nodes, i)] == wanted:
                    current.append(part)
            elif node.tag not in INLINE and node.tag not in VOID:
                close()
        close()
        return "\n\n".join(blocks)

    @staticmethod
    def _block(nodes: list[Node], i: int) -> int:
        """Inline markup belongs to the block around it."""
        while nodes[i].tag in INLINE:
            i = nodes[i].parent
        return i


def count_page(html: str | None) -> Counter[tuple[str, str, bool]]:
    """How a page's elements begin an article, begin surroundings or stay what their parent is, by evidence.

    Shares add up to one for each of the three, so every page counts the same.
    """
    nodes = parse(html)
    states = mark(nodes)
    found: Counter[tuple[str, str, bool]] = Counter()
    for i in range(1, len(nodes) if states else 0):
        if nodes[i].tag not in UNSEEN and nodes[i].tag not in INLINE:
            change = states[i] != states[nodes[i].parent]
            found[("stay", "article", "around")[states[i]] if change else "stay", *evidence(nodes, i)] += 1
    total = Counter()
    for (step, _, _), n in found.items():
        total[step] += n
    return Counter({k: n / total[k[0]] for k, n in found.items()})


def from_counts(seen: Counter[tuple[str, str, bool]]) -> TreeModel:
    """Weigh each beginning against staying. One imagined page, on which names mean what they say, backs the counts."""
    seen = Counter(seen) + Counter({("article", "article", False): 1, ("around", "around", False): 0.5, ("around", "around", True): 0.5, ("stay", "", False): 1})

    def chance(step: str, name: str, linked: bool) -> float:
        total = sum(n for k, n in seen.items() if k[0] == step)
        named = sum(n for k, n in seen.items() if k[:2] == (step, name))
        links = sum(n for k, n in seen.items() if k[0] == step and k[2] == linked)
        return (named + 0.001) / (total + 0.003) * (links + 0.5) / (total + 1)

    pairs = {}
    for name in ("", "article", "around"):
        for linked in (False, True):
            stay = chance("stay", name, linked)
            article, around = (chance(step, name, linked) / stay for step in ("article", "around"))
            # Surroundings hold no article, and neither of the two holds the frame.
            pairs[name, linked] = [[1.0, article, around], [1e-9, 1.0, around], [1e-9, 1e-9, 1.0]]
    return TreeModel(pairs)


def fit_pages(pages: Iterable[str | None]) -> TreeModel:
    """Fit on the pages that mark their article."""
    return from_counts(sum((count_page(html) for html in pages), Counter()))


def fit(pages: DataFrame) -> TreeModel:
    """Fit on a bounded sample of `pages` (html). Pages are counted where they are read."""
    hashed = pages.select("html", F.xxhash64("html").alias("h")).where("html IS NOT NULL")
    chosen = [r["h"] for r in hashed.select("h").distinct().orderBy("h").limit(SAMPLE_PAGES).collect()]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*k, n) for html in batch["html"] for k, n in count_page(html).items()]
            yield pd.DataFrame(rows, columns=["step", "name", "linked", "n"])

    counts = hashed.where(F.col("h").isin(chosen)).select("html").mapInPandas(count, "step string, name string, linked boolean, n double")
    rows = counts.groupBy("step", "name", "linked").agg(F.sum("n").alias("n")).collect()
    return from_counts(Counter({(r["step"], r["name"], r["linked"]): r["n"] for r in rows}))


def with_main_text(pages: DataFrame, model: TreeModel, into: str = "text") -> DataFrame:
    """`pages` with the main text of `html` in column `into`; empty where there is none, as for null."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(model.text)

    return pages.withColumn(into, extract("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages, fit(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
