"""HTML extraction by minimum cut: text blocks, a classifier's costs, smoothness edges, maximum flow."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.sources.tables import read_table

# Elements that begin and end a block of text and hold others.
CONTAINERS = set("address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption "
                 "figure footer form header html li main menu nav noscript ol section select summary svg table tbody td "
                 "template tfoot th thead tr ul".split())
# Elements that begin and end a block but are often left open.
BREAKS = set("h1 h2 h3 h4 h5 h6 hr option p pre caption".split())
UNSEEN = set("script style title textarea iframe noembed noframes xmp".split())  # their content is no markup
BOILERPLATE_TAGS = set("nav footer aside form button select menu noscript template svg dialog".split())
CONTENT_TAGS = {"article", "main"}
# Words in class, id and role that tell what a container is for.
BOILERPLATE_WORDS = set("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies copyright disclaimer footer form menu modal "
                        "nav navbar navigation newsletter notice popup promo promoted reactions recommended related "
                        "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
                        "widget".split())
CONTENT_WORDS = set("article content entry main post story".split())
# Which open elements an opening one ends, and where the search for them stops.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
WHOLE_PAGE = {"html", "body", "main"}  # their names describe the page's layout, not their purpose
HEADS = {"header", "masthead"}  # boilerplate outside an article, its title inside

MARK, MOST_TEXT = 3.0, 3.0  # evidence, as log odds, of a container's purpose, and at most of a block's own text
NEIGHBOURS, SIBLINGS = 0.6, 0.3  # costs of parting adjacent blocks, and the nearest blocks of one container
SAMPLE_PAGES = 4000  # pages whose marked blocks teach the classifier
# The weights used where no page has marked blocks: constant, log length, share of links, sentence end, heading.
PLAIN_WEIGHTS = [-2.0, 0.6, -4.0, 1.0, 1.0]


class Block(NamedTuple):
    text: str
    mark: int  # 1 in a container for content, -1 in one for boilerplate, else 0
    home: int  # number of the container it stands in
    depth: int  # containers around it
    shared: int  # of these, those that also hold the block before
    features: list[float]


class _Blocks(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers  # numbers of containers around the article, which are no boilerplate
        self.inner: set[int] = set()  # containers for content inside boilerplate
        self.blocks: list[Block] = []
        self.open = [("", 0, 0)]  # tag, mark, number
        self.n_open = Counter()  # by tag
        self.around = [0]  # by number, the container around each
        self.shared = 0
        self.number, self.unseen, self.heading, self.links = 0, "", 0, 0
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag in CONTAINERS:
            self.end_block()
            if tag in ENDED_BY:
                self._close(*ENDED_BY[tag])
            self.number += 1
            self.n_open[tag] += 1
            self.around.append(self.open[-1][2])
            self.open.append((tag, self._mark(tag, attrs), self.number))
        elif tag in BREAKS:
            self.end_block()
            self.heading = int(tag[0] == "h" and tag != "hr")

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in UNSEEN and tag not in CONTAINERS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.links = 0
        elif tag in BREAKS:
            self.end_block()
        elif tag in CONTAINERS:
            self.end_block()
            self._close({tag}, ())

    def _close(self, tags: set[str], within: Collection[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self.n_open.subtract(x[0] for x in self.open[at:])
                del self.open[at:]
                self.shared = min(self.shared, at)
                break
            if self.open[at][0] in within:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * self.links

    def _mark(self, tag: str, attrs: list) -> int:
        around = self.open[-1][1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        names = [set(re.findall("[a-z]+", name)) for name in names.lower().split()] if tag not in WHOLE_PAGE else []
        # "entry-content share-enabled" holds content, "entry-comments" does not.
        content = tag in CONTENT_TAGS or any(name & CONTENT_WORDS and not name & BOILERPLATE_WORDS for name in names)
        if self.number not in self.wrappers:
            if tag in BOILERPLATE_TAGS or not content and any(name & BOILERPLATE_WORDS for name in names):
                return -1
            if tag in HEADS or any(name & HEADS for name in names):
                return around or -1
        if content:
            if around >= 0:
                return 1
            self.inner.add(self.number)
        return around

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            features = [np.log1p(len(text)), min(1.0, self.linked / len(text)), float(text[-1] in ".!?:\"”»…"),
                        float(self.heading)]
            _, mark, home = self.open[-1]
            self.blocks.append(Block(text, mark, home, len(self.open), self.shared, features))
            self.shared = len(self.open)
        self.parts, self.linked, self.heading, self.links = [], 0, 0, 0


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of ``html`` in page order, with references decoded and white space joined.

    A container marked as boilerplate may wrap the article itself, as a form or
    a layout's class around the page does. It then loses its mark.
    """
    def parse(wrappers: frozenset[int]) -> _Blocks:
        parser = _Blocks(wrappers)
        parser.feed((html or "").replace("<![", "<! ["))  # browsers take these sections for comments as well
        parser.close()
        parser.end_block()
        return parser

    parser = parse(frozenset())
    wrappers = _wrappers(parser) if parser.inner else frozenset()
    return parse(wrappers).blocks if wrappers else parser.blocks


def _wrappers(parser: _Blocks) -> frozenset[int]:
    """The containers around the inner one that has more text than all marked content and a third of the page's."""
    size, marked, total = [0.0] * len(parser.around), 0.0, 0.0
    for block in parser.blocks:
        own = len(block.text) * (1 - block.features[1])  # without links
        total += own
        marked += own * (block.mark > 0)
        size[block.home] += own
    for number in range(len(size) - 1, 0, -1):  # what stands inside has a higher number
        size[parser.around[number]] += size[number]
    article = max(sorted(parser.inner), key=size.__getitem__)
    if size[article] <= max(marked, total / 3):
        return frozenset()
    wrappers = []
    while article:
        article = parser.around[article]
        wrappers.append(article)
    return frozenset(wrappers)


def smoothness(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between adjacent blocks, the weaker the further apart in the tree, and between nearest siblings."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS / (1 + blocks[i - 1].depth + block.depth - 2 * block.shared)))
        if last.get(block.home, i - 1) != i - 1:
            edges.append((last[block.home], i, SIBLINGS))
        last[block.home] = i
    return edges


def least_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    A positive gain is the capacity from the source, a negative one that to
    the sink. Nodes whose gain outweighs all their edges are settled first,
    which leaves the same cut; the flow decides the others.
    """
    near: list[dict[int, float]] = [defaultdict(float) for _ in gains]
    for i, j, cost in edges:
        near[i][j] += cost
        near[j][i] += cost
    gains, side, todo = list(gains), [None] * len(gains), deque(range(len(gains)))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(gains[i]) >= sum(near[i].values()):
            side[i] = gains[i] >= 0
            for j, cost in near[i].items():
                gains[j] += cost if side[i] else -cost
                del near[j][i]
                todo.append(j)
    rest = [i for i, s in enumerate(side) if s is None]
    if rest:
        reached = _flow({i: gains[i] for i in rest}, {i: dict(near[i]) for i in rest})
        for i in rest:
            side[i] = i in reached
    return side


def _flow(gains: dict[int, float], room: dict[int, dict[int, float]]) -> set[int]:
    """Push the greatest flow from positive to negative gains; return what the source still reaches."""
    while True:
        level = {i: 0 for i, gain in gains.items() if gain > 1e-9}
        todo = deque(level)
        while todo:
            i = todo.popleft()
            for j, cap in room[i].items():
                if cap > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    todo.append(j)
        if not any(gains[i] < -1e-9 for i in level):
            return set(level)
        ways = {i: iter(list(room[i])) for i in level}
        for source in [i for i, depth in level.items() if not depth]:
            path = [source]
            while path and gains[source] > 1e-9:
                i = path[-1]
                if gains[i] < -1e-9:
                    steps = list(zip(path, path[1:]))
                    amount = min([gains[source], -gains[i], *(room[a][b] for a, b in steps)])
                    gains[source] -= amount
                    gains[i] += amount
                    for a, b in steps:
                        room[a][b] -= amount
                        room[b][a] += amount
                    path, ways[source] = [source], iter(list(room[source]))
                    continue
                step = next((j for j in ways[i] if room[i][j] > 1e-9 and level.get(j) == level[i] + 1), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)


def main_text(html: str | None, weights: list[float]) -> str:
    """The blocks on the content side of the cut, one per line."""
    blocks = blocks_of(html)
    gains = []
    for block in blocks:
        own = weights[0] + sum(w * x for w, x in zip(weights[1:], block.features))
        gains.append(MARK * block.mark + min(MOST_TEXT, max(-MOST_TEXT, own)))
    return "\n".join(b.text for b, kept in zip(blocks, least_cut(gains, smoothness(blocks))) if kept)


def train(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> list[float]:
    """Learn how content reads from blocks whose containers name their purpose.

    Uses about ``sample_pages`` of ``pages`` (page_id, html), chosen by a hash
    of page_id. Without marked blocks of both kinds, plain weights serve.
    """
    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [b for html in batch["html"] for b in blocks_of(html) if b.mark]
            yield pd.DataFrame({"x": pd.Series([b.features for b in found], dtype=object),
                                "label": np.array([b.mark > 0 for b in found], np.float64)})

    part = F.pmod(F.xxhash64("page_id"), F.lit(1_000_003)) < 1_000_003 * sample_pages / max(1, pages.count())
    blocks = pages.where(part).select("html").mapInPandas(marked, "x array<double>, label double").select(
        array_to_vector("x").alias("features"), "label").persist()
    try:
        if blocks.select("label").distinct().count() < 2:
            return PLAIN_WEIGHTS
        model = LogisticRegression(regParam=1e-3, maxIter=30).fit(blocks)
        return [float(model.intercept), *map(float, model.coefficients)]
    finally:
        blocks.unpersist()


def extract(pages: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages``; it replaces a column of that name.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out. A null or empty page has an empty text.
    """
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in html], dtype=object)

    return pages.withColumn("text", text_of("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages, train(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
