"""The main text of web pages, by a graphical model on the element tree.

Every block element is a node in one of three states: part of the article,
around it, or beside it.  Its tag, class words, text length and share of linked
text speak for one or another, and so does its parent's state: nothing beside
the article contains a part of it.  Messages passed up the tree and down again
give each node's probability of being article text.  All potentials are learned
from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarterline.llm.labelled_pages import LABELLED_PAGES

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var".split())
# Formulas are part of the text around them.
INLINE |= set("math annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo "
              "mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd "
              "mtext mtr munder munderover none semantics".split())
VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page.
HIDDEN = set("head title script style template noscript iframe object svg".split())
# Anything else ends a head that is still open.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
# An element of the first kind ends an open one of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "select"}
PARTS = LISTS.union(*CLOSES.values())
COMMENT_END = re.compile("--!?>")
TAG_START = re.compile("<[a-zA-Z/!?]")
BESIDE, AROUND, ARTICLE = STATES = range(3)
SMOOTHING = 0.05


@dataclass
class Node:
    parent: int
    tag: str
    words: tuple[str, ...]
    main: bool
    chars: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """The block elements of a page in order, and its texts with their block."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "#page", (), False)])
    texts: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self._open = [0]
        # How often each tag is open, and the depths of open lists and list parts.
        self._tags = Counter()
        self._parts: list[int] = []
        self._hidden = self._links = 0
        self._new = True

    def parse_comment(self, i, report=1):
        """A comment that never ends takes the rest of the page."""
        end = COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i, report=1):
        """Any ``<![...>`` is a comment up to the first ``>``, as in browsers."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def _end_head(self):
        while self.nodes[self._open[-1]].tag == "head":
            self._close(len(self._open) - 1)
            self._new = True

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            self._new |= tag in ("br", "hr")
        elif tag in INLINE:
            self._links += tag == "a"
        else:
            self._start_block(tag, dict(attrs))

    def _start_block(self, tag: str, attrs: dict):
        self._new, self._links = True, 0
        if self.nodes[self._open[-1]].tag == "p":
            self._close(len(self._open) - 1)
        if tag in CLOSES:
            for k in range(len(self._parts) - 1, -1, -1):
                other = self.nodes[self._open[self._parts[k]]].tag
                if other in CLOSES[tag]:
                    self._close(self._parts[k])
                elif other in LISTS:
                    break
        above = self.nodes[self._open[-1]]
        named = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
        main = "data-main" in attrs or (above.main and "data-other" not in attrs)
        self.nodes.append(Node(self._open[-1], tag, tuple(sorted(set(re.findall(r"[a-z]+", named)))), main))
        if tag in PARTS:
            self._parts.append(len(self._open))
        self._open.append(len(self.nodes) - 1)
        self._tags[tag] += 1
        self._hidden += tag in HIDDEN

    def _close(self, depth: int):
        for node in self._open[depth:]:
            tag = self.nodes[node].tag
            self._tags[tag] -= 1
            self._hidden -= tag in HIDDEN
        del self._open[depth:]
        while self._parts and self._parts[-1] >= depth:
            self._parts.pop()

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE and tag not in VOID and self._tags[tag]:
            for depth in range(len(self._open) - 1, 0, -1):
                if self.nodes[self._open[depth]].tag == tag:
                    self._close(depth)
                    self._new, self._links = True, 0
                    break

    def handle_data(self, data):
        if self._hidden and data.strip():
            self._end_head()
        if self._hidden:
            return
        at = self._open[-1]
        node, size = self.nodes[at], len(data.strip())
        node.chars += size
        node.linked += size if self._links else 0
        if self._new or not self.texts:
            self.texts.append((at, []))
            self._new = False
        self.texts[-1][1].append(data)


def read_page(html: str) -> Page:
    """The blocks and texts of a page; a tag that the page ends in is dropped."""
    page = Page()
    unfinished = TAG_START.search(html, html.rfind(">") + 1)
    page.feed(html[:unfinished.start()] if unfinished else html)
    page.close()
    return page


def _traits(node: Node) -> list[str]:
    size = "none" if not node.chars else "short" if node.chars < 80 else "long"
    link = "linked" if node.linked * 2 > node.chars else "plain"
    return [f"<{node.tag}>", f"size {size}", f"link {link}", *node.words]


@dataclass
class PageModel:
    """Potentials of a node's traits in each state, and of its state given its
    parent's: ``step[parent][child]``."""

    trait: dict[str, list[float]]
    step: list[list[float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being article text (sum-product)."""
        belief = []
        for node in nodes:
            own = [1.0] * len(STATES)
            for trait in _traits(node):
                if trait in self.trait:
                    own = [a * b for a, b in zip(own, self.trait[trait])]
            belief.append(_scaled(own))
        up = [[1.0] * len(STATES)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = [sum(a * b for a, b in zip(row, belief[i])) for row in self.step]
            above = nodes[i].parent
            belief[above] = _scaled([a * b for a, b in zip(belief[above], up[i])])
        for i in range(1, len(nodes)):
            above = [a / b for a, b in zip(belief[nodes[i].parent], up[i])]
            down = [sum(a * row[s] for a, row in zip(above, self.step)) for s in STATES]
            belief[i] = _scaled([a * b for a, b in zip(belief[i], down)])
        return [b[ARTICLE] for b in belief]


def _scaled(values: list[float]) -> list[float]:
    total = sum(values)
    return [max(v / total, 1e-200) for v in values]


def fit_page_model(pages: Iterable[str] = tuple(LABELLED_PAGES)) -> PageModel:
    """Learn the potentials from pages marked as in ``labelled_pages``."""
    traits = [Counter() for _ in STATES]
    steps, total = Counter(), Counter()
    for html in pages:
        nodes = read_page(html).nodes
        state = [ARTICLE if node.main or len(nodes) == 1 else BESIDE for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            above = nodes[i].parent
            if state[i] != BESIDE and state[above] == BESIDE:
                state[above] = AROUND
        for i, node in enumerate(nodes):
            total[state[i]] += 1
            traits[state[i]].update(_traits(node))
            if i:
                steps[state[node.parent], state[i]] += 1
    share = {t: [(traits[s][t] + SMOOTHING) / (total[s] + 2 * SMOOTHING) for s in STATES]
             for t in set().union(*traits)}
    step = [_scaled([steps[a, b] + SMOOTHING for b in STATES]) for a in STATES]
    return PageModel(share, step)


def main_text(html: str, model: PageModel) -> str:
    """The article's blocks in page order, one per line."""
    page = read_page(html)
    chance = model.marginals(page.nodes)
    blocks = (" ".join("".join(parts).split()) for at, parts in page.texts if chance[at] > 0.5)
    return "\n".join(b for b in blocks if b)


def extract_pages(pages: DataFrame, model: PageModel, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """One row per page: its id and URL, ``text`` and ``n_chars``.  A null or
    empty page, or one without an article, has an empty text."""
    schema = T.StructType([pages.schema[id_col], pages.schema[url_col], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], names=schema.names)

    return pages.select(id_col, url_col, html_col).mapInArrow(extract, schema)
