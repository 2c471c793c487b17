"""Main text of web pages: blocks of text, judged by a decision tree.

A page is read as a flat list of blocks.  Each block has a few numbers: words, share of
words in links, the same for its neighbours, and where it stands.  A small decision tree,
trained on ``EXAMPLES``, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Content of these elements is never text of the page.
UNSEEN = set("annotation button canvas iframe noscript object script select style svg template textarea title".split())
#: Elements that do not end a block, and elements that hold blocks.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mrow msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
CONTAINERS = set(
    "article aside body dialog div fieldset figure footer form header main menu nav ol section table ul".split()
)
ARTICLE = {"article", "main"}
FURNITURE = {"aside", "dialog", "footer", "form", "menu", "nav"}
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?=$|[\s_-])",
    re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_TARGET = re.compile(r"\bhref\s*=", re.I)
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>|<[!?/][^>]*>""", re.S)

#: Where a block stands.
IN_FURNITURE, BESIDE_ARTICLE, UNMARKED, IN_ARTICLE = range(4)

#: Made-up labelled blocks: place, words, link share, words and link share of the block before
#: and of the block after, and 1 for article text.
EXAMPLES = [
    (IN_ARTICLE, 9, 0.0, 0, 0.0, 60, 0.0, 1),
    (IN_ARTICLE, 60, 0.0, 9, 0.0, 80, 0.1, 1),
    (IN_ARTICLE, 80, 0.1, 60, 0.0, 1, 0.0, 1),
    (IN_ARTICLE, 1, 0.0, 80, 0.1, 2, 0.0, 1),
    (IN_ARTICLE, 2, 0.0, 1, 0.0, 0, 0.0, 1),
    (IN_ARTICLE, 4, 1.0, 70, 0.0, 50, 0.0, 1),
    (IN_ARTICLE, 30, 0.5, 6, 1.0, 2, 0.0, 1),
    (IN_ARTICLE, 2, 0.0, 60, 0.0, 1, 1.0, 1),
    (IN_ARTICLE, 7, 0.0, 40, 0.1, 3, 1.0, 1),
    (IN_ARTICLE, 3, 0.0, 4, 1.0, 2, 1.0, 1),
    (IN_ARTICLE, 11, 0.1, 0, 0.0, 2, 1.0, 1),
    (IN_FURNITURE, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (IN_FURNITURE, 2, 1.0, 1, 1.0, 12, 0.0, 0),
    (IN_FURNITURE, 12, 0.0, 1, 1.0, 9, 0.0, 0),
    (IN_FURNITURE, 45, 0.0, 60, 0.0, 30, 0.0, 0),
    (IN_FURNITURE, 90, 0.1, 3, 0.0, 70, 0.0, 0),
    (IN_FURNITURE, 14, 0.2, 80, 0.0, 0, 0.0, 0),
    (BESIDE_ARTICLE, 3, 0.0, 1, 1.0, 9, 0.0, 0),
    (BESIDE_ARTICLE, 25, 0.0, 2, 0.0, 60, 0.0, 0),
    (BESIDE_ARTICLE, 70, 0.1, 60, 0.0, 40, 0.0, 0),
    (BESIDE_ARTICLE, 6, 1.0, 5, 1.0, 4, 1.0, 0),
    (UNMARKED, 60, 0.0, 8, 0.0, 75, 0.1, 1),
    (UNMARKED, 75, 0.1, 60, 0.0, 12, 0.0, 1),
    (UNMARKED, 25, 0.0, 3, 1.0, 30, 0.0, 1),
    (UNMARKED, 55, 0.0, 70, 0.0, 1, 1.0, 1),
    (UNMARKED, 18, 0.1, 60, 0.0, 2, 1.0, 1),
    (UNMARKED, 12, 0.0, 75, 0.0, 50, 0.0, 1),
    (UNMARKED, 8, 0.0, 2, 1.0, 60, 0.0, 1),
    (UNMARKED, 3, 0.0, 40, 0.0, 50, 0.0, 1),
    (UNMARKED, 3, 0.0, 2, 1.0, 60, 0.0, 1),
    (UNMARKED, 2, 0.0, 8, 0.0, 30, 0.0, 1),
    (UNMARKED, 20, 0.1, 0, 0.0, 0, 0.0, 1),
    (UNMARKED, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (UNMARKED, 2, 1.0, 1, 1.0, 2, 1.0, 0),
    (UNMARKED, 4, 0.8, 3, 1.0, 60, 0.0, 0),
    (UNMARKED, 15, 0.9, 50, 0.0, 10, 0.8, 0),
    (UNMARKED, 30, 0.8, 12, 0.9, 3, 1.0, 0),
    (UNMARKED, 3, 0.0, 2, 1.0, 1, 1.0, 0),
    (UNMARKED, 5, 0.0, 4, 0.0, 2, 1.0, 0),
    (UNMARKED, 6, 0.2, 5, 0.5, 0, 0.0, 0),
]


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: int


class _Reader:
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.in_link = False
        #: Blocks opened since the link began.  The end of a block that holds the link's start ends the link too.
        self.inside_link = 0
        self.own_place: int | None = None

    def place(self) -> int:
        return self.open[-1][1] if self.open else UNMARKED

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(raw)
            if self.in_link:
                self.linked.append(raw)

    def end_block(self) -> None:
        if self.parts:
            words = html.unescape("".join(self.parts)).split()
            if words:
                linked = len(html.unescape(" ".join(self.linked)).split())
                place = self.place() if self.own_place is None else self.own_place
                self.blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), place))
            self.parts, self.linked = [], []
        self.own_place = None

    def tag(self, closing: bool, name: str, attributes: str) -> None:
        if name == "a":
            self.in_link, self.inside_link = not closing and bool(_TARGET.search(attributes)), 0
        if name in INLINE:
            if name == "br":
                self.parts.append(" ")
            return
        self.end_block()
        self.inside_link += -1 if closing else 1
        self.in_link = self.in_link and self.inside_link >= 0
        if closing:
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == name), None)
            if at is not None:
                del self.open[at:]
            return
        around = self.place()
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
        furniture = name in FURNITURE or (name == "header" and around != IN_ARTICLE)
        if names and name not in ARTICLE | {"body"}:
            # A container is named for all it holds; a paragraph's name may speak of its content ("share-price").
            named = FURNITURE_NAME.search(names) if name in CONTAINERS else any(map(FURNITURE_NAME.fullmatch, names.split()))
            furniture = furniture or bool(named)
        place = IN_FURNITURE if furniture or around == IN_FURNITURE else IN_ARTICLE if name in ARTICLE else around
        if name in CONTAINERS:
            self.open.append((name, place))
        elif place != around:
            self.own_place = place


def blocks(page: str) -> list[Block]:
    """Text blocks in page order, references decoded and white space made single."""
    reader, at, lower = _Reader(), 0, None
    while True:
        token = _TOKEN.search(page, at)
        reader.text(page[at : token.start() if token else len(page)])
        if token is None:
            break
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if name in UNSEEN:
            if not token[1] and not token[3].endswith("/"):
                lower = lower or page.lower()
                end = lower.find(f"</{name}", at)
                at = len(page) if end < 0 else end
            elif token[1] and name == "title":
                reader.end_block()
            continue
        reader.tag(bool(token[1]), name, token[3])
    reader.end_block()
    if any(b.place == IN_ARTICLE for b in reader.blocks):
        for b in reader.blocks:
            b.place = BESIDE_ARTICLE if b.place == UNMARKED else b.place
    return reader.blocks


def features(found: list[Block]) -> np.ndarray:
    own = np.array([(b.words, b.linked / b.words) for b in found], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    places = np.array([[b.place] for b in found], float).reshape(-1, 1)
    if not found:
        return np.zeros((0, 7))
    return np.hstack([places, own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree ``(column, limit, below, from)`` by least Gini impurity; leaves are shares of label 1."""
    if depth == 0 or len(set(y.tolist())) < 2:
        return float(y.mean())
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] < limit
            cost = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, column, float(limit), low)
    if best is None:
        return float(y.mean())
    _, column, limit, low = best
    return column, limit, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def judge(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        column, limit, below, above = tree
        tree = below if row[column] < limit else above
    return tree >= 0.5


def train_tree(examples: list[tuple] = EXAMPLES) -> tuple | float:
    table = np.array(examples, float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree: tuple | float) -> str:
    """Article text of a page, one line per block; empty if there is none, or for null."""
    found = blocks(page or "")
    return "\n".join(b.text for b, row in zip(found, features(found)) if judge(tree, row))


def extract(page: Column, tree: tuple | float | None = None) -> Column:
    """``main_text`` as a column."""
    known = train_tree() if tree is None else tree

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, known) for p in pages], dtype="object")

    return text(page)
