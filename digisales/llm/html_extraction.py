"""The main text of web pages, by a conditional random field over text blocks.

A page is read into its leaf blocks: runs of text with no block element inside.
Each block has features from the tags and class names around it and from its
text.  A linear chain over the page's blocks, trained on labelled pages, weighs
the features and how often neighbours share a label; Viterbi decoding picks the
blocks that are main text.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.llm.page_layouts import labelled_page

# Elements whose text is never shown as such.
HIDDEN = ("script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "select", "button")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these.
ENDS = {"p": ("p",), "li": ("li", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "tr": ("tr", "td", "th", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "option": ("option",)}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
# What may stand between a tag's name and its end.  A new "<" outside quotes ends a broken tag,
# so that a page of unfinished tags is read once and not again from each of them.
INSIDE = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
# An svg that closes itself has no content; custom elements such as svg-icon are not hidden ones.
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/]){INSIDE}(?<=/)>"""
    rf"""|<({'|'.join(HIDDEN)})(?=[\s/>]){INSIDE}>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-zA-Z][^\s<>/]*)({INSIDE})>|<[!?/][^<>]*>|([^<]+|<)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")
EXAMPLE_PAGES, PASSES, STEP = 600, 8, 0.1


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]


def _text_features(text: str, linked: int) -> Iterator[str]:
    n = text.count(" ") + 1
    yield f"words {min(n.bit_length(), 6)}"
    yield f"links {min(4, 4 * linked // max(len(text), 1))}"
    yield f"ends {text[-1] if text[-1] in '.!?:' else 'open'}"
    if "\N{COPYRIGHT SIGN}" in text:
        yield "copyright"


class OpenElements:
    """The elements around the current place, with running counts, so that no step walks through all of them."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, list[str]]] = []
        self.blocks: list[int] = []
        self.names: Counter[str] = Counter()
        self.tags: Counter[str] = Counter()
        # Inline elements by tag, for each block element and what comes before the first one.
        self.inline: list[Counter[str]] = [Counter()]

    def open(self, tag: str, names: list[str]) -> None:
        ends = ENDS.get(tag, ("p",) if tag in CLOSES_P else ())
        while self.blocks and self.elements[self.blocks[-1]][0] in ends:
            self._cut(self.blocks[-1])
        if tag in INLINE:
            self.inline[-1][tag] += 1
        else:
            self.blocks.append(len(self.elements))
            self.inline.append(Counter())
        self.elements.append((tag, names))
        self.tags[tag] += 1
        self.names.update(names)

    def close(self, tag: str) -> None:
        """End the last element of the tag and all inside it; an inline one only if no block element began since."""
        if (self.inline[-1] if tag in INLINE else self.tags)[tag]:
            at = len(self.elements) - 1
            while self.elements[at][0] != tag:
                at -= 1
            self._cut(at)

    def _cut(self, at: int) -> None:
        while len(self.elements) > at:
            tag, names = self.elements.pop()
            self.tags[tag] -= 1
            if tag in INLINE:
                self.inline[-1][tag] -= 1
            else:
                self.blocks.pop()
                self.inline.pop()
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]


def blocks(page: str | None, known: Container[str] | None = None) -> list[Block]:
    """The page's text blocks in order, white space in each turned into single spaces.

    ``known`` limits the tag and class features to those that a model has weights for.
    """
    out: list[Block] = []
    around = OpenElements()
    run: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            own = around.elements[around.blocks[-1]][0] if around.blocks else ""
            out.append(Block(text, (*sorted(around.names), f"own {own}", *_text_features(text, linked))))
        linked = 0

    for m in TOKEN.finditer(page or ""):
        _, closing, tag, attributes, text = m.groups()
        if text is not None:
            run.append(text)
            linked += len(text) if around.tags["a"] else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            run.append(" ")
        elif tag not in INLINE:
            flush()
        if closing:
            around.close(tag)
        elif tag not in VOID and not attributes.endswith("/"):
            names = [f"in {tag}"]
            for found in NAMES.findall(attributes):
                names += [f"named {part}" for part in NAME_PART.findall("".join(found).lower())]
            around.open(tag, [n for n in names if known is None or n in known])
    flush()
    return out


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class BlockModel:
    """Weights of features, and of a block's label after its neighbour's, for main text against the rest."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.follows = [[0.0, 0.0], [0.0, 0.0]]

    def score(self, block: Block) -> float:
        get = self.weights.get
        return sum([get(f, 0.0) for f in block.features])

    def learn(self, pages: Iterable[tuple[list[Block], list[int]]], step: float = STEP) -> None:
        """One pass of gradient steps on the likelihood of the pages' labels."""
        for page, labels in pages:
            n, t = len(page), self.follows
            own = [(0.0, self.score(b)) for b in page]
            ahead, back = [own[0]], [(0.0, 0.0)]
            for i in range(1, n):
                ahead.append(tuple(own[i][y] + _log_add(ahead[-1][0] + t[0][y], ahead[-1][1] + t[1][y]) for y in (0, 1)))
                k = n - i
                back.append(tuple(_log_add(own[k][0] + t[y][0] + back[-1][0], own[k][1] + t[y][1] + back[-1][1]) for y in (0, 1)))
            back.reverse()
            whole = _log_add(*ahead[-1])
            for i, block in enumerate(page):
                miss = labels[i] - math.exp(ahead[i][1] + back[i][1] - whole)
                for f in block.features:
                    self.weights[f] = self.weights.get(f, 0.0) * (1 - 1e-4) + step * miss
            change = [[0.0, 0.0], [0.0, 0.0]]
            for i in range(1, n):
                change[labels[i - 1]][labels[i]] += 1
                for x in (0, 1):
                    for y in (0, 1):
                        change[x][y] -= math.exp(ahead[i - 1][x] + t[x][y] + own[i][y] + back[i][y] - whole)
            self.follows = [[t[x][y] + step * change[x][y] / n for y in (0, 1)] for x in (0, 1)]

    def labels(self, page: list[Block]) -> list[int]:
        """The likeliest labels of the page's blocks together (Viterbi)."""
        best, came, t = (0.0, 0.0), [], self.follows
        for i, block in enumerate(page):
            own = (0.0, self.score(block))
            if not i:
                best = own
                continue
            prior = tuple(int(best[1] + t[1][y] > best[0] + t[0][y]) for y in (0, 1))
            best = tuple(own[y] + best[prior[y]] + t[prior[y]][y] for y in (0, 1))
            came.append(prior)
        label = int(best[1] > best[0])
        out = [label] * bool(page)
        for prior in reversed(came):
            label = prior[label]
            out.append(label)
        return out[::-1]

    def main_text(self, page: str | None) -> str:
        found = blocks(page, self.weights)
        return "\n".join(b.text for b, label in zip(found, self.labels(found), strict=True) if label)


def trained(pages: list[tuple[list[Block], list[int]]], passes: int = PASSES) -> BlockModel:
    """A model from labelled pages: each one's blocks, with 1 for main text and else 0."""
    model = BlockModel()
    pages = [p for p in pages if p[0]]
    for k in range(passes):
        model.learn(pages, STEP / (1 + k))
    return model


@cache
def example_model(pages: int = EXAMPLE_PAGES) -> BlockModel:
    """A model trained on made-up example pages in common layouts."""
    r = random.Random(11)
    examples = []
    for _ in range(pages):
        marked = blocks(labelled_page(r))
        examples.append((marked, [int(b.text.startswith("MAIN")) for b in marked]))
    return trained(examples)


def _extracted(batches: Iterator[pa.RecordBatch], model: BlockModel, at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([model.main_text(page.as_py()) for page in batch.column(at)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])


def with_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """The rows with ``text``: main blocks of ``html`` in order, one to a line; empty where there are none.

    A null page has none.  An existing ``text`` column is replaced.  Very long and broken pages
    take time in proportion to their length.
    """
    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema], "text string"])
    return pages.mapInArrow(partial(_extracted, model=model, at=pages.columns.index("html")), schema)
