"""Main text of web pages, from a tree-structured graphical model over their elements.

Every block element and every run of text is a node that is part of the main text or
not.  Marks such as tags, class names, length and links speak for a node itself;
potentials between parents and children make neighbours agree.  Sum-product messages
up and down the tree give the exact chance of each node, and the weights are learned
from labelled pages by maximum likelihood.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.labelled_pages import labelled_pages

MARKS = 1 << 13  # hashed marks of nodes
_BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav noscript ol option p pre search section
select summary table tbody td tfoot th thead tr ul""".split())
_SILENT = {"script", "style", "title", "textarea", "template", "iframe", "object", "svg", "math"}  # hold no text of the page
# What the start of an element ends when it is still open, and the elements beyond which it ends nothing.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_MARKED = {"nav", "aside", "footer", "header", "form", "article", "main", "section"}
TEXT, PLAIN, GROUP, SECTION = range(4)  # kinds of nodes, each with its own potentials towards the parent

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""",
    re.S,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop|aria-label|style|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME_WORDS = re.compile("[a-z]+|[A-Z]+[a-z]*")


@dataclass
class Tree:
    """The nodes of a page in page order; the root, node 0, stands for the page."""

    parent: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    kind: list[int] = field(default_factory=lambda: [PLAIN])
    marks: list[tuple[int, ...]] = field(default_factory=lambda: [()])
    text: list[str | None] = field(default_factory=lambda: [None])
    main: list[bool] = field(default_factory=lambda: [False])  # as labelled; of texts only
    linked: list[int] = field(default_factory=lambda: [0])  # characters in links


def _mark(name: str) -> int:
    return zlib.crc32(name.encode()) % MARKS


def _element_marks(tag: str, attributes: str, known: dict) -> tuple[int, ...]:
    """Marks of an element from its tag and the words of its names."""
    found = known.get((tag, attributes))
    if found is None:
        words = {w.lower() for name, value in _NAMES.findall(attributes) for w in _NAME_WORDS.findall(value or name)}
        found = (_mark(f"<{tag}"), *sorted(_mark(w) for w in words))
        if len(known) > 100_000:
            known.clear()
        known[tag, attributes] = found
    return found


def parse(html: str, known: dict | None = None) -> Tree:
    """The tree of a page.  Tags that are missing or left open are treated much as browsers do."""
    tree, known = Tree(), {} if known is None else known
    above: list[tuple[str, int]] = [("", 0)]  # open elements: tag and node
    pieces: list[str] = []
    linked, link, labels, at = 0, False, [False], 0

    def end_text() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            add(TEXT, (), text)
            tree.linked[-1] = min(linked, len(text))
        pieces.clear()
        linked = 0

    def add(kind: int, marks: tuple[int, ...], text: str | None = None) -> None:
        tree.parent.append(above[-1][1])
        tree.depth.append(len(above))
        tree.kind.append(kind)
        tree.marks.append(marks)
        tree.text.append(text)
        tree.main.append(labels[-1])
        tree.linked.append(0)

    def close(tags: set[str], beyond: set[str]) -> None:
        for n in range(len(above) - 1, 0, -1):
            if above[n][0] in tags:
                end_text()
                del above[n:]
                return
            if above[n][0] in beyond:
                return

    open_tags: dict[str, int] = {}
    while found := _TAG.search(html, at):
        if found.start() > at:
            pieces.append(html[at : found.start()])
            linked += (found.start() - at) * link
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in _BLOCKS:
            if not found["end"]:
                close({"p"}, {"td", "th", "button", "table"})
                if tag in _ENDS:
                    close(*_ENDS[tag])
                end_text()
                kind = SECTION if tag in _MARKED else GROUP if tag in ("div", "td", "table", "tr", "tbody", "ul", "ol", "body", "html") else PLAIN
                add(kind, _element_marks(tag, found["rest"], known))
                if tag != "hr":
                    above.append((tag, len(tree.parent) - 1))
                    open_tags[tag] = open_tags.get(tag, 0) + 1
            elif open_tags.get(tag) and tag not in ("body", "html"):
                open_tags[tag] -= 1
                close({tag}, set())
        elif tag in _SILENT:
            if not found["end"] and not found["rest"].endswith("/"):
                end = re.compile(f"</{tag}", re.I).search(html, at)
                at = end.start() if end else len(html)
        elif tag == "a":
            link = not found["end"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in ("x-main", "x-other"):  # labels of training pages
            end_text()
            labels.pop() if found["end"] else labels.append(tag == "x-main")
    pieces.append(html[at:])
    end_text()
    return tree


def _level(value: int) -> int:
    return min(value.bit_length(), 13)


@dataclass
class Forest:
    """Trees of several pages as arrays, and the marks of their nodes as (node, mark) pairs."""

    parent: np.ndarray
    kind: np.ndarray
    levels: list[np.ndarray]  # nodes by depth
    nodes: np.ndarray
    marks: np.ndarray
    chars: np.ndarray  # in and below each node
    is_text: np.ndarray


def plant(trees: list[Tree]) -> Forest:
    """Join trees; marks of length and links are added here, as they need all text below a node."""
    sizes = np.array([len(t.parent) for t in trees])
    starts = np.cumsum(sizes) - sizes
    flat = lambda name: np.array([x for t in trees for x in getattr(t, name)], np.int64)
    parent, depth, kind = flat("parent") + np.repeat(starts, sizes), flat("depth"), flat("kind")
    chars = np.array([len(x) if x else 0 for t in trees for x in t.text], np.int64)
    linked = flat("linked")
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(order) else []
    for level in levels[:0:-1]:
        np.add.at(chars, parent[level], chars[level])
        np.add.at(linked, parent[level], linked[level])
    nodes = [n for n, marks in enumerate(m for t in trees for m in t.marks) for _ in marks]
    marks = [m for t in trees for marks in t.marks for m in marks]
    is_text = kind == TEXT
    lengths = np.array([_mark(f"{k} length {n}") for k in ("text", "element") for n in range(14)]).reshape(2, -1)
    shares = np.array([_mark(f"{k} links {n}") for k in ("text", "element") for n in range(6)]).reshape(2, -1)
    of, size = 1 - is_text.astype(int), np.frompyfunc(lambda n: _level(int(n)), 1, 1)(chars).astype(int)
    share = np.where(linked == 0, 0, 1 + np.minimum(4, 5 * linked // np.maximum(chars, 1)))
    every = np.arange(len(parent))
    return Forest(
        parent, kind, levels, np.concatenate([np.array(nodes, np.int64), every, every]),
        np.concatenate([np.array(marks, np.int64), lengths[of, size], shares[of, share]]), chars, is_text,
    )


@dataclass
class TreeModel:
    """Weights of marks for being main text, and log potentials (kind of child, parent, child)."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """By message passing: (node, state) chances, and (node, parent's state, state) chances."""
        n = len(forest.parent)
        up, edges = np.zeros((n, 2)), np.zeros((n, 2, 2))
        below = np.zeros((n, 2))  # a node's own evidence and that of all nodes under it
        below[:, 1] = np.bincount(forest.nodes, self.weights[forest.marks], n)
        for level in forest.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(below[level][:, None, :] + self.potentials[forest.kind[level]], axis=2)
            np.add.at(below, forest.parent[level], up[level])
        total = below
        for level in forest.levels[1:]:
            others = total[forest.parent[level]] - up[level]  # what the rest of the page says about the parent
            joint = others[:, :, None] + self.potentials[forest.kind[level]] + below[level][:, None, :]
            joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            total[level] = np.logaddexp.reduce(joint, axis=1)
            edges[level] = np.exp(joint)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True)), edges


def learn(pages: list[str], steps: int = 150, pace: float = 0.1, shrink: float = 1e-3) -> TreeModel:
    """Fit the model to pages with labels: ``<x-main>`` around main text, ``<x-other>`` around exceptions in it.

    An element counts as main text if most text in it does.
    """
    trees = [parse(p) for p in pages]
    forest, n = plant(trees), sum(len(t.parent) for t in trees)
    held = np.array([x for t in trees for x in t.main]) * forest.is_text * forest.chars
    for level in forest.levels[:0:-1]:
        np.add.at(held, forest.parent[level], held[level])
    truth = (2 * held > forest.chars).astype(int)
    child = np.concatenate(forest.levels[1:])
    seen = np.zeros((n, 2, 2))
    seen[child, truth[forest.parent[child]], truth[child]] = 1
    model = TreeModel(np.zeros(MARKS), np.zeros((4, 2, 2)))
    state = [(x, np.zeros_like(x), np.zeros_like(x)) for x in (model.weights, model.potentials)]
    for step in range(1, steps + 1):
        chances, edges = model.marginals(forest)
        missed = truth - chances[:, 1]
        change = np.zeros((4, 2, 2))
        np.add.at(change, forest.kind, seen - edges)
        # Gradient of the log-likelihood a page, less a pull towards 0; steps adapt to its usual size.
        for (x, mean, square), g in zip(state, (np.bincount(forest.marks, missed[forest.nodes], MARKS), change)):
            g = g / len(pages) - shrink * x
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += pace * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: TreeModel, known: dict | None = None) -> list[str]:
    """The main text of each page: its blocks in page order with an empty line between."""
    trees = [parse(p or "", known) for p in pages]
    chosen = model.marginals(plant(trees))[0][:, 1] > 0.5
    texts, at = [], 0
    for tree in trees:
        texts.append("\n\n".join(t for t, main in zip(tree.text, chosen[at : at + len(tree.text)]) if t and main))
        at += len(tree.text)
    return texts


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html), from its whole html.

    Character references are decoded and white space in a block becomes one space.  A page
    without main text, or without html, gives an empty text.  Equal rows give equal
    results, one for each; other columns are ignored.  Without a ``model``, one is learned
    from the package's own labelled pages.
    """
    model = pages.sparkSession.sparkContext.broadcast(model or learn(labelled_pages(600)))

    def run(batches):
        known: dict = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = pa.array(main_texts(part.column(2).to_pylist(), model.value, known), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string"
    )
