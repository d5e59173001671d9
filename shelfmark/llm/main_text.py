"""The main text of web pages, chosen block by block by a recurrent network.

A page is read as a sequence of text blocks.  Each is described by the elements
around it, by hashes of its words and by its length and links.  A bidirectional
LSTM reads the whole sequence, so a block is judged with what comes before and
after it.  The network is trained on a bounded sample of the pages themselves:
blocks inside elements that announce menus, adverts and the like are examples of
surroundings, and these elements are renamed, moved and added at random, so that
the network meets all such names and not only those that the sample uses.  The article
itself is put into elements of any kind and name, and menus into such that say nothing.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import wordhash
from shelfmark.llm.rows import add_columns

# Distinct pages that the network is trained on, and the most characters that one of them has.
TRAINING_PAGES = 100
LONGEST_TRAINING_PAGE = 200_000

# Elements that start a new block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol "
    "option p pre section select summary table tbody td tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not text of the page.
SILENT_TAGS = ("script", "style", "template", "noscript", "svg", "iframe", "object")

# Parts of forms whose text is for the form alone.
CONTROLS = frozenset(["button", "select", "textarea"])
# Elements that don't stand in a control; one that was left open ends before them.
OUTSIDE_CONTROLS = frozenset("p article section h1 h2 h3 h4 h5 h6".split())

# Names of elements, classes and ids around text that is not part of the article.
OTHER_NAMES = (
    "nav menu header footer aside form button select title head navbar topbar breadcrumb "
    "breadcrumbs pagination sidebar widget related recommended toolbar masthead banner notice cookie "
    "cookies consent popup modal newsletter subscribe signup login search share social ad ads advert "
    "adverts advertisement sponsored sponsor promo promoted comment comments reply replies disqus "
    "discussion copyright legal disclaimer alert nav-menu site-header site-footer").split()
MAIN_NAMES = ("article main content post entry story body-text article-body post-content "
              "entry-content text section").split()

# Elements that an article may stand in.
MAIN_ELEMENTS = "article main section div td".split()

PATH_FEATURES, WORD_FEATURES = 512, 64
HIDDEN = 12
# Blocks of several pages, padded to equal length, that are judged together.
BLOCKS_AT_ONCE = 1 << 15
_FEATURES = PATH_FEATURES + WORD_FEATURES + 3

_TOKEN = re.compile(
    # A self-closed svg is empty; HTML knows no such form of the other silent elements.
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?>[^>"']+|"[^"]*"|'[^']*')*+(?<=/)>"""
    r"|<(script|style|template|noscript|svg|iframe|object)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_NAME_PARTS = re.compile(r"[-_]+")


class Block(NamedTuple):
    """Text between the borders of block elements, with the names of all elements around it."""

    path: tuple[str, ...]
    text: str
    linked: int


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page, in page order; character references are decoded."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, path = 0, ()

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        return [Block(path, text, linked)] if text else []

    for token in _TOKEN.finditer(page):
        closing, tag = token[2], token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                if any(name in CONTROLS for name, _ in stack):
                    continue
                if not parts or not path:
                    path = tuple(name for _, names in stack for name in names)
                parts.append(token[0])
                if any(name == "a" for name, _ in stack):
                    linked += len(token[0])
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            yield from block()
            parts, linked, path = [], 0, ()
        elif tag == "br":
            parts.append(" ")
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if tag not in BLOCK_TAGS and stack[k][0] in BLOCK_TAGS:
                    break
        elif tag not in VOID_TAGS:
            if tag in OUTSIDE_CONTROLS:
                del stack[next((k for k, (name, _) in enumerate(stack) if name in CONTROLS), len(stack)):]
            if tag in BLOCK_TAGS:
                # A new block ends an open paragraph, a list item the one before it.
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == "p" or stack[k][0] == tag in ("li", "td", "th", "tr", "option"):
                        del stack[k:]
                        break
                    if stack[k][0] in BLOCK_TAGS:
                        break
            names = (tag,)
            # Names of the whole page say nothing about a block.
            if token[4] and tag not in ("html", "body"):
                names += tuple(" ".join("".join(x) for x in _NAMES.findall(token[4])).lower().split())
            stack.append((tag, names))
    yield from block()


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % PATH_FEATURES


def path_row(names: tuple[str, ...]) -> np.ndarray:
    """The elements around a block, each by two hashes of its name and of the words that make it up."""
    row = np.zeros(PATH_FEATURES)
    for name in {part for name in names for part in (name, *_NAME_PARTS.split(name))}:
        row[_bucket(name)] = row[_bucket("#" + name)] = 1
    return row


def text_rows(page: list[Block]) -> np.ndarray:
    """What the text of each block says: the shares of its words by hash, its length and links."""
    out = np.zeros((len(page), WORD_FEATURES + 3))
    for first, part in wordhash.blocks([block.text for block in page]):
        hashes, bounds = wordhash.words(part, wordhash.SPACED_WORDS)
        counts = np.diff(bounds)
        cells = np.repeat(np.arange(len(part)), counts) * WORD_FEATURES + (hashes % WORD_FEATURES).astype(int)
        shares = np.bincount(cells, minlength=len(part) * WORD_FEATURES).reshape(len(part), WORD_FEATURES)
        out[first:first + len(part), :WORD_FEATURES] = shares / np.maximum(counts, 1)[:, None]
    lengths = np.array([len(block.text) for block in page])
    out[:, -3] = np.log1p(lengths) / 8
    out[:, -2] = np.minimum(1.0, np.array([block.linked for block in page]) / lengths)
    out[:, -1] = 1
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, (step, page, number), and where they have blocks."""
    steps = max(map(len, pages))
    out = np.zeros((steps, len(pages), pages[0].shape[1]))
    there = np.zeros((steps, len(pages), 1))
    for i, page in enumerate(pages):
        out[:len(page), i] = page
        there[:len(page), i] = 1
    return out, there


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(inputs, there, recurrent):
    """Hidden states of one direction, and what the backward pass needs."""
    state = cell = np.zeros((inputs.shape[1], HIDDEN))
    states, kept = [], []
    for step in range(len(inputs)):
        gates = inputs[step] + state @ recurrent
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        kept.append((state, cell, i, f, o, g))
        cell = (f * cell + i * g) * there[step]
        state = o * np.tanh(cell)
        states.append(state)
        kept[-1] += (np.tanh(cell),)
    return np.array(states), kept


def _backward(x, there, weights, kept, grads):
    """The gradients of one direction's weights and bias."""
    total = np.zeros_like(weights)
    d_state = d_cell = np.zeros_like(grads[0])
    d_bias = np.zeros(4 * HIDDEN)
    for step in range(len(x) - 1, -1, -1):
        state, cell, i, f, o, g, squashed = kept[step]
        d_state = d_state + grads[step]
        d_cell = (d_cell + d_state * o * (1 - squashed**2)) * there[step]
        gates = np.concatenate([d_cell * g * i * (1 - i), d_cell * cell * f * (1 - f),
                                d_state * squashed * o * (1 - o), d_cell * i * (1 - g**2)], axis=1)
        total[:_FEATURES] += x[step].T @ gates
        total[_FEATURES:] += state.T @ gates
        d_bias += gates.sum(axis=0)
        d_state = gates @ weights[_FEATURES:].T
        d_cell = d_cell * f
    return total, d_bias


class Judge:
    """A trained network that reads pages; what it makes of the elements around blocks is remembered."""

    def __init__(self, model: list[np.ndarray]):
        self.recurrent = model[0][_FEATURES:], model[2][_FEATURES:]
        self.output = model[4][:2 * HIDDEN]
        # What each feature adds to the gates of both directions and to the score.
        self.weights = np.hstack([model[0][:_FEATURES], model[2][:_FEATURES], model[4][2 * HIDDEN:, None]])
        self.bias = np.concatenate([model[1], model[3], [0]])
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def path(self, names: tuple[str, ...]) -> np.ndarray:
        if names not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            self.paths[names] = path_row(names) @ self.weights[:PATH_FEATURES] + self.bias
        return self.paths[names]

    def scores(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each block of each page a number, above 0 for main text."""
        x, there = _padded([np.array([self.path(block.path) for block in page])
                            + text_rows(page) @ self.weights[PATH_FEATURES:] for page in pages])
        ahead, _ = _forward(x[..., :4 * HIDDEN], there, self.recurrent[0])
        back, _ = _forward(x[::-1, :, 4 * HIDDEN:-1], there[::-1], self.recurrent[1])
        found = np.concatenate([ahead, back[::-1]], axis=2) @ self.output + x[..., -1]
        return [found[:len(page), i] for i, page in enumerate(pages)]


def _examples(pages: list[list[Block]], rng: np.random.Generator):
    """Pages with other surroundings for the same text, and what is main text in them."""
    other = frozenset(OTHER_NAMES)
    pick = lambda names: names[rng.integers(len(names))]
    # A name that says nothing.
    plain = lambda: "".join(chr(97 + k) for k in rng.integers(0, 26, int(rng.integers(2, 9))))

    def around() -> tuple[str, ...]:
        named = rng.random()
        inner = (pick(MAIN_ELEMENTS),) + ((pick(MAIN_NAMES),) if named < 0.3 else (plain(),) if named < 0.7 else ())
        return ("div", plain()) * int(rng.integers(2)) + inner

    def inserted(block: Block, path: tuple[str, ...]) -> Block:
        """The text again, in an element whose name says that it isn't part of the article."""
        base = tuple(name for name in path if name not in other)
        name = pick(OTHER_NAMES)
        where = (pick(("div", "section")), name) if rng.random() < 0.6 else (name,)
        return block._replace(path=base + where + ("div", plain()) * int(rng.integers(2)) + ("p",) * int(rng.integers(2)))

    for page in pages:
        renamed = {name: (OTHER_NAMES[k],) for name, k in zip(OTHER_NAMES, rng.integers(len(OTHER_NAMES), size=len(OTHER_NAMES)))}
        hidden = dict.fromkeys(other, ("div", plain()))
        wrap = around() if rng.random() < 0.8 else None
        nameless = rng.random() < 0.4
        made = []
        for block in page:
            path, main = block.path, other.isdisjoint(block.path)
            if main and wrap:
                path = tuple(x for name in path for x in (wrap if name in ("article", "main") else (name,)))
            elif not main:
                # Links tell a menu without its name; other surroundings keep one.
                names = hidden if nameless and block.linked * 2 > len(block.text) else renamed
                if names is hidden or rng.random() < 0.8:
                    path = tuple(x for name in path for x in names.get(name, (name,)))
            made.append((block._replace(path=path), main))
            if rng.random() < 0.1:
                made.append((inserted(block, path), False))
        article = [block for block, main in made if main]
        if article and rng.random() < 0.4:
            # Comments read like the article, but follow it under a name of their own.
            path = inserted(article[-1], article[-1].path).path
            last = max(k for k, (_, main) in enumerate(made) if main) + 1
            made[last:last] = [(pick(article)._replace(path=path), False) for _ in range(int(rng.integers(1, 6)))]
        yield [block for block, _ in made], np.array([main for _, main in made], dtype=float)


def train(pages: list[str], passes: int = 40, seed: int = 3) -> list[np.ndarray]:
    """The network's weights, fitted to the given pages."""
    rng = np.random.default_rng(seed)
    size = _FEATURES + HIDDEN
    model = [rng.normal(0, 0.1, (size, 4 * HIDDEN)), np.zeros(4 * HIDDEN),
             rng.normal(0, 0.1, (size, 4 * HIDDEN)), np.zeros(4 * HIDDEN),
             rng.normal(0, 0.1, 2 * HIDDEN + _FEATURES)]
    parsed = [own for own in map(list, map(blocks, pages)) if own]
    first, second = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    step = 0
    for _ in range(passes if parsed else 0):
        made = sorted(_examples(parsed, rng), key=lambda example: len(example[0]))
        for k in rng.permutation(range(0, len(made), 25)):
            part = made[k:k + 25]
            x, there = _padded([np.hstack([[path_row(block.path) for block in page], text_rows(page)])
                                 for page, _ in part])
            wanted = np.zeros(there.shape[:2])
            for i, (_, main) in enumerate(part):
                wanted[:len(main), i] = main
            ahead, kept = _forward(x @ model[0][:_FEATURES] + model[1], there, model[0][_FEATURES:])
            back, kept_back = _forward(x[::-1] @ model[2][:_FEATURES] + model[3], there[::-1], model[2][_FEATURES:])
            joint = np.concatenate([ahead, back[::-1], x], axis=2)
            error = (_sigmoid(joint @ model[4]) - wanted) * there[..., 0] / there.sum()
            spread = error[..., None] * model[4]
            grads = [*_backward(x, there, model[0], kept, spread[..., :HIDDEN]),
                     *_backward(x[::-1], there[::-1], model[2], kept_back,
                                spread[::-1, :, HIDDEN:2 * HIDDEN]),
                     np.einsum("sp,spf->f", error, joint)]
            step += 1
            for w, grad, m, v in zip(model, grads, first, second):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """``pages`` with ``main_text``: the article's blocks, one a line, empty if there are none.

    White space inside a block becomes one space.  A null page is an empty one.
    At most ``training_pages`` distinct pages of up to ``LONGEST_TRAINING_PAGE`` characters, drawn by a
    hash of their html, train the network; all pages are then read whole.
    """
    model = pages.sparkSession.sparkContext.broadcast(train(_sample(pages, training_pages)))

    def extract(column):
        out, judge, waiting = [""] * len(column), Judge(model.value), []
        for i, page in enumerate(column):
            own = list(blocks(page.as_py() or ""))
            if own:
                waiting.append((i, own))
            if len(waiting) >= 256 or i == len(column) - 1:
                waiting.sort(key=lambda item: len(item[1]))
                while waiting:
                    count = max(1, min(64, BLOCKS_AT_ONCE // len(waiting[-1][1])))
                    part, waiting = waiting[-count:], waiting[:-count]
                    for (row, own), found in zip(part, judge.scores([own for _, own in part])):
                        out[row] = "\n".join(block.text for block, score in zip(own, found) if score > 0)
        return [pa.array(out, pa.string())]

    return add_columns(pages, ["html"], "main_text string", extract)


def _sample(pages: DataFrame, size: int) -> list[str]:
    """The pages with the smallest hashes; only hashes are compared, so that no other page leaves its task."""
    drawn = pages.select("html", F.xxhash64("html").alias("draw")) \
        .filter(F.length("html").between(1, LONGEST_TRAINING_PAGE))
    chosen = [row.draw for row in drawn.select("draw").distinct().orderBy("draw").limit(size).collect()]
    found = drawn.filter(F.col("draw").isin(chosen)).groupBy("draw").agg(F.min("html").alias("html"))
    return [row.html for row in sorted(found.collect(), key=lambda row: row.draw)]
