"""Benchmark passages inside documents, found by a prefix-filtered join of word windows.

Each benchmark item is cut into windows of ten consecutive words; a shorter
item is one window.  A document holds a window only if it holds the window's
rarest word, so that one word is the window's prefix: documents are joined on
it, and all other positions of a document are never looked at.  The word's
place in the window then says where the window must start; windows that would
cross the ends of the text are dropped, and the rest are compared word by word
through a 64-bit hash of the whole run.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.rows import add_columns, put_back, set_aside, written
from shelfmark.llm.wordhash import PLAIN_WORDS, Runs, blocks, windows, words

WINDOW_WORDS = 10

# Benchmark windows sent to the executors at once (about 50 bytes each).  A
# larger benchmark is joined in several passes over the documents.
PASS_WINDOWS = 2_000_000

_FILTER_BITS = 22


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item, hash, words, prefix, place): each item's windows and their rarest word.

    ``words`` is the window's length, ``prefix`` the hash of the word that the
    fewest windows hold and ``place`` its position.  Items without words have
    no window; repeated windows of an item count once.
    """
    def cut(texts):
        rows = []
        for _, block in blocks(texts.to_pylist()):
            found = words(block, PLAIN_WORDS)
            runs = windows(found, size)
            for i in range(len(block)):
                own = found.hashes[found.bounds[i]:found.bounds[i + 1]].view(np.int64)
                hashes = runs.hashes[runs.bounds[i]:runs.bounds[i + 1]].view(np.int64)
                rows.append([{"hash": int(h), "words": own[k:k + size].tolist()}
                             for k, h in enumerate(hashes)])
        return [pa.array(rows, pa.list_(pa.struct([("hash", pa.int64()),
                                                   ("words", pa.list_(pa.int64()))])))]

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    cut_items = (add_columns(items, ["text"],
                             "windows array<struct<hash: bigint, words: array<bigint>>>", cut)
                 .select("item", F.explode("windows").alias("w"))
                 .select("item", "w.hash", "w.words").dropDuplicates(["item", "hash"]))
    placed = cut_items.select("item", "hash", F.size("words").alias("words"),
                              F.posexplode("words").alias("place", "prefix"))
    holding = placed.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
    return (placed.join(holding, "prefix").groupBy("item", "hash", "words")
            .agg(F.min(F.struct("n", "prefix", "place")).alias("rarest"))
            .select("item", "hash", "words", "rarest.prefix", "rarest.place"))


class _Index:
    """Windows sorted by prefix word, for lookup by the words of documents."""

    def __init__(self, table: pa.Table):
        prefixes = table["prefix"].to_numpy().view(np.uint64)
        order = np.argsort(prefixes, kind="stable")
        self.prefixes = prefixes[order]
        self.hashes = table["hash"].to_numpy().view(np.uint64)[order]
        self.lengths = table["words"].to_numpy().astype(np.int64)[order]
        self.places = table["place"].to_numpy().astype(np.int64)[order]
        names = table["item"].to_pylist()
        self.items = [names[i] for i in order]
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.prefixes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, found: Runs) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence of a window in the texts."""
        at = np.flatnonzero(self.seen[found.hashes >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.prefixes, found.hashes[at], "left")
        many = np.searchsorted(self.prefixes, found.hashes[at], "right") - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        start = at - self.places[entry]
        text = np.searchsorted(found.bounds, at, "right") - 1
        inside = (start >= found.bounds[text]) & (
            start + self.lengths[entry] <= found.bounds[text + 1])
        start, entry, text = start[inside], entry[inside], text[inside]
        equal = np.zeros(len(start), dtype=bool)
        for length in np.unique(self.lengths[entry]):
            own = self.lengths[entry] == length
            runs = windows(found, int(length))
            place = runs.bounds[text[own]] + start[own] - found.bounds[text[own]]
            equal[own] = runs.hashes[place] == self.hashes[entry[own]]
        return start[equal], entry[equal]


def _mark(index: _Index, texts: pa.Array, runs: pa.Array, items: pa.Array) -> list[pa.Array]:
    counts, all_runs, all_items = [], [], []
    old_runs, old_items = runs.to_pylist(), items.to_pylist()
    for first, block in blocks(texts.to_pylist()):
        found = words(block, PLAIN_WORDS)
        start, entry = index.matches(found)
        text = np.searchsorted(found.bounds, start, "right") - 1
        by_text = np.searchsorted(text[(order := np.argsort(text, kind="stable"))],
                                  np.arange(len(block) + 1))
        for i in range(len(block)):
            counts.append(int(found.bounds[i + 1] - found.bounds[i]))
            mine = order[by_text[i]:by_text[i + 1]]
            if not len(mine):
                all_runs.append(old_runs[first + i])
                all_items.append(old_items[first + i])
                continue
            edge = np.zeros(counts[-1] + 1, dtype=np.int64)
            begin = start[mine] - found.bounds[i]
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + index.lengths[entry[mine]], -1)
            for a, b in zip(old_runs[first + i][::2], old_runs[first + i][1::2]):
                edge[a] += 1
                edge[b] -= 1
            covered = np.cumsum(edge) > 0
            all_runs.append(np.flatnonzero(np.diff(covered, prepend=False)).tolist())
            all_items.append(sorted({*old_items[first + i],
                                     *(index.items[k] for k in entry[mine]
                                       if index.items[k] is not None)}))
    return [pa.array(counts, pa.int64()), pa.array(all_runs, pa.list_(pa.int64())),
            pa.array(all_items, pa.list_(pa.string()))]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame,
                   size: int = WINDOW_WORDS, pass_windows: int = PASS_WINDOWS) -> DataFrame:
    """``documents`` with n_words, hit_runs and hit_items.

    ``hit_runs`` holds the first word and the word after the last of each run
    of words that benchmark windows cover, one after the other; ``hit_items``
    the ids, as sorted strings, of the items these windows belong to.  A null
    or empty text has no words.  Items without an id cover words but are not
    listed.  Repeated documents and items are treated alike.
    """
    index = written(benchmark_windows(benchmark, size), "benchmark-windows")
    passes = max(1, math.ceil(index.count() / pass_windows))
    added = "n_words bigint, hit_runs array<bigint>, hit_items array<string>"
    marked = documents.withColumns({"hit_runs": F.array().cast("array<bigint>"),
                                    "hit_items": F.array().cast("array<string>")})
    for k in range(passes):
        part = index.filter(F.pmod("prefix", F.lit(passes)) == k)
        shared = documents.sparkSession.sparkContext.broadcast(_Index(part.toArrow()))
        marked = add_columns(
            written(marked, "benchmark-hits") if k else marked,
            ["text", "hit_runs", "hit_items"], added,
            lambda texts, runs, items, shared=shared: [
                *_mark(shared.value, texts, runs, items)])
    return marked


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their own columns."""
    marked = benchmark_hits(set_aside(documents, ["text"]), benchmark)
    return put_back(marked.filter(F.size("hit_runs") == 0), documents, ["text"])
