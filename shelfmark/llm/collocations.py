"""Phrases whose words stand together more often than chance has them meet.

Each word starts one window of up to four words.  Only these longest windows are
counted; a ROLLUP over their columns then sums them to the counts of all
shorter phrases, since each phrase is the beginning of the windows at its places.

Most runs of words are too rare to be a phrase that counts.  A first pass adds up
all runs in a table of counters, where several runs may share one: a run whose
counter stays low is rare for sure, and windows end before it.  This leaves all
counts of frequent phrases exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.rows import ROWS_AT_ONCE, written
from shelfmark.llm.wordhash import blocks, digests

# The longest phrases, in words.
LONGEST = 4
WINDOW = [f"word{i}" for i in range(1, LONGEST + 1)]

# There is a counter for so many bytes of text, once for pairs and once for longer runs, up to
# 2 ** MOST_BITS each; their results, a bit each, go to every task (128 MB at most).  With much more text
# most counters are high, and windows get longer than they need to be, but no count changes.
BYTES_A_COUNTER = 64
MOST_BITS = 29
# Counters that are added up together, and runs that a task holds before it sends them.
PART = 1 << 16
RUNS_AT_ONCE = 1 << 24

# Rankings of one language are made in so many parts first.
RANKING_PARTS = 32

_WORD, _SPACE, _BREAK = range(3)
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\v\f\r")] = _BREAK


class Words:
    """The words of many texts in a row."""

    def __init__(self, block: Sequence[bytes]):
        data = np.frombuffer(b"\n".join([*block, b""]).lower(), dtype=np.uint8)
        kinds = _KINDS[data]
        inside = kinds == _WORD
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets),
                                            pa.py_buffer(data[inside])).dictionary_encode()
        # Different words, and the number of the word at each place.
        self.different = found.dictionary
        self.numbers = found.indices.to_numpy()
        # The text that holds each word.
        self.texts = np.searchsorted(np.cumsum([len(text) + 1 for text in block]), starts, side="right")
        pieces = np.cumsum(kinds == _BREAK, dtype=np.int32)[starts]
        # True where the next word belongs to the same piece of text.
        self.followed = np.append(pieces[1:] == pieces[:-1], False)[:len(starts)]

    def runs(self, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of 2, 3 and 4 words from each word: which ones are within a piece, and their counters."""
        length = pc.binary_length(self.different).to_numpy()
        ends = np.cumsum(length, dtype=np.int64)
        own = digests(self.different.buffers()[2].to_pybytes()[:int(length.sum())], ends - length, ends).view(np.uint64)
        own = own[self.numbers]
        inside, run = np.ones(len(own), dtype=bool), own
        for more in range(1, LONGEST):
            inside = inside & np.append(self.followed[more - 1:], np.zeros(more - 1, dtype=bool))
            run = (run ^ run >> np.uint64(29)) * np.uint64(0xD1342543DE82EF95) + np.roll(own, -more)
            counter = run * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
            yield inside, counter.astype(np.int64) + ((more > 1) << bits)


def _counter_bits(texts: DataFrame) -> int:
    """The binary logarithm of the number of counters that suits the texts."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(16, (size // BYTES_A_COUNTER).bit_length()), MOST_BITS)


def _frequent_runs(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bit for each counter: whether it reaches ``least``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            """The lower halves of all counters' numbers, in one row for each part."""
            numbers = np.sort(np.concatenate(held)) if held else np.zeros(0, dtype=np.uint32)
            bounds = np.searchsorted(numbers, np.arange(0, (2 << bits) + 1, PART))
            parts = np.flatnonzero(np.diff(bounds))
            lower = pa.py_buffer(numbers.astype(np.uint16))
            offsets = pa.py_buffer((2 * np.append(bounds[parts], len(numbers))).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(parts), pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, lower])],
                names=["part", "numbers"])

        held: list[np.ndarray] = []
        for batch in batches:
            for _, block in blocks(batch.column(0).to_pylist()):
                words = Words(block)
                if len(words.numbers):
                    held += [at[inside].astype(np.uint32) for inside, at in words.runs(bits)]
                if sum(map(len, held)) >= RUNS_AT_ONCE:
                    yield sent()
                    held.clear()
        yield sent()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.bincount(np.frombuffer(numbers.as_buffer(), dtype=np.uint16), minlength=PART)
                sums[part] = np.minimum(sums.get(part, 0) + own, least).astype(np.uint32)
        for part, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([np.packbits(total >= least, bitorder="little").tobytes()])],
                names=["part", "reached"])

    found = np.zeros(((2 << bits) // PART, PART // 8), dtype=np.uint8)
    for part, reached in (texts.mapInArrow(count, "part bigint, numbers binary").repartition("part")
                          .mapInArrow(add, "part bigint, reached binary").toLocalIterator()):
        found[part] = np.frombuffer(reached, dtype=np.uint8)
    return found.reshape(-1)


def windows(texts: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """How often each window starts: (lang, word1 to word4, n), with empty words at the end of short ones.

    ``texts`` has the columns text and lang; ``frequent`` has a bit for each counter of runs.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            for first, block in blocks(batch.column(0).to_pylist()):
                words = Words(block)
                if not len(words.numbers):
                    continue
                columns, before = [words.numbers], None
                for more, (inside, at) in enumerate(words.runs(bits), 1):
                    wanted = inside & (frequent[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                    if before is not None:
                        # Both shorter runs in it are frequent too.
                        wanted &= before & np.append(before[1:], False)
                    columns.append(np.where(wanted, np.roll(words.numbers, -more), -1).astype(np.int32))
                    before = wanted
                counted = pa.table([languages.indices.take(pa.array(words.texts + first)), *columns],
                                   names=["lang", *WINDOW]).group_by(["lang", *WINDOW]).aggregate([([], "count_all")])
                texts_of = lambda numbers: words.different.take(
                    pc.if_else(pc.less(numbers, 0), None, numbers)).fill_null("")
                made = pa.table([languages.dictionary.take(counted["lang"].combine_chunks()),
                                 *(texts_of(counted[name].combine_chunks()) for name in WINDOW),
                                 counted["count_all"]], names=["lang", *WINDOW, "n"])
                yield from made.to_batches(max_chunksize=100 * ROWS_AT_ONCE)

    schema = ", ".join(["lang string", *(f"{name} string" for name in WINDOW), "n bigint"])
    return texts.mapInArrow(cut, schema).groupBy("lang", *WINDOW).agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """(lang, words, n) of all phrases of up to four words that occur ``least`` times.

    The number of all words of a language stands beside an empty phrase.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).filter("text is not null")
    bits = _counter_bits(texts)
    longest = windows(texts, _frequent_runs(texts.select("text"), least, bits), bits)
    # Of the columns, the rolled up ones are null; those beyond the end of a short window are empty.
    kept = F.size(F.array_compact(F.array(*WINDOW)))
    return (longest.rollup("lang", *WINDOW).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled_up"))
            .filter(F.col("rolled_up") < (2 << LONGEST) - 1)
            .filter((kept == 0) | (F.col("n") >= least) & (F.element_at(F.array(F.lit(""), *WINDOW), kept + 1) != ""))
            .select("lang", F.array_compact(F.array(*WINDOW)).alias("words"), "n"))


def _times(count: Column, factor: int) -> Column:
    """An exact product, which may not fit into 64 bits."""
    return count.cast("decimal(20,0)") * F.lit(factor).cast("decimal(10,0)")


def collocations(documents: DataFrame, least: int = 30, share_of_longer: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    A phrase that occurs ``least`` times is cut after each of its words; its score is
    2,000,000 * n / (first + rest) of the cut that gives the least, where n, first and rest count the
    phrase and both parts (1,000,000: neither part ever occurs alone).  A phrase gives way to a longer one around it
    that occurs at least ``share_of_longer`` percent as often.

    ASCII letters are compared in lower case; phrases don't cross punctuation marks or lines.  Null and empty texts hold no words, documents without
    language form the language ``und``, and repeated rows count each time.
    """
    counts = written(phrase_counts(documents, least), "phrases")
    totals = counts.filter(F.size("words") == 0).select("lang", F.col("n").alias("n_words"))
    phrases = counts.filter(F.size("words") > 1)
    part = lambda name, out: counts.select("lang", F.col("words").alias(name), F.col("n").alias(out))
    scored = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
              .withColumns({"first": F.slice("words", 1, F.col("cut")),
                            "rest": F.slice("words", F.col("cut") + 1, F.size("words"))})
              .join(part("first", "n_first"), ["lang", "first"]).join(part("rest", "n_rest"), ["lang", "rest"])
              .withColumn("twice", _times(F.col("n"), 2_000_000))
              .withColumn("score", F.expr("twice div (cast(n_first as decimal(20,0)) + n_rest)"))
              .groupBy("lang", "words", "n").agg(F.min(F.struct("score", "cut", "n_first", "n_rest")).alias("least")))
    inner = (phrases.filter(F.size("words") > 2)
             .select("lang", F.col("n").alias("n_longer"), F.explode(F.flatten(F.transform(
                 F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
                     F.sequence(F.lit(1), F.size("words") - size + 1),
                     lambda start: F.slice("words", start, size))))).alias("words"))
             .groupBy("lang", "words").agg(F.max("n_longer").alias("n_longer")))
    own = (scored.join(inner, ["lang", "words"], "left")
           .filter(F.col("n_longer").isNull()
                   | (_times(F.col("n_longer"), 100) < _times(F.col("n"), share_of_longer)))
           .select("lang", F.array_join("words", " ").alias("phrase"), "n", "least.*"))
    best = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    ranked = lambda table, *keys: table.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("bigint")).filter(F.col("rank") <= most)
    return (ranked(ranked(own.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))), "lang", "part"), "lang")
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "n", "n_first", "n_rest", "n_words", "score", "cut"))
