"""Text quality as the surprise of a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over pairs of words.  Spark
counts the pairs of all trusted texts in shards; the counts grow with the texts
and are joined by pair, never held whole.  Only the commonest pairs, a fixed number, are
known to every task.  The commonest words form the vocabulary;
all others are spelled: a second model of the same kind, over runs of three characters
in 64 classes, gives the chance of every spelling in each language, and that of what
stands between words.

A text must not be scored by what it taught itself.  So all texts are split into
halves by their hash, and each half is scored by the words of the other.

A document is rejected when its perplexity exceeds a quantile of the trusted
documents of its language.  Fluent text can still be toxic; so a document is also
rejected for its toxic words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import wordhash
from shelfmark.llm.rows import ROWS_AT_ONCE, written
from shelfmark.llm.toxicity import toxic_texts
from shelfmark.operators.sized import broadcast_if_small

CLASSES = 64
ORDER = 3
ALL_LANGUAGES = "*"

# Share of trusted documents whose perplexity lies below their language's limit,
# and how far above it a document must lie to be rejected.
QUANTILE = 0.99
MARGIN = 1.25

# A text counts as if this many characters of its language's average surprise came before it,
# so that a handful of rare words does not condemn a short text.
PRIOR_CHARS = 200

# Characters scored together.
_BLOCK = 1 << 18

# Numbers of words.  0 is the border of a text, the last one any word that isn't among the commonest.
VOCABULARY = 1 << 16
UNKNOWN = VOCABULARY - 1

# Counts of pairs that one task holds in memory, characters of the texts that it looks up, and the
# tasks that share those of a half at least.
PAIRS_PER_PART, CHARS_PER_PART, LEAST_PARTS = 2_000_000, 1 << 24, 4

# The commonest pairs of words, at most so many, are known to every task; only the others are looked up in parts.
COMMON_PAIRS = 1 << 20

# Pairs that are dealt out to the parts together: so many, or more if each part would get only a few.
_DEALT_PAIRS, _DEALT_TO_EACH = 1 << 19, 1 << 11

# Pairs that one task counts before it passes them on.
_HELD_PAIRS = 1 << 20

# One number for each text of a language; its last bit is the half to which the text belongs.
TEXT_KEY = "xxhash64(text, lang) AS text_key"

_ASCII = np.full(128, 43, dtype=np.int64)
_ASCII[ord("a"):ord("z") + 1] = np.arange(1, 27)
_ASCII[ord("A"):ord("Z") + 1] = 27
_ASCII[ord("0"):ord("9") + 1] = 28
_ASCII[[ord(x) for x in " \t"]] = 29
_ASCII[[ord(x) for x in "\n\r"]] = 0
for _k, _sign in enumerate(".,;:'\"-()!?/|"):
    _ASCII[ord(_sign)] = 30 + _k


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of every run of three characters, and where each text's runs begin.

    A text has one run for each character; line breaks come before the first.
    """
    lengths = np.array([len(text) for text in texts])
    points = np.frombuffer("\n\n".join(["", *texts]).encode("utf-32-le", "surrogatepass"),
                           dtype=np.uint32)
    codes = np.where(points < 128, _ASCII[np.minimum(points, 127)], 44 + points % 20)
    runs = (codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    keep = np.repeat(2 * np.arange(len(texts)), lengths) + np.arange(starts[-1])
    return runs[keep], starts


def _by_language(texts: pa.Array, langs: pa.Array):
    """(language, row numbers, texts) for blocks of rows that have text."""
    rows: dict[str, list] = {}
    for i, (text, lang) in enumerate(zip(texts.to_pylist(), langs.to_pylist())):
        if text:
            rows.setdefault(lang or ALL_LANGUAGES, []).append((i, text))
    for lang, own in rows.items():
        block, size = [], 0
        for row in own:
            block.append(row)
            size += len(row[1])
            if size >= _BLOCK:
                yield lang, [i for i, _ in block], [text for _, text in block]
                block, size = [], 0
        if block:
            yield lang, [i for i, _ in block], [text for _, text in block]


def run_counts(trusted: DataFrame) -> DataFrame:
    """(lang, run, n): how often each run of characters occurs in the trusted texts."""
    def count(batches):
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for lang, _, texts in _by_language(*batch.columns):
                counts = np.bincount(_runs(texts)[0], minlength=CLASSES**ORDER)
                for name in {lang, ALL_LANGUAGES}:
                    totals[name] = totals.get(name, 0) + counts
            for lang, counts in totals.items():
                runs = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(runs)), pa.array(runs), pa.array(counts[runs])],
                    names=["lang", "run", "n"])

    return (trusted.select("text", "lang").mapInArrow(count, "lang string, run bigint, n bigint")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def _discounts() -> list[Column]:
    """What modified Kneser-Ney smoothing takes off counts ``n`` of 1, of 2, and of 3 or more.

    It follows from how many counts are 1, 2, 3 and 4.
    """
    ones, twos, threes, fours = (F.count_if(F.col("n") == k) + F.lit(0.5) for k in (1, 2, 3, 4))
    y = ones / (ones + 2 * twos)
    return [F.greatest(F.lit(0.1), 1 - 2 * y * twos / ones).alias("d1"),
            F.greatest(F.lit(0.1), F.least(F.lit(1.9), 2 - 3 * y * threes / twos)).alias("d2"),
            F.greatest(F.lit(0.1), F.least(F.lit(2.9), 3 - 4 * y * fours / threes)).alias("d3")]


def discounted(counts: DataFrame, *kinds: str) -> DataFrame:
    """``counts`` with ``taken``: what smoothing takes off each count ``n`` among those of its kind."""
    taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")) \
        .otherwise(F.col("d3"))
    return (counts.join(F.broadcast(counts.groupBy(*kinds).agg(*_discounts())), [*kinds])
            .withColumn("taken", taken).drop("d1", "d2", "d3"))


def shares(counts: DataFrame) -> DataFrame:
    """(lang, chars, run, share, spare): the parts of each run's probability.

    ``share`` is the run's discounted count over that of its context, ``spare``
    the weight that the context leaves to the run without its first character.
    Shorter runs are counted by the number of different characters before them.
    """
    levels = counts.select("lang", F.lit(ORDER).alias("chars"), "run", "n")
    level = levels
    for chars in range(ORDER - 1, 0, -1):
        level = (level.groupBy("lang", (F.col("run") % CLASSES**chars).alias("run"))
                 .agg(F.count(F.lit(1)).alias("n"))
                 .select("lang", F.lit(chars).alias("chars"), "run", "n"))
        levels = levels.unionByName(level)

    cut = (discounted(levels, "lang", "chars")
           .withColumn("context", F.floor(F.col("run") / CLASSES)))
    contexts = cut.groupBy("lang", "chars", "context").agg(
        F.sum("n").alias("total"), F.sum("taken").alias("all_taken"))
    return cut.join(contexts, ["lang", "chars", "context"]).select(
        "lang", "chars", "run", ((F.col("n") - F.col("taken")) / F.col("total")).alias("share"),
        (F.col("all_taken") / F.col("total")).alias("spare"))


class Model(NamedTuple):
    """The surprise in bits of every run of characters, and its average in trusted text."""

    surprise: np.ndarray
    average: float


def train(trusted: DataFrame) -> dict[str, Model]:
    """The model of each language, and that of all languages together."""
    counts = written(run_counts(trusted), "run-counts")
    table = shares(counts).toArrow()
    seen = counts.toArrow()
    langs, chars, runs, share, spare = (
        table[name].to_numpy() for name in ("lang", "chars", "run", "share", "spare"))
    models = {}
    for lang in np.unique(langs.astype(str)):
        chance = np.full(1, 1 / CLASSES)
        for k in range(1, ORDER + 1):
            own = (langs == lang) & (chars == k)
            left = np.ones(CLASSES**(k - 1))
            left[runs[own] // CLASSES] = spare[own]
            shorter = np.tile(chance, CLASSES) if k > 1 else np.repeat(chance, CLASSES)
            chance = np.repeat(left, CLASSES) * shorter
            chance[runs[own]] += share[own]
        own = seen.filter(pc.equal(seen["lang"], str(lang)))
        surprise = -np.log2(chance)
        models[str(lang)] = Model(surprise.astype(np.float32), float(np.average(
            surprise[own["run"].to_numpy()], weights=own["n"].to_numpy())))
    return models


class Words(NamedTuple):
    """What trusted texts tell of words; all but ``pairs`` by half and by word.

    ``hashes`` are those of the vocabulary, ascending; a word's number is its place there, from 1.
    ``taken`` is what smoothing took off the counts of all pairs with this first word, ``spare`` its
    share of them, and ``chance`` the word's own probability.  ``discounts`` are those of pairs.
    ``pairs`` (pair, n) has the counts of all pairs; a pair is its half and its two words in one number.
    Pairs with a count of ``common`` or more are few enough for every task to hold.
    """

    hashes: np.ndarray
    taken: np.ndarray
    spare: np.ndarray
    chance: np.ndarray
    discounts: np.ndarray
    pairs: DataFrame
    common: int


def _word_hashes(texts: list[str]) -> wordhash.Runs:
    return wordhash.words([text.encode("utf-8", "surrogatepass") for text in texts], wordhash.PLAIN_WORDS)


def _pairs(texts: list[str], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of words of all texts, and how many each text has.

    Word 0 stands before the first and after the last word of a text.
    """
    hashes, bounds = _word_hashes(texts)
    numbers = np.full(len(hashes), UNKNOWN)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        numbers = np.where(vocabulary[at] == hashes, at + 1, UNKNOWN)
    line = np.append(np.insert(numbers, bounds[:-1], 0), 0)
    return line[:-1] * VOCABULARY + line[1:], np.diff(bounds) + 1


def _text_blocks(batches):
    """(language, text keys, texts) for blocks of rows that have text, from (text, lang, text_key)."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            texts, langs, keys = batch.slice(first, ROWS_AT_ONCE).columns
            for lang, rows, own in _by_language(texts, langs):
                yield lang, keys.to_numpy()[rows], own


def _vocabulary(trusted: DataFrame) -> np.ndarray:
    """The hashes of the commonest words, ascending."""
    def count(batches):
        for _, _, texts in _text_blocks(batches):
            words, n = np.unique(_word_hashes(texts).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    common = (trusted.selectExpr("text", "lang", TEXT_KEY).mapInArrow(count, "word bigint, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(UNKNOWN - 1))
    return np.sort(common.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def pair_counts(trusted: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(pair, n): how often each pair of words occurs in the trusted texts of each half."""
    shared = trusted.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(held):
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    def count(batches):
        held, total = [], 0
        for _, keys, texts in _text_blocks(batches):
            pairs, sizes = _pairs(texts, shared.value)
            held.append(pairs + np.repeat(keys & 1, sizes) * VOCABULARY**2)
            total += len(pairs)
            if total >= _HELD_PAIRS:
                yield counted(held)
                held, total = [], 0
        if held:
            yield counted(held)

    return (trusted.selectExpr("text", "lang", TEXT_KEY).mapInArrow(count, "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def train_words(trusted: DataFrame) -> Words:
    """The model of word pairs.  Single words count by the number of different words before them."""
    vocabulary = _vocabulary(trusted)
    counts = written(pair_counts(trusted, vocabulary), "pair-counts")
    half = F.floor(F.col("pair") / VOCABULARY**2)
    levels = counts.groupBy(half.alias("half")).agg(*_discounts())
    discounts = np.zeros((2, 3))
    for row in levels.collect():
        discounts[row["half"]] = row["d1"], row["d2"], row["d3"]
    firsts = counts.groupBy(F.floor(F.col("pair") / VOCABULARY).alias("word")).agg(
        F.sum("n").alias("total"), *(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2)),
        F.count_if(F.col("n") > 2).alias("n3")).toArrow()
    seconds = counts.groupBy((half * VOCABULARY + F.col("pair") % VOCABULARY).alias("word")).agg(
        F.count(F.lit(1)).alias("n"))
    single = discounted(seconds.withColumn("half", F.floor(F.col("word") / VOCABULARY)), "half").toArrow()

    taken, spare, chance = np.zeros(2 * VOCABULARY), np.ones(2 * VOCABULARY), np.zeros(2 * VOCABULARY)
    words = firsts["word"].to_numpy()
    taken[words] = sum(discounts[words // VOCABULARY, k] * firsts[f"n{k + 1}"].to_numpy() for k in range(3))
    spare[words] = taken[words] / firsts["total"].to_numpy()
    words, n, off = (single[name].to_numpy() for name in ("word", "n", "taken"))
    chance[words] = n - off
    for k in (0, 1):
        # What was taken off all words goes to unknown ones, which are then spelled.
        own = slice(k * VOCABULARY, (k + 1) * VOCABULARY)
        chance[own][UNKNOWN] += off[words // VOCABULARY == k].sum()
        chance[own] = chance[own] / chance[own].sum() if chance[own].any() else 1
    return Words(vocabulary, taken, spare, chance, discounts, counts, _least_common(counts))


def _least_common(counts: DataFrame) -> int:
    """The least count that no more than ``COMMON_PAIRS`` pairs reach."""
    least, reached = 1 << 62, 0
    for n, pairs in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        reached += pairs
        if reached > COMMON_PAIRS:
            break
        least = n
    return least


def _gains(known: Words, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The bits that each pair takes off the surprise of its second word, from the counts ``n``."""
    half = pairs // VOCABULARY**2
    left = n - known.discounts[half, np.minimum(n, 3) - 1]
    return np.log2(1 + left / known.taken[pairs // VOCABULARY]
                   / known.chance[half * VOCABULARY + pairs % VOCABULARY]).astype(np.float32)


def _found(table: tuple[np.ndarray, np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """The gain of each pair in the ascending ``table`` (pairs, gains), or NaN."""
    if not len(table[0]):
        return np.full(len(pairs), np.nan)
    # Ascending numbers are found much faster.
    wanted, places = np.unique(pairs, return_inverse=True)
    at = np.minimum(np.searchsorted(table[0], wanted), len(table[0]) - 1)
    return np.where(table[0][at] == wanted, table[1][at], np.nan).astype(np.float64)[places]


def _without_pairs(documents: DataFrame, models: dict[str, Model], known: Words) -> DataFrame:
    """(text_key, bits, chars): the surprise of each text if no two of its words were known to follow each other.

    Texts in a language without trusted text are spelled by the common model.
    """
    shared = documents.sparkSession.sparkContext.broadcast((models, known._replace(pairs=None)))

    def score(batches):
        spelling, words = shared.value
        for lang, keys, texts in _text_blocks(batches):
            model = spelling.get(lang, spelling.get(ALL_LANGUAGES))
            if model is None:
                continue
            runs, starts = _runs(texts)
            points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            inside = (points >= 128) | (wordhash.PLAIN_WORDS[np.minimum(points, 127)] != 0)
            before = np.append(False, inside[:-1])
            before[starts[:-1]] = False
            word = np.cumsum(inside & ~before)  # the word to which a character belongs, from 1

            pairs, sizes = _pairs(texts, words.hashes)
            ends = np.cumsum(sizes)
            second = pairs % VOCABULARY
            # Characters between words, and those of unknown words, are spelled.
            unknown = np.append(False, second[second != 0] == UNKNOWN)
            spelled = np.where(~inside | unknown[word], model.surprise[runs].astype(np.float64), 0)
            # Each half is scored by the words of the other.
            other = np.repeat(1 - (keys & 1), sizes) * VOCABULARY
            chance = words.chance[other + second]
            chance = np.where(chance > 0, chance, words.chance[other + UNKNOWN] / VOCABULARY)
            bits = -np.log2(words.spare[other + pairs // VOCABULARY] * chance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.add.reduceat(spelled, starts[:-1])
                                          + np.add.reduceat(bits, ends - sizes)),
                 pa.array(np.diff(starts).astype(np.float64))], names=["text_key", "bits", "chars"])

    return documents.selectExpr("text", "lang", TEXT_KEY).mapInArrow(
        score, "text_key bigint, bits double, chars double")


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers compressed, bytes of the same rank together."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _of_pairs(documents: DataFrame, known: Words) -> DataFrame:
    """(text_key, bits, chars): what pairs of words that are known to follow each other take off the surprise.

    Every task knows the commonest pairs.  The other pairs of many texts, a batch, travel together to the
    parts of the counts that have them.  There are as many parts as the counts or the texts need, whichever
    are more.  A part answers a batch in one row, and the answers to a batch are added up together; so what
    travels grows with the pairs, however many parts a text's pairs are spread over.
    """
    rest = known.pairs.filter(F.col("n") < known.common)
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, -(-rest.count() // (2 * PAIRS_PER_PART)),
                -(-chars // (2 * CHARS_PER_PART)))  # of each half
    dealt = max(_DEALT_PAIRS, 2 * parts * _DEALT_TO_EACH)
    common = known.pairs.filter(F.col("n") >= known.common).orderBy("pair").toArrow()
    pairs, n = (common[name].to_numpy() for name in ("pair", "n"))
    known = known._replace(pairs=None)
    shared = documents.sparkSession.sparkContext.broadcast((known, (pairs, _gains(known, pairs, n))))
    # Counts have no batch.  The row without pairs has the keys of a batch's texts, and what common pairs take off.
    schema = "part int, batch bigint, pairs binary, sizes binary, numbers binary"

    def split(pairs, halves):
        """(part, places of its pairs) for every part."""
        spread = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        spread = spread % parts * 2 + halves
        order = np.argsort(spread, kind="stable")
        bounds = np.searchsorted(spread[order], np.arange(2 * parts + 1))
        for part in np.flatnonzero(np.diff(bounds)):
            yield int(part), order[bounds[part]:bounds[part + 1]]

    def row(part, batch, *packed):
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([batch], pa.int64()),
             *(pa.array([None if x is None else _packed(x)], pa.binary()) for x in packed)],
            names=["part", "batch", "pairs", "sizes", "numbers"])

    def together(rows):
        """The arrays of consecutive rows joined, as soon as the first ones have enough pairs."""
        held, total = [], 0
        for row in rows:
            held.append(row)
            total += len(row[0])
            if total >= dealt:
                yield [np.concatenate(x) for x in zip(*held)]
                held, total = [], 0
        if held:
            yield [np.concatenate(x) for x in zip(*held)]

    def gains(batches):
        words, _ = shared.value
        for pairs, n in together([column.to_numpy() for column in batch.columns] for batch in batches):
            half, own = np.divmod(pairs, VOCABULARY**2)
            gain = _gains(words, pairs, n)
            for part, at in split(own, half):
                yield row(part, None, own[at].astype(np.uint32), None, gain[at])

    def uncommon(batches):
        """(pairs to look up, how many each text has, text keys, what common pairs take off)."""
        words, table = shared.value
        for _, keys, texts in _text_blocks(batches):
            pairs, sizes = _pairs(texts, words.hashes)
            text = np.repeat(np.arange(len(keys)), sizes)
            # Each half is scored by the words of the other.
            gain = _found(table, pairs + (1 - (keys[text] & 1)) * VOCABULARY**2)
            left = np.isnan(gain)
            yield (pairs[left], np.bincount(text[left], minlength=len(keys)), keys,
                   np.bincount(text, np.where(left, 0, gain), len(keys)))

    def ask(batches):
        first = TaskContext.get().partitionId() << 32
        for batch, (pairs, sizes, keys, bits) in enumerate(together(uncommon(batches)), first):
            yield row(batch % (2 * parts), batch, None, bits, keys)
            text = np.repeat(np.arange(len(keys)), sizes)
            for part, at in split(pairs, 1 - (keys[text] & 1)):
                many = np.bincount(text[at], minlength=len(keys))
                yield row(part, batch, pairs[at].astype(np.uint32), many.astype(np.uint32), None)

    def answer(batches):
        part, held, table = None, [], None
        for rows in batches:
            for own, batch, pairs, sizes, numbers in zip(*(column.to_pylist() for column in rows.columns)):
                if own != part:
                    part, held, table = own, [], None
                if batch is None:
                    held.append((_unpacked(pairs, np.uint32), _unpacked(numbers, np.float32)))
                    continue
                if pairs is not None:
                    if table is None:
                        found, gain = (np.concatenate(x) for x in zip(*held)) if held else (np.zeros(0), np.zeros(0))
                        order = np.argsort(found)
                        held, table = [], (found[order], gain[order])
                    gain = np.nan_to_num(_found(table, _unpacked(pairs, np.uint32)))
                    many = _unpacked(sizes, np.uint32)
                    sizes = _packed(np.bincount(np.repeat(np.arange(len(many)), many), gain, len(many)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch]), pa.array([numbers], pa.binary()), pa.array([sizes], pa.binary())],
                    names=["batch", "keys", "bits"])

    def add_up(answers):
        keys = next(_unpacked(x, np.int64) for x in answers["keys"].to_pylist() if x is not None)
        bits = np.zeros(len(keys))
        for some in answers["bits"]:
            bits -= _unpacked(some.as_py(), np.float64)
        some = bits != 0
        return pa.table({"text_key": keys[some], "bits": bits[some], "chars": np.zeros(some.sum())})

    return (rest.mapInArrow(gains, schema)
            .unionByName(documents.selectExpr("text", "lang", TEXT_KEY).mapInArrow(ask, schema))
            .repartitionById(2 * parts, "part").sortWithinPartitions("part", "batch")
            .mapInArrow(answer, "batch bigint, keys binary, bits binary")
            .repartition(2 * parts, "batch").groupBy("batch")
            .applyInArrow(add_up, "text_key bigint, bits double, chars double"))


def surprises(documents: DataFrame, models: dict[str, Model], known: Words) -> DataFrame:
    """(text_key, bits, chars): how much each text that isn't empty surprises the model, and its length."""
    # Copies of a text add up to a multiple of its sums.
    copies = F.count_if(F.col("chars") > 0)
    return (_without_pairs(documents, models, known).unionByName(_of_pairs(documents, known))
            .groupBy("text_key").agg((F.sum("bits") / copies).alias("bits"), (F.sum("chars") / copies).alias("chars"))
            .filter("chars > 0"))


def _of_language(values: dict[str, float]) -> Column:
    """The value of the row's language, or else the common one."""
    out = F.lit(values.get(ALL_LANGUAGES)).cast("double")
    for lang, value in values.items():
        out = F.when(F.col("lang") == lang, F.lit(value)).otherwise(out)
    return out


def _judgements(documents: DataFrame, labels: DataFrame, quantile: float, margin: float) -> DataFrame:
    """(text_key, perplexity, perplexity_limit, keep) of every text."""
    ids = broadcast_if_small(labels.filter((F.col("quality") == 1)
                                           & (F.coalesce("toxic", F.lit(0)) == 0))
                             .select("doc_id").dropDuplicates())
    trusted = documents.select("doc_id", "text", "lang").join(ids, "doc_id", "left_semi")
    surprise = written(surprises(documents, train(trusted), train_words(trusted)), "surprise")

    known = F.coalesce("lang", F.lit(ALL_LANGUAGES))
    examples = (trusted.selectExpr(TEXT_KEY, "lang").join(surprise, "text_key")
                .withColumn("lang", F.explode(F.array_distinct(F.array(known, F.lit(ALL_LANGUAGES))))))
    averages = {row["lang"]: row["average"] for row in examples.groupBy("lang").agg(
        (F.sum("bits") / F.sum("chars")).alias("average")).toLocalIterator()}
    perplexity = F.round(F.pow(F.lit(2.0), (F.col("bits") + PRIOR_CHARS * _of_language(averages))
                               / (F.col("chars") + PRIOR_CHARS)), 9)
    limits = {row["lang"]: row["top"] * margin for row in examples.groupBy("lang").agg(
        F.percentile_approx(perplexity, quantile, 10000).alias("top")).toLocalIterator()}

    toxic = broadcast_if_small(toxic_texts(documents, labels).select(
        F.col("text_key").alias("toxic_key"), F.lit(True).alias("toxic_text")))
    fluent = F.coalesce(F.col("perplexity") <= F.col("perplexity_limit"), F.lit(True))
    return (documents.selectExpr(TEXT_KEY, "lang", "xxhash64(text) AS toxic_key").dropDuplicates(["text_key"])
            .join(surprise, "text_key", "left").join(toxic, "toxic_key", "left")
            .withColumn("perplexity", perplexity).withColumn("perplexity_limit", _of_language(limits))
            .select("text_key", "perplexity", "perplexity_limit",
                    (fluent & F.col("toxic_text").isNull()).alias("keep")))


def judged(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE,
           margin: float = MARGIN) -> DataFrame:
    """``documents`` with perplexity, its limit and the decision ``keep``.

    Documents labelled good and not toxic are trusted; all of them train the
    model and set the limits.  A language without trusted documents has the
    common limit.  Texts without perplexity or limit are kept.  Toxic texts are
    not, whatever their perplexity.
    """
    found = _judgements(documents, labels, quantile, margin)
    return (documents.drop(*found.columns).selectExpr("*", TEXT_KEY)
            .join(found, "text_key", "left").drop("text_key"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model does not reject, with their own columns."""
    rejected = broadcast_if_small(_judgements(documents, labels, QUANTILE, MARGIN).filter("NOT keep")
                                  .select(F.col("text_key").alias("rejected_key")))
    return documents.join(rejected, F.xxhash64("text", "lang") == rejected["rejected_key"], "left_anti")
