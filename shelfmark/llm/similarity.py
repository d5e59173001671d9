"""Groups of documents whose word shingles overlap by at least a given share.

An exact similarity join in the metric space of Jaccard distance.  The pivots
are sets of a single shingle.  A document lies nearer than 1 to the pivots that
it contains, all at the same distance, so the rarest of them owns it: that is
its region.  By the triangle inequality, two documents within the allowed
distance are both near to most of each other's pivots.  Hence it is enough to
copy a document into the regions of its few rarest pivots to have every pair
meet in at least one region.  Pivots of about the same frequency are taken in
the order of their hashes.  As that order is random, a few dozen of them do what
otherwise takes a fifth of the document: the chance that a pair misses is below
2^-60, no more than that of two shingles with the same hash.

A region is joined recursively: a few documents are compared with all others
and then leave it, until what is left belongs together already.  The most
typical ones, with the fewest shingles of their own, go first, as the source of
many near copies resembles each of them.  A group of n near copies so costs about
n comparisons instead of n * n / 2.  Documents with equal shingle sets are one
class throughout and are never compared.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.rows import ROWS_AT_ONCE, add_columns, written
from shelfmark.llm.wordhash import SPACED_WORDS, blocks, windows, words
from shelfmark.operators.components import connected_components
from shelfmark.operators.sized import broadcast_if_small

SHINGLE_WORDS = 5

# Least share, in percent, of the joint shingles of two linked documents.
LEAST_PERCENT = 80

# Shingles known to be common, and how many documents hold each of them at least;
# they come last in the order of pivots.  The order affects the sizes of regions,
# never the result.
COMMON_SHINGLES = 1_000_000
COMMON_DOCUMENTS = 8

# A pair of similar documents may share no region with a chance of 2^-MISS_BITS.
MISS_BITS = 60

# Parts of a document's sketch, of 4 bits each, and how many may differ between similar documents.
# Each differs with a chance of at most 0.2, so more do with one below 2^-MISS_BITS.  With more parts
# than most documents have shingles, few differences hide behind each other.
SKETCH_PARTS, MOST_DIFFERENT = 1024, 327

# Documents of a region that are compared with all others in the first and in the
# second round; each later round takes twice as many as the one before.
FIRST_HEADS, LATER_HEADS = 1, 64

# First shingles of a document, by hash, where it meets likely copies before the join begins.
COPY_SHINGLES = 4

_HELD_SHINGLES = 1 << 21


def _sets(texts: list, size: int):
    """(row, sorted distinct shingle hashes) of every text."""
    for first, block in blocks(texts):
        runs = windows(words(block, SPACED_WORDS), size)
        for i in range(len(block)):
            yield first + i, np.unique(runs.hashes[runs.bounds[i]:runs.bounds[i + 1]])


def common_shingles(documents: DataFrame, size: int = SHINGLE_WORDS,
                    most: int = COMMON_SHINGLES) -> pa.Table:
    """(shingle, n) of at most ``most`` shingles that many documents hold, by shingle.

    A task reports those that it sees more than once, with their number.
    """
    def count(batches):
        held, total = [], 0

        def repeated():
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            keep = n > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(shingles[keep].view(np.int64)), pa.array(n[keep])], ["shingle", "n"])

        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                texts = batch.column(0).slice(first, ROWS_AT_ONCE).to_pylist()
                for _, shingles in _sets(texts, size):
                    held.append(shingles)
                    total += len(shingles)
                    if total >= _HELD_SHINGLES:
                        yield repeated()
                        held, total = [], 0
        if held:
            yield repeated()

    counts = written(documents.select("text").mapInArrow(count, "shingle bigint, n bigint")
                     .groupBy("shingle").agg(F.sum("n").alias("n")), "common-shingles")
    least, total = 0, 0
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("many")).orderBy(F.desc("n")).collect():
        total += row["many"]
        if total > most or row["n"] < COMMON_DOCUMENTS:
            break
        least = row["n"]
    return counts.filter(F.col("n") >= least if least else F.lit(False)).toArrow().sort_by("shingle")


def _key(shingles: np.ndarray) -> int:
    """One number for a set of shingles, the same for equal sets."""
    spread = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return int(np.add.reduce(spread ^ (spread >> np.uint64(32)), dtype=np.uint64).view(np.int64))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Four bits of the smallest shingle in each of SKETCH_PARTS ranges of hashes, as 64-bit numbers.

    First come the lowest bits of all ranges, then the next ones.
    """
    wide = np.uint64(2**64 // SKETCH_PARTS)
    ranges = np.arange(SKETCH_PARTS, dtype=np.uint64)
    first = shingles[np.minimum(np.searchsorted(shingles, ranges * wide), len(shingles) - 1)]
    parts = np.where(first // wide == ranges, first, np.uint64(0))
    return np.packbits([parts >> np.uint64(bit) & np.uint64(1) == 1 for bit in range(4)]).view(np.int64)


def _pivot_count(levels: np.ndarray, missing: int) -> int:
    """How many first shingles a document needs to meet any other that lacks ``missing`` of them.

    ``levels`` are the ascending frequencies of its shingles; those of one level
    are in random order.  One shingle more than can be missing is always enough.
    In the level that holds it, each further shingle is missing with a chance of
    at most the share of that level that can be.
    """
    if not missing:
        return 1
    start, end = np.searchsorted(levels, levels[missing]), np.searchsorted(levels, levels[missing], "right")
    if start == missing:
        return missing + 1
    chance = (missing - start) / (end - start)
    return int(min(missing + 1, start + math.ceil(-MISS_BITS / math.log2(chance))))


def with_pivots(documents: DataFrame, size: int = SHINGLE_WORDS,
                percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, class, pivots, own, sketch, first): the regions into which each document goes.

    ``own`` counts the shingles not known to be common.  Documents with equal
    shingle sets share their class; where a task meets one again, it leaves out
    the last four columns.  ``first`` holds the shingles with the smallest hashes.
    """
    common = common_shingles(documents, size)
    shared = documents.sparkSession.sparkContext.broadcast(
        (common["shingle"].to_numpy(), np.log2(common["n"].to_numpy()).astype(np.int64)))

    seen: set[int] = set()  # each task fills its own copy

    def place(texts):
        known, known_levels = shared.value
        counts, classes, pivots, rare, sketches, smallest = [], [], [], [], [], []
        for _, shingles in _sets(texts.to_pylist(), size):
            n = len(shingles)
            counts.append(n)
            classes.append(_key(shingles) if n else None)
            if not n or classes[-1] in seen:
                for column in (pivots, rare, sketches, smallest):
                    column.append(None)
                continue
            seen.add(classes[-1])
            own, levels = shingles.view(np.int64), np.zeros(n, dtype=np.int64)
            smallest.append(own[:COPY_SHINGLES])
            if len(known):
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                levels = np.where(known[at] == own, known_levels[at], 0)
                order = np.argsort(levels, kind="stable")
                own, levels = own[order], levels[order]
            pivots.append(own[:_pivot_count(levels, n - -(-percent * n // 100))])
            rare.append(int(np.searchsorted(levels, 1)))
            sketches.append(_sketch(shingles))
        return [pa.array(counts, pa.int64()), pa.array(classes, pa.int64()),
                pa.array(pivots, pa.list_(pa.int64())), pa.array(rare, pa.int64()),
                pa.array(sketches, pa.list_(pa.int64())), pa.array(smallest, pa.list_(pa.int64()))]

    return written(add_columns(documents.select("doc_id", "text"), ["text"],
                               "n_shingles bigint, class bigint, pivots array<bigint>, own bigint, "
                               "sketch array<bigint>, first array<bigint>", place, spent=["text"]),
                   "shingle-pivots")


def _class_texts(documents: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """(class, packed): a compressed text of each of the given classes."""
    seen: set[int] = set()  # each task fills its own copy

    def pack(texts):
        rows, small = texts.to_pylist(), zstandard.ZstdCompressor(level=1)
        found, packed = [None] * len(rows), [None] * len(rows)
        for i, shingles in _sets(rows, size):
            if len(shingles) and (key := _key(shingles)) not in seen:
                seen.add(key)
                found[i], packed[i] = key, small.compress(rows[i].encode("utf-8", "surrogatepass"))
        return [pa.array(found, pa.int64()), pa.array(packed, pa.binary())]

    texts = add_columns(documents.select("text"), ["text"], "class bigint, packed binary", pack, spent=["text"])
    return written(texts.join(broadcast_if_small(classes), "class", "left_semi").dropDuplicates(["class"]),
                   "class-texts")


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of classes whose texts have enough shingles in common."""
    held: dict[int, np.ndarray] = {}  # each task fills its own copy
    total = 0

    def shingles(key, packed):
        nonlocal total
        # One text at a time: a batch may hold thousands of long ones.
        if key not in held:
            ((_, found),) = _sets([zstandard.decompress(packed.as_py())], size)
            if total > _HELD_SHINGLES:
                held.clear()
                total = 0
            held[key] = found
            total += len(found)
        return held[key]

    def compare(a, b, left, right):
        out = []
        for a, b, left, right in zip(a.to_pylist(), b.to_pylist(), left, right):
            one, other = shingles(a, left), shingles(b, right)
            same = len(np.intersect1d(one, other, assume_unique=True))
            out.append(100 * same >= percent * (len(one) + len(other) - same))
        return [pa.array(out, pa.bool_())]

    joined = (pairs.join(texts.withColumnRenamed("class", "a").withColumnRenamed("packed", "left"), "a")
              .join(texts.withColumnRenamed("class", "b").withColumnRenamed("packed", "right"), "b"))
    return (add_columns(joined, ["a", "b", "left", "right"], "linked boolean", compare, spent=["left", "right"])
            .filter("linked").select(*pairs.columns))


def _may_be_similar(percent: int) -> Column:
    """Whether two sets of shingles, (n_shingles, sketch) and (a_n, a_sketch), can be similar enough.

    Parts of the sketches that differ need a shingle that only one set has.  How many of those similar sets
    may have follows from their sizes.
    """
    wide = SKETCH_PARTS // 64  # numbers that hold one bit of every part

    def different(i: int) -> Column:
        return F.bit_count(reduce(Column.bitwiseOR, (
            F.col("sketch")[k].bitwiseXOR(F.col("a_sketch")[k]) for k in range(i, 4 * wide, wide))))

    either = lambda x, y: F.zip_with(x, y, Column.bitwiseOR)
    bits = [F.zip_with(F.slice("sketch", k, wide), F.slice("a_sketch", k, wide), Column.bitwiseXOR)
            for k in range(1, 4 * wide, wide)]
    all_different = F.aggregate(reduce(either, bits), F.lit(0), lambda total, x: total + F.bit_count(x))
    most = F.least(F.lit(MOST_DIFFERENT), (F.col("a_n") + F.col("n_shingles")) * (100 - percent) / (100 + percent))
    # Most pairs differ too much in the first parts already, which are compared much faster.
    return ((100 * F.least("a_n", "n_shingles") >= percent * F.greatest("a_n", "n_shingles"))
            & (sum(different(i) for i in range(4)) <= most) & (all_different <= most))


def _copy_links(documents: DataFrame, placed: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) between likely copies, and the groups (class, group) that they form.

    Near copies have most shingles in common, so one of those with the smallest hashes too.  There each
    document is compared with the most typical one.  What this misses is left to the join.
    """
    classes = placed.filter("pivots is not null").dropDuplicates(["class"])
    about = classes.select("class", "own", F.explode("first").alias("shingle"))
    heads = about.groupBy("shingle").agg(F.min(F.struct("own", F.col("class").alias("a"))).alias("head"))
    met = (about.join(heads.select("shingle", "head.a"), "shingle").filter(F.col("class") != F.col("a"))
           .select("class", "a").distinct())
    sketches = classes.select("class", "sketch", "n_shingles")
    pairs = written(met.join(sketches, "class").join(sketches.toDF("a", "a_sketch", "a_n"), "a")
                    .filter(_may_be_similar(percent))
                    .groupBy(F.col("class").alias("b")).agg(F.min("a").alias("a")), "copy-pairs")
    texts = _class_texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), size)
    links = written(_linked(pairs, texts, size, percent), "copy-links").select("a", "b")
    return links, written(connected_components(links, "a", "b").select(
        F.col("node").alias("class"), F.col("root").alias("group")), "copy-groups")


def class_links(documents: DataFrame, placed: DataFrame, size: int = SHINGLE_WORDS,
                percent: int = LEAST_PERCENT) -> DataFrame:
    """(a, b): links that connect all classes which similar documents connect."""
    regions = placed.select(F.explode("pivots").alias("pivot"), "class", "n_shingles")
    links, groups = _copy_links(documents, placed, size, percent)
    # Only regions in which several groups meet are left to join.
    regions = regions.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    # Near copies share most of their pivots: of regions with the same documents one is enough.
    mark = lambda salt: F.sum(F.shiftrightunsigned(F.xxhash64("class", F.lit(salt)), 24))
    shared = (regions.groupBy("pivot")
              .agg(F.min("class").alias("low"), F.max("class").alias("high"),
                   (F.min("group") < F.max("group")).alias("open"), mark(1).alias("first_mark"), mark(2).alias("second_mark"))
              .filter("open").groupBy("low", "high", "first_mark", "second_mark")
              .agg(F.min("pivot").alias("pivot")).select("pivot"))
    about = placed.filter("pivots is not null").select("class", "own").dropDuplicates(["class"])
    members = written(regions.join(shared, "pivot").dropDuplicates(["pivot", "class"])
                      .join(about, "class"), "regions")
    classes = members.select("class").distinct()
    texts = _class_texts(documents, classes, size)
    # Sketches are long; they go only where pairs are compared.
    sketches = written(placed.filter("pivots is not null").select("class", "sketch")
                       .join(broadcast_if_small(classes), "class", "left_semi").dropDuplicates(["class"]), "sketches")
    turn = 0
    while True:
        ordered = members
        if turn > 1:  # What typical documents did not join is the smaller part: finish it first.
            sizes = members.groupBy("pivot", "group").agg(F.count(F.lit(1)).alias("many"))
            ordered = members.join(sizes, ["pivot", "group"])
        order = Window.partitionBy("pivot").orderBy(*["many"][:turn > 1], "own", "class")
        first = (ordered.withColumn("place", F.row_number().over(order))
                 .filter(F.col("place") <= (LATER_HEADS << turn - 1 if turn else FIRST_HEADS))
                 .select("pivot", F.col("class").alias("a"), F.col("group").alias("a_group"),
                         F.col("n_shingles").alias("a_n")))
        heads = first.join(sketches.select(F.col("class").alias("a"), F.col("sketch").alias("a_sketch")), "a")
        pairs = written(
            members.join(sketches, "class").join(heads, "pivot")
            .filter((F.col("group") != F.col("a_group")) & _may_be_similar(percent))
            .select(F.least("a", "class").alias("a"), F.greatest("a", "class").alias("b"),
                    F.least("a_group", "group").alias("low"), F.greatest("a_group", "group").alias("high"))
            .distinct(), "pairs")
        found = written(_linked(pairs, texts, size, percent), "links")
        links = links.unionByName(found.select("a", "b"))
        # Groups with a link between them become one, so that later rounds skip their pairs.
        near = (found.select(F.col("low").alias("group"), F.col("high").alias("near"))
                .unionByName(found.select(F.col("high").alias("group"), F.col("low").alias("near")))
                .groupBy("group").agg(F.min("near").alias("near")))
        further = near.select(F.col("group").alias("near"), F.col("near").alias("far"))
        joined = written(near.join(further, "near", "left")
                         .select("group", F.least("group", "near", "far").alias("joined")), "joined")
        left = (members.join(first.select("pivot", F.col("a").alias("class")), ["pivot", "class"], "left_anti")
                .join(broadcast_if_small(joined), "group", "left")
                .withColumn("group", F.coalesce("joined", "group")).drop("joined"))
        open_regions = (left.groupBy("pivot").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                        .filter("low < high").select("pivot"))
        members = written(left.join(open_regions, "pivot", "left_semi")
                          .select(*members.columns), "regions")
        turn += 1
        if members.isEmpty():
            return links


def similar_groups(documents: DataFrame, size: int = SHINGLE_WORDS,
                   percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row for each document.

    Shingles are ``size`` consecutive words without regard to the case of A-Z;
    a shorter text is one shingle.  ``component_id`` is the smallest doc_id that
    can be reached by links between similar documents.  Null texts and texts
    without words have no shingles and stay alone.  Rows with equal ids are
    separate documents; a null id never names a component that has others.
    """
    placed = with_pivots(documents, size, percent)
    groups = connected_components(class_links(documents, placed, size, percent), "a", "b")
    joined = (placed.select("doc_id", "n_shingles", "class")
              .join(groups.select(F.col("node").alias("class"), "root"), "class", "left")
              .withColumn("root", F.coalesce("root", "class")))
    least = joined.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with only the smallest id of each group of similar ones.

    Of rows that repeat that id, one stays.
    """
    first = (similar_groups(documents).filter("component_id = doc_id or doc_id is null")
             .select("doc_id", "n_shingles").distinct())
    rows = documents.select(F.struct("*").alias("row"), "doc_id")
    kept = rows.join(first.filter("doc_id is not null").select("doc_id").distinct(),
                     "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(rows.filter("doc_id is null")).select("row.*")
