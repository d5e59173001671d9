"""Text that stands in more than one place, found by sorting the suffixes of all texts.

Suffixes with a common beginning are neighbours in sorted order.  A suffix is represented
by the digests of the pieces it begins with (its tokens), so that rows stay
short.  Spark samples splitters and partitions the suffixes by their leading tokens; each
partition is sorted by multikey quicksort and compared row by row, and the
partitions' first and last rows are compared across the boundaries.  A common
beginning may be split over many partitions.

Sorting the suffix at every byte would take many times the room of the texts.  A string
of the wanted length therefore belongs to an anchor, the place in it where a
hash of the next bytes is lowest, which depends on nothing but the string.  The first sort
holds one row for each anchor: its first token is text that all the anchor's strings
share, its second token everything they cover.  Where the first token is unique, so are the
strings; where both are shared, all strings are.  Only what is left, mostly
the ends of shared passages, is sorted string by string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.rows import ROWS_AT_ONCE, add_columns, written
from shelfmark.llm.wordhash import BLOCK_BYTES, blocks, digests

# Suffixes sorted in one task, about, and up to which size a table is sent to all tasks.
BUCKET_ROWS = 1 << 21
BROADCAST_BYTES = 64 << 20

# Ranges this short are sorted by numpy.
SMALL = 1 << 12

_HASH = np.random.default_rng(12).integers(0, 1 << 32, 256, dtype=np.uint32)
# Bytes hashed to choose an anchor, a power of two.
_CHOSEN_BY = 16

_KEY = ["doc_id", "text_key"]
_SUFFIX = "doc_id bigint, text_key int, token_1 bigint, token_2 bigint, first bigint, last bigint"
_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def multikey_order(keys: Sequence[np.ndarray]) -> np.ndarray:
    """The order of rows by their keys: quicksort into less, equal and greater, equal rows by the next key."""
    order = np.arange(len(keys[0]))
    ranges = [(0, len(order), 0)]
    while ranges:
        start, end, depth = ranges.pop()
        rows = order[start:end]
        if end - start <= SMALL:
            order[start:end] = rows[np.lexsort([key[rows] for key in reversed(keys[depth:])])]
            continue
        values = keys[depth][rows]
        pivot = np.sort(values[::len(values) // 9])[4]
        less, greater = values < pivot, values > pivot
        parts = rows[less], rows[~(less | greater)], rows[greater]
        order[start:end] = np.concatenate(parts)
        one, two = start + len(parts[0]), end - len(parts[2])
        ranges += [(start, one, depth), (two, end, depth)]
        if depth + 1 < len(keys):
            ranges.append((one, two, depth + 1))
    return order


def _lowest(data: np.ndarray, places: int) -> np.ndarray:
    """For each byte, at which of the next ``places`` bytes the hash of the text is lowest (the first such)."""
    rolled, reach = _HASH[data], 1
    while reach < _CHOSEN_BY:
        rolled = rolled[:-reach] * np.uint32(0x9E3779B1 + 2 * reach) + (rolled[reach:] ^ rolled[reach:] >> np.uint32(15))
        reach *= 2
    best = rolled.astype(np.uint64) << np.uint64(32) | np.arange(len(rolled), dtype=np.uint64)
    reach = 1
    while reach < places:
        step = min(reach, places - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(texts: Sequence[str | bytes | None], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, token_1, token_2, first, last) for the anchors of all strings of ``length`` bytes.

    The strings of an anchor start at the bytes from ``first`` to ``last``.
    """
    common = length * 5 // 8
    parts, source, offset = [], [], []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
        # Of a very long text, one part after the other.
        for start in range(0, max(1, len(data) - length + 1), BLOCK_BYTES):
            parts.append(data[start:start + BLOCK_BYTES + length - 1])
            source.append(i)
            offset.append(start)
    for first_part, block in blocks(parts):
        joined = b"".join(block)
        if len(joined) < length:
            continue
        sizes = np.array([len(part) for part in block])
        ends = np.cumsum(sizes)
        at = _lowest(np.frombuffer(joined, dtype=np.uint8), length - common + 1)[:len(joined) - length + 1]
        part = np.repeat(np.arange(len(block)), sizes)[:len(at)]
        starts = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        own = part[starts]
        # The last start before the next anchor and inside the text.
        last = np.minimum(np.append(starts[1:], len(at)) - 1, ends[own] - length)
        starts, last, own = (x[last >= starts] for x in (starts, last, own))
        anchor = at[starts]
        shift = np.array(offset)[first_part + own] - (ends - sizes)[own]
        whole = digests(joined, starts, last + length) * 31 + (anchor - starts)
        yield (np.array(source)[first_part + own], digests(joined, anchor, anchor + common), whole,
               starts + shift, last + shift)


def _batches(columns: Sequence[pa.Array], names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    yield from pa.table(columns, names=names).to_batches(max_chunksize=100 * ROWS_AT_ONCE)


def _sorted(suffixes: DataFrame, n_rows: int) -> DataFrame:
    """Suffixes that share a token with a neighbour: (key, first, last, shared, compare).

    ``shared`` counts the leading tokens that any other suffix has too.  ``compare`` marks those that share
    one token, and one of each kind that share both next to them.
    """
    names = [*_KEY, "first", "last", "token_1", "token_2", "shared", "compare", "edge"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        tokens = [rows[name].to_numpy() for name in ("token_1", "token_2")]
        order = multikey_order(tokens)
        one, two = (token[order] for token in tokens)
        same_one = np.append(one[1:] == one[:-1], False)
        same_two = same_one & np.append(two[1:] == two[:-1], False)
        before = lambda same: np.append(False, same[:-1])
        shared = (same_one | before(same_one)).astype(np.int8) + (same_two | before(same_two))
        edge = np.zeros(len(order), dtype=bool)
        edge[[0, -1]] = True
        # Rows with one first token: do they differ in the second, or go on in another partition?
        group = np.cumsum(~before(same_one)) - 1
        mixed = np.bincount(group, weights=(same_one & ~same_two) | edge) > 0
        wanted = edge | (shared == 1) | (shared == 2) & ~before(same_two) & mixed[group]
        kept = np.flatnonzero(edge | (shared > 0))
        own = rows.select([*_KEY, "first", "last"]).take(pa.array(order[kept]))
        inner = ~edge[kept]
        yield from _batches([*own.columns, pa.array(one[kept], mask=inner), pa.array(two[kept], mask=inner),
                             pa.array(shared[kept].astype(np.int32)), pa.array(wanted[kept]), pa.array(edge[kept])], names)

    n = max(int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // BUCKET_ROWS + 1)
    found = written(suffixes.repartitionByRange(n, "token_1", "token_2", "doc_id", "first").mapInArrow(
        compare, "doc_id bigint, text_key int, first bigint, last bigint, token_1 bigint, token_2 bigint, "
                 "shared int, compare boolean, edge boolean"), "suffixes")
    # Two rows for each partition.
    across = Window.orderBy("token_1", "token_2")
    common = lambda move: F.when(move("token_1").over(across) == F.col("token_1"), F.when(
        move("token_2").over(across) == F.col("token_2"), 2).otherwise(1)).otherwise(0)
    edges = found.filter("edge").withColumn("shared", F.greatest("shared", common(F.lag), common(F.lead)))
    return (found.filter("not edge").unionByName(edges).filter("shared > 0")
            .select(*_KEY, "first", "last", "shared", "compare"))


def _joined(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``texts`` with the ranges listed for them, which go to all tasks where they are few."""
    size = lists.agg(F.sum(F.size("ranges") * 40 + 60)).first()[0] or 0
    lists = (F.broadcast(lists) if size <= BROADCAST_BYTES else lists).withColumnsRenamed({name: f"own_{name}" for name in _KEY})
    same = [F.col(name).eqNullSafe(F.col(f"own_{name}")) for name in _KEY]
    return texts.join(lists, same[0] & same[1], how).drop(*(f"own_{name}" for name in _KEY))


def _listed(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def shared_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with ``shared``, the parts of ``text`` that are covered by strings found elsewhere too.

    A string of ``length`` bytes counts if it also starts at any other place of any text, its own one
    included; copies may overlap.  The parts (start, end) count UTF-8 bytes, in text order, and don't touch.
    Null, empty and shorter texts share nothing.  Rows without an id and rows with repeated ids take part
    like all others; repeated rows are copies of each other.
    """
    texts = documents.withColumn("text_key", F.hash("text"))
    keyed = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text_key", "text")
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, *columns in anchors(batch.column(2).to_pylist(), length):
                at = pa.array(text)
                yield from _batches([batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, columns)],
                                    [*_KEY, "token_1", "token_2", "first", "last"])

    def string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, ranges) in enumerate(zip(batch.column(2), batch.column(3))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                first, last = (ranges.values.field(k).to_numpy() for k in (0, 1))
                n = last - first + 1
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                half = length // 2
                key = pa.array(np.full(len(at), i))
                yield from _batches([batch.column(0).take(key), batch.column(1).take(key), pa.array(digests(data, at, at + half)),
                                     pa.array(digests(data, at + half, at + length)), pa.array(at), pa.array(at)],
                                    [*_KEY, "token_1", "token_2", "first", "last"])

    def join(lists: pa.Array) -> list[pa.Array]:
        """Ranges of starts as parts of the text."""
        out = []
        for ranges in lists:
            first, last = (ranges.values.field(k).to_numpy() for k in (0, 1))
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate(last[order] + length)
            new = np.append(True, first[1:] > end[:-1])
            out.append([{"start": a, "end": b} for a, b in zip(first[new].tolist(), end[np.append(new[1:], True)].tolist())])
        return [pa.array(out, _RANGES)]

    whole = _sorted(keyed.mapInArrow(anchor_rows, _SUFFIX), 32 * size // length // 5)
    open_ones = written(_listed(whole.filter("compare")), "open")
    n_open = open_ones.agg(F.sum(F.aggregate("ranges", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)))
    single = _sorted(_joined(keyed, open_ones, "inner").mapInArrow(string_rows, _SUFFIX), n_open.first()[0] or 0)
    found = _listed(whole.unionByName(single).filter("shared = 2"))
    parts = written(add_columns(found, ["ranges"], "ranges array<struct<start: bigint, end: bigint>>", join), "shared")
    return (_joined(texts.drop("shared", "ranges"), parts, "left")
            .withColumn("shared", F.coalesce("ranges", F.array().cast("array<struct<start: bigint, end: bigint>>")))
            .drop("ranges", "text_key"))


def without_shared(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with ``kept``, the bytes of ``text`` outside its shared parts (empty for null texts).

    The parts may begin or end inside a character, so the bytes need not be valid UTF-8.
    """
    def cut(texts: pa.Array, shared: pa.Array) -> list[pa.Array]:
        out = []
        for text, parts in zip(texts, shared):
            data = b"" if text.as_py() is None else text.as_py().encode("utf-8", "surrogatepass")
            at, kept = 0, []
            for part in parts.as_py():
                kept.append(data[at:part["start"]])
                at = part["end"]
            out.append(b"".join([*kept, data[at:]]))
        return [pa.array(out, pa.binary())]

    return add_columns(shared_spans(documents, length), ["text", "shared"], "kept binary", cut)
