"""Exact nearest vectors by inner product, with MaxScore pruning.

A query's terms are its components.  The largest share each can add to a score
is known from the extremes of that component in a shard.  Components that add
little even together are non-essential: a shard's vectors are first scored by
the essential ones, and only vectors that could still reach the query's current
k-th best score are looked at in full.  Each task keeps the k best of its own
shards; the tasks' lists are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.rows import add_columns, written

# Queries sent to the executors at once; more are answered in further passes.
PASS_QUERIES = 20_000

# Non-essential components together add at most this share of the score to beat.
NON_ESSENTIAL_SHARE = 0.1

_SHARD_ROWS = 4096
_QUERY_ROWS = 512
_LAST_ID = np.iinfo(np.int64).max


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, codes): floor(scale * x) of every component, 4 little-endian bytes each.

    Vectors that are null, or hold null or non-finite components, are left out.
    """
    def convert(column):
        codes = []
        for vector in column:
            values = np.array([np.nan] if vector.as_py() is None else vector.as_py(), dtype=float)
            codes.append(np.floor(scale * values).astype("<i4").tobytes()
                         if np.isfinite(values).all() else None)
        return [pa.array(codes, pa.binary())]

    return (add_columns(vectors.select("vec_id", "embedding"), ["embedding"], "codes binary",
                        convert).filter("codes is not null").select("vec_id", "codes"))


def _matrix(codes: list[bytes], width: int) -> np.ndarray:
    """One row for each vector; shorter vectors end in zeros."""
    return np.frombuffer(b"".join(code.ljust(4 * width, b"\0") for code in codes),
                         dtype="<i4").reshape(len(codes), width).astype(float)


class _Best:
    """The best rows found so far for each query of a block."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, rows, k
        self.found = np.empty((4, 0), dtype=np.int64)  # query, score, vec_id, row
        self.least = np.full(len(queries), -np.inf)

    def essential(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The queries without their non-essential components, and what those can add."""
        most = np.maximum(self.queries * shard.max(axis=0), self.queries * shard.min(axis=0))
        order = np.argsort(np.abs(most), axis=1)
        added = np.cumsum(np.maximum(np.take_along_axis(most, order, axis=1), 0), axis=1)
        allowed = np.where(np.isfinite(self.least), self.least, 0) * NON_ESSENTIAL_SHARE
        minor = added <= allowed[:, None]
        kept = self.queries.copy()
        np.put_along_axis(kept, order, np.where(minor, 0, np.take_along_axis(kept, order, 1)), 1)
        return kept, np.where(minor, added, 0).max(axis=1, initial=0)

    def add(self, shard: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        if not np.isfinite(self.least).all() and len(shard) > self.k:
            scores = self.queries @ shard.T
            kth = np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1]
            query, at = np.nonzero(scores >= np.maximum(kth, self.least)[:, None])
        else:
            kept, rest = self.essential(shard)
            query, at = np.nonzero(kept @ shard.T + rest[:, None] >= self.least[:, None])
        other = self.own[query] != rows[at]
        query, at = query[other], at[other]
        score = np.einsum("ij,ij->i", self.queries[query], shard[at]).astype(np.int64)
        new = np.stack([query, score, ids[at], rows[at]])
        both = np.concatenate([self.found, new], axis=1)
        both = both[:, np.lexsort((both[3], both[2], -both[1], both[0]))]
        first = np.searchsorted(both[0], np.arange(len(self.queries) + 1))
        rank = np.arange(both.shape[1]) - first[both[0]]
        self.found = both[:, rank < self.k]
        full = np.diff(first) >= self.k
        self.least[full] = both[1][first[:-1][full] + self.k - 1]


def _distinct(codes: list[bytes], ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions without the copies of a vector that k + 1 smaller ids come before.

    Equal vectors have equal scores for any query, so those can't be among its k best.
    """
    _, group = np.unique(np.array(codes, dtype=object), return_inverse=True)
    order = np.lexsort((rows, ids, group))
    first = np.searchsorted(group[order], np.arange(group.max() + 1))
    return np.sort(order[np.arange(len(order)) - first[group[order]] <= k])


def nearest(vectors: DataFrame, is_query: str, k: int = 20,
            pass_queries: int = PASS_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows of every row that ``is_query``.

    ``vectors`` has vec_id and codes; scores are exact below 2^53.  Ties go to
    the smaller vec_id, null last.  Rows with equal ids are separate vectors.
    """
    spark = vectors.sparkSession
    table = written(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")
    counted = table.agg(F.count_if(F.expr(is_query)).alias("n"),
                        F.max(F.octet_length("codes")).alias("bytes")).first()
    width = (counted["bytes"] or 4) // 4
    passes = max(1, math.ceil(counted["n"] / pass_queries))
    lists = []
    for number in range(passes):
        own = table.filter(is_query).filter(F.pmod(F.xxhash64("row"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast(own.select("vec_id", "codes", "row").toArrow())

        def search(batches, shared=shared):
            queries = shared.value
            ids, rows = queries["vec_id"].to_numpy(), queries["row"].to_numpy()
            codes = queries["codes"].to_pylist()
            best = [_Best(_matrix(codes[i:i + _QUERY_ROWS], width), rows[i:i + _QUERY_ROWS], k)
                    for i in range(0, len(codes), _QUERY_ROWS)]
            for batch in batches:
                for i in range(0, batch.num_rows, _SHARD_ROWS):
                    part = batch.slice(i, _SHARD_ROWS)
                    part_codes = part.column(1).to_pylist()
                    part_ids = part.column(0).fill_null(_LAST_ID).to_numpy()
                    part_rows = part.column(2).to_numpy()
                    keep = _distinct(part_codes, part_ids, part_rows, k)
                    shard = _matrix([part_codes[j] for j in keep], width)
                    for block in best:
                        block.add(shard, part_ids[keep], part_rows[keep])
            for i, block in enumerate(best):
                query, score, found, row = block.found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[query + i * _QUERY_ROWS]), pa.array(ids[query + i * _QUERY_ROWS]),
                     pa.array(found, mask=found == _LAST_ID), pa.array(score), pa.array(row)],
                    names=["query_row", "query_id", "vec_id", "score", "row"])

        lists.append(table.select("vec_id", "codes", "row").mapInArrow(
            search, "query_row bigint, query_id bigint, vec_id bigint, score bigint, row bigint"))
    merged = lists[0]
    for more in lists[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("query_row").orderBy(
        F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return (merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
