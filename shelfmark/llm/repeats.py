"""Passages that several documents share, found by content-defined chunking.

A gear hash rolls over the last 16 bytes of a text; a chunk ends where its top
bits are zero.  The cuts therefore depend on the text around them alone: a
passage is cut alike wherever it stands, and an insertion changes only the
chunks it touches.  Chunks are matched by a 64-bit digest.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.rows import add_columns, put_back, set_aside
from shelfmark.llm.wordhash import blocks, digests

# A cut follows one byte in 32.  Shorter chunks than the least are too common to
# tell anything; they join their neighbours.
CUT_BITS = 5
LEAST_CHUNK = 12

# Characters that repeated chunks must cover in a row to count as a passage.
LEAST_PASSAGE = 100
GAP = 24

_GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, dtype=np.uint16)
_CHUNKS = pa.list_(pa.struct([("digest", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def cuts(data: np.ndarray) -> np.ndarray:
    """True behind which bytes a chunk ends."""
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        before = np.zeros_like(rolled)
        before[step:] = rolled[:-step] << np.uint16(step)
        rolled = rolled + before
    return rolled >> np.uint16(16 - CUT_BITS) == 0


def chunks(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, digest, start, end) of every chunk; positions count code points.

    ``text_key`` is a digest of the whole text, which tells rows with equal ids apart.
    """
    def cut(texts):
        found = []
        for _, block in blocks(texts.to_pylist()):
            for text in block:
                data = np.frombuffer(text, dtype=np.uint8)
                ends = np.flatnonzero(cuts(data)) + 1 if len(data) > 8 else np.zeros(0, dtype=int)
                edges = np.unique(np.concatenate([[0], ends, [len(data)]]))
                sums = digests(text, edges[:-1], edges[1:])
                chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[edges]
                long = np.flatnonzero(np.diff(edges) >= LEAST_CHUNK)
                found.append([{"digest": d, "start": a, "end": b} for d, a, b in zip(
                    sums[long].tolist(), chars[long].tolist(), chars[long + 1].tolist())])
        return [pa.array(found, _CHUNKS)]

    return (add_columns(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), ["text"],
                        "chunks array<struct<digest: bigint, start: bigint, end: bigint>>", cut)
            .select("doc_id", "text_key", F.inline("chunks")))


def _passages(spans: list[dict]) -> list[dict]:
    """Repeated chunks joined to passages, without those that are too short."""
    joined = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if joined and span["start"] - joined[-1]["end"] <= GAP:
            last = joined[-1]
            last["chars"] += max(0, span["end"] - max(last["end"], span["start"]))
            last["end"] = max(last["end"], span["end"])
            last["first_doc_id"] = min(last["first_doc_id"], span["first_doc_id"])
        else:
            joined.append(span | {"chars": span["end"] - span["start"]})
    return [x for x in joined if x["chars"] >= LEAST_PASSAGE]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, passages) of every document that shares a passage with another one.

    A passage has start, end and the smallest doc_id that holds any chunk of it;
    where that is the document itself, the passage stands there first.  Null and
    empty texts share nothing, rows without an id take no part, and repeated
    rows with the same id and text count once.
    """
    return _shared(documents).select("doc_id", "passages")


def _shared(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans, passages): shared passages, with all shared chunks as ``spans``."""
    cut = chunks(documents.filter("doc_id is not null"))
    shared = (cut.groupBy("digest")
              .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
              .filter("first_doc_id < last_doc_id").select("digest", "first_doc_id"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                               ("first_doc_id", pa.int64())]))

    def join(spans):
        return [pa.array([[{k: p[k] for k in ("start", "end", "first_doc_id")}
                           for p in _passages(own)] for own in spans.to_pylist()], kind)]

    own = (cut.join(shared, "digest").groupBy("doc_id", "text_key")
           .agg(F.collect_set(F.struct("start", "end", "first_doc_id")).alias("spans")))
    return (add_columns(own, ["spans"],
                        "passages array<struct<start: bigint, end: bigint, first_doc_id: bigint>>",
                        join)
            .filter(F.size("passages") > 0))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the chunks of shared passages that a document with a smaller id keeps.

    Each chunk is judged by itself: it stays in the first document that holds it, and
    text between chunks that no other document holds stays everywhere.  Rows without id or text stay as they are.
    """
    def cut(ids, texts, spans, passages):
        out = []
        for own, text, chunks_, found in zip(*(column.to_pylist() for column in (ids, texts, spans, passages))):
            parts, end = [], 0
            starts = [passage["start"] for passage in found or []]
            for chunk in sorted(chunks_ or [], key=lambda c: c["start"]):
                passage = bisect_right(starts, chunk["start"]) - 1
                if chunk["first_doc_id"] != own and passage >= 0 and chunk["end"] <= found[passage]["end"]:
                    parts.append(text[end:chunk["start"]])
                    end = chunk["end"]
            out.append(text and "".join(parts) + text[end:])
        return [pa.array(out, pa.string())]

    used = ["doc_id", "text"]
    joined = (set_aside(documents, used).withColumn("text_key", F.xxhash64("text"))
              .join(_shared(documents), ["doc_id", "text_key"], "left"))
    return put_back(add_columns(joined, [*used, "spans", "passages"], "text string", cut), documents, used)
