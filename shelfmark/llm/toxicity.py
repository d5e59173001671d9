"""Toxic texts, told by words that are far commoner in labelled toxic texts than in others.

A toxic text is mostly ordinary: a few of its words give it away.  So each text
is explained twice, by ordinary words alone and by a mixture in which some come
from toxic texts, and is toxic when the mixture explains it better.  The word
counts grow with the labelled texts and are joined by word, never held whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import wordhash
from shelfmark.operators.sized import broadcast_if_small

# Share of a toxic text's words that come from the toxic vocabulary.
TOXIC_SHARE = 0.01


def _words(documents: DataFrame, label: str) -> DataFrame:
    """(row, label, n_words, word): the different words of each text, as hashes."""
    def split(batches):
        for batch in batches:
            rows, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, block in wordhash.blocks(batch.column(2).to_pylist()):
                hashes, bounds = wordhash.words(block, wordhash.PLAIN_WORDS)
                found = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(own) for own in found])
                at = np.repeat(np.arange(first, first + len(block)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[at]), pa.array(labels[at]), pa.array(np.repeat(sizes, sizes)),
                     pa.array(np.concatenate(found).view(np.int64))],
                    names=["row", label, "n_words", "word"])

    return (documents.select(F.monotonically_increasing_id().alias("row"), label, "text")
            .mapInArrow(split, f"row bigint, {label} bigint, n_words bigint, word bigint"))


def toxic_words(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(word, gain): how much better the mixture explains each word of labelled toxic texts.

    One text less counts for each word, as any text has words of its own.
    """
    known = broadcast_if_small(labels.filter("toxic is not null").groupBy("doc_id")
                               .agg(F.max("toxic").cast("bigint").alias("toxic")))
    counts = broadcast_if_small(
        _words(documents.select("doc_id", "text").join(known, "doc_id"), "toxic").groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")))
    totals = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not totals["bad"] or not totals["good"]:
        return counts.select("word", F.lit(0.0).alias("gain")).limit(0)
    ratio = (F.col("bad") - 1) / totals["bad"] / ((F.col("good") + 0.5) / totals["good"])
    return counts.filter("bad > 1").select(
        "word", F.log1p(TOXIC_SHARE / (1 - TOXIC_SHARE) * ratio).alias("gain"))


def toxic_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text_key): the ``xxhash64`` of every toxic text, once."""
    words = _words(documents.select(F.xxhash64("text").alias("text_key"), "text"), "text_key")
    return (words.join(broadcast_if_small(toxic_words(documents, labels)), "word")
            .groupBy("row", "text_key", "n_words").agg(F.sum("gain").alias("gain"))
            .filter(F.col("gain") + F.col("n_words") * math.log(1 - TOXIC_SHARE) > 0)
            .select("text_key").distinct())
