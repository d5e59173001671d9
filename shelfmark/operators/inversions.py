"""Pairs whose order by position contradicts their order by value."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_inversions(df: DataFrame, keys: Sequence[str], seq: str, value: str) -> DataFrame:
    """Every pair (r1, r2) of one group with r1.seq < r2.seq and r1.value > r2.value.

    The rows are joined to themselves on the group; the join drops all other pairs as it
    meets them.  Nulls never compare.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*keys, seq, value)
    one, two = rows.alias("one"), rows.alias("two")
    inverted = reduce(Column.__and__, (F.col(f"one.{key}") == F.col(f"two.{key}") for key in keys),
                      (F.col(f"one.{seq}") < F.col(f"two.{seq}")) & (F.col(f"one.{value}") > F.col(f"two.{value}")))
    return one.join(two, inverted).select(
        *(F.col(f"one.{key}").alias(key) for key in keys),
        F.col(f"one.{seq}").alias("seq1"), F.col(f"one.{value}").alias("value1"),
        F.col(f"two.{seq}").alias("seq2"), F.col(f"two.{value}").alias("value2"))
