"""Gaps in position sequences (authors from 1, releases from 0, ...)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sequence_gaps(df: DataFrame, keys: Sequence[str], seq: str, start: int,
                  out: str = "missing_seq") -> DataFrame:
    """Rows above ``start`` whose direct predecessor position is missing.

    Each such row reports ``seq - 1`` once, so positions 1, 4, 4, 5 give two
    findings of 3; repeated rows repeat findings.  The test is an anti-join
    on the whole (keys, position) pair, so one group with a huge number of
    positions still spreads over many tasks.
    """
    # One step down, not up: the position after the largest one may not fit its type.
    before = (F.col(seq) - 1).cast(df.schema[seq].dataType)
    present = df.select(*keys, F.col(seq).alias(out)).dropDuplicates()
    return (df.filter(F.col(seq) > start).select(*keys, before.alias(out))
            .join(present, on=[*keys, out], how="left_anti"))
