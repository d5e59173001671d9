"""Top-k rows per group by a count, ties sharing a rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, groups: Sequence[str], score: str, k: int,
          out: str = "rank") -> DataFrame:
    """Rows with ``rank(score desc) <= k`` within each group.

    A rank filter over a window lets Spark put a per-partition group limit
    before the shuffle, so each task sends at most about k rows per group.
    """
    window = Window.partitionBy(*groups).orderBy(F.col(score).desc())
    return df.withColumn(out, F.rank().over(window)).filter(F.col(out) <= k)
