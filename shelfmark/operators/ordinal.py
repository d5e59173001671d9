"""Consecutive row numbers in a global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.operators.sized import broadcast_if_small
from shelfmark.session import ensure_checkpoint_dir


def ordinal(df: DataFrame, order: Sequence[str], out: str = "ordinal") -> DataFrame:
    """Add 1, 2, 3, ... following ``order`` (ties in any order).

    The rows are range-partitioned and sorted by Spark; each partition
    numbers its own rows, and partition offsets come from a table with one
    row per partition.  No task holds more than one partition.  The sorted
    rows are written first: a second run of the sort could cut the
    partitions elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()).checkpoint())
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part").orderBy("_seq")))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_before"))
    return (local.join(broadcast_if_small(offsets), on="_part")
            .withColumn(out, F.col("_before") + F.col("_local"))
            .drop("_part", "_seq", "_local", "_before"))
