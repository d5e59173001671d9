"""Plans that depend on the size of a table: what is broadcast, and how many tasks share a step.

Some plans join every row of a large input to a table with one row per file
split.  That table is small next to the input but still grows with it, so it
is written to the checkpoint folder, its size is measured, and it is marked
for broadcast only under a limit; above the limit the join shuffles, which
is slower but correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmark.session import ensure_checkpoint_dir

# Largest measured table (estimated bytes) that is broadcast.
BROADCAST_LIMIT = 256 * 1024 * 1024

# Rows that one task groups in memory.
ROWS_PER_TASK = 200_000


def estimated_bytes(df: DataFrame) -> int:
    """Text lengths plus 8 bytes per other column, summed over the rows."""
    widths = [F.coalesce(F.length(f.name), F.lit(0)) if isinstance(f.dataType, StringType)
              else F.lit(8) for f in df.schema.fields]
    total = widths[0]
    for width in widths[1:]:
        total = total + width
    return df.agg(F.sum(total + 16)).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` written once and marked for broadcast when its measured size is within ``limit``."""
    ensure_checkpoint_dir(df.sparkSession)
    written = df.checkpoint(eager=True)
    return F.broadcast(written) if estimated_bytes(written) <= limit else written


def in_small_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``rows`` need.

    Adaptive execution merges partitions until there is about one for each core, whose
    memory then grows with the input; the number set here stays.  The keys should have many values.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys)
