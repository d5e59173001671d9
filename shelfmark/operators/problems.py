"""One finding per (row, problem) from a single pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_problems(df: DataFrame, rules: Sequence[tuple[str, Column]],
                  out: str = "problem") -> DataFrame:
    """Explode the names of the rules a row breaks into one row each.

    All rules are evaluated in one projection, so the table is scanned once
    however many rules there are.  A rule whose condition is NULL does not fire.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.withColumn(out, F.explode(F.filter(names, lambda x: x.isNotNull()))))
