"""Needless disambiguation qualifiers such as ``Name [2]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A qualifier is a space, "[", one or more digits and "]" at the very end.
QUALIFIER_PATTERN = r" \[[0-9]+\]\z"


def needless_qualifiers(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Rows whose name ends in a number qualifier that nothing else needs.

    The stem is the text before the first ``[``, trimmed of spaces.  The
    qualifier is needless when no row with another id has a name starting
    with the stem (exact, case-sensitive).  Instead of comparing every pair
    of names, each name is cut to the prefix lengths that stems actually
    have; per prefix only the smallest and largest id are kept (a partial
    aggregate, so repeated prefixes shrink before the shuffle) and a stem is
    confusable exactly when that range holds an id other than its own.
    """
    candidates = (df.filter(F.col(name_col).rlike(QUALIFIER_PATTERN))
                  .select(id_col, name_col,
                          F.trim(F.substring_index(F.col(name_col), "[", 1)).alias("stem")))
    # One row per distinct stem length; bounded by the longest name.
    lengths = candidates.select(F.length("stem").alias("stem_len")).distinct()
    names = df.filter(F.col(name_col).isNotNull()).select(id_col, name_col)
    prefixes = (names.join(F.broadcast(lengths), F.length(name_col) >= F.col("stem_len"))
                .select(F.substring(F.col(name_col), 1, F.col("stem_len")).alias("stem"),
                        F.col(id_col).alias("_id"))
                .join(candidates.select("stem").distinct(), on="stem", how="left_semi")
                .groupBy("stem").agg(F.min("_id").alias("lo"), F.max("_id").alias("hi")))
    flagged = (candidates.join(prefixes, on="stem", how="left")
               .filter(F.col("lo").isNull()
                       | ((F.col("lo") == F.col(id_col)) & (F.col("hi") == F.col(id_col)))))
    return flagged.select(id_col, name_col)
