"""What changes between versions of a table, and replacing part of a large one by writing only that.

A table changed in parts is kept as a base and a table of changes, each row of which holds all values that a
key has from then on.  A key without values has been deleted.  Readers merge both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_lists(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """(key, values) of each key whose distinct values differ; null values don't count.

    ``values`` is sorted, and empty where ``new`` has none.
    """
    def listed(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(name))

    none = F.array().cast("array<string>")
    both = listed(old, "before").join(listed(new, "values"), key, "full")
    return (both.select(key, F.coalesce("before", none).alias("before"), F.coalesce("values", none).alias("values"))
            .filter("before != values").select(key, "values"))


def changed_columns(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change, column_name, old_value, new_value): how ``new`` differs from ``old``.

    A key that only one version has gives one row, ``added`` or ``removed``, without column; one that both
    have gives a ``changed`` row for each column whose values differ, as text.  Nulls equal each other only.
    Both versions hold a key at most once and have the same columns.
    """
    columns = [name for name in old.columns if name != key]

    def row(change: str, name: str | None = None) -> Column:
        value = lambda side: F.col(side)[name].cast("string") if name else F.lit(None).cast("string")
        return F.struct(F.lit(change).alias("change"), F.lit(name).cast("string").alias("column_name"),
                        value("old").alias("old_value"), value("new").alias("new_value"))

    both = (old.select(key, F.struct(*columns).alias("old"))
            .join(new.select(key, F.struct(*columns).alias("new")), key, "full"))
    differing = F.array(*(F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), row("changed", name))
                          for name in columns))
    rows = (F.when(F.col("old").isNull(), F.array(row("added"))).when(F.col("new").isNull(), F.array(row("removed")))
            .otherwise(F.filter(differing, lambda item: item.isNotNull())))
    return both.select(key, F.inline(rows))


def merged_lists(base: DataFrame, changes: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value), distinct: the values of ``base``, except for keys that ``changes`` lists."""
    kept = base.filter(F.col(value).isNotNull()).select(key, value).distinct().join(changes, key, "left_anti")
    return kept.unionByName(changes.select(key, F.explode("values").alias(value)))
