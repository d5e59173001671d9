"""Key checks a relational database would enforce, for a catalogue kept in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.plans.parallel import build_all, union_all
from shelfmark.sources.catalog import Catalog
from shelfmark.sources.schemas import CATALOG_SCHEMAS, ID_KEYED_TABLES

CATALOG_TABLES = ("entries", "cat_labels", "releases", "authors", "publishers", "contents",
                  "relations", "issues", "magazines", "magrefs", "downloads")

PRIMARY_KEYS = [
    ("entries", ["id"]), ("cat_labels", ["id"]), ("issues", ["id"]), ("magazines", ["id"]),
    ("magrefs", ["id"]), ("downloads", ["id"]),
    ("releases", ["entry_id", "release_seq"]), ("authors", ["entry_id", "author_seq"]),
    ("publishers", ["entry_id", "release_seq", "publisher_seq"]),
]

# (table, columns, target table, target columns)
FOREIGN_KEYS = [
    ("releases", ["entry_id"], "entries", ["id"]),
    ("authors", ["entry_id"], "entries", ["id"]),
    ("publishers", ["entry_id"], "entries", ["id"]),
    ("downloads", ["entry_id"], "entries", ["id"]),
    ("relations", ["entry_id"], "entries", ["id"]),
    ("relations", ["original_id"], "entries", ["id"]),
    ("magrefs", ["entry_id"], "entries", ["id"]),
    ("contents", ["container_id"], "entries", ["id"]),
    ("contents", ["entry_id"], "entries", ["id"]),
    ("authors", ["label_id"], "cat_labels", ["id"]),
    ("authors", ["team_id"], "cat_labels", ["id"]),
    ("publishers", ["label_id"], "cat_labels", ["id"]),
    ("contents", ["label_id"], "cat_labels", ["id"]),
    ("issues", ["label_id"], "cat_labels", ["id"]),
    ("issues", ["label2_id"], "cat_labels", ["id"]),
    ("magrefs", ["label_id"], "cat_labels", ["id"]),
    ("cat_labels", ["owner_id"], "cat_labels", ["id"]),
    ("cat_labels", ["from_id"], "cat_labels", ["id"]),
    ("entries", ["issue_id"], "issues", ["id"]),
    ("magrefs", ["issue_id"], "issues", ["id"]),
    ("issues", ["parent_id"], "issues", ["id"]),
    ("issues", ["magazine_id"], "magazines", ["id"]),
    ("downloads", ["entry_id", "release_seq"], "releases", ["entry_id", "release_seq"]),
]


def _name(table: str, cols: list[str]) -> str:
    return f"{table}.{cols[0]}" if len(cols) == 1 else f"{table}({','.join(cols)})"


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def key_violations(cat: Catalog) -> DataFrame:
    """(constraint_name, key_text, rows) for every violated key value.

    Primary keys are violated by a NULL part or a value seen more than once;
    foreign keys by a non-NULL value missing from the target.  Each check is
    an aggregate or an anti-join on the key columns, unioned into one result.
    """
    def primary(table: str, cols: list[str]) -> DataFrame:
        has_null = None
        for c in cols:
            test = F.col(c).isNull()
            has_null = test if has_null is None else has_null | test
        grouped = cat[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        return grouped.filter(has_null | (F.col("rows") > 1)).select(
            F.lit(_name(table, cols)).alias("constraint_name"),
            _key_text(cols).alias("key_text"), "rows")

    def foreign(table: str, cols: list[str], target: str, target_cols: list[str]) -> DataFrame:
        present = None
        for c in cols:
            test = F.col(c).isNotNull()
            present = test if present is None else present & test
        keys = cat[target].select(*[F.col(t).alias(c) for t, c in zip(target_cols, cols)]) \
            .distinct()
        missing = (cat[table].filter(present).select(*cols)
                   .groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                   .join(keys, on=cols, how="left_anti"))
        return missing.select(
            F.lit(f"{_name(table, cols)}->{_name(target, target_cols)}").alias("constraint_name"),
            _key_text(cols).alias("key_text"), "rows")

    for table in {t for t, _ in PRIMARY_KEYS} | {t for f in FOREIGN_KEYS for t in (f[0], f[2])}:
        cat[table]
    builders = [lambda k=k: primary(*k) for k in PRIMARY_KEYS]
    builders += [lambda k=k: foreign(*k) for k in FOREIGN_KEYS]
    return union_all(build_all(builders))


def catalog_report(cat: Catalog, tables=CATALOG_TABLES) -> DataFrame:
    """(table_name, row_count, null_key_rows, duplicate_keys) for every table read.

    Reading a table checks its schema first, so a mismatching file fails here
    with the table's name.  All counts come from one aggregate per table.
    """
    parts = []
    for name in tables:
        df = cat[name]
        key = F.col(CATALOG_SCHEMAS[name].fields[0].name)
        if name in ID_KEYED_TABLES:
            # Repeated ids need a count per id; partial aggregation keeps the shuffle small.
            per_key = df.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
            summary = per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long")
                .alias("null_key_rows"),
                F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.lit(1))).cast("long")
                .alias("duplicate_keys"))
        else:
            # One global aggregate; no shuffle beyond the per-task partial counts.
            summary = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                             F.count(F.when(key.isNull(), F.lit(1))).cast("long")
                             .alias("null_key_rows"),
                             F.lit(0).cast("long").alias("duplicate_keys"))
        parts.append(summary.select(F.lit(name).alias("table_name"), "*"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
