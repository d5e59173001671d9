"""Groups found by following links of any length: duplicate chains and label identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components
from shelfmark.sources.catalog import Catalog

DUPLICATE_RELATION = "*"


def relation_duplicate_groups(cat: Catalog) -> DataFrame:
    """(entry_id, group_id, group_size): entries joined by chains of duplicate relations."""
    edges = cat.relations.filter(F.col("relationtype_id") == DUPLICATE_RELATION) \
        .select("entry_id", "original_id")
    groups = connected_components(edges, "entry_id", "original_id")
    return groups.select(F.col("node").alias("entry_id"), F.col("root").alias("group_id"),
                         F.col("size").alias("group_size"))


def credit_closure(cat: Catalog) -> DataFrame:
    """(label_id, root_id, size): labels joined by chains of owner and previous-name links."""
    labels = cat.cat_labels
    edges = (labels.select(F.col("id").alias("a"), F.col("owner_id").alias("b"))
             .unionByName(labels.select(F.col("id").alias("a"), F.col("from_id").alias("b")))
             .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    groups = connected_components(edges, "a", "b")
    return groups.select(F.col("node").alias("label_id"), F.col("root").alias("root_id"), "size")
