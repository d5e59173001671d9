"""Entries as self-contained documents for a search engine or a web API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.catalog import Catalog


def _in_order(place: str, value: Column) -> Column:
    """The values of a group as a list, by their places."""
    placed = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), value.alias("value"))))
    return F.transform(placed, lambda item: item["value"])


def entry_documents(cat: Catalog) -> DataFrame:
    """One row per entry with its authors, releases, aliases and files as lists, empty where it has none.

    Every table is grouped by entry before it is joined, so that each is shuffled by entry once and
    no join multiplies rows.  Credits of labels that don't exist are left out.
    """
    labels = cat.cat_labels.select(F.col("id").alias("label_id"), "name")
    release = ["entry_id", "release_seq"]
    authors = (cat.authors.select("entry_id", "author_seq", "label_id").join(labels, "label_id")
               .groupBy("entry_id").agg(_in_order("author_seq", F.col("name")).alias("authors")))
    publishers = (cat.publishers.join(labels, "label_id")
                  .groupBy(*release).agg(_in_order("publisher_seq", F.col("name")).alias("publishers")))
    names = F.coalesce("publishers", F.array().cast("array<string>")).alias("publishers")
    releases = (cat.releases.select(*release, "release_year").join(publishers, release, "left")
                .groupBy("entry_id")
                .agg(_in_order("release_seq", F.struct("release_seq", "release_year", names)).alias("releases")))
    aliases = (cat.contents.filter("entry_id is not null and alias is not null")
               .groupBy("entry_id").agg(F.array_sort(F.collect_set("alias")).alias("aliases")))
    files = cat.downloads.groupBy("entry_id").agg(_in_order("id", F.col("file_link")).alias("files"))
    documents = cat.entries.select(F.col("id").alias("entry_id"), "title", "genretype_id", "machinetype_id")
    for part in (authors, releases, aliases, files):
        name = part.columns[-1]
        documents = documents.join(part, "entry_id", "left") \
            .withColumn(name, F.coalesce(name, F.array().cast(part.schema[name].dataType)))
    return documents
