"""Readable citations of where an entry first appeared, and shelf titles of aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.keys import numeral_variants, search_key
from shelfmark.functions.titles import DEFAULT_ARTICLES, library_title
from shelfmark.plans.magazines import issue_names
from shelfmark.sources.catalog import Catalog

# How a citation names each kind of first appearance.
ORIGIN_TEXTS = {"A": "compilation", "B": "type-in from book", "C": "covertape from", "E": "e-magazine",
                "M": "type-in from", "P": "part of", "T": "covertape"}


def release_publishers(publishers: DataFrame, labels: DataFrame, separator: str = ", ") -> DataFrame:
    """(entry_id, names): the names of an entry's release-0 publishers in position order."""
    named = (publishers.filter(F.col("release_seq") == 0)
             .select("entry_id", "publisher_seq", "label_id")
             .join(labels.select(F.col("id").alias("label_id"), "name"), on="label_id")
             .filter(F.col("name").isNotNull()))
    return named.groupBy("entry_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("publisher_seq", "name"))), lambda x: x["name"]),
        separator).alias("names"))


def publication_text(cat: Catalog, origins: DataFrame, origin_types: DataFrame) -> DataFrame:
    """The origins with a ``publication`` citation added.

    Appearances inside something read ``WHO - TYPE WHAT``: WHO is the
    magazine, else the container's release-0 publishers, else ``?``; TYPE is
    the origin type's text; WHAT is the container title in quotes, else the
    issue's name, else ``?``.  Standalone releases cite their own publishers
    (NULL when there are none).
    """
    names = release_publishers(cat.publishers, cat.cat_labels)
    issues = (cat.issues.select(F.col("id").alias("issue_id"), "magazine_id")
              .join(issue_names(cat).select("issue_id", F.col("name").alias("issue_name")),
                    on="issue_id")
              .join(cat.magazines.select(F.col("id").alias("magazine_id"),
                                         F.col("name").alias("magazine")), on="magazine_id", how="left"))
    containers = cat.entries.select(F.col("id").alias("container_id"),
                                    F.col("title").alias("container_title"))
    types = origin_types.select(F.col("id").alias("origintype_id"), F.col("text").alias("type_text"))
    joined = (origins.join(issues, on="issue_id", how="left")
              .join(containers, on="container_id", how="left")
              .join(names.select(F.col("entry_id").alias("container_id"),
                                 F.col("names").alias("container_publishers")),
                    on="container_id", how="left")
              .join(names.select("entry_id", F.col("names").alias("own_publishers")),
                    on="entry_id", how="left")
              .join(types, on="origintype_id", how="left"))
    who = F.coalesce("magazine", "container_publishers", F.lit("?"))
    what = F.coalesce(F.concat(F.lit('"'), F.col("container_title"), F.lit('"')),
                      F.col("issue_name"), F.lit("?"))
    cited = F.when(F.col("origintype_id") == "S", F.col("own_publishers")).otherwise(
        F.concat(who, F.lit(" - "), F.col("type_text"), F.lit(" "), what))
    return joined.select(*origins.columns, cited.alias("publication"))


def content_aliases(cat: Catalog) -> DataFrame:
    """(entry_id, title): programs as their containers print them; those not catalogued count for the container."""
    return cat.contents.filter("alias is not null").select(
        F.coalesce("entry_id", "container_id").alias("entry_id"), F.col("alias").alias("title"))


def alias_index(aliases: DataFrame, articles=DEFAULT_ARTICLES, exemptions=()) -> DataFrame:
    """(entry_id, title, search_keys, library_title): each entry's distinct alias titles.

    ``search_keys`` are those of the title and its numeral variants; in ``library_title`` a
    leading article, compared exactly, stands last.
    """
    title = F.col("title")
    spellings = F.filter(F.concat(F.array(title), numeral_variants(title)), lambda text: text.isNotNull())
    return aliases.select("entry_id", "title").distinct().select(
        "entry_id", "title", F.array_sort(F.array_distinct(F.transform(spellings, lambda text: search_key(text)))).alias("search_keys"),
        library_title(title, articles, exemptions, ignore_case=False).alias("library_title"))
