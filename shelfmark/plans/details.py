"""Checks of the links and ports that the catalogue keeps for its entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.affixes import has_affix
from shelfmark.sources.catalog import Catalog

# Endings of files that need no archive, and of archives.
EXTENSIONS = (".scr", ".pdf", ".txt", ".png", ".jpg")
ARCHIVES = (".zip", "_SourceCode.tar.bz2")
# Files elsewhere follow no rule.
OTHER_PLACES = ("http", "/pub/", "/nvg/")

# How links to a site begin, by its id.
SITES = {6: "https://maps.example.org/", 11: "https://www.example.com/wiki/",
         48: "https://demos.example.org/productions/", 49: "https://prods.example.net/prod?which="}


def _of_entries(cat: Catalog, rows: DataFrame) -> DataFrame:
    return rows.join(cat.entries.select(F.col("id").alias("entry_id")), "entry_id", "left_semi")


def unrecognised_links(cat: Catalog, extensions: Sequence[str] = EXTENSIONS,
                       sites: Mapping[int, str] = SITES) -> DataFrame:
    """(finding, entry_id, website_id, link): downloads of unknown type and web links under the wrong site."""
    files = cat.downloads.filter(~has_affix(F.col("file_link"), [*extensions, *ARCHIVES])
                                 & ~has_affix(F.col("file_link"), OTHER_PLACES, at_end=False)).select(
        F.lit("unknown_extension").alias("finding"), "entry_id", F.lit(None).cast("bigint").alias("website_id"),
        F.col("file_link").alias("link"))
    beginning = F.lit(None).cast("string")
    for site, start in sites.items():
        beginning = F.when(F.col("website_id") == site, F.lit(start)).otherwise(beginning)
    links = (cat.entry_details.select("entry_id", F.inline("webrefs")).filter(~F.col("link").startswith(beginning))
             .select(F.lit("wrong_site").alias("finding"), "entry_id", "website_id", "link"))
    return _of_entries(cat, files.unionByName(links)).select("finding", "entry_id", "website_id", "link").distinct()


def duplicate_ports(cat: Catalog) -> DataFrame:
    """(entry_id, platform_id, title, ports): how many of an entry's ports are listed twice or more.

    Ports are alike in platform and title, and in their link unless one has none.  A port without
    link is thus a duplicate of every other one, so counts per link tell how many have a
    duplicate, without pairs.
    """
    alike = ["entry_id", "platform_id", "title"]
    per_link = (cat.entry_details.select("entry_id", F.inline("ports")).filter("platform_id is not null")
                .withColumn("title", F.coalesce("title", F.lit("")))
                .groupBy(*alike, "link_system").agg(F.count("*").alias("n")))
    counted = per_link.groupBy(*alike).agg(
        F.sum("n").alias("all"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated"),
        F.bool_or(F.col("link_system").isNull()).alias("any_link"))
    return (_of_entries(cat, counted.withColumn("ports", F.when(
        F.col("any_link") & (F.col("all") > 1), F.col("all")).otherwise(F.col("repeated"))))
        .filter("ports > 0").select(*alike, "ports"))
