"""Links built from website masks and from an external maps feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.masks import expand_entry_mask
from shelfmark.sources.catalog import Catalog
from shelfmark.sources.feeds import numbered_lines

# Where sites keep their page about an entry, by the site's id.
LINK_MASKS = {3: "https://www.example.com/item/{e7}", 11: "https://games.example.org/{e1}/",
              25: "https://tips.example.net/{e4}.html"}

MAPS_COLUMNS = ["title", "file_image", "file_res", "file_size", "file_type", "file_date",
                "comments", "file_text", "none1", "file_zip", "numb", "author", "id", "genre",
                "none2"]


def website_links(websites: DataFrame, pairs: DataFrame) -> DataFrame:
    """(website_id, entry_id, url) for (entry_id, website_id) pairs whose site has a link mask.

    The pairs say which site covers which entry; the sites' masks are joined
    on the site id and expanded per row.
    """
    sites = websites.filter(F.col("link_mask").isNotNull()) \
        .select(F.col("id").alias("website_id"), "link_mask")
    return (pairs.select("entry_id", "website_id").join(sites, on="website_id")
            .select("website_id", "entry_id",
                    expand_entry_mask(F.col("link_mask"), F.col("entry_id")).alias("url")))


def entry_links(cat: Catalog, masks: Mapping[int, str] = LINK_MASKS) -> DataFrame:
    """(entry_id, website_id, url): each entry's stored links and those that follow from ``masks``, by site id."""
    entry_id = F.col("id").alias("entry_id")
    sites = F.array(*(F.struct(F.lit(site).cast("bigint").alias("website_id"),
                               expand_entry_mask(F.lit(mask), F.col("id")).alias("url"))
                      for site, mask in masks.items())).cast("array<struct<website_id:bigint,url:string>>")
    stored = (cat.entry_details.select("entry_id", F.inline("webrefs")).filter("link is not null")
              .join(cat.entries.select(entry_id), "entry_id", "left_semi")
              .select("entry_id", "website_id", F.col("link").alias("url")))
    return cat.entries.select(entry_id, F.inline(sites)).unionByName(stored).distinct()


def read_maps_feed(spark: SparkSession, path: str) -> DataFrame:
    """The maps site's ``;``-separated Latin-2 list of 15 text fields; empty fields stay ''."""
    parts = F.split(F.col("line"), ";", -1)
    lines = numbered_lines(spark, path).filter(F.col("line") != "")
    return lines.select(*[F.coalesce(F.get(parts, i), F.lit("")).alias(c)
                          for i, c in enumerate(MAPS_COLUMNS)])


def replace_site_links(webrefs: DataFrame, feed: DataFrame, entries: DataFrame, website_id: int,
                       map_url: str) -> DataFrame:
    """Web references with every link of one site replaced by the feed's maps.

    One new link per distinct (entry id, image) whose entry exists; the URL is
    ``map_url`` plus the image name without its last four characters (its
    extension), language ``en``.
    """
    ids = F.regexp_extract(F.col("id"), "^[0-9]+", 0)
    maps = (feed.filter(F.col("id") != "").select(F.when(ids != "", ids.cast("long")).alias("entry_id"),
                                                   "file_image")
            .join(entries.select(F.col("id").alias("entry_id")), on="entry_id", how="left_semi")
            .distinct()
            .select("entry_id",
                    F.concat(F.lit(map_url), F.substring(F.col("file_image"), 1,
                                                         F.greatest(F.length("file_image") - 4,
                                                                    F.lit(0)))).alias("link"),
                    F.lit(website_id).cast("long").alias("website_id"),
                    F.lit("en").alias("language_id")))
    kept = webrefs.filter(F.col("website_id").isNull() | (F.col("website_id") != website_id))
    return kept.unionByName(maps.select(*webrefs.columns))
