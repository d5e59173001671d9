"""Reconciliation with sites that catalogue ports of our entries to other platforms.

A site exports a tab-separated list (wrapped in a little HTML) of its games,
each optionally naming one of our entries.  Our ``ports`` table (id,
entry_id, platform_id, title, is_official, link_system) links entries to
those games.  The reports find links either side lacks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.feeds import numbered_lines

HTML_END = "</body></html>"
# Download types that show a title was really released (tape, disk and snapshot images).
RELEASED_FILE_TYPES = (8, 10, 11)
FEED_COLUMNS = ["site_name", "site_slug", "site_id", "spectrum_id", "date_added", "date_year",
                "publisher", "genre"]


@dataclass(frozen=True)
class PortSite:
    """One port site: our platform id for it and how its game links are built."""

    platform_id: int
    game_url: str                # game URL up to the slug or id
    link_by: str                 # "slug" or "id": which feed column ends the link
    own_prefix: str              # prefix of every link to this site
    unreleased_prefix: str       # prefix of links to a site for games never released


def read_port_feed(spark: SparkSession, path: str, site: PortSite,
                   columns: Sequence[str] = FEED_COLUMNS, head: int = 3) -> DataFrame:
    """The site's export as rows: HTML remnants removed, blanks made NULL, our entry id parsed."""
    lines = numbered_lines(spark, path).filter(F.col("line_no") > head)
    parts = F.split(F.col("line"), "\t", -1)
    raw = lines.select(*[F.get(parts, i).alias(c) for i, c in enumerate(columns)])
    raw = raw.filter(F.col(columns[0]) != HTML_END)
    last = columns[-1]
    feed = raw.select(
        F.replace(F.col("site_name"), F.lit("&amp;"), F.lit("&")).alias("site_name"),
        "site_slug", F.expr("try_cast(site_id AS BIGINT)").alias("site_id"),
        F.when(F.col("spectrum_id") != "", F.col("spectrum_id")).alias("spectrum_id"),
        "date_added",
        F.expr("nullif(try_cast(date_year AS SMALLINT), 0)").alias("date_year"),
        F.when(F.col("publisher") != "(unknown)", F.col("publisher")).alias("publisher"),
        *[(F.replace(F.col(c), F.lit(HTML_END), F.lit("")) if c == last else F.col(c)).alias(c)
          for c in columns[7:]])
    digits = F.regexp_extract(F.substring_index(F.col("spectrum_id"), "/", 1), "^[0-9]+", 0)
    key = F.col("site_slug") if site.link_by == "slug" else F.col("site_id").cast("string")
    return feed.withColumn("entry_id", F.when(digits != "", digits.cast("long"))) \
        .withColumn("site_link", F.when(key.isNotNull(), F.concat(F.lit(site.game_url), key)))


def rejected_feed_rows(feed: DataFrame, entries: DataFrame) -> DataFrame:
    """Feed rows naming an entry we do not have (they would break the entry key)."""
    return feed.filter(F.col("entry_id").isNotNull()) \
        .join(entries.select(F.col("id").alias("entry_id")), on="entry_id", how="left_anti")


def _platform_ports(ports: DataFrame, site: PortSite) -> DataFrame:
    return ports.filter(F.col("platform_id") == site.platform_id)


def ports_missing_locally(entries, ports, feed, site: PortSite) -> DataFrame:
    """(id, title, link): the site links a game to our entry and we have no such port link."""
    ours = _platform_ports(ports, site).select("entry_id", F.col("link_system").alias("site_link"))
    return (feed.filter(F.col("site_link").isNotNull())
            .join(entries.select(F.col("id").alias("entry_id"), "title"), on="entry_id")
            .join(ours, on=["entry_id", "site_link"], how="left_anti")
            .select(F.col("entry_id").alias("id"), "title", F.col("site_link").alias("link")))


def ports_missing_remotely(entries, ports, downloads, feed, site: PortSite) -> DataFrame:
    """Our links to the site that its export lacks; never-released entries only with a real file."""
    released = downloads.filter(F.col("filetype_id").isin(*RELEASED_FILE_TYPES)) \
        .select(F.col("entry_id").alias("id")).distinct().withColumn("_has_file", F.lit(True))
    e = (entries.select("id", "title", "availabletype_id").join(released, on="id", how="left")
         .filter((F.coalesce("availabletype_id", F.lit("")) != "N") | F.col("_has_file").isNotNull()))
    ours = (_platform_ports(ports, site).filter(F.col("link_system").startswith(site.own_prefix))
            .select(F.col("entry_id").alias("id"), F.col("title").alias("port_title"),
                    "link_system"))
    listed = feed.select(F.col("entry_id").alias("id"), F.col("site_link").alias("link_system"))
    return (e.join(ours, on="id").join(listed, on=["id", "link_system"], how="left_anti")
            .select("id", "title", F.coalesce("port_title", "title").alias("port_title"),
                    "link_system"))


def ports_linked_elsewhere(entries, ports, feed, site: PortSite) -> DataFrame:
    """Ports linked to neither the site nor the unreleased-games site, for entries the site lacks."""
    link = F.col("link_system")
    ours = _platform_ports(ports, site).filter(
        link.isNotNull() & ~link.startswith(site.own_prefix) & ~link.startswith(site.unreleased_prefix))
    listed = feed.filter(F.col("entry_id").isNotNull()).select("entry_id").distinct()
    return (ours.join(listed, on="entry_id", how="left_anti")
            .join(entries.select(F.col("id").alias("entry_id"), F.col("title").alias("entry_title")),
                  on="entry_id")
            .select("entry_id", "entry_title", "id", "title", "link_system"))


def ports_without_link(entries, ports, publishers, labels, site: PortSite) -> DataFrame:
    """(id, title, publishers, genretype_id) for non-collection entries with a port lacking a link.

    Publishers are the release-0 publishers in position order, each named once,
    joined by " / " (NULL when there are none).
    """
    e = entries.filter(F.coalesce("genretype_id", F.lit(0)) < 80).select("id", "title", "genretype_id")
    linkless = _platform_ports(ports, site).filter(F.col("link_system").isNull()) \
        .select(F.col("entry_id").alias("id")).distinct()
    names = (publishers.filter(F.col("release_seq") == 0)
             .select(F.col("entry_id").alias("id"), "publisher_seq", "label_id")
             .join(labels.select(F.col("id").alias("label_id"), "name"), on="label_id")
             .groupBy("id", "label_id", "name").agg(F.min("publisher_seq").alias("seq")))
    listed = names.groupBy("id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("seq", "name"))), lambda x: x["name"]), " / ")
        .alias("publishers"))
    return (e.join(linkless, on="id", how="left_semi").join(listed, on="id", how="left")
            .select("id", "title", "publishers", "genretype_id"))
