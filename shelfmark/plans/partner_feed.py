"""Comparing the catalogue with the records that partner sites send.

``partner_feed`` holds one record per production of a demo site and per game of
a site about ports.  Entries are tied to them by the links in ``entry_details``.
All joins are equi-joins on ids or whole links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.catalog import Catalog

PARTNER_SITE, THIRD_SITE = 48, 49
PRODUCTION_PAGE = "https://demos.example.org/productions/"
THIRD_PAGE = "https://prods.example.net/prod?which="

PORT_PLATFORM = 7
PORT_SITE = "https://ports.example.org/"
UNRELEASED_SITE = "https://unreleased.example.org/"
PLAYABLE_FILES = (8, 10, 11)
FIRST_OTHER_GENRE = 80

# Removed from a ranking before it is read as a number.
RANKING_NOISE = ("=", "#", "Split", " ")
RESULT_VARIANTS = ("normal results", "alternative results")


def _production_page(production_id: Column) -> Column:
    return F.concat(F.lit(PRODUCTION_PAGE), production_id.cast("string"), F.lit("/"))


def _productions(cat: Catalog) -> DataFrame:
    return cat.partner_feed.filter("kind = 'production'").select(
        F.col("record_id").alias("production_id"), "production.*")


def _entry_ids(cat: Catalog) -> DataFrame:
    return cat.entries.select(F.col("id").alias("entry_id")).distinct()


def _site_links(cat: Catalog, site: int) -> DataFrame:
    """(entry_id, link): the links of existing entries to one site."""
    return (cat.entry_details.select("entry_id", F.inline("webrefs"))
            .filter(F.col("website_id") == site).select("entry_id", "link").distinct()
            .join(_entry_ids(cat), "entry_id", "left_semi"))


def _tied(cat: Catalog, partner_links: DataFrame) -> DataFrame:
    """(entry_id, production_id, link): entries whose link names an existing production."""
    pages = _productions(cat).select("production_id", _production_page(F.col("production_id"))
                                     .alias("page")).distinct()
    closed = F.when(F.col("link").endswith("/"), F.col("link")).otherwise(F.concat("link", F.lit("/")))
    return partner_links.withColumn("page", closed).join(pages, "page").drop("page")


def reconcile_partner_links(cat: Catalog) -> DataFrame:
    """(finding, entry_id, production_id, link): links that one side has and the other lacks.

    The catalogue and the demo site both link to a third site, which shows
    missing and differing links there and pairs that neither side links yet.
    """
    partner_links, third_links = _site_links(cat, PARTNER_SITE), _site_links(cat, THIRD_SITE)
    tied = _tied(cat, partner_links)
    links = _productions(cat).select("production_id", F.inline("links")).distinct()
    third = (links.filter("link_class = 'ThirdSite' and parameter is not null")
             .select("production_id", F.concat(F.lit(THIRD_PAGE), "parameter").alias("third")))
    back = links.filter("link_class = 'Catalogue'")
    wanted = tied.select("entry_id", "production_id").distinct().join(third, "production_id")
    page = _production_page(F.col("production_id")).alias("link")

    def finding(name: str, rows: DataFrame, link: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("finding"), "entry_id", "production_id", link)

    named = (back.select("production_id", F.col("parameter").alias("entry_text"))
             .join(_entry_ids(cat).withColumn("entry_text", F.col("entry_id").cast("string")), "entry_text")
             .select("entry_id", "production_id", page))
    inferred = (third_links.join(third, F.col("link") == F.col("third"))
                .join(partner_links, "entry_id", "left_anti").join(back, "production_id", "left_anti"))
    found = [
        finding("third_link_missing", wanted.join(third_links, "entry_id", "left_anti"),
                F.col("third").alias("link")),
        finding("third_link_differs", wanted.join(third_links, "entry_id").filter("link != third"),
                F.col("link")),
        finding("backlink_missing", tied.join(back, "production_id", "left_anti"), F.col("link")),
        finding("partner_link_missing", named.join(partner_links, ["entry_id", "link"], "left_anti"),
                F.col("link")),
        finding("partner_link_inferred", inferred, page)]
    return reduce(DataFrame.unionByName, found).distinct()


def reconcile_port_links(cat: Catalog) -> DataFrame:
    """(finding, entry_id, title, link): ports that the catalogue or the site about them lacks."""
    entries = cat.entries.select(F.col("id").alias("entry_id"), "title", "genretype_id", "availabletype_id")
    games = (cat.partner_feed.filter("kind = 'game'")
             .select(F.substring_index("game.entry_ref", "/", 1).alias("entry_text"),
                     F.concat(F.lit(f"{PORT_SITE}game/"), "game.slug").alias("link"))
             .join(entries.select("entry_id", F.col("entry_id").cast("string").alias("entry_text")),
                   "entry_text").select("entry_id", "link").distinct())
    ports = (cat.entry_details.select("entry_id", F.inline("ports"))
             .filter(F.col("platform_id") == PORT_PLATFORM)
             .select("entry_id", F.col("link_system").alias("link")).distinct().join(entries, "entry_id"))
    playable = cat.downloads.filter(F.col("filetype_id").isin(*PLAYABLE_FILES)).select("entry_id").distinct()

    at_site = ports.filter(F.col("link").startswith(PORT_SITE)).join(games, ["entry_id", "link"], "left_anti")
    never_released = F.col("availabletype_id").eqNullSafe("N")
    elsewhere = ports.filter(~F.col("link").startswith(PORT_SITE) & ~F.col("link").startswith(UNRELEASED_SITE))
    found = {
        "missing_here": games.filter("link is not null").join(ports, ["entry_id", "link"], "left_anti")
                             .join(entries, "entry_id"),
        "missing_there": at_site.filter(~never_released).unionByName(
            at_site.filter(never_released).join(playable, "entry_id", "left_semi")),
        "linked_elsewhere": elsewhere.join(games, "entry_id", "left_anti"),
        "no_link": ports.filter(F.col("link").isNull()
                                & (F.coalesce("genretype_id", F.lit(0)) < FIRST_OTHER_GENRE))}
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("finding"), "entry_id", "title", "link")
        for name, rows in found.items())).distinct()


def category_rules(cat: Catalog) -> list[tuple[str, str]]:
    """(find, put) in order of use: the short fixed list that turns competitions into categories."""
    rules = (cat.partner_feed.filter("kind = 'category_rule'").select("category_rule.*").distinct()
             .orderBy("rule_no").collect())
    return [(rule["find_text"], rule["put_text"] or "") for rule in rules if rule["find_text"]]


def party_memberships(cat: Catalog) -> DataFrame:
    """(entry_id, party_name, category, member_seq, variant): party items that no tag holds yet.

    A placing is known when a tag named like the party has the entry in that
    category; a release or an invitation, when such a tag has the entry at all.
    """
    tied = _tied(cat, _site_links(cat, PARTNER_SITE)).select("entry_id", "production_id").distinct()
    items = (_productions(cat).select("production_id", F.inline("parties"))
             .join(tied, "production_id").filter("role != 'placing' or competition is not null"))
    placing, competition = F.col("role") == "placing", F.rtrim("competition")
    category = F.col("competition")
    for find, put in category_rules(cat):
        category = F.replace(category, F.lit(find), F.lit(put))
    rank = F.col("ranking")
    for noise in RANKING_NOISE:
        rank = F.replace(rank, F.lit(noise), F.lit(""))
    variant = F.lit("*")
    for name in RESULT_VARIANTS:
        variant = F.when(placing & competition.endswith(f"({name})"), name).otherwise(variant)
    candidates = items.select(
        "entry_id", F.rtrim("party_name").alias("party_name"),
        F.when(placing, F.rtrim(category)).when(F.col("role") == "invitation", "Invitation").alias("category"),
        F.when(placing & rank.rlike(r"\A[0-9]+\z"), rank.try_cast("smallint")).alias("member_seq"),
        variant.alias("variant"), placing.alias("placing")).distinct()
    known = cat.tags.select(F.rtrim("name").alias("party_name"), F.inline("members")).select(
        "party_name", "entry_id", F.rtrim("category").alias("category")).distinct()
    return (candidates.filter("placing").join(known, ["party_name", "entry_id", "category"], "left_anti")
            .unionByName(candidates.filter("not placing").join(known, ["party_name", "entry_id"], "left_anti"),
                         allowMissingColumns=True)
            .select("entry_id", "party_name", "category", "member_seq", "variant").distinct())


def unknown_parties(cat: Catalog) -> DataFrame:
    """(name, link): parties that productions of existing entries went to and that no tag is named after.

    ``link`` is a website that any production gives for the party.
    """
    parties = _productions(cat).select("production_id", F.inline("parties")).withColumn("name", F.rtrim("party_name"))
    sites = parties.groupBy("name").agg(F.min(F.when(F.col("party_website") != "", F.col("party_website"))).alias("link"))
    tied = _tied(cat, _site_links(cat, PARTNER_SITE)).select("production_id").distinct()
    return (parties.join(tied, "production_id", "left_semi").select("name").filter("name is not null").distinct()
            .join(cat.tags.select(F.rtrim("name").alias("name")), "name", "left_anti").join(sites, "name"))


def latest_site_links(cat: Catalog) -> DataFrame:
    """(entry_id, link): the links between existing entries and productions by the partner's records."""
    links = _productions(cat).select("production_id", F.inline("links")).filter("link_class = 'Catalogue'")
    return (links.withColumn("entry_text", F.trim("parameter"))
            .join(_entry_ids(cat).withColumn("entry_text", F.col("entry_id").cast("string")), "entry_text")
            .select("entry_id", _production_page(F.col("production_id")).alias("link")).distinct())


def missing_categories(cat: Catalog, memberships: DataFrame) -> DataFrame:
    """(category): categories among the memberships that no member of a tag has."""
    used = cat.tags.select(F.explode("members.category").alias("category")).select(
        F.rtrim("category").alias("category"))
    return memberships.select("category").filter("category is not null").distinct().join(
        used, "category", "left_anti")
