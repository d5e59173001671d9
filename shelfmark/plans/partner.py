"""Reconciliation with a partner site that lists demoscene productions and parties.

Our catalogue links entries to partner productions through web references
of the partner's site id.  From the partner's tables the jobs below propose
what we lack (event tags, competition categories, memberships, links) and
report links that disagree.  Every proposal is a typed DataFrame that can be
appended to our tables, not SQL text.

Our side: ``entries``, ``webrefs`` (entry_id, link, website_id, language_id),
``tags`` (id, name, tagtype_id, link), ``members`` (entry_id, tag_id,
category_id, member_seq, variant) and ``categories`` (id, text).  Partner
side: ``productions`` (id), ``production_links`` (production_id, link_class,
parameter), ``parties`` (id, name, website), ``competitions`` (id, party_id,
name), ``placings`` (production_id, competition_id, ranking),
``party_releases`` and ``party_invitations`` (production_id, party_id).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.ordinal import ordinal

# Ordered, case-sensitive rewrites that turn partner competition names into our
# category names (applied left to right; a removed suffix can leave a space).
CATEGORY_REWRITES = [
    ("CAFePARTY 2019 Invitations", "Invitation"), ("BASIC 10Liner Contest ", ""),
    ("Old School Demo", "Oldschool Demo"), ("Combined - Game", "Combined Game"),
    ("64 Byte Intro Oldschool", "Oldschool 64b Intro"), ("Low End", "LowEnd"),
    (" Tiny Intro (256b)", " 256b Intro"), (" Intro 256B", " 256b Intro"),
    (" Intro 4KB", " 4K Intro"), (" Intro 4Kb", " 4K Intro"), (" Intro 4k", " 4K Intro"),
    ("640k ", "640K "), (" Byte ", "b "), ("Kb ", "K "), ("kb ", "K "), ("1k", "1K"),
    ("4k", "4K"), ("8-bit - ", "8Bit "), ("8-bit ", "8Bit "), ("8bit", "8Bit"),
    (" plattform ", " Platform "), (" showcase", " Showcase"), (" intro", " Intro"),
    (" demo", " Demo"), (" game", " Game"), ("WILD", "Wild"), ("(normal results)", ""),
    ("(alternative results)", ""),
]
# Text removed from a ranking before it is read as a position.
RANKING_NOISE = ["=", "#", "Split", " "]


@dataclass(frozen=True)
class PartnerSite:
    """Where the partner's links point and how its link classes are named."""

    site_id: int                 # our website id for partner production links
    third_site_id: int           # our website id for the third site both sides link to
    production_url: str          # partner production URL up to the id
    third_url: str               # third-site URL up to the production number
    entry_url: str               # our public entry URL up to the id
    third_link_class: str        # partner link class naming a third-site production
    backlink_class: str          # partner link class naming one of our entries
    event_tag_type: str = "D"    # our tag type for demo parties
    invitation_category: str = "Invitation"
    skipped_tags: tuple[int, ...] = ()


def canonical_category(name: Column) -> Column:
    """A competition name rewritten to our category naming."""
    for old, new in CATEGORY_REWRITES:
        name = F.replace(name, F.lit(old), F.lit(new))
    return name


def _leading_number(text: Column) -> Column:
    """The leading digits of a text as a number; NULL when there are none."""
    digits = F.regexp_extract(text, "^[0-9]+", 0)
    return F.when(digits != "", digits.cast("long"))


def _production_id(link: Column, site: PartnerSite) -> Column:
    """The production that a link to the partner names."""
    return _leading_number(F.replace(F.replace(link, F.lit(site.production_url), F.lit("")),
                                     F.lit("/"), F.lit("")))


def crosswalk(entries: DataFrame, webrefs: DataFrame, productions: DataFrame,
              site: PartnerSite) -> DataFrame:
    """(entry_id, production_id) for our partner links that name an existing production."""
    links = webrefs.filter(F.col("website_id") == site.site_id).select(
        "entry_id", _production_id(F.col("link"), site).alias("production_id"))
    links = links.join(entries.select(F.col("id").alias("entry_id")), on="entry_id", how="left_semi")
    return links.join(productions.select(F.col("id").alias("production_id")), on="production_id",
                      how="left_semi").select("entry_id", "production_id").distinct()


def _party_appearances(xwalk: DataFrame, placings: DataFrame, competitions: DataFrame,
                       party_releases: DataFrame, party_invitations: DataFrame) -> DataFrame:
    """(entry_id, production_id, party_id, kind, competition) for every way a production met a party."""
    comps = competitions.select(F.col("id").alias("competition_id"), "party_id",
                                F.col("name").alias("competition"))
    placed = (placings.select("production_id", "competition_id", "ranking").join(comps, "competition_id")
              .select("production_id", "party_id", F.lit("placing").alias("kind"), "competition",
                      "ranking"))
    released = party_releases.select("production_id", "party_id", F.lit("release").alias("kind"),
                                     F.lit(None).cast("string").alias("competition"),
                                     F.lit(None).cast("string").alias("ranking"))
    invited = party_invitations.select("production_id", "party_id",
                                       F.lit("invitation").alias("kind"),
                                       F.lit(None).cast("string").alias("competition"),
                                       F.lit(None).cast("string").alias("ranking"))
    return xwalk.join(placed.unionByName(released).unionByName(invited), on="production_id")


def missing_events(xwalk, placings, competitions, party_releases, party_invitations, parties,
                   tags) -> DataFrame:
    """(party_id, name, link) of parties our linked productions met whose name is no tag's name."""
    met = _party_appearances(xwalk, placings, competitions, party_releases, party_invitations) \
        .select("party_id").distinct()
    found = parties.select(F.col("id").alias("party_id"), "name", "website") \
        .join(met, on="party_id", how="left_semi")
    known = tags.select(F.rtrim("name").alias("_name")).distinct()
    return (found.join(known, F.rtrim(found["name"]) == known["_name"], "left_anti")
            .select("party_id", "name",
                    F.when(F.col("website") != "", F.col("website")).alias("link")))


def allocate_tag_ids(new_tags: DataFrame, tags: DataFrame, tag_type: str,
                     name: str = "name") -> DataFrame:
    """New tags numbered on from the highest id of ``tag_type``, in name order."""
    base = tags.filter(F.col("tagtype_id") == tag_type).agg(F.max("id")).first()[0] or 0
    numbered = ordinal(new_tags, [name], out="_n")
    return (numbered.withColumn("id", F.lit(base).cast("long") + F.col("_n"))
            .withColumn("tagtype_id", F.lit(tag_type)).drop("_n"))


def missing_categories(xwalk, placings, competitions, categories) -> DataFrame:
    """(text) of rewritten competition names of linked placings that are not our categories."""
    comps = competitions.select(F.col("id").alias("competition_id"), "name")
    names = (xwalk.join(placings.select("production_id", "competition_id"), on="production_id")
             .join(comps, on="competition_id")
             .select(canonical_category(F.col("name")).alias("text")).distinct())
    known = categories.select(F.rtrim("text").alias("_text")).distinct()
    return names.join(known, F.rtrim(names["text"]) == known["_text"], "left_anti")


def missing_members(xwalk, placings, competitions, party_releases, party_invitations, parties,
                    tags, categories, members, site: PartnerSite) -> DataFrame:
    """(entry_id, tag_id, category_id, member_seq, variant) memberships the partner knows and we lack.

    Placings need a known category and are new when (tag, entry, category)
    is absent; invitations and releases are new when (tag, entry) is absent.
    Tags and parties match by name; apply the event and category proposals
    first, or unmatched rows drop out here.
    """
    seen = _party_appearances(xwalk, placings, competitions, party_releases, party_invitations)
    tag_ids = tags.select(F.col("id").alias("tag_id"), F.rtrim("name").alias("_party_name"))
    party_names = parties.select(F.col("id").alias("party_id"), F.rtrim("name").alias("_party_name"))
    seen = seen.join(party_names, on="party_id").join(tag_ids, on="_party_name")
    cats = categories.select(F.col("id").alias("category_id"), F.rtrim("text").alias("_cat"))

    position = F.col("ranking")
    for noise in RANKING_NOISE:
        position = F.replace(position, F.lit(noise), F.lit(""))
    variant = (F.when(F.col("competition").endswith("(normal results)"), "normal results")
               .when(F.col("competition").endswith("(alternative results)"), "alternative results")
               .otherwise("*"))
    placed = (seen.filter(F.col("kind") == "placing")
              .filter(~F.col("tag_id").isin(*site.skipped_tags) if site.skipped_tags else F.lit(True))
              .withColumn("_cat", F.rtrim(canonical_category(F.col("competition"))))
              .join(cats, on="_cat")
              .select("entry_id", "tag_id", "category_id",
                      F.when(position.rlike(r"^[0-9]+\z"), position.cast("short")).alias("member_seq"),
                      variant.alias("variant")))
    placed = placed.join(members.select("entry_id", "tag_id", "category_id"),
                         on=["entry_id", "tag_id", "category_id"], how="left_anti")
    pairs = members.select("entry_id", "tag_id").distinct()
    invited = (seen.filter(F.col("kind") == "invitation")
               .withColumn("_cat", F.lit(site.invitation_category)).join(cats, on="_cat")
               .select("entry_id", "tag_id", "category_id",
                       F.lit(None).cast("short").alias("member_seq"), F.lit("*").alias("variant"))
               .join(pairs, on=["entry_id", "tag_id"], how="left_anti"))
    released = (seen.filter(F.col("kind") == "release")
                .select("entry_id", "tag_id", F.lit(None).cast("long").alias("category_id"),
                        F.lit(None).cast("short").alias("member_seq"), F.lit("*").alias("variant"))
                .join(pairs, on=["entry_id", "tag_id"], how="left_anti"))
    return placed.unionByName(invited).unionByName(released)


def _third_links(production_links: DataFrame, site: PartnerSite) -> DataFrame:
    return production_links.filter(F.col("link_class") == site.third_link_class).select(
        "production_id", "parameter",
        F.concat(F.lit(site.third_url), F.col("parameter")).alias("third_link"))


def missing_third_party_links(xwalk, production_links, webrefs, site: PartnerSite) -> DataFrame:
    """New web references to the third site for entries that have none."""
    linked = webrefs.filter(F.col("website_id") == site.third_site_id).select("entry_id").distinct()
    return (xwalk.join(_third_links(production_links, site), on="production_id")
            .join(linked, on="entry_id", how="left_anti")
            .select("entry_id", F.col("third_link").alias("link"), F.lit("en").alias("language_id"),
                    F.lit(site.third_site_id).cast("long").alias("website_id")))


def conflicting_links(xwalk, production_links, webrefs, site: PartnerSite) -> DataFrame:
    """(link, parameter, entry_id, production_id) where our third-site link differs from the partner's."""
    ours = webrefs.filter(F.col("website_id") == site.third_site_id).select("entry_id", "link")
    return (xwalk.join(_third_links(production_links, site), on="production_id")
            .join(ours, on="entry_id").filter(F.col("link") != F.col("third_link"))
            .select("link", "parameter", "entry_id", "production_id"))


def missing_backlinks(xwalk, production_links, webrefs, site: PartnerSite) -> DataFrame:
    """(entry_url, link) for productions we link to that carry no link back to us."""
    back = production_links.filter(F.col("link_class") == site.backlink_class) \
        .select("production_id").distinct()
    ours = webrefs.filter(F.col("website_id") == site.site_id).select(
        "entry_id", "link", _production_id(F.col("link"), site).alias("production_id"))
    return (xwalk.join(back, on="production_id", how="left_anti")
            .join(ours, on=["entry_id", "production_id"])
            .select(F.concat(F.lit(site.entry_url), F.col("entry_id").cast("string"))
                    .alias("entry_url"), "link"))


def _production_link(production_id: Column, site: PartnerSite) -> Column:
    return F.concat(F.lit(site.production_url), production_id.cast("string"), F.lit("/"))


def missing_forward_links(entries, productions, production_links, webrefs,
                          site: PartnerSite) -> DataFrame:
    """(entry_id, link) where the partner links to our entry and we lack that exact link back."""
    back = (production_links.filter(F.col("link_class") == site.backlink_class)
            .select("production_id", _leading_number(F.col("parameter")).alias("entry_id"))
            .join(productions.select(F.col("id").alias("production_id")), on="production_id",
                  how="left_semi")
            .join(entries.select(F.col("id").alias("entry_id")), on="entry_id", how="left_semi")
            .select("entry_id", _production_link(F.col("production_id"), site).alias("link")))
    ours = webrefs.filter(F.col("website_id") == site.site_id).select("entry_id", "link")
    return back.join(ours, on=["entry_id", "link"], how="left_anti")


def inferred_links(entries, productions, production_links, webrefs, site: PartnerSite) -> DataFrame:
    """New partner links found through a shared third-site link.

    The entry must have no partner link yet and the production no link back.
    """
    third = webrefs.filter(F.col("website_id") == site.third_site_id) \
        .select("entry_id", F.col("link").alias("third_link")) \
        .join(entries.select(F.col("id").alias("entry_id")), on="entry_id", how="left_semi")
    back = production_links.filter(F.col("link_class") == site.backlink_class) \
        .select("production_id").distinct()
    has_partner = webrefs.filter(F.col("website_id") == site.site_id).select("entry_id").distinct()
    found = (third.join(_third_links(production_links, site), on="third_link")
             .join(productions.select(F.col("id").alias("production_id")), on="production_id",
                   how="left_semi")
             .join(has_partner, on="entry_id", how="left_anti")
             .join(back, on="production_id", how="left_anti"))
    return found.select("entry_id", _production_link(F.col("production_id"), site).alias("link"),
                        F.lit("en").alias("language_id"),
                        F.lit(site.site_id).cast("long").alias("website_id"))
