"""Partner-site reconciliation on small made-up partner and catalogue tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import partner
from shelfmark.plans.partner import PartnerSite

# Made-up sites and link classes for the test.
SITE = PartnerSite(site_id=48, third_site_id=49, production_url="https://partner.example.org/p/",
                   third_url="https://third.example.org/prod?which=",
                   entry_url="https://catalogue.example.org/entry/", third_link_class="ThirdProd",
                   backlink_class="CatalogueEntry", skipped_tags=(999,))


def df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def world(spark):
    w = {}
    w["entries"] = df(spark, "id long, title string", [(1, "A"), (2, "B"), (3, "C"), (4, "D")])
    w["webrefs"] = df(spark, "entry_id long, link string, website_id long, language_id string", [
        (1, "https://partner.example.org/p/100/", 48, "en"),
        (2, "https://partner.example.org/p/200/", 48, "en"),
        (2, "https://third.example.org/prod?which=7", 49, "en"),
        (3, "https://third.example.org/prod?which=8", 49, "en"),
        (9, "https://partner.example.org/p/100/", 48, "en"),      # entry that does not exist
        (4, "https://partner.example.org/p/x/", 48, "en"),        # no number
    ])
    w["productions"] = df(spark, "id long", [(100,), (200,), (300,)])
    w["links"] = df(spark, "production_id long, link_class string, parameter string", [
        (100, "ThirdProd", "5"), (200, "ThirdProd", "6"), (200, "CatalogueEntry", "2"),
        (300, "ThirdProd", "8"), (300, "CatalogueEntry", "4")])
    w["parties"] = df(spark, "id long, name string, website string", [
        (10, "Fun Party", ""), (11, "Known Party", "https://known.example.org"),
        (12, "Far Party", "https://far.example.org")])
    w["competitions"] = df(spark, "id long, party_id long, name string", [
        (50, 10, "8-bit demo (normal results)"), (51, 11, "Wild Intro 4k"),
        (52, 11, "Known Compo")])
    w["placings"] = df(spark, "production_id long, competition_id long, ranking string", [
        (100, 50, "=3"), (100, 51, "Split 2"), (200, 52, "DQ")])
    w["releases"] = df(spark, "production_id long, party_id long", [(200, 11)])
    w["invitations"] = df(spark, "production_id long, party_id long", [(100, 11), (300, 12)])
    w["tags"] = df(spark, "id long, name string, tagtype_id string, link string", [
        (500, "Known Party ", "D", None), (400, "Series", "S", None), (501, "Fun Party", "D", None)])
    w["categories"] = df(spark, "id long, text string", [
        (1, "8Bit Demo"), (2, "Invitation"), (3, "Known Compo")])
    w["members"] = df(spark, "entry_id long, tag_id long, category_id long, member_seq short, "
                             "variant string", [(2, 500, 3, 1, "*")])
    w["xwalk"] = partner.crosswalk(w["entries"], w["webrefs"], w["productions"], SITE)
    return w


def rows(d, *cols):
    return sorted(tuple(r[c] for c in cols) for r in d.collect())


def test_canonical_category(spark):
    got = spark.range(1).select(partner.canonical_category(F.lit("8-bit demo (normal results)"))
                                .alias("v")).first().v
    assert got == "8Bit Demo "


def test_crosswalk(world):
    assert rows(world["xwalk"], "entry_id", "production_id") == [(1, 100), (2, 200)]


def test_missing_events_and_ids(spark, world):
    w = world
    w["tags"] = w["tags"].filter(F.col("id") != 501)
    events = partner.missing_events(w["xwalk"], w["placings"], w["competitions"], w["releases"],
                                    w["invitations"], w["parties"], w["tags"])
    assert rows(events, "party_id", "name", "link") == [(10, "Fun Party", None)]
    new = df(spark, "name string", [("Zeta",), ("Alpha",), ("Mid",)])
    ids = partner.allocate_tag_ids(new, w["tags"], "D")
    assert rows(ids, "name", "id") == [("Alpha", 501), ("Mid", 502), ("Zeta", 503)]


def test_missing_categories(world):
    w = world
    got = rows(partner.missing_categories(w["xwalk"], w["placings"], w["competitions"],
                                          w["categories"]), "text")
    assert got == [("Wild 4K Intro",)]


def test_missing_members(world):
    w = world
    got = rows(partner.missing_members(w["xwalk"], w["placings"], w["competitions"], w["releases"],
                                       w["invitations"], w["parties"], w["tags"], w["categories"],
                                       w["members"], SITE),
               "entry_id", "tag_id", "category_id", "member_seq", "variant")
    # Entry 1: placed 3rd at Fun Party (normal results) and invited by Known Party;
    # entry 2's release at Known Party is already a member there.
    assert got == [(1, 500, 2, None, "*"), (1, 501, 1, 3, "normal results")]


def test_link_reports(world):
    w = world
    assert rows(partner.missing_third_party_links(w["xwalk"], w["links"], w["webrefs"], SITE),
                "entry_id", "link") == [(1, "https://third.example.org/prod?which=5")]
    assert rows(partner.conflicting_links(w["xwalk"], w["links"], w["webrefs"], SITE),
                "link", "parameter", "entry_id", "production_id") == [
        ("https://third.example.org/prod?which=7", "6", 2, 200)]
    assert rows(partner.missing_backlinks(w["xwalk"], w["links"], w["webrefs"], SITE),
                "entry_url", "link") == [("https://catalogue.example.org/entry/1",
                                          "https://partner.example.org/p/100/")]
    assert rows(partner.missing_forward_links(w["entries"], w["productions"], w["links"],
                                              w["webrefs"], SITE), "entry_id", "link") == [
        (4, "https://partner.example.org/p/300/")]
    # Entry 3 shares third-site production 8 with partner production 300, but 300 links back.
    assert partner.inferred_links(w["entries"], w["productions"], w["links"], w["webrefs"],
                                  SITE).count() == 0
    no_back = w["links"].filter(~((F.col("production_id") == 300)
                                  & (F.col("link_class") == "CatalogueEntry")))
    assert rows(partner.inferred_links(w["entries"], w["productions"], no_back, w["webrefs"], SITE),
                "entry_id", "link") == [(3, "https://partner.example.org/p/300/")]
