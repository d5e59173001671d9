"""Jobs on records of partner sites and on dump lines, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import catalog, frame
from shelfmark.operators.changes import changed_lists, merged_lists
from shelfmark.plans import partner_feed, review_runs, reviews
from shelfmark.sources.dumps import statement_lines, statement_rows

PAGE, THIRD = partner_feed.PRODUCTION_PAGE, partner_feed.THIRD_PAGE


def rows(table):
    return sorted((tuple(row) for row in table.collect()), key=repr)


def production(number, links=(), parties=()):
    return {"record_id": number, "kind": "production", "production": ("Title", list(parties), list(links))}


def test_partner_links_in_both_directions(spark):
    cat = catalog(
        spark, entries=[{"id": n} for n in (1, 2, 3, 4)],
        entry_details=[
            {"entry_id": 1, "webrefs": [(f"{PAGE}10", 48), (f"{PAGE}99/", 48)]},
            {"entry_id": 2, "webrefs": [(f"{PAGE}11/", 48), (f"{THIRD}5", 49), (f"{THIRD}6", 49)]},
            {"entry_id": 3, "webrefs": [(f"{THIRD}7", 49)]},
            {"entry_id": 8, "webrefs": [(f"{PAGE}10/", 48)]}],
        partner_feed=[production(10, [("ThirdSite", "4"), ("ThirdSite", "4")]),
                      production(11, [("ThirdSite", "6"), ("Catalogue", "4"), ("Catalogue", "x")]),
                      production(12, [("ThirdSite", "7")])])
    assert rows(partner_feed.reconcile_partner_links(cat)) == sorted([
        ("third_link_missing", 1, 10, f"{THIRD}4"), ("backlink_missing", 1, 10, f"{PAGE}10"),
        ("third_link_differs", 2, 11, f"{THIRD}5"), ("partner_link_missing", 4, 11, f"{PAGE}11/"),
        ("partner_link_inferred", 3, 12, f"{PAGE}12/")], key=repr)


def test_port_links(spark):
    site = partner_feed.PORT_SITE
    game = lambda n, slug, ref: {"record_id": n, "kind": "game", "game": ("Name", slug, ref, 0)}
    port = lambda link, platform=7: (platform, None, link)
    cat = catalog(
        spark, entries=[{"id": n, "title": f"T{n}", "genretype_id": 80 if n == 5 else None,
                         "availabletype_id": "N" if n in (3, 4) else None} for n in range(1, 8)],
        downloads=[{"id": 1, "entry_id": 4, "filetype_id": 8}],
        entry_details=[{"entry_id": 1, "ports": [port(f"{site}game/a")]},
                       {"entry_id": 2, "ports": [port(f"{site}game/old"), port(f"{site}game/x", 8)]},
                       {"entry_id": 3, "ports": [port(f"{site}game/c")]},
                       {"entry_id": 4, "ports": [port(f"{site}game/d")]},
                       {"entry_id": 5, "ports": [port(None)]},
                       {"entry_id": 6, "ports": [port(None), port("http://else/")]},
                       {"entry_id": 7, "ports": [port(partner_feed.UNRELEASED_SITE + "g")]}],
        partner_feed=[game(1, "a", "1/more"), game(2, "b", "2"), game(3, "z", "77"), game(4, None, "5")])
    assert rows(partner_feed.reconcile_port_links(cat)) == sorted([
        ("missing_here", 2, "T2", f"{site}game/b"), ("missing_there", 2, "T2", f"{site}game/old"),
        ("missing_there", 4, "T4", f"{site}game/d"), ("linked_elsewhere", 6, "T6", "http://else/"),
        ("no_link", 6, "T6", None)], key=repr)


def test_party_items_that_no_tag_holds(spark):
    item = lambda party, role, competition=None, ranking=None: (party, "", role, competition, ranking)
    cat = catalog(
        spark, entries=[{"id": 1}], entry_details=[{"entry_id": 1, "webrefs": [(f"{PAGE}10/", 48)]}],
        tags=[{"id": 1, "name": "Old Party ", "tagtype_id": "D", "members": [(1, "Wild", 1, "*")]}],
        partner_feed=[
            production(10, parties=[
                item("Old Party", "placing", "WILD", "1"), item("Old Party", "release"),
                item("Old Party", "placing", "Low End Demo (normal results)", "=3"),
                item("New Party", "placing", None, "2"), item("New Party", "placing", "Demo", "40000"),
                item("New Party", "release"), item("New Party", "invitation")]),
            {"record_id": 2, "kind": "category_rule", "category_rule": (2, "(normal results)", "")},
            {"record_id": 3, "kind": "category_rule", "category_rule": (1, "Low End", "LowEnd")},
            {"record_id": 4, "kind": "category_rule", "category_rule": (3, "WILD", "Wild")}])
    found = partner_feed.party_memberships(cat)
    assert rows(found) == sorted([
        (1, "Old Party", "LowEnd Demo", 3, "normal results"), (1, "New Party", "Demo", None, "*"),
        (1, "New Party", None, None, "*"), (1, "New Party", "Invitation", None, "*")], key=repr)
    assert rows(partner_feed.unknown_parties(cat)) == [("New Party", None)]
    assert rows(partner_feed.missing_categories(cat, found)) == [("Demo",), ("Invitation",), ("LowEnd Demo",)]


def test_only_changed_links_are_written(spark):
    old = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "c"), (4, None)], "entry_id long, link string")
    new = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "x"), (5, "y")], "entry_id long, link string")
    changes = changed_lists(old, new, "entry_id", "link")
    assert rows(changes) == [(2, ["x"]), (3, []), (5, ["y"])]
    assert rows(merged_lists(old, changes, "entry_id", "link")) == [(1, "a"), (1, "b"), (2, "x"), (5, "y")]


def test_retracted_runs_leave_nothing(spark):
    ref = {"referencetype_id": 10, "score_group": "", "is_original": 0}
    own = frame(spark, "magrefs", [{"id": 1, "entry_id": 1, "issue_id": 1, "page": 5, "review_id": 70, "award_id": 3, **ref},
                                   {"id": 2, "entry_id": 2, "issue_id": 1, "page": 0, "award_id": 999, **ref}])
    feed = lambda *made: reviews.partner_reviews(frame(spark, "partner_feed", [
        {"record_id": n, "kind": "review", "entry_id": entry, "issue_id": 1, "review": (text, page, award, [], [], None, None, None)}
        for n, entry, page, text, award in made]))
    start = review_runs.with_history(own)
    one = review_runs.merge_run(start, feed((1, 1, "5", 11, 999), (2, 3, "7", 12, 4)), 1)
    two = review_runs.merge_run(one, feed((3, 2, "x", 13, None), (4, 3, "7", 14, 5), (5, 3, "7", 15, 6)), 2)
    state = lambda table: rows(table.select("entry_id", "page", "review_id", "award_id", "added_by"))
    assert state(one) == sorted([(1, 5, 11, None, None), (2, 0, None, 999, None), (3, 7, 12, 4, 1)], key=repr)
    assert state(two) == sorted([(1, 5, None, None, None), (2, 0, 13, None, None), (3, 7, 14, 5, 1), (3, 7, 15, 6, 2)], key=repr)
    assert rows(review_runs.retract_run(two, 2)) == rows(one.select(*two.columns))
    assert rows(review_runs.retract_run(one, 1).select(*own.columns)) == rows(own)


def test_dump_statements_over_several_blocks(spark):
    lines = [(1, "CREATE TABLE `t` ("), (2, "(1,2)"), (3, "insert into `t` (`a`, `b`) VALUES (1,'x),(y;'),"),
             (150_000, r"(2,'it\'s\\n\n'), (3,NULL),"), (350_000, "broken 'line"), (350_001, ""),
             (450_000, "(-4.50,' é ');"), (450_001, "(5,'outside')"),
             (450_002, "INSERT INTO u VALUES (6,'NULL');"), (450_003, "(7,8)")]
    found = statement_lines(frame(spark, "dump_lines", [{"line_no": n, "text": text} for n, text in lines]))
    assert rows(statement_rows(found)) == sorted([
        (3, 1, "t", ["1", "x),(y;"]), (150_000, 1, "t", ["2", "it's\\n\n"]), (150_000, 2, "t", ["3", None]),
        (450_000, 1, "t", ["-4.50", " é "]), (450_002, 1, "u", ["6", "NULL"])], key=repr)
    assert rows(found.filter("not readable").select("line_no")) == [(350_000,)]


@pytest.mark.parametrize("scores, overall", [
    ([(1, "Graphics", " 70", "% ")], "70%"), ([(1, "Sound", "1", None), (2, "Music", "9", None)], None),
    ([(3, "Overall", "31", "(48K)")], None), ([(3, "Verdict", "31", "(48K)")], "31(48K)"),
    ([(2, "Overall (A. Writer)", "8", None)], "8"), ([(1, "Verdict", " ", None)], None), ([], None)])
def test_overall_score(spark, scores, overall):
    feed = frame(spark, "partner_feed", [{"record_id": 1, "kind": "review", "review": (
        None, None, None, scores, [], None, None, None)}])
    assert rows(reviews.partner_reviews(feed).select(reviews.overall_score(F.col("scores")))) == [(overall,)]
