"""Rules on links, ports, notes and contests, on rows made up for the tests."""

from __future__ import annotations

from helpers import catalog
from shelfmark.plans.details import duplicate_ports, unrecognised_links
from shelfmark.plans.health import original_date_conflicts
from shelfmark.plans.notes import note_problems


def rows(table):
    return sorted((tuple(row) for row in table.collect()), key=repr)


def test_unrecognised_links(spark):
    files = ["/cat/a/b.SCR", "/cat/a/b.scr", "/cat/a/x_SourceCode.tar.bz2", "/cat/a.zip/b", "https://x/y", "/pub/x", "/nvg/x",
             ".pdf", "pdf", "", "/cat/b_scr", "/cat/b_scr"]
    cat = catalog(
        spark, entries=[{"id": 1}],
        downloads=[{"id": i, "entry_id": 1, "file_link": link} for i, link in enumerate(files)]
        + [{"id": 99, "entry_id": 2, "file_link": "/cat/none"}],
        entry_details=[{"entry_id": 1, "webrefs": [
            ("https://maps.example.org/1", 6), ("https://Maps.example.org/1", 6), ("x", 7), (None, 6), ("x", None), ("", 48)]}])
    assert rows(unrecognised_links(cat)) == sorted(
        [("unknown_extension", 1, None, x) for x in ("/cat/a/b.SCR", "/cat/a.zip/b", "pdf", "", "/cat/b_scr")]
        + [("wrong_site", 1, 6, "https://Maps.example.org/1"), ("wrong_site", 1, 48, "")], key=repr)
    assert ("unknown_extension", 1, None, "/cat/a/b.scr") in rows(unrecognised_links(cat, extensions=[".SCR"]))


def test_duplicate_ports(spark):
    ports = {1: [(7, None, "a"), (7, "", "a"), (7, "", "b")], 2: [(7, "T", "a"), (7, "T", "b"), (7, "T", None)],
             3: [(7, "T", "a"), (7, "T", "b"), (7, "t", "a"), (8, "T", "a")], 4: [(None, "T", "a")] * 2,
             5: [(7, "T", None)], 6: [(7, "T", None)] * 2, 9: [(7, "T", "a")] * 2}
    cat = catalog(spark, entries=[{"id": i} for i in range(1, 7)],
                  entry_details=[{"entry_id": i, "ports": own} for i, own in ports.items()])
    assert rows(duplicate_ports(cat)) == [(1, 7, "", 2), (2, 7, "T", 3), (6, 7, "T", 2)]


def test_note_problems(spark):
    notes = {"{Maze|12|7}": [], "{Maze|12}": ["malformed_reference"], "{Maze|12|7A}": ["malformed_reference"],
             "{a|1|2} and {b}": ["malformed_reference"], "{x {a|1|2}": [], "{a\n|1|é}": [], "open {a|1": [], "b}": ["malformed_reference"],
             "[one + two]": ["contents"], "[one]": [], " [a+b]": [], "aka. {X}": ["alias", "malformed_reference"],
             "a.k.a. Y": ["alias"], "AKA. Y": [], "Based on a film": ["license"], "Came with": ["compilation_or_relation"],
             "Almost": ["relation"], "Conversion of": ["relation_or_license"], "": [], None: []}
    table = spark.createDataFrame([(i, text) for i, text in enumerate(notes)] * 2, "entry_id long, text string")
    assert rows(note_problems(table)) == sorted(
        [(problem, i, text) for i, (text, found) in enumerate(notes.items()) for problem in found], key=repr)


def test_dates_unlike_those_of_original_books(spark):
    listed = {1: [(21, None, 1), (20, None, 1), (19, None, 0)], 2: [(20, 5, 1)], 3: [(99, None, 1)], 4: [(20, None, 0)], 5: [(20, None, 1)]}
    years = {1: 1985, 2: 1984, 3: 1985, 4: 1985, 5: None, 19: 1985, 20: 1984, 21: 1985}
    cat = catalog(spark, entries=[{"id": i, "title": "T"} for i in years],
                  releases=[{"entry_id": i, "release_seq": 0, "release_year": year} for i, year in years.items()],
                  entry_details=[{"entry_id": i, "typeins": own} for i, own in listed.items()])
    assert rows(original_date_conflicts(cat)) == [(1, "T", "book", 20)]
