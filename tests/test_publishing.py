"""Documents, ratings, reports and version changes, on rows made up for the tests."""

from __future__ import annotations

import glob
import json

from helpers import catalog
from shelfmark import jobs
from shelfmark.operators.changes import changed_columns
from shelfmark.plans.documents import entry_documents
from shelfmark.plans.files import identified_files
from shelfmark.plans.kinds import type_name_conflicts
from shelfmark.plans.links import entry_links
from shelfmark.plans.reviews import review_ratings


def rows(table):
    return sorted((tuple(row) for row in table.collect()), key=repr)


def test_entry_documents(spark):
    cat = catalog(
        spark, entries=[{"id": 1, "title": " Maze\n é "}, {"id": 2, "title": "", "genretype_id": 5}],
        cat_labels=[{"id": 7, "name": "Zed"}, {"id": 8, "name": "Ann"}],
        authors=[{"entry_id": 1, "author_seq": s, "label_id": l} for s, l in ((3, 7), (1, 7), (2, 8), (4, 99))],
        releases=[{"entry_id": 1, "release_seq": 1}, {"entry_id": 1, "release_seq": 0, "release_year": 1984}],
        publishers=[{"entry_id": 1, "release_seq": r, "publisher_seq": s, "label_id": l}
                    for r, s, l in ((0, 2, 8), (0, 1, 7), (5, 1, 7), (1, 1, 99))],
        contents=[{"container_id": 9, "entry_id": e, "alias": a} for e, a in ((1, "b"), (1, "B"), (1, "b"), (1, None), (None, "x"))],
        downloads=[{"id": i, "entry_id": 1, "file_link": link} for i, link in ((5, "/x"), (4, "/y"), (6, "/x"))])
    got = {row.entry_id: row.asDict(recursive=True) for row in entry_documents(cat).collect()}
    assert got[1] == {
        "entry_id": 1, "title": " Maze\n é ", "genretype_id": None, "machinetype_id": None, "authors": ["Zed", "Ann", "Zed"],
        "releases": [{"release_seq": 0, "release_year": 1984, "publishers": ["Zed", "Ann"]},
                     {"release_seq": 1, "release_year": None, "publishers": []}],
        "aliases": ["B", "b"], "files": ["/y", "/x", "/x"]}
    assert got[2] == {"entry_id": 2, "title": "", "genretype_id": 5, "machinetype_id": None, "authors": [],
                      "releases": [], "aliases": [], "files": []}


def test_documents_are_written_one_a_line(spark, sf001, tmp_path):
    count = jobs.entry_documents(spark, sf001, str(tmp_path)).count()
    lines = [line for path in glob.glob(f"{tmp_path}/**/documents/part-*", recursive=True) for line in open(path, encoding="utf-8")]
    assert len(lines) == count > 0
    assert all("title" in json.loads(line) for line in lines)


def test_identified_files(spark):
    folder = "/cat/games/entries/"
    expected = {
        f"{folder}0000012/x.zip": ("folder", 12, 1), f"{folder}12": ("none", None, 0), f"{folder}99/maze.tap": ("name", 12, 1),
        f"{folder}12a/x": ("none", None, 0), f"{folder}{'9' * 30}/x": ("none", None, 0),
        "/pub/a/DragonMaze.tap.zip": ("name", 13, 1), "/nvg/twin [SAM].z": ("name", None, 2), "/pub/.message": ("none", None, 0),
        "/pub/Mazé": ("none", None, 0)}
    cat = catalog(
        spark, entries=[{"id": i, "title": t} for i, t in ((12, "Maze"), (13, "Dragon Maze!"), (14, "Twin"), (15, "t-w-i-n"), (16, "!"))],
        stored_files=[{"file_link": f} for f in [*expected, *expected, "./pub/maze", "/pub/known", "/other/maze"]],
        downloads=[{"id": 1, "file_link": "/pub/known"}])
    assert {row[0]: tuple(row[1:]) for row in identified_files(cat).collect()} == expected
    assert identified_files(cat).count() == len(expected)


def test_changed_columns(spark):
    version = lambda *found: spark.createDataFrame(found, "id long, title string, genre long")
    old = version((1, "a", 1), (2, "b", None), (3, "c", 3), (4, None, None), (5, "", 5))
    new = version((1, "a", 1), (2, "b ", 2), (4, None, None), (5, None, 5), (6, None, None))
    assert rows(changed_columns(old, new, "id")) == [
        (2, "changed", "genre", None, "2"), (2, "changed", "title", "b", "b "), (3, "removed", None, None, None),
        (5, "changed", "title", "", None), (6, "added", None, None, None)]
    assert rows(changed_columns(old, old, "id")) == []


def test_review_ratings(spark):
    given = {1: ["90%", "80/100", None], 2: ["85 (48K)", "good"], 3: ["7.5", "101", "100", "-5", "0"], 4: ["", "5 %", "٥"]}
    reviews = spark.createDataFrame(
        [(entry, [(1, None, score, None)]) for entry, scores in given.items() for score in scores] + [(1, [])],
        "game_id long, scores array<struct<header_order:long,review_header:string,review_score:string,score_suffix:string>>")
    assert rows(review_ratings(reviews)) == [(1, 4, 2, 85.0), (3, 5, 3, 107.5 / 3)]


def test_entry_links(spark):
    cat = catalog(spark, entries=[{"id": 42}, {"id": 123456789}], entry_details=[
        {"entry_id": 42, "webrefs": [("x", 3), ("x", 3), (None, 3), ("y", 9), ("/42/42/0042{e0}{e12}{x}", 1)]},
        {"entry_id": 7, "webrefs": [("x", 3)]}])
    assert rows(entry_links(cat, {1: "/{e1}/{e2}/{e4}{e0}{e12}{x}"})) == sorted([
        (42, 1, "/42/42/0042{e0}{e12}{x}"), (123456789, 1, "/123456789/123456789/123456789{e0}{e12}{x}"), (42, 3, "x"), (42, 9, "y")],
        key=repr)
    assert rows(entry_links(cat, {})) == [(42, 1, "/42/42/0042{e0}{e12}{x}"), (42, 3, "x"), (42, 9, "y")]


def test_type_name_conflicts(spark):
    machines = {1: (45, 20), 2: (55, 3), 3: (5, None), 4: (None, 30), 5: (70, 31), 6: (74, 20), 4_000_001: (5, 30), 4_000_002: (5, None)}
    cat = catalog(
        spark, entries=[{"id": i, "genretype_id": g, "machinetype_id": m} for i, (g, m) in machines.items()],
        relations=[{"entry_id": e, "original_id": o, "relationtype_id": t} for e, o, t in (
            (9, 1, "a"), (9, 3, "a"), (8, 3, "a"), (9, 4, "a"), (1, 9, "e"), (2, 9, "e"), (4, 9, "e"),
            (2, 1, "z"), (2, 3, "z"), (3, 1, "z"), (5, 99, "z"))],
        downloads=[{"id": i, "entry_id": e, "file_link": f, "is_demo": d, "filetype_id": t} for i, (e, f, d, t) in enumerate([
            (1, "/a (DEMO).zip", 0, 8), (2, "/a (demo).zip", 1, 8), (3, "/a demo", 0, 8), (5, "(demo", 0, 8), (4, "(demo", 0, 8)])],
        tags=[{"id": 1, "members": [(5, "64K Intro", None, ""), (6, "Intro", None, ""), (5, "Intro", None, "")]},
              {"id": 2, "members": [(1, "Intro", None, ""), (5, None, None, "")]}])
    assert rows(type_name_conflicts(cat)) == sorted([
        ("not_a_tool", 3), ("editor_not_utility", 1), ("unmarked_demo", 1), ("low_timex_id", 4), ("low_timex_id", 5),
        ("not_timex", 4_000_002), ("wrong_emulation", 2), ("wrong_emulation", 3), ("intro_type", 5)], key=repr)
