"""The SQL dump reader: exact round trips of catalogue rows, split across many tasks."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
import os

import pytest
from shelfmark.sources.catalog import load_catalog
from shelfmark.sources.dumps import dump_lines, read_dump_rows
from shelfmark.sources.schemas import CATALOG_SCHEMAS


def _literal(value) -> str:
    """A value as a MySQL dump writes it (the writer the reader must invert)."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"'{value.isoformat(sep=' ')}'"
    if isinstance(value, str):
        out = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") \
            .replace("\r", "\\r").replace("\t", "\\t").replace("\x00", "\\0")
        return f"'{out}'"
    return str(value)


def _dump(tables: dict[str, list[tuple]], batch: int) -> list[str]:
    lines = ["-- made-up dump header for the test", "SET NAMES utf8mb4;"]
    for name, rows in tables.items():
        lines += [f"DROP TABLE IF EXISTS `{name}`;", f"CREATE TABLE `{name}` (",
                  "  `id` int NOT NULL,", "  PRIMARY KEY (`id`)", ") ENGINE=InnoDB;"]
        for start in range(0, len(rows), batch):
            chunk = rows[start:start + batch]
            lines.append(f"INSERT INTO `{name}` VALUES")
            lines += ["(" + ",".join(_literal(v) for v in row) + ")" +
                      (";" if i == len(chunk) - 1 else ",") for i, row in enumerate(chunk)]
    lines.append("UNLOCK TABLES;")
    return lines


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_round_trip_of_catalogue_tables(spark, sf001, tmp_path, small_splits):
    cat = load_catalog(spark, sf001)
    names = ["magazines", "releases", "cat_labels"]
    originals = {n: [tuple(r) for r in cat[n].collect()] for n in names}
    # Odd strings made up for the test: quotes, commas, brackets, escapes, accents, NULL-like text.
    odd = ["It's", "a,b", "(x),(y)", "back\\slash", "\\n is not a newline", "line\nbreak",
           "tab\there", "", " padded ", "NULL", "'quoted'", "Ökami – 東方", "\\'",
           "x\\'" * 3000]                      # one line longer than many splits
    originals["cat_labels"] += [(900000000 + i, text, None, None, None, "gb")
                                for i, text in enumerate(odd)]
    lines = _dump(originals, batch=7)
    # Two files, the second starting at an INSERT line in the middle of a table's rows.
    cut = next(i for i in range(len(lines) // 2, len(lines)) if lines[i].startswith("INSERT"))
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "part1.sql").write_text("\n".join(lines[:cut]) + "\n", "utf-8")
    (tmp_path / "dump" / "part2.sql").write_text("\n".join(lines[cut:]) + "\n", "utf-8")
    schemas = {n: CATALOG_SCHEMAS[n] for n in names}
    # The per-split table broadcast, then (limit 0) joined by a shuffle instead.
    for got in (read_dump_rows(spark, str(tmp_path / "dump"), schemas),
                read_dump_rows(spark, str(tmp_path / "dump"), schemas, broadcast_limit=0)):
        for name in names:
            assert _rows(got[name]) == Counter(originals[name]), name


def test_tables_not_asked_for_are_skipped_and_missing_ones_empty(spark, tmp_path):
    lines = _dump({"magazines": [(1, "A", "E", None, None)], "other": [(1, "x")]}, batch=5)
    (tmp_path / "d.sql").write_text("\n".join(lines) + "\n", "utf-8")
    got = read_dump_rows(spark, str(tmp_path / "d.sql"),
                         {"magazines": CATALOG_SCHEMAS["magazines"],
                          "issues": CATALOG_SCHEMAS["issues"]})
    assert [tuple(r) for r in got["magazines"].collect()] == [(1, "A", "E", None, None)]
    assert got["issues"].count() == 0


def test_wrong_field_count_names_the_table(spark, tmp_path):
    (tmp_path / "d.sql").write_text("INSERT INTO `magazines` VALUES\n(1,'A');\n", "utf-8")
    got = read_dump_rows(spark, str(tmp_path / "d.sql"),
                         {"magazines": CATALOG_SCHEMAS["magazines"]})
    with pytest.raises(Exception, match="table magazines: a tuple has 2 fields, declared 5"):
        got["magazines"].collect()


def test_empty_schema_map(spark, tmp_path):
    (tmp_path / "d.sql").write_text("INSERT INTO `t` VALUES\n(1);\n", "utf-8")
    assert read_dump_rows(spark, str(tmp_path / "d.sql"), {}) == {}


def test_lines_meet_the_split_table_through_a_broadcast(spark, tmp_path):
    (tmp_path / "d.sql").write_text("INSERT INTO `t` VALUES\n(1);\n", "utf-8")
    plan = dump_lines(spark, str(tmp_path / "d.sql"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
