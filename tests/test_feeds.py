"""Listing readers on small made-up feed files, split across many tasks."""

from __future__ import annotations

import hashlib
import os

from shelfmark.sources.feeds import (numbered_lines, read_archive_listing, read_manifest,
                                     read_mirror_listing, scan_files)


def _write(path, lines, encoding="iso8859_2"):
    with open(path, "wb") as handle:
        handle.write("\n".join(lines).encode(encoding) + b"\n")


def _small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    return old


def test_line_numbers_across_splits(spark, tmp_path):
    # Made-up lines; the file is larger than a split so it spans several tasks.
    lines = [f"line {i:03d} Łódź" for i in range(1, 41)]
    _write(tmp_path / "a.txt", lines)
    _write(tmp_path / "b.txt", lines[:5])
    old = _small_splits(spark)
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 2
        df = numbered_lines(spark, str(tmp_path))
        got = sorted((os.path.basename(r.file), r.line_no, r.lines_in_file, r.line)
                     for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted([("a.txt", i + 1, 40, t) for i, t in enumerate(lines)]
                  + [("b.txt", i + 1, 5, t) for i, t in enumerate(lines[:5])])
    assert got == want


def test_mirror_listing_drops_header_and_footer(spark, tmp_path):
    # A made-up mirror listing: three header lines, two footer lines.
    body = [f"{'1234':>11}{'2017-06-01':<11}{'10:00':<6}Mirror/sinclair/games/a/Ąbc.tap.zip",
            f"{'':>11}{'2017-06-01':<11}{'10:00':<6}Mirror/sinclair/games/b/"]
    _write(tmp_path / "mirror.txt", ["header", "header", "----"] + body + ["----", "2 files"])
    rows = read_mirror_listing(spark, str(tmp_path / "mirror.txt"), "Mirror").collect()
    assert [(r.file_link, r.file_size) for r in rows] == [
        ("/pub/sinclair/games/a/Ąbc.tap.zip", 1234), ("/pub/sinclair/games/b/", None)]


def test_archive_listing_strips_cr_and_directories(spark, tmp_path):
    def row(attr, size, link):
        return f"{'2001-01-01':<11}{'12:00:00':<9}{attr:<6}{size:>12}{'':15}{link}\r"
    lines = ["h1", "h2", "h3", "h4", row("-A...", 99, "sinclair/x.z80"), row("D....", 0, "sinclair"),
             "f1", "f2"]
    _write(tmp_path / "nvg.txt", lines)
    rows = read_archive_listing(spark, str(tmp_path / "nvg.txt")).collect()
    assert [(r.file_link, r.file_size) for r in rows] == [("/nvg/sinclair/x.z80", 99)]


def test_manifest(spark, tmp_path):
    digest = "0123456789abcdef0123456789abcdef"
    _write(tmp_path / "dir.txt", [f"6912\t/cat/a/ß.scr\t{digest}  ./cat/a/ß.scr".replace("ß", "ś"),
                                  f"x\t/cat/b\t{digest}"])
    rows = sorted(tuple(r) for r in read_manifest(spark, str(tmp_path / "dir.txt")).collect())
    assert rows == [("/cat/a/ś.scr", 6912, digest), ("/cat/b", None, digest)]


def test_scan_files(spark, tmp_path):
    root = tmp_path / "store"
    (root / "games").mkdir(parents=True)
    (root / "games" / "a.bin").write_bytes(b"abc")
    (root / "b.bin").write_bytes(bytes(range(256)))
    rows = sorted(tuple(r) for r in scan_files(spark, str(root)).collect())
    assert rows == [("/cat/b.bin", 256, hashlib.md5(bytes(range(256))).hexdigest()),
                    ("/cat/games/a.bin", 3, hashlib.md5(b"abc").hexdigest())]
