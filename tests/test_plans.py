"""Catalogue plans on hand-built rows, including NULLs and repeats."""

from __future__ import annotations

import os

import pytest

from helpers import catalog, frame
from shelfmark import jobs
from shelfmark.plans import health
from shelfmark.sources.catalog import CatalogSchemaError, load_catalog


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_label_and_owner_pairs(spark):
    labels = [{"id": 1, "name": "P", "labeltype_id": "+"},
              {"id": 2, "name": "N2", "labeltype_id": "-", "owner_id": 1},
              {"id": 3, "name": "N3", "labeltype_id": "-", "owner_id": 1},
              {"id": 4, "name": "Self", "labeltype_id": "-", "owner_id": 4}]
    a = lambda e, s, l: {"entry_id": e, "author_seq": s, "label_id": l}
    authors = [a(10, 1, 2), a(10, 2, 1), a(11, 1, 2), a(11, 2, 3), a(11, 3, 3), a(12, 1, 4),
               a(13, 1, 77)]
    cat = catalog(spark, cat_labels=labels, authors=authors)
    got = rows(health.label_and_owner_credited(cat), "entry_id", "label_id", "other_label_id")
    assert got == [(10, 2, 1), (11, 2, 3), (11, 2, 3), (12, 4, 4)]


def test_duplicate_issues_null_safe(spark):
    i = lambda id_, **kw: {"id": id_, "magazine_id": 1, **kw}
    cat = catalog(spark, issues=[
        i(1, number=5, date_year=1985), i(2, number=5, date_year=1985, special=""),
        i(3, number=5, date_year=None), i(4, number=5),
        i(5, date_year=1990, date_month=1), i(6, date_year=1990, date_month=1),
        i(7, date_year=1990, date_month=2), i(8, number=5, date_year=1985, volume=2)])
    got = rows(health.duplicate_issues(cat), "id1", "id2", "kind")
    assert got == [(1, 2, "numbered"), (3, 4, "numbered"), (5, 6, "unnumbered")]


def test_release_year_inversions_only_existing_entries(spark):
    r = lambda e, s, y: {"entry_id": e, "release_seq": s, "release_year": y}
    cat = catalog(spark, entries=[{"id": 1, "title": "A"}],
                  releases=[r(1, 0, 1986), r(1, 1, 1985), r(1, 2, 1984), r(1, 3, None),
                            r(2, 0, 1990), r(2, 1, 1980)])
    assert health.release_year_inversions(cat).count() == 3


def test_archive_download_links(spark):
    cat = catalog(spark, entries=[{"id": 1, "title": "a"}], downloads=[
        {"id": 10, "entry_id": 1, "file_link": "https://archive.org/download/x/y.tap"},
        {"id": 11, "entry_id": 1, "file_link": "https://archive.org/details/x"},
        {"id": 12, "entry_id": 1, "file_link": "http://archive.org/download/x/y.tap"},
        {"id": 13, "entry_id": 1, "file_link": "https://web.archive.org/web/1/x"},
        {"id": 14, "entry_id": 2, "file_link": "https://archive.org/details/z"},
        {"id": 15, "entry_id": 1, "file_link": "https://ARCHIVE.org/details/x"},
        {"id": 16, "entry_id": 1, "file_link": None},
    ])
    got = rows(health.archive_download_links(cat), "download_id")
    # Only existing entries count; the test is case-sensitive, and web.archive.org is another host.
    assert got == [(11,), (12,)]


def test_checked_listing_reasons(spark):
    from datetime import datetime
    from shelfmark.plans.files import checked_listing
    t = datetime(2025, 1, 1)
    good = "0123456789abcdef0123456789abcdef"
    df = frame(spark, "stored_files", [
        {"file_link": "/cat/a", "file_size": 1, "file_md5": good + "  ./cat/a", "scanned_at": t},
        {"file_link": "./cat/a", "file_size": 1, "file_md5": good, "scanned_at": t},
        {"file_link": "/pub/b", "file_size": None, "file_md5": "junk", "scanned_at": t},
        # A made-up checksum-tool error message in place of a checksum.
        {"file_link": "/nvg/c", "file_size": 2, "file_md5": "md5sum: ./nvg/c: Permission denied",
         "scanned_at": t},
        {"file_link": "/nvg/d", "file_size": 2, "file_md5": None, "scanned_at": t},
    ])
    got = rows(checked_listing(df), "file_link", "md5", "reason")
    assert got == [("./cat/a", None, "bad_path"), ("/cat/a", good, None),
                   ("/nvg/c", None, "bad_md5"), ("/nvg/d", None, None), ("/pub/b", None, "no_size")]


def test_schema_mismatch_names_the_table(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "id string, title string")
    bad.write.parquet(str(tmp_path / "entries.parquet"))
    with pytest.raises(CatalogSchemaError, match="table entries"):
        load_catalog(spark, str(tmp_path), tables=["entries"])
    spark.createDataFrame([(1,)], "id long").write.parquet(str(tmp_path / "magazines.parquet"))
    with pytest.raises(CatalogSchemaError, match="table magazines: missing column name"):
        load_catalog(spark, str(tmp_path)).magazines


def test_plans_have_no_cartesian_product_or_python_udf(spark, sf001):
    for name in ["entry_profile", "search_everything", "key_violations", "label_and_owner_credited",
                 "needless_title_qualifiers", "release_year_inversions", "duplicate_issues",
                 "magazine_page_links", "reference_index", "multiple_original_appearances"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_health_report_holds_every_finding_in_order(spark, sf001):
    from shelfmark.plans import report
    from shelfmark.sources.catalog import load_catalog
    cat = load_catalog(spark, sf001)
    names = ["author_sequence_gaps", "needless_label_qualifiers", "original_publisher_conflicts",
             "release_year_inversions"]
    df = report.health_report(cat, names)
    got = df.collect()
    assert len(got) == sum(getattr(health, n)(cat).count() for n in names)
    keys = [(r.entry_id is not None, r.entry_id or 0, r.details, r.rule) for r in got]
    assert keys == sorted(keys)
    assert {r.severity for r in got} == {"error", "warning"}
    titles = {r.id: r.title for r in cat.entries.collect()}
    assert all(r.title == titles.get(r.entry_id) for r in got)
    assert {r.message for r in got if r.rule == names[0]} == {health.author_sequence_gaps.__doc__}


def test_written_health_report_matches_the_plan(spark, sf001, tmp_path):
    from shelfmark.plans import report
    from shelfmark.sources.catalog import load_catalog
    names = ["duplicate_issues", "reciprocal_relations", "entries_without_release"]
    planned = report.health_report(load_catalog(spark, sf001), names).collect()
    written = jobs.health_report(spark, sf001, names, out_dir=str(tmp_path)).collect()
    assert written == planned and len(written) > 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    names = ["title_index", "entry_origins", "release_year_inversions", "needless_title_qualifiers",
             "relation_duplicate_groups", "top_referenced_entries", "label_and_owner_credited"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            for name in names:
                df = getattr(jobs, name)(spark, odd_dir)
                results.setdefault(name, []).append(sorted(tuple(r) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name, (one, many) in results.items():
        assert one == many, name


def test_refreshed_downloads_take_latest_scan(spark):
    from datetime import datetime
    from shelfmark.plans.files import refreshed_downloads
    early, late = datetime(2024, 1, 1), datetime(2025, 1, 1)
    good = "0123456789abcdef0123456789abcdef"
    d = lambda id_, link, size, md5: {"id": id_, "entry_id": 1, "release_seq": 0, "file_link": link,
                                      "file_size": size, "file_md5": md5, "filetype_id": 8,
                                      "scr_border": 7, "is_demo": 0}
    s = lambda link, size, md5, at: {"file_link": link, "file_size": size, "file_md5": md5,
                                     "scanned_at": at}
    cat = catalog(spark,
                  downloads=[d(1, "/cat/a", 10, "x" * 32), d(2, "/cat/b", 20, None),
                             d(3, "/pub/c", 30, "y" * 32), d(4, "/cat/missing", 40, "z" * 32)],
                  stored_files=[s("/cat/a", 11, good + "  ./cat/a", early),
                                s("/cat/a", 12, None, late), s("/cat/a", 12, None, late),
                                s("/cat/b", None, good, late), s("/pub/c", 31, good, late)])
    got = rows(refreshed_downloads(cat), "id", "file_size", "file_md5")
    assert got == [(1, 12, None), (2, None, good), (3, 30, None), (4, 40, None)]
