"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

from shelfmark.__main__ import _job_names, main


def test_cli_writes_result(spark, sf001, tmp_path):
    assert "search_titles" in _job_names() and "load_catalog" not in _job_names()
    out = tmp_path / "result"
    main(["top_referenced_entries", sf001, "--param", "k=2", "--write", str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["magazine_id", "entry_id", "refs", "rank"]
    assert written.filter("rank > 2").count() == 0 and written.count() > 0


def test_cli_imports_a_dump(spark, tmp_path):
    assert "import_dump" in _job_names()
    # A made-up two-row dump of the magazines table.
    (tmp_path / "d.sql").write_text(
        "INSERT INTO `magazines` VALUES\n(1,'Crash','P',NULL,NULL),\n(2,'Zzap','P',NULL,NULL);\n",
        "utf-8")
    out = tmp_path / "counts"
    main(["import_dump", str(tmp_path / "d.sql"), "--param", f"out_dir={tmp_path / 'cat'}",
          "--write", str(out)])
    counts = {r.table_name: r.row_count for r in spark.read.parquet(str(out)).collect()}
    assert counts["magazines"] == 2 and counts["entries"] == 0
