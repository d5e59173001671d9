"""The file-scan stream: late and repeated rows, and a restart between batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.sources.catalog import read_table
from shelfmark.streaming.file_scan import current_file_state, run_file_scan


def _expected(scans):
    latest = F.max(F.struct("scanned_at", "file_size", "file_md5")).alias("s")
    return (scans.groupBy("file_link").agg(latest, F.count(F.lit(1)).alias("scans"))
            .select("file_link", "s.file_size", "s.file_md5", "s.scanned_at", "scans"))


def test_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    scans = read_table(spark, sf001, "stored_files")
    # Scan rows land in four files in reverse time order, so later files hold older rows.
    parts = scans.withColumn("part", (F.hash("file_link", "scanned_at") % 4 + 4) % 4)
    source = tmp_path / "incoming"
    run_dir = str(tmp_path / "run")
    for part in (3, 2):
        parts.filter(F.col("part") == part).drop("part").coalesce(1) \
            .write.mode("append").parquet(str(source))
    run_file_scan(spark, str(source), run_dir, max_files_per_trigger=1)
    first = current_file_state(spark, run_dir)
    assert first.count() > 0
    # The job stops; more files arrive, including exact repeats of earlier rows.
    for part in (1, 0):
        parts.filter(F.col("part") == part).drop("part").coalesce(1) \
            .write.mode("append").parquet(str(source))
    run_file_scan(spark, str(source), run_dir, max_files_per_trigger=1)
    # Restarting with nothing new changes nothing.
    run_file_scan(spark, str(source), run_dir, max_files_per_trigger=1)
    got = current_file_state(spark, run_dir)
    want = _expected(scans)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_single_file_source(spark, sf001, tmp_path):
    run_dir = str(tmp_path / "run")
    run_file_scan(spark, f"{sf001}/stored_files.parquet", run_dir)
    got = current_file_state(spark, run_dir)
    assert got.count() == read_table(spark, sf001, "stored_files").select("file_link").distinct().count()


def test_a_replaced_listing_starts_anew(spark, tmp_path):
    from shelfmark import jobs
    path = str(tmp_path / "catalogue" / "stored_files.parquet")
    listing = lambda *links: spark.createDataFrame(
        [(link, 1, None, None) for link in links], "file_link string, file_size long, file_md5 string, scanned_at timestamp")
    scans = lambda **kwargs: {r.file_link: r.scans for r in jobs.latest_file_scan(
        spark, str(tmp_path / "catalogue"), str(tmp_path / "out"), **kwargs).collect()}
    listing("/a", "/a", "/b").write.parquet(path)
    assert scans() == scans() == scans(run="daily") == {"/a": 2, "/b": 1}
    listing("/c").write.mode("append").parquet(path)
    assert scans(run="daily") == {"/a": 2, "/b": 1, "/c": 1}
    listing("/a").write.mode("overwrite").parquet(path)
    assert scans() == {"/a": 1}
