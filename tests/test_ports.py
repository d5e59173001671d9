"""Port-site reports on a small made-up export and catalogue."""

from __future__ import annotations

from shelfmark.plans import ports
from shelfmark.plans.ports import PortSite

# Made-up port site for the test.
SITE = PortSite(platform_id=7, game_url="https://ports.example.org/game/", link_by="slug",
                own_prefix="https://ports.example.org/", unreleased_prefix="https://lost.example.org/")


def _feed(spark, tmp_path, extra_column=False):
    # Made-up export: three header lines, tab-separated rows, an HTML footer.
    rows = ["<html>", "<body>", "name\tslug\tid\tspectrum\tadded\tyear\tpublisher\tgenre"]
    rows += ["Rock &amp; Roll\trock-roll\t11\t1/rock\t2020\t1987\t(unknown)\tPuzzle",
             "Ghost\tghost\t12\t\t2021\t0\tAcme\tArcade",
             "Zed\tzed\t13\t3\t2021\t1985\tAcme\tShooter</body></html>"]
    if extra_column:
        rows = [r + "\tOCS" for r in rows]
        rows[-1] = rows[-1].replace("</body></html>\tOCS", "\tOCS</body></html>")
    rows.append("</body></html>")
    path = tmp_path / "export.html"
    path.write_bytes("\n".join(rows).encode("iso8859_2") + b"\n")
    columns = ports.FEED_COLUMNS + (["chipset"] if extra_column else [])
    return ports.read_port_feed(spark, str(path), SITE, columns)


def test_read_port_feed(spark, tmp_path):
    got = sorted(tuple(r) for r in _feed(spark, tmp_path).select(
        "site_name", "entry_id", "date_year", "publisher", "genre", "site_link").collect())
    assert got == [("Ghost", None, None, "Acme", "Arcade", "https://ports.example.org/game/ghost"),
                   ("Rock & Roll", 1, 1987, None, "Puzzle", "https://ports.example.org/game/rock-roll"),
                   ("Zed", 3, 1985, "Acme", "Shooter", "https://ports.example.org/game/zed")]
    amiga = _feed(spark, tmp_path, extra_column=True)
    assert sorted(r.chipset for r in amiga.collect()) == ["OCS", "OCS", "OCS"]


def test_port_reports(spark, tmp_path):
    feed = _feed(spark, tmp_path)
    entries = spark.createDataFrame(
        [(1, "Rock", None, 5), (2, "Lost", "N", 5), (3, "Zed", None, 90), (4, "Quiet", None, None)],
        "id long, title string, availabletype_id string, genretype_id long")
    port_rows = [(1, 1, 7, None, 1, "https://ports.example.org/game/old-rock"),
                 (2, 2, 7, "Lost 64", 1, "https://ports.example.org/game/lost"),
                 (3, 4, 7, None, 1, None), (4, 4, 7, None, 0, "https://elsewhere.example.org/q"),
                 (5, 3, 7, None, 1, "https://lost.example.org/zed"), (6, 1, 19, None, 1, None)]
    port_df = spark.createDataFrame(port_rows, "id long, entry_id long, platform_id long, "
                                    "title string, is_official byte, link_system string")
    downloads = spark.createDataFrame([(2, 17)], "entry_id long, filetype_id long")
    publishers = spark.createDataFrame([(4, 0, 2, 20), (4, 0, 1, 21), (4, 0, 3, 20), (4, 1, 1, 22)],
                                       "entry_id long, release_seq short, publisher_seq short, "
                                       "label_id long")
    labels = spark.createDataFrame([(20, "Beta Soft"), (21, "Alpha Games"), (22, "Later")],
                                   "id long, name string")
    locally = sorted(tuple(r) for r in ports.ports_missing_locally(entries, port_df, feed, SITE).collect())
    assert locally == [(1, "Rock", "https://ports.example.org/game/rock-roll"),
                       (3, "Zed", "https://ports.example.org/game/zed")]
    remotely = sorted(tuple(r) for r in
                      ports.ports_missing_remotely(entries, port_df, downloads, feed, SITE).collect())
    # Entry 2 is never released and has no tape, disk or snapshot file, so it is not reported.
    assert remotely == [(1, "Rock", "Rock", "https://ports.example.org/game/old-rock")]
    elsewhere = [r.id for r in ports.ports_linked_elsewhere(entries, port_df, feed, SITE).collect()]
    assert elsewhere == [4]
    without = [tuple(r) for r in
               ports.ports_without_link(entries, port_df, publishers, labels, SITE).collect()]
    assert without == [(4, "Quiet", "Alpha Games / Beta Soft", None)]
