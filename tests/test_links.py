"""Website masks and the maps feed, on made-up rows."""

from __future__ import annotations

from shelfmark.plans import links


def test_website_links(spark):
    sites = spark.createDataFrame([(1, "https://a.example.org/e/{e7}.html"), (2, None),
                                   (3, "https://b.example.org/{e2}/{e4}")], "id long, link_mask string")
    pairs = spark.createDataFrame([(42, 1), (42, 2), (123456, 3), (7, 9)], "entry_id long, website_id long")
    got = sorted(tuple(r) for r in links.website_links(sites, pairs).collect())
    assert got == [(1, 42, "https://a.example.org/e/0000042.html"),
                   (3, 123456, "https://b.example.org/123456/123456")]


def test_maps_feed_replaces_site_links(spark, tmp_path):
    # Made-up maps list: 15 ';'-separated fields per line.
    def line(title, image, id_):
        fields = [title, image] + [""] * 10 + [id_, "", ""]
        return ";".join(fields)
    path = tmp_path / "maps.txt"
    path.write_bytes("\n".join([line("Żaba", "zaba.png", "1"), line("Żaba", "zaba.png", "1"),
                                line("Other", "other2.gif", "2"), line("Nobody", "x.png", ""),
                                line("Gone", "gone.png", "99")]).encode("iso8859_2") + b"\n")
    feed = links.read_maps_feed(spark, str(path))
    assert feed.count() == 5 and feed.first()["title"] == "Żaba"
    webrefs = spark.createDataFrame([(1, "http://old/1", 6, "en"), (1, "http://keep/1", 7, "en")],
                                    "entry_id long, link string, website_id long, language_id string")
    entries = spark.createDataFrame([(1,), (2,)], "id long")
    got = sorted(tuple(r) for r in links.replace_site_links(
        webrefs, feed, entries, 6, "http://maps.example.org/map?id=").collect())
    assert got == [(1, "http://keep/1", 7, "en"), (1, "http://maps.example.org/map?id=zaba", 6, "en"),
                   (2, "http://maps.example.org/map?id=other2", 6, "en")]
