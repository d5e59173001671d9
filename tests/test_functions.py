"""Column expressions: search keys, numeral variants, masks, issue names, URLs."""

from __future__ import annotations

from pyspark.sql import functions as F
from shelfmark.functions.masks import expand_mask
from shelfmark.functions.paths import padded_id, resolve_url


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def _mask(spark, mask, **values):
    cols = {k: F.lit(values.get(k)) for k in
            ["number", "volume", "year", "month", "day", "page", "special", "supplement"]}
    cols = {k: (v.cast("string") if k in ("special", "supplement") else v.cast("long"))
            for k, v in cols.items()}
    return _one(spark, expand_mask(F.lit(mask), **cols))


def test_mask_example(spark):
    assert _mask(spark, "/{y4}/{M3}/{i2}-{p3}", year=1985, month=3, number=123, page=7) == \
        "/1985/Mar/123-007"


def test_mask_tokens(spark):
    assert _mask(spark, "x{v2}{s_}{u-}y", volume=3, special="Xmas") == "x03_Xmasy"
    assert _mask(spark, "{M9}/{d2}", month=9, day=4) == "September/04"
    assert _mask(spark, "{i2}", number=None) is None
    assert _mask(spark, "{y4}-{m2}", year=1985, month=None) is None
    assert _mask(spark, "{M3}", month=13) is None
    assert _mask(spark, "{i1}", number=12345) == "12345"
    assert _mask(spark, "plain {x2} text", number=1) == "plain {x2} text"


def test_padded_id_never_cuts(spark):
    assert _one(spark, padded_id(F.lit(42))) == "0000042"
    assert _one(spark, padded_id(F.lit(123456789))) == "123456789"


def test_resolve_url(spark):
    bases = {"/pub/": "https://m.example.org/p/", "/cat/": "https://c.example.org"}
    url = lambda p: _one(spark, resolve_url(F.lit(p), bases))
    assert url("/cat/a/b") == "https://c.example.org/a/b"
    assert url("/pub/x") == "https://m.example.org/p/x"
    assert url("https://x.example.org/f") == "https://x.example.org/f"
    assert url("/nvg/x") is None
    assert url("./cat/x") is None


def test_library_titles(spark):
    from shelfmark.functions.titles import library_title
    cases = {"The Maze": "Maze, The", "The Ending": "The Ending", "Theatre": "Theatre",
             "THE END": "THE END", "A Day": "Day, A", "An Owl": "Owl, An", "Annie": "Annie"}
    for title, want in cases.items():
        got = _one(spark, library_title(F.lit(title), ("The ", "A ", "An "), ("The End",)))
        assert got == want, title
