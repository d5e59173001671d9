"""Vector search agrees with a plain version; main text is found on made-up pages."""

from __future__ import annotations

import random

import plain
from shelfmark.llm import main_text, maxscore


def test_nearest_vectors(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(60)]          # copies
    rows += [(20, rows[3][1]), (None, rows[5][1]), (400, None), (401, [float("nan")] * 16),
             (420, [None] * 16), (440, [float("inf")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    for pass_queries in (20_000, 5):
        got = maxscore.nearest(maxscore.whole_numbers(df), "vec_id % 20 = 0", pass_queries=pass_queries)
        key = lambda r: tuple((x is None, x or 0) for x in r)
        assert sorted(map(tuple, got.collect()), key=key) == sorted(plain.best(exact), key=key)


def test_main_text(spark):
    def page(i: int, other: str) -> str:
        return (f"<html><head><title>T{i}</title><script>var a='<p>no</p>'</script></head><body>"
                f"<nav><ul><li><a href='/'>Home {i}</a></li></ul></nav>{other}<article><h1>Head &amp; {i}</h1>"
                f"<p>First\n  part<br>of {i}.<p><b>Second</b> part, with some more words in it.</p></article>"
                f"<footer>&copy; {i}</footer></body></html>")
    others = ["<div class='ad'>Buy now</div>", "<aside>Related</aside>", "<form><p>Your name</p></form>",
              "<div class=\"comments\"><p>I like it</p></div>", "<div id='cookie-banner' class='cookie'>We use</div>"]
    rows = [(i, page(i, others[i % 5])) for i in range(60)] + [(60, None), (61, ""), (62, "<p"), (63, "<nav>x</nav>")]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.main_text for r in main_text.main_text(df).collect()}
    for i in range(60):
        assert got[i] == f"Head & {i}\nFirst part of {i}.\nSecond part, with some more words in it."
    assert got[60] == got[61] == got[62] == got[63] == ""


def test_text_behind_empty_and_custom_elements_is_kept():
    for element in ("<svg/>", "<svg class='a > b' />", "<SVG width=\"1\"/>", "<svg-icon></svg-icon>",
                    "<object-view name='x'></object-view>", "<svg><path d='M0'/><text>no</text></svg>",
                    "<svg\n><text>no</text></svg>", "<style>no</style>"):
        found = [block.text for block in main_text.blocks(f"<p>One {element}two</p><p>Three</p>")]
        assert found == ["One two", "Three"], element


def test_articles_in_elements_that_say_nothing_are_kept(spark):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("ka lo mi re tu sen dor vil".split(), k=rng.randint(1, 4))) for _ in range(n))

    def page(i: int, opening: str, menu: str = "nav", inside: str = "", after: str = "") -> tuple[str, str]:
        texts = [words(6), *(words(rng.randint(8, 90)) for _ in range(6))]
        links = "".join(f"<li><a href='/{k}'>{words(1)}</a></li>" for k in range(5))
        return (f"<html><head><title>{texts[0]}</title></head><body class='with-sidebar'><{menu}><ul>{links}</ul></{menu.split()[0]}>"
                f"<div class='ad'>{words(7)}</div><{opening}><h1>{texts[0]}</h1>{inside}"
                + "".join(f"<p>{text}</p>" for text in texts[1:]) +
                f"</{opening.split()[0]}>{after}<footer>&copy; {words(5)}</footer></body></html>"), "\n".join(texts)

    train_on = [page(i, "article")[0] for i in range(100)]
    held_out = [page(i, opening, menu, inside, after) for i, (opening, menu, inside, after) in enumerate([
        ("div class='content'", "nav", "", ""), ("div", "nav", "", ""), ("div class='x7 qq'", "div class='k3'", "", ""),
        ("section id='zz'", "nav", "<form><button>Send</button></form>", ""), ("main", "nav", "<button>Share this", ""),
        ("article", "nav", "<div class='newsletter-signup'><p>Join our list now</p></div>", ""),
        ("div class='body'", "nav", "", "<section class='comments'><h2>Two comments</h2><div class='c1'><p>I liked this.</p></div></section>"),
    ] * 20)]
    judge = main_text.Judge(main_text.train(train_on))
    right = 0
    for html, wanted in held_out:
        own = list(main_text.blocks(html))
        right += "\n".join(b.text for b, score in zip(own, judge.scores([own])[0]) if score > 0) == wanted
    assert right >= 0.95 * len(held_out)


def test_text_of_controls_is_left_out():
    found = [b.text for b in main_text.blocks("<p>One <button>Buy</button>two<select><option>A</select></p><p><button>Open</p><p>Three</p>")]
    assert found == ["One two", "Three"]


def test_pages_with_odd_rows(spark):
    rows = [(1, "<article><p>" + "long text " * 50_000 + "</p></article>", "a", 1.5), (1, None, None, None), (2, "", "b", 2.0),
            (2, "", "b", 2.0), (None, "<nav>x</nav>", None, None)]
    table = spark.createDataFrame(rows, "page_id long, html string, main_text string, draw double")
    got = main_text.main_text(table)
    assert got.columns == ["page_id", "html", "draw", "main_text"] and got.count() == len(rows)
    assert main_text.main_text(table.limit(0)).count() == 0
