"""Reusable operators checked on worked cases and against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shelfmark.operators.components import connected_components
from shelfmark.operators.gaps import sequence_gaps
from shelfmark.operators.inversions import order_inversions
from shelfmark.operators.qualifiers import needless_qualifiers


def test_sequence_gaps_reports_direct_predecessor_per_row(spark):
    df = spark.createDataFrame([(1, s) for s in (1, 4, 4, 5)] + [(2, 2), (3, 1)],
                               "entry_id long, author_seq short")
    got = sorted(tuple(r) for r in sequence_gaps(df, ["entry_id"], "author_seq", 1).collect())
    assert got == [(1, 3), (1, 3), (2, 1)]


def test_sequence_gaps_from_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 0), (2, 2)], "entry_id long, release_seq short")
    got = sorted(tuple(r) for r in sequence_gaps(df, ["entry_id"], "release_seq", 0).collect())
    assert got == [(1, 0), (2, 1)]


def _brute_qualifiers(rows):
    import re
    flagged = []
    for i, name in rows:
        if name is None or not re.search(r" \[[0-9]+\]\Z", name):
            continue
        stem = name.split("[", 1)[0].strip(" ")
        if not any(j != i and other is not None and other.startswith(stem) for j, other in rows):
            flagged.append((i, name))
    return sorted(flagged)


def test_needless_qualifiers_example(spark):
    rows = [(1, "Orb [1]"), (2, "Orbit"), (3, "Zed [1]")]
    df = spark.createDataFrame(rows, "id long, name string")
    assert sorted(tuple(r) for r in needless_qualifiers(df, "id", "name").collect()) == [(3, "Zed [1]")]


def test_needless_qualifiers_brute_force(spark):
    rng = random.Random(7)
    words = ["Orb", "Orbit", "Zed", "Ze", "", " Moon", "Moon [SAM]"]
    rows = []
    for i in range(300):
        name = rng.choice(words) + rng.choice(["", " [1]", " [12]", "[3]", " [x]", " [2] "])
        rows.append((rng.randint(1, 150), None if i % 37 == 0 else name))
    df = spark.createDataFrame(rows, "id long, name string")
    got = sorted(tuple(r) for r in needless_qualifiers(df, "id", "name").collect())
    assert got == _brute_qualifiers(rows)


def _brute_inversions(rows):
    out = []
    for e1, s1, y1 in rows:
        for e2, s2, y2 in rows:
            if e1 == e2 and y1 is not None and y2 is not None and s1 < s2 and y1 > y2:
                out.append((e1, s1, y1, s2, y2))
    return Counter(out)


def test_order_inversions_example(spark):
    df = spark.createDataFrame([(1, 0, 1986), (1, 1, 1985), (1, 2, 1984)],
                               "entry_id long, release_seq short, release_year short")
    assert order_inversions(df, ["entry_id"], "release_seq", "release_year").count() == 3


def test_order_inversions_large_group_brute_force(spark):
    rng = random.Random(3)
    rows = [(1, s, rng.choice([None, 1980, 1981, 1985, 1990, 1999])) for s in range(150)]
    rows += [(2, s, rng.randint(1980, 1990)) for s in range(10)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "entry_id long, release_seq short, release_year short")
    got = Counter(tuple(r) for r in
                  order_inversions(df, ["entry_id"], "release_seq", "release_year").collect())
    assert got == _brute_inversions(rows)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), set()).add(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_brute_force(spark):
    rng = random.Random(11)
    edges = [(i, i + 1) for i in range(100, 160)]          # a long chain
    edges += [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(50)]
    edges += [(500, 500), (501, 500), (500, 501)]          # self-loop and repeats
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: (r.root, r.size) for r in connected_components(df, "a", "b").collect()}
    assert got == _brute_components(edges)


def test_connected_components_of_long_chains(spark):
    order = list(range(2, 1000))
    random.Random(5).shuffle(order)
    for chain in ([0, *range(2, 1000), 1], [0, *order, 1]):
        df = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
        assert {(r.root, r.size) for r in connected_components(df, "a", "b").collect()} == {(0, 1000)}


def test_gap_above_the_largest_position(spark):
    df = spark.createDataFrame([(1, 32767), (1, 32765)], "entry_id long, author_seq short")
    got = sorted(tuple(r) for r in sequence_gaps(df, ["entry_id"], "author_seq", 1).collect())
    assert got == [(1, 32764), (1, 32766)]


def test_no_cartesian_product_in_operators(spark):
    df = spark.createDataFrame([(1, "Orb [1]")], "id long, name string")
    plan = needless_qualifiers(df, "id", "name")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_identical_sets_brute_force(spark):
    from shelfmark.operators.sets import identical_sets
    rng = random.Random(5)
    rows = []
    for g in range(60):
        size = rng.randint(1, 4)
        rows += [(g, rng.randint(1, 4)) for _ in range(size)]
    rows += [(100, 1), (100, 1), (101, 1)]          # repeats count: these two differ
    rows += [(102, None), (103, None), (104, 7)]    # NULL members compare like values
    df = spark.createDataFrame(rows, "g long, m long")
    got = sorted(tuple(r) for r in identical_sets(df, "g", "m").collect())
    groups = {}
    for g, m in rows:
        groups.setdefault(g, Counter())[m] += 1
    want = sorted((a, b) for a in groups for b in groups if a < b and groups[a] == groups[b])
    assert got == want


def test_ordinal_of_many_wide_rows(spark):
    from pyspark.sql import functions as F
    from shelfmark.operators.ordinal import ordinal
    df = spark.range(200_000).select(F.md5(F.col("id").cast("string")).alias("name"),
                                     F.repeat(F.lit("x"), 300).alias("wide"))
    got = ordinal(df, ["name"]).agg(F.count("*"), F.min("ordinal"), F.max("ordinal"),
                                    F.count_distinct("ordinal")).first()
    assert tuple(got) == (200_000, 1, 200_000, 200_000)


def test_ordinal_across_partitions(spark):
    from shelfmark.operators.ordinal import ordinal
    rng = random.Random(9)
    names = [f"n{rng.randint(0, 10**6):07d}" for _ in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = sorted((r.ordinal, r.name) for r in ordinal(df, ["name"]).collect())
    assert [o for o, _ in got] == list(range(1, 501))
    assert [n for _, n in got] == sorted(names)


def test_a_part_file_without_a_column_fails(spark, sf001, tmp_path):
    from shelfmark.sources.catalog import CatalogSchemaError, read_table
    table = read_table(spark, sf001, "releases")
    table.write.parquet(str(tmp_path / "releases.parquet"))
    assert read_table(spark, str(tmp_path), "releases").count() == table.count()
    table.write.parquet(str(tmp_path / "old" / "releases.parquet"))
    table.drop("currency_id").write.mode("append").parquet(str(tmp_path / "old" / "releases.parquet"))
    with pytest.raises(CatalogSchemaError, match="releases: missing column currency_id"):
        read_table(spark, str(tmp_path / "old"), "releases")
