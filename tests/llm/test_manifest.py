"""A row's proof leads to the root, unless the row has changed."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from shelfmark.llm.manifest import folded, leaf_digest, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_roots_and_proofs(spark):
    # Ids repeat and are missing; a column named like a result is replaced.
    rows = [(None if i % 50 == 0 else i // 2, None if i % 7 == 0 else "é" if i % 7 == 1 else "big", i % 5, "old")
            for i in range(1100)]
    table = spark.createDataFrame(rows, "id long, part string, value long, root string").repartition(7)
    leaves = table.withColumn("leaf", leaf_digest([F.col("id"), F.col("value")]))
    changed = leaf_digest([F.col("id"), F.col("value") + 1])
    got = (manifest(leaves, "part", ["id"])
           .select("id", "part", "value", "leaf", "subroot", "root", folded(F.col("leaf"), F.col("proof")).alias("same"),
                   folded(changed, F.col("proof")).alias("other")).collect())
    trees = {}
    for i, part, value, _ in rows:
        field = "-" if i is None else f"{len(str(i))}:{i}"
        trees.setdefault(part, []).append((i is not None, i or 0, digest(field, f"1:{value}")))
    roots = {part: root_of([leaf for *_, leaf in sorted(own)]) for part, own in trees.items()}
    assert {r.part: r.subroot for r in got} == roots and len(got) == len(rows)
    assert {r.root for r in got} == {root_of([roots[None], roots["big"], roots["é"]])}
    assert all(r.same == r.root != r.other for r in got)
