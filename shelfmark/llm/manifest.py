"""A hash tree over the rows of a dataset, which shows later whether any row has changed.

Each row becomes a leaf, each group of rows a tree, and the trees' roots the
leaves of one last tree.  Whoever holds the root can check a single row with the
digests beside its way up (its proof), without reading any other row.

The nodes of one parent are spread into columns, one for each slot: all columns
together give the parent's digest, all but the own one the node's siblings.
Several levels are built in one task, from nodes that stand next to each other,
so that a tree of any size needs a few shuffles of digests and never meets in
one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.rows import written
from shelfmark.operators.sized import broadcast_if_small

# Children of a node; the last node of a level may have fewer.
FANOUT = 3
# Levels built between two shuffles, from FANOUT ** LEVELS neighbours.
LEVELS = 5

_PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """The SHA-256, in hex, of ``values``: each with its length in bytes, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(
        F.concat(beside["before"], node, beside["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), "")


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their position ``at`` in their tree, from 0, and the tree's ``size``.

    Spark sorts all leaves by tree and ``order``.  Each sorted partition holds at most one run
    of a tree, so one row for each run is enough to turn ids into positions.
    """
    keys = ["tree", *order]
    ranged = written(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("part", F.spark_partition_id())
                     .withColumn("id", F.monotonically_increasing_id()), "leaves")
    runs = ranged.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (ranged.join(broadcast_if_small(runs), ["tree", "part"])
            .withColumn("at", F.col("id") + F.col("shift")).drop("part", "id", "shift"))


def _above(level: int) -> Column:
    """The place of a node's ancestor so many levels up."""
    return F.floor(F.col("at") / FANOUT ** level)


def _raised(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ancestor ``top``, LEVELS up or at the root, its place ``block`` and the proof so far.

    The windows nest, so one sort by place serves them all.
    """
    nodes = (nodes.withColumns({f"above{i}": _above(i) for i in range(1, LEVELS + 1)})
             .withColumnRenamed(f"above{LEVELS}", "block").repartition("tree", "block")
             .withColumn("top", F.col("node")))
    nest = ["tree", "block", *(f"above{i}" for i in range(LEVELS - 1, 0, -1))]
    for level in range(LEVELS):
        family = Window.partitionBy(*nest[:len(nest) - level])
        slot = _above(level) % FANOUT
        grows = F.col("size") > FANOUT ** level
        nodes = nodes.withColumn("slot", slot).withColumns(
            {f"child{i}": F.max(F.when(F.col("slot") == i, F.col("top"))).over(family)
             for i in range(FANOUT)})
        beside = [F.concat_ws("", *(F.when(on(i), F.col(f"child{i}")) for i in range(FANOUT)))
                  for on in (lambda i: F.col("slot") > i, lambda i: F.col("slot") < i)]
        nodes = nodes.withColumns({
            f"proof{level}": F.when(grows, F.struct(beside[0].alias("before"), beside[1].alias("after"))),
            "top": F.when(grows, F.sha2(F.concat_ws("", *(f"child{i}" for i in range(FANOUT))), 256))
            .otherwise(F.col("top"))})
    return (nodes.withColumn("proof", F.array_compact(F.array(*(f"proof{i}" for i in range(LEVELS)))))
            .drop("slot", *(f"child{i}" for i in range(FANOUT)), *(f"proof{i}" for i in range(LEVELS)),
                  *(f"above{i}" for i in range(1, LEVELS))))


def _with_roots(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the root ``top`` of their tree and their whole proof.

    ``finish`` gets the table of roots (tree, top) and returns it with more columns, among them
    ``rest``, the part of the proof above the root; these columns reach every node.
    """
    raised = _raised(nodes)
    blocks = written(raised.filter(F.col("at") % FANOUT ** LEVELS == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / FANOUT ** LEVELS).alias("size"),
        F.col("top").alias("node")), "nodes")
    if blocks.filter("size > 1").isEmpty():
        above = finish(blocks.select("tree", F.col("node").alias("root"))).withColumn("block", F.lit(0).cast("bigint"))
    else:
        above = _with_roots(blocks, finish).drop("size", "node").withColumnRenamed("at", "block") \
            .withColumnRenamed("proof", "rest")
    return (raised.drop("top").join(above, ["tree", "block"])
            .withColumn("proof", F.concat("proof", "rest")).drop("block", "rest"))


def manifest(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, the root of their group's tree, ``root``, that of all, and ``proof``.

    ``order`` sorts the leaves of a group, nulls first; leaves that are equal in it follow their digests, so
    repeated rows and ids get a defined place.  Groups are sorted by the bytes of their name,
    null first; null and the empty text are two groups.  An empty table gives an empty result.
    ``proof`` holds, for each level on the way to the root, the joined digests before and after the
    node; see ``folded`` and ``siblings``.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    own = leaves.select(
        F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"),
        F.when(F.col(group).isNotNull(), F.concat(F.lit("="), F.col(group).cast("string")))
        .otherwise("").alias("tree"), F.col(leaf).alias("node"),
        *(F.col(name).alias(f"by{i}") for i, name in enumerate(order)))

    def join_groups(roots: DataFrame) -> DataFrame:
        trees = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                     F.col("root").alias("node")), ["name"])
        whole = _with_roots(trees, lambda top: top.withColumn("rest", F.array().cast(_PROOF)))
        return whole.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root",
                            F.col("proof").alias("rest"))

    return _with_roots(_placed(own, [*(f"by{i}" for i in range(len(order))), "node"]), join_groups) \
        .select("row.*", "subroot", "root", "proof")
