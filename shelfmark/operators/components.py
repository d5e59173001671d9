"""Connected components of an undirected graph given as an edge DataFrame.

Every node points to a node of its component with an id no larger than its own,
at first to itself.  In each round a node learns the smallest pointer among its
neighbours and offers it to itself and to the node it points to; then all
pointers jump to the pointer of their target.  Offering it to the target too
joins whole trees at once, so that the number of rounds grows with the
logarithm of a chain's length, whatever the order of its ids.  A round without
change means that every node points to its component's smallest id.

Each round's pointers are checkpointed to the session's checkpoint folder, so
the lineage stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame, src: str, dst: str) -> DataFrame:
    pairs = edges.select(F.col(src).alias("node"), F.col(dst).alias("neighbour")) \
        .filter(F.col("node").isNotNull() & F.col("neighbour").isNotNull())
    flipped = pairs.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"))
    return pairs.unionByName(flipped).filter(F.col("node") != F.col("neighbour")) \
        .dropDuplicates()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, root, size) for every node on an edge; root = smallest id of its component.

    Self-loops and repeated edges change nothing; a node whose only edges are
    self-loops is its own component of size 1.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adjacency = _both_ways(edges, src, dst).checkpoint()
    nodes = (edges.select(F.col(src).alias("node"))
             .unionByName(edges.select(F.col(dst).alias("node")))
             .filter(F.col("node").isNotNull()).dropDuplicates())
    pointers = (nodes.join(adjacency.groupBy("node").agg(F.min("neighbour").alias("least")),
                           "node", "left")
                .select("node", F.least("node", "least").alias("label")).checkpoint())
    while True:
        near = (adjacency.join(pointers.withColumnRenamed("node", "neighbour"), "neighbour")
                .groupBy("node").agg(F.min("label").alias("offer")))
        offers = near.join(pointers, "node").select(
            F.explode(F.array("node", "label")).alias("node"), "offer")
        hooked = (pointers.join(offers.groupBy("node").agg(F.min("offer").alias("offer")),
                                "node", "left")
                  .select("node", F.col("label").alias("before"), F.least("label", "offer").alias("label")))
        targets = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = (hooked.join(targets, "label", "left")
                  .select("node", "before", F.least("label", "next").alias("label")).checkpoint())
        pointers = jumped.select("node", "label")
        if jumped.filter("label != before").isEmpty():
            break
    sizes = pointers.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return pointers.join(sizes, "label").select("node", F.col("label").alias("root"), "size")
