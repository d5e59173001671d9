"""Groups holding exactly the same members, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identical_sets(df: DataFrame, group: str, member: str) -> DataFrame:
    """Pairs (group1, group2), group1 < group2, whose member multisets are equal.

    No group is ever collected into one row.  Each group gets an
    order-independent fingerprint (its size and two sums of 64-bit member
    hashes), computed by an ordinary aggregate; only groups with equal
    fingerprints become candidate pairs, and every candidate is then checked
    exactly by joining the two groups' member counts on the member.
    """
    members = df.filter(F.col(group).isNotNull()).select(group, member)
    counts = members.groupBy(group, member).agg(F.count(F.lit(1)).alias("n"))
    # Member hashes reduced modulo a Mersenne prime and summed as exact decimals.
    prime = F.lit((1 << 61) - 1)

    def weighted(seed: int):
        h = F.pmod(F.xxhash64(F.col(member), F.lit(seed)), prime).cast("decimal(38,0)")
        return F.sum(h * F.col("n").cast("decimal(38,0)"))

    prints = counts.groupBy(group).agg(
        F.sum("n").alias("size"), weighted(1).alias("f1"), weighted(2).alias("f2"),
        F.count(F.lit(1)).alias("distinct_members"))
    a, b = prints.alias("a"), prints.alias("b")
    candidates = a.join(b, (F.col("a.size") == F.col("b.size")) & (F.col("a.f1") == F.col("b.f1"))
                        & (F.col("a.f2") == F.col("b.f2"))
                        & (F.col(f"a.{group}") < F.col(f"b.{group}"))) \
        .select(F.col(f"a.{group}").alias("group1"), F.col(f"b.{group}").alias("group2"),
                F.col("a.distinct_members").alias("needed"))
    c1 = counts.select(F.col(group).alias("group1"), F.col(member).alias("m1"),
                       F.col("n").alias("n1"))
    c2 = counts.select(F.col(group).alias("group2"), F.col(member).alias("m2"),
                       F.col("n").alias("n2"))
    # NULL members compare equal to each other, as in the grouping above.
    left = candidates.join(c1, on="group1")
    matched = (left.join(c2, (left["group2"] == c2["group2"]) & F.col("m1").eqNullSafe(F.col("m2")))
               .filter(F.col("n1") == F.col("n2"))
               .select("group1", left["group2"].alias("group2"), "needed")
               .groupBy("group1", "group2", "needed").agg(F.count(F.lit(1)).alias("same")))
    return matched.filter(F.col("same") == F.col("needed")).select("group1", "group2")
