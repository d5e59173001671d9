"""Checks of tags: series, groups, competitions and parties, with their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.catalog import Catalog

SERIES, GROUP, COMPETITION, PARTY = "S", "U", "C", "D"


def identical_tag_sets(cat: Catalog) -> DataFrame:
    """(kind, group_id, set_id, group_count, member_count): groups that hold the same entries.

    Tags are compared with tags and containers with containers; repeats count,
    order does not.  Each group is reduced to its size and two sums of member
    hashes, so that no group has to fit into one task.
    """
    tagged = cat.tags.select(F.lit("tag").alias("kind"), F.col("id").alias("group_id"),
                             F.explode("members.entry_id").alias("entry_id"))
    contained = cat.contents.select(F.lit("container").alias("kind"),
                                    F.col("container_id").alias("group_id"), "entry_id")
    members = tagged.unionByName(contained).filter("entry_id is not null and group_id is not null")
    mark = lambda salt: F.sum(F.xxhash64("entry_id", F.lit(salt)).cast("decimal(38,0)"))
    marks = members.groupBy("kind", "group_id").agg(
        F.count(F.lit(1)).alias("member_count"), mark(1).alias("first"), mark(2).alias("second"))
    same = ["kind", "member_count", "first", "second"]
    sets = (marks.groupBy(*same)
            .agg(F.min("group_id").alias("set_id"), F.count(F.lit(1)).alias("group_count"))
            .filter("group_count > 1"))
    return marks.join(sets, same).select("kind", "group_id", "set_id", "group_count", "member_count")


def tag_membership_problems(cat: Catalog) -> DataFrame:
    """(problem, tag_id, entry_id, tag_name): members out of place, and tags with too few of them."""
    tag = [F.col("id").alias("tag_id"), F.col("name").alias("tag_name"), "tagtype_id"]
    members = cat.tags.select(*tag, F.inline("members"))
    kind, place = F.col("tagtype_id"), F.col("member_seq")

    single = F.array(
        F.when((kind == SERIES) & place.isNull(), "missing_position"),
        F.when(place.isNotNull() & ~F.coalesce(kind.isin(SERIES, COMPETITION, PARTY), F.lit(False)),
               "position_outside_series"),
        F.when((kind == PARTY) & F.col("category").isNull(), "missing_category"))
    flagged = members.select(F.explode(F.array_compact(single)).alias("problem"),
                             "tag_id", "entry_id", "tag_name")

    series = members.filter(kind == SERIES)
    before = series.filter(place > 1).select("tag_id", "entry_id", "tag_name",
                                             (place - 1).cast("short").alias("member_seq"))
    skipped = (before.join(series.select("tag_id", "member_seq").distinct(), ["tag_id", "member_seq"],
                           "left_anti")
               .select(F.lit("skipped_position").alias("problem"), "tag_id", "entry_id", "tag_name"))

    alone = (members.filter(kind.isin(SERIES, GROUP)).groupBy("tag_id", "tag_name")
             .agg(F.min("entry_id").alias("entry_id"), F.max("entry_id").alias("last"),
                  F.count_if(F.col("entry_id").isNull()).alias("unknown"))
             .filter("entry_id = last and unknown = 0")
             .select(F.lit("single_entry").alias("problem"), "tag_id", "entry_id", "tag_name"))
    empty = (cat.tags.select(*tag, "members").filter("members is null or size(members) = 0")
             .select(F.lit("no_members").alias("problem"), "tag_id",
                     F.lit(None).cast("long").alias("entry_id"), "tag_name"))
    return flagged.unionByName(skipped).unionByName(alone).unionByName(empty).distinct()
