"""Merging reviews into the magazine references in runs that can be taken back.

References carry their history: ``added_by`` is the run that added one (null for the
catalogue's own), ``versions`` holds the review and award that each run gave it, if they changed.
Taking a run back removes what carries its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.plans.reviews import attach_reviews, match_references, stage_reviews



def _version(run: int) -> Column:
    return F.struct(F.lit(run).cast("bigint").alias("run"), "review_id", "award_id")


def with_history(references: DataFrame) -> DataFrame:
    """Magazine references as they are before the first run."""
    return references.withColumns({"added_by": F.lit(None).cast("bigint"), "versions": F.array(_version(0))})


def merge_run(history: DataFrame, reviews: DataFrame, run: int) -> DataFrame:
    """``history`` after a run that merges ``reviews``, which have an entry and an issue each.

    Reviews of earlier runs are cleared from all references.  Each review gives its text and award to the
    reference that it matches, or to a new one.
    """
    earlier = history.withColumn("review_id", F.lit(None).cast("bigint"))
    matched, references = match_references(stage_reviews(reviews), earlier)
    after = attach_reviews(references, matched, reviews)
    last = F.element_at("versions", -1)
    same = last["review_id"].eqNullSafe(F.col("review_id")) & last["award_id"].eqNullSafe(F.col("award_id"))
    return after.withColumns({
        "added_by": F.when(F.col("versions").isNull(), F.lit(run)).otherwise(F.col("added_by")).cast("bigint"),
        "versions": F.when(F.col("versions").isNull(), F.array(_version(run)))
        .when(same, F.col("versions")).otherwise(F.concat("versions", F.array(_version(run))))})


def retract_run(history: DataFrame, run: int) -> DataFrame:
    """``history`` without what the latest run, number ``run``, did."""
    kept = F.filter("versions", lambda version: version["run"] != run)
    return (history.filter(~F.col("added_by").eqNullSafe(F.lit(run))).withColumn("versions", kept)
            .withColumns({name: F.element_at("versions", -1)[name] for name in ("review_id", "award_id")}))
