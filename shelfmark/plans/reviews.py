"""Merging an external archive of magazine reviews into the catalogue.

The source holds review texts, the review of a game in an issue on a page,
its scores, and picture captions.  Each step returns new DataFrames; inputs
are never changed, so a failed run leaves the previous catalogue intact and
running the merge again gives the same result.

Source tables: ``texts`` (text_id, review_text, review_comments,
review_rating, reviewers), ``source_reviews`` (review_id, game_id,
issue_id, review_page, text_id, award_id), ``source_scores``
(score_id, review_id, header_order, review_header, review_score,
score_suffix, score_text), ``pictures`` (ReviewId, text_id) and
``picture_texts`` (text_id, pic_text, is_banner).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REVIEW_TYPE = 10
# Award code meaning "no award".
NO_AWARD = 999
# Score categories that always mark the overall score when they come last.
OVERALL_CATEGORIES = ["Ace Rating", "ACE Rating", "Verdict"]
# Marker in comments that stands for a paragraph break.
PARAGRAPH_MARK = "¬"

# A score that is a number, of a hundred if it says of how many.
RATING = r"^([0-9]+(?:\.[0-9]+)?)(?:%|/100)?\z"


def _strip_trailing_newlines(text: Column, at_most: int) -> Column:
    return F.regexp_replace(text, "\\n{1,%d}\\z" % at_most, "")


def clean_reviews(texts: DataFrame) -> DataFrame:
    """(id, review_text, review_comments, review_rating, reviewers) with line breaks tidied.

    Carriage returns go; a paragraph mark in comments becomes four newlines;
    at most one leading and two trailing newlines are cut from the text, one
    trailing newline from comments and three from the rating.
    """
    no_cr = lambda c: F.replace(F.col(c), F.lit("\r"), F.lit(""))
    text = _strip_trailing_newlines(F.regexp_replace(no_cr("review_text"), "^\\n", ""), 2)
    comments = _strip_trailing_newlines(
        F.replace(no_cr("review_comments"), F.lit(PARAGRAPH_MARK), F.lit("\n\n\n\n")), 1)
    rating = _strip_trailing_newlines(no_cr("review_rating"), 3)
    return texts.select(F.col("text_id").alias("id"), text.alias("review_text"),
                        comments.alias("review_comments"), rating.alias("review_rating"),
                        "reviewers")


def review_pages(source_reviews: DataFrame) -> DataFrame:
    """(id, page): the first page number of each review ("12.13" is 12, "7 (Supplement)" is 7).

    Anything that is not a whole number from 0 to 32767 is page 0, as unknown.
    """
    cut = F.trim(F.substring_index(F.replace(F.replace(F.lower(F.col("review_page")),
                                                       F.lit("(supplement)"), F.lit("")),
                                             F.lit("."), F.lit(",")), ",", 1))
    page = F.when(cut.rlike(r"\A[0-9]+\z"), cut.try_cast("short"))
    return source_reviews.select(F.col("review_id").alias("id"),
                                 F.coalesce(page, F.lit(0).cast("short")).alias("page"))


def created_references(matched: DataFrame, magrefs: DataFrame) -> DataFrame:
    """(id) of the references that a merge added to ``magrefs``; keep them to retract it."""
    return (matched.select(F.col("magref_id").alias("id")).distinct()
            .join(magrefs.select("id"), on="id", how="left_anti"))


def _last_id(magrefs: DataFrame) -> int:
    return magrefs.agg(F.max("id")).first()[0] or 0


def retract_import(magrefs: DataFrame, created: DataFrame, kept_groups=(), kept_awards=()) -> DataFrame:
    """Magazine references as they were before any merge, so the merge can run again.

    References with an id in ``created`` are dropped, review ids cleared, and awards
    and score groups reset except those listed as kept (set by hand, not by
    the merge).
    """
    return (magrefs.join(created.select("id"), on="id", how="left_anti")
            .withColumn("review_id", F.lit(None).cast("long"))
            .withColumn("award_id", F.when(F.col("award_id").isin(*kept_awards), F.col("award_id"))
                        if kept_awards else F.lit(None).cast("long"))
            .withColumn("score_group", F.when(F.col("score_group").isin(*kept_groups),
                                              F.col("score_group")).otherwise(F.lit(""))
                        if kept_groups else F.lit("")))


def match_references(staged: DataFrame, magrefs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tie each staged review to a magazine reference, creating references where none fits.

    ``staged`` has (id, entry_id, issue_id, page, score_group, variant,
    magref_id) where magref_id is set for pinned reviews.  An unpinned
    review of variant 0 takes the review reference with the same (entry,
    issue, page) and a blank group (the lowest id when several fit), and
    that reference takes the review's group.  Reviews still unmatched get a
    new reference numbered from the review id.  Returns (staged with
    magref_id and is_new, magrefs with groups updated and new references added).
    """
    blank = magrefs.filter((F.col("referencetype_id") == REVIEW_TYPE) & (F.col("score_group") == ""))
    candidates = (staged.filter((F.col("variant") == 0) & F.col("magref_id").isNull())
                  .select("id", "entry_id", "issue_id", "page")
                  .join(blank.select(F.col("id").alias("ref_id"), "entry_id", "issue_id", "page"),
                        on=["entry_id", "issue_id", "page"])
                  .groupBy("id").agg(F.min("ref_id").alias("ref_id")))
    # A reference can be claimed by several reviews; the lowest review id keeps it.
    claimed = candidates.groupBy("ref_id").agg(F.min("id").alias("id"))
    matched = (staged.join(claimed, on="id", how="left")
               .withColumn("magref_id", F.coalesce("magref_id", "ref_id")).drop("ref_id"))
    last = _last_id(magrefs)
    matched = matched.withColumn("is_new", F.col("magref_id").isNull()).withColumn(
        "magref_id", F.coalesce("magref_id", (F.col("id") + last).cast("long")))
    regroup = claimed.join(staged.select("id", F.col("score_group").alias("new_group")), on="id") \
        .select(F.col("ref_id").alias("id"), "new_group")
    updated = (magrefs.join(regroup, on="id", how="left")
               .withColumn("score_group", F.coalesce("new_group", "score_group")).drop("new_group"))
    created = matched.filter("is_new").select(
        F.col("magref_id").alias("id"), F.lit(REVIEW_TYPE).cast("long").alias("referencetype_id"),
        "entry_id", "issue_id", "page", "score_group")
    for field in magrefs.schema.fields:
        if field.name not in created.columns:
            created = created.withColumn(field.name, F.lit(None).cast(field.dataType))
    created = created.withColumn("is_original", F.lit(0).cast("byte"))
    return matched, updated.unionByName(created.select(*magrefs.columns))


def attach_reviews(magrefs: DataFrame, matched: DataFrame, source_reviews: DataFrame) -> DataFrame:
    """Magazine references carrying the review text id and award of their source review."""
    source = source_reviews.select(F.col("review_id").alias("id"), "text_id",
                                   F.col("award_id").alias("src_award"))
    link = matched.select("id", "magref_id").join(source, on="id") \
        .select(F.col("magref_id").alias("id"), "text_id", "src_award", F.lit(True).alias("_hit"))
    joined = magrefs.join(link, on="id", how="left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col("text_id")).otherwise(F.col("review_id")).alias("review_id")
        if c == "review_id" else
        F.when(F.col("_hit"), F.when(F.col("src_award") != NO_AWARD, F.col("src_award")))
        .otherwise(F.col("award_id")).alias("award_id") if c == "award_id" else F.col(c)
        for c in magrefs.columns])


def review_scores(matched: DataFrame, source_scores: DataFrame) -> DataFrame:
    """(magref_id, score_seq, category, is_overall, score, comments) from the source scores."""
    score = F.concat(F.coalesce(F.trim("review_score"), F.lit("")),
                     F.coalesce(F.trim("score_suffix"), F.lit("")))
    comments = F.replace(F.col("score_text"), F.lit("\r"), F.lit(""))
    return (matched.select(F.col("id").alias("review_id"), "magref_id")
            .join(source_scores, on="review_id")
            .select("magref_id", F.col("header_order").alias("score_seq"),
                    F.col("review_header").alias("category"), F.lit(0).cast("byte").alias("is_overall"),
                    F.when(score != "", score).alias("score"),
                    F.when(comments != "", comments).alias("comments")))


def _sums_up(place: Column, header: Column, score: Column) -> Column:
    """Whether a review's last score is its overall one."""
    return (score != "") & ((place == 1) | header.isin(*OVERALL_CATEGORIES)
                            | (header.startswith("Overall") & ~score.endswith("K)")))


def flag_overall(scores: DataFrame) -> DataFrame:
    """Scores with the overall one flagged: a reference's last score, when it looks overall.

    The rule is that of ``overall_score``.  Flags already set stay set.
    """
    row = F.struct("score_seq", "category", "score")
    last = F.max(row).over(Window.partitionBy("magref_id"))
    flagged = F.when(row.eqNullSafe(last) & _sums_up(F.col("score_seq"), F.col("category"), F.col("score")),
                     F.lit(1).cast("byte")).otherwise(F.col("is_overall"))
    return scores.withColumn("is_overall", flagged)


def number_captions(pictures: DataFrame, picture_texts: DataFrame, matched: DataFrame) -> DataFrame:
    """(magref_id, caption_seq, text, is_banner): captions numbered from 1 per reference.

    Numbering follows (is_banner, caption text); there is no limit on how
    many captions a reference has.
    """
    joined = (pictures.select(F.col("ReviewId").alias("id"), "text_id")
              .join(picture_texts.select("text_id", "pic_text", "is_banner"), on="text_id")
              .join(matched.select("id", "magref_id"), on="id"))
    order = Window.partitionBy("magref_id").orderBy("is_banner", "pic_text")
    return joined.select("magref_id", F.row_number().over(order).cast("short").alias("caption_seq"),
                         F.replace(F.col("pic_text"), F.lit("\r"), F.lit("")).alias("text"),
                         "is_banner")



def stage_reviews(source_reviews: DataFrame) -> DataFrame:
    """(id, entry_id, issue_id, page, score_group, variant, magref_id): reviews ready to match."""
    pages = review_pages(source_reviews)
    return (source_reviews.select(F.col("review_id").alias("id"), F.col("game_id").alias("entry_id"),
                                  "issue_id")
            .join(pages, on="id")
            .select("id", "entry_id", "issue_id", "page", F.lit("").alias("score_group"),
                    F.lit(0).alias("variant"), F.lit(None).cast("long").alias("magref_id")))


def apply_overrides(staged: DataFrame, source_reviews: DataFrame, source_scores: DataFrame,
                    texts: DataFrame, overrides: DataFrame, pins: DataFrame) -> DataFrame:
    """Separate reviews printed twice for one game, issue and page.

    ``overrides`` (entry_id, issue_id, page, overall_score, variant,
    score_group) pick a review by its "Overall" score; ``pins`` (entry_id,
    issue_id, page, text_prefix, variant, score_group, magref_id) pick one by
    the start of its text and also fix its reference.  Pins win.
    """
    overall = source_scores.filter(F.col("review_header") == "Overall") \
        .select(F.col("review_id").alias("id"), F.col("review_score").alias("overall_score"))
    by_score = (staged.select("id", "entry_id", "issue_id", "page").join(overall, on="id")
                .join(overrides.select("entry_id", "issue_id", "page", "overall_score",
                                       F.col("variant").alias("o_variant"),
                                       F.col("score_group").alias("o_group")),
                      on=["entry_id", "issue_id", "page", "overall_score"])
                .groupBy("id").agg(F.min(F.struct("o_variant", "o_group")).alias("o")))
    text_of = source_reviews.select(F.col("review_id").alias("id"), "text_id") \
        .join(texts.select("text_id", "review_text"), on="text_id")
    by_text = (staged.select("id", "entry_id", "issue_id", "page").join(text_of, on="id")
               .join(pins.select("entry_id", "issue_id", "page", "text_prefix",
                                 F.col("variant").alias("p_variant"),
                                 F.col("score_group").alias("p_group"),
                                 F.col("magref_id").alias("p_ref")),
                     on=["entry_id", "issue_id", "page"])
               .filter(F.col("review_text").startswith(F.col("text_prefix")))
               .groupBy("id").agg(F.min(F.struct("p_variant", "p_group", "p_ref")).alias("p")))
    joined = staged.join(by_score, on="id", how="left").join(by_text, on="id", how="left")
    return joined.select(
        "id", "entry_id", "issue_id", "page",
        F.coalesce("p.p_group", "o.o_group", "score_group").alias("score_group"),
        F.coalesce("p.p_variant", "o.o_variant", "variant").alias("variant"),
        F.coalesce("p.p_ref", "magref_id").alias("magref_id"))


def _compilation_items(compilation_scores: DataFrame, source_reviews: DataFrame,
                       matched: DataFrame) -> DataFrame:
    reviews = source_reviews.select("review_id", "issue_id", "text_id")
    pages = matched.select(F.col("id").alias("review_id"), "page")
    return (compilation_scores.join(reviews, on="review_id").join(pages, on="review_id")
            .withColumnRenamed("game_id", "entry_id"))


def insert_content_references(compilation_scores: DataFrame, source_reviews: DataFrame,
                              matched: DataFrame, magrefs: DataFrame,
                              content_groups: dict[int, str] | None = None) -> DataFrame:
    """Magazine references with new ones for items scored inside a compilation review.

    One reference per (entry, issue, page) that has no blank-group review
    reference yet, numbered from its lowest compilation score id and carrying
    the compilation's text id; ``content_groups`` gives the score group of
    particular entries.
    """
    items = _compilation_items(compilation_scores, source_reviews, matched)
    blank = magrefs.filter((F.col("referencetype_id") == REVIEW_TYPE) & (F.col("score_group") == "")) \
        .select("entry_id", "issue_id", "page").distinct()
    first = (items.join(blank, on=["entry_id", "issue_id", "page"], how="left_anti")
             .groupBy("entry_id", "issue_id", "page")
             .agg(F.min_by(F.struct("score_id", "text_id"), "score_id").alias("s")))
    group = F.lit("")
    for entry, name in (content_groups or {}).items():
        group = F.when(F.col("entry_id") == entry, F.lit(name)).otherwise(group)
    created = first.select((F.col("s.score_id") + _last_id(magrefs)).cast("long").alias("id"),
                           F.lit(REVIEW_TYPE).cast("long").alias("referencetype_id"), "entry_id",
                           "issue_id", "page", group.alias("score_group"),
                           F.col("s.text_id").alias("review_id"))
    for field in magrefs.schema.fields:
        if field.name not in created.columns:
            created = created.withColumn(field.name, F.lit(None).cast(field.dataType))
    created = created.withColumn("is_original", F.lit(0).cast("byte"))
    return magrefs.unionByName(created.select(*magrefs.columns))


def backfill_review_ids(magrefs: DataFrame, compilation_scores: DataFrame,
                        source_reviews: DataFrame, matched: DataFrame) -> DataFrame:
    """Review references of compilation items take the compilation's text id where they have none."""
    items = _compilation_items(compilation_scores, source_reviews, matched) \
        .groupBy("entry_id", "issue_id", "page").agg(F.min("text_id").alias("_text"))
    is_review = F.col("referencetype_id") == REVIEW_TYPE
    joined = magrefs.join(items, on=["entry_id", "issue_id", "page"], how="left")
    return joined.select(*[F.when(is_review & F.col("review_id").isNull(), F.col("_text"))
                           .otherwise(F.col("review_id")).alias("review_id") if c == "review_id"
                           else F.col(c) for c in magrefs.columns])


def content_scores(magrefs: DataFrame, compilation_scores: DataFrame, source_reviews: DataFrame,
                   matched: DataFrame, skipped_group: str = "Standalone") -> DataFrame:
    """Scores of compilation items on their own review references.

    The position is the header order when the header names a part in
    parentheses, else 1; references in ``skipped_group`` get none.
    """
    items = _compilation_items(compilation_scores, source_reviews, matched)
    refs = magrefs.filter((F.col("referencetype_id") == REVIEW_TYPE)
                          & (F.col("score_group") != skipped_group)) \
        .select(F.col("id").alias("magref_id"), "entry_id", "issue_id", "page")
    score = F.concat(F.coalesce(F.trim("review_score"), F.lit("")),
                     F.coalesce(F.trim("score_suffix"), F.lit("")))
    return items.join(refs, on=["entry_id", "issue_id", "page"]).select(
        "magref_id",
        F.when(F.col("review_header").contains("("), F.col("header_order"))
        .otherwise(F.lit(1)).cast("short").alias("score_seq"),
        F.col("review_header").alias("category"), F.lit(0).cast("byte").alias("is_overall"),
        F.when(score != "", score).alias("score"))


def partner_reviews(partner_feed: DataFrame) -> DataFrame:
    """The reviews that a partner site sent, as source reviews with their lists of scores and pictures."""
    return partner_feed.filter("kind = 'review'").select(
        F.col("record_id").alias("review_id"), F.col("entry_id").alias("game_id"), "issue_id", "review.*")


def overall_score(scores: Column) -> Column:
    """The score that stands last in a review, if its heading says that it sums up the others."""
    last = F.array_max(F.transform(scores, lambda s: F.struct(
        s["header_order"].alias("place"), s["review_header"].alias("header"),
        F.concat(F.coalesce(F.trim(s["review_score"]), F.lit("")),
                 F.coalesce(F.trim(s["score_suffix"]), F.lit(""))).alias("score"))))
    return F.when(_sums_up(last["place"], last["header"], last["score"]), last["score"])


def review_ratings(reviews: DataFrame) -> DataFrame:
    """(entry_id, reviews, rated, rating): the average of each entry's overall scores from 0 to 100.

    Scores in other forms, such as words or a second score in brackets, don't rate an entry.
    """
    number = F.regexp_extract(overall_score(F.col("scores")), RATING, 1).try_cast("double")
    return (reviews.select(F.col("game_id").alias("entry_id"), F.when(number <= 100, number).alias("rating"))
            .groupBy("entry_id").agg(F.count("*").alias("reviews"), F.count("rating").alias("rated"),
                                     F.avg("rating").alias("rating"))
            .filter("rated > 0"))


def review_captions(reviews: DataFrame, matched: DataFrame) -> DataFrame:
    """(magref_id, caption_seq, text, is_banner): each review's captions in order, banners last."""
    banner = lambda p: F.coalesce(p["is_banner"], F.lit(0)) == 1
    ordered = F.concat(F.filter("pictures", lambda p: ~banner(p)), F.filter("pictures", banner))
    return (reviews.select(F.col("review_id").alias("id"), F.posexplode(ordered))
            .join(matched.select("id", "magref_id"), "id")
            .select("magref_id", (F.col("pos") + 1).alias("caption_seq"),
                    F.replace(F.col("col.text"), F.lit("\r"), F.lit("")).alias("text"), "col.is_banner"))


def merged_reviews(reviews: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per merged review: its place, the reference that it took, its award and overall score.

    ``magref_id`` is null where the merge made a new reference.
    """
    return (matched.select(F.col("id").alias("review_id"), "entry_id", "issue_id", "page",
                           F.when(~F.col("is_new"), F.col("magref_id")).alias("magref_id"))
            .join(reviews.select("review_id", F.when(F.col("award_id") != NO_AWARD, F.col("award_id"))
                                 .alias("award_id"), overall_score(F.col("scores")).alias("overall_score")),
                  "review_id"))
