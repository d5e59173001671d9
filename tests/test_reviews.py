"""Review merge steps on small made-up review archives."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import frame
from shelfmark.plans import reviews


def test_clean_reviews(spark):
    # Made-up review text with stray line breaks.
    texts = spark.createDataFrame(
        [(1, "\n\nA\r\n\n\n", "Fun\r\n¬More\n\n", "8\n\n\n\n", "Bob")],
        "text_id long, review_text string, review_comments string, review_rating string, "
        "reviewers string")
    r = reviews.clean_reviews(texts).first()
    assert (r.review_text, r.review_comments, r.review_rating) == ("\nA\n", "Fun\n\n\n\n\nMore\n", "8\n")


def test_review_pages(spark):
    src = spark.createDataFrame([(1, "12.13"), (2, "7 (Supplement)"), (3, "40,41"), (4, "n/a")],
                                "review_id long, review_page string")
    assert sorted(tuple(r) for r in reviews.review_pages(src).collect()) == \
        [(1, 12), (2, 7), (3, 40), (4, 0)]


def test_match_attach_and_rerun(spark):
    ref = lambda id_, e, i, p, g="", t=10: {"id": id_, "referencetype_id": t, "entry_id": e,
                                           "issue_id": i, "page": p, "is_original": 0,
                                           "score_group": g}
    # The last reference has an id that a new one could take by chance.
    magrefs = frame(spark, "magrefs", [ref(1, 5, 100, 12), ref(2, 5, 100, 12), ref(3, 6, 100, 14, "X"),
                                       ref(4, 7, 100, 3, t=2), ref(300002, 8, 100, 3)])
    staged = spark.createDataFrame(
        [(1, 5, 100, 12, "48K", 0, None), (2, 6, 100, 14, "", 0, None), (3, 7, 100, 3, "", 0, None),
         (4, 5, 100, 12, "", 1, 2)],
        "id long, entry_id long, issue_id long, page short, score_group string, variant int, "
        "magref_id long")
    matched, updated = reviews.match_references(staged, magrefs)
    got = {r.id: r.magref_id for r in matched.collect()}
    assert got == {1: 1, 2: 300004, 3: 300005, 4: 2}
    groups = {r.id: r.score_group for r in updated.collect()}
    assert groups[1] == "48K" and set(groups) == {1, 2, 3, 4, 300002, 300004, 300005}
    source = spark.createDataFrame([(1, 70, 999), (2, 71, 5), (3, 72, 999), (4, 73, 999)],
                                   "review_id long, text_id long, award_id long")
    attached = {r.id: (r.review_id, r.award_id) for r in
                reviews.attach_reviews(updated, matched, source).collect()}
    assert attached[1] == (70, None) and attached[300004] == (71, 5) and attached[2] == (73, None)
    # Retracting and merging again gives the same references.
    created = reviews.created_references(matched, magrefs)
    assert {r.id for r in created.collect()} == {300004, 300005}
    again, again_refs = reviews.match_references(
        staged, reviews.retract_import(updated, created, kept_groups=("X",)))
    assert {r.id: r.magref_id for r in again.collect()} == got
    assert sorted(tuple(r) for r in again_refs.collect()) == sorted(tuple(r) for r in updated.collect())


def test_scores_and_overall_flag(spark):
    matched = spark.createDataFrame([(1, 10)], "id long, magref_id long")
    src = spark.createDataFrame(
        [(1, 1, 1, "Graphics", " 8 ", None, "Nice\r"), (2, 1, 2, "Sound", "", "", ""),
         (3, 1, 3, "Overall", "9", " (48K)", None)],
        "score_id long, review_id long, header_order short, review_header string, "
        "review_score string, score_suffix string, score_text string")
    scores = reviews.review_scores(matched, src)
    got = sorted(tuple(r) for r in reviews.flag_overall(scores).collect())
    assert got == [(10, 1, "Graphics", 0, "8", "Nice"), (10, 2, "Sound", 0, None, None),
                   (10, 3, "Overall", 0, "9(48K)", None)]
    verdict = scores.withColumn("category", F.when(F.col("score_seq") == 3, "Verdict")
                                .otherwise(F.col("category")))
    flags = {r.score_seq: r.is_overall for r in reviews.flag_overall(verdict).collect()}
    assert flags == {1: 0, 2: 0, 3: 1}


def test_number_captions_without_limit(spark):
    matched = spark.createDataFrame([(1, 10), (2, 11)], "id long, magref_id long")
    pics = spark.createDataFrame([(1, t) for t in range(60)] + [(2, 100)], "ReviewId long, text_id long")
    texts = spark.createDataFrame([(t, f"cap {t:02d}\r", 1 if t == 0 else 0) for t in range(60)]
                                  + [(100, "only", 0)], "text_id long, pic_text string, is_banner byte")
    caps = reviews.number_captions(pics, texts, matched).collect()
    per_ref = sorted((r.magref_id, r.caption_seq, r.text) for r in caps)
    assert [s for m, s, _ in per_ref if m == 10] == list(range(1, 61))
    assert per_ref[-2] == (10, 60, "cap 00") and per_ref[-1] == (11, 1, "only")


def test_overrides_and_compilation_items(spark):
    src = spark.createDataFrame([(1, 5, 100, "12", 70, 999), (2, 5, 100, "12", 71, 999),
                                 (3, 8, 100, "20", 72, 999)],
                                "review_id long, game_id long, issue_id long, review_page string, "
                                "text_id long, award_id long")
    staged = reviews.stage_reviews(src)
    scores = spark.createDataFrame([(10, 1, 1, "Overall", "92", None, None),
                                    (11, 2, 1, "Overall", "80", None, None)],
                                   "score_id long, review_id long, header_order short, "
                                   "review_header string, review_score string, score_suffix string, "
                                   "score_text string")
    # Made-up review texts and hand-kept corrections for the test.
    texts = spark.createDataFrame([(70, "Producer: A"), (71, "Producer: B"), (72, "x")],
                                  "text_id long, review_text string")
    overrides = spark.createDataFrame([(5, 100, 12, "92", 0, "48K"), (5, 100, 12, "80", 1, "128K")],
                                      "entry_id long, issue_id long, page short, overall_score string, "
                                      "variant int, score_group string")
    pins = spark.createDataFrame([(5, 100, 12, "Producer: B", 1, "Pinned", 555)],
                                 "entry_id long, issue_id long, page short, text_prefix string, "
                                 "variant int, score_group string, magref_id long")
    got = {r.id: (r.score_group, r.variant, r.magref_id) for r in
           reviews.apply_overrides(staged, src, scores, texts, overrides, pins).collect()}
    assert got == {1: ("48K", 0, None), 2: ("Pinned", 1, 555), 3: ("", 0, None)}

    ref = lambda id_, e, p, g="", rid=None: {"id": id_, "referencetype_id": 10, "entry_id": e,
                                            "issue_id": 100, "page": p, "is_original": 0,
                                            "score_group": g, "review_id": rid}
    magrefs = frame(spark, "magrefs", [ref(1, 40, 20), ref(2, 41, 20, "Standalone")])
    comp = spark.createDataFrame(
        [(900, 3, 40, 1, "Value", "8", None), (901, 3, 41, 2, "Game (one)", "7", "/10"),
         (902, 3, 42, 3, "Value", "6", None), (903, 3, 42, 4, "Fun", "9", None)],
        "score_id long, review_id long, game_id long, header_order short, review_header string, "
        "review_score string, score_suffix string")
    matched = reviews.stage_reviews(src)
    with_new = reviews.insert_content_references(comp, src, matched, magrefs, {42: "Compilation"})
    new = {r.id: (r.entry_id, r.score_group, r.review_id) for r in with_new.collect() if r.id > 2}
    # Entry 41 has only a non-blank reference, so it gets one too.
    assert new == {903: (41, "", 72), 904: (42, "Compilation", 72)}
    filled = {r.id: r.review_id for r in reviews.backfill_review_ids(with_new, comp, src, matched).collect()}
    assert filled[1] == 72 and filled[2] == 72
    item_scores = sorted(tuple(r) for r in reviews.content_scores(with_new, comp, src, matched).collect())
    assert item_scores == [(1, 1, "Value", 0, "8"), (903, 2, "Game (one)", 0, "7/10"),
                           (904, 1, "Fun", 0, "9"), (904, 1, "Value", 0, "6")]
