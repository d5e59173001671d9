"""Queries whose rows are identified by a key return each key once, also on messy tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs

KEYS = {
    "title_index": ["entry_id", "entry_title"], "name_index": ["label_id"],
    "author_index": ["label_id", "entry_id"], "publisher_index": ["label_id", "entry_id"],
    "reference_index": ["entry_id", "magref_id"], "issue_names": ["issue_id"],
    "magazine_publishers": ["magazine_id", "label_id"], "entry_origins": ["entry_id"],
    "entry_profile": ["id"], "entry_reference_counts": ["entry_id"],
    "label_credit_counts": ["label_id"], "top_referenced_entries": ["magazine_id", "entry_id"],
    "approx_entries_per_magazine": ["magazine_id"], "relation_duplicate_groups": ["entry_id"],
    "credit_closure": ["label_id"], "magazine_page_links": ["issue_id", "page"],
    "magazine_archive_links": ["issue_id"], "resolve_file_urls": ["id"],
    "search_titles": ["id"], "search_names": ["id"], "search_by_author": ["id"],
    "search_by_publisher": ["id"], "search_everything": ["id"], "untracked_files": ["file_link"],
    "dangling_files": ["id"], "load_catalog_report": ["table_name"],
    "key_violations": ["constraint_name", "key_text"], "repeated_tape_names": ["base_name"],
    "duplicate_issues": ["id1", "id2"], "supplement_conflicts": ["issue_id", "kind"],
    "reference_problems": ["magref_id", "problem"],
    "emagazine_type_conflicts": ["magazine_id", "problem"],
    "download_link_conventions": ["download_id", "problem"],
    "screen_file_conventions": ["download_id", "problem"],
    "deprecation_conflicts": ["id", "problem"], "double_origin_relations": ["entry_id", "relationtype_id"],
    "entries_without_release": ["id"], "container_not_collection": ["id"], "missing_issue": ["id"],
    "issue_with_wrong_genre": ["id"], "recovered_without_playable": ["id"],
    "never_released_with_playable": ["download_id"], "empty_collections": ["id"],
    "multiple_original_appearances": ["id"], "covertape_date_conflicts": ["id"],
    "masked_magazine_without_issues": ["id"], "needless_label_qualifiers": ["id"],
    "needless_title_qualifiers": ["id"], "nickname_owner_not_person": ["id"],
    "nickname_country_mismatch": ["id"], "mixed_review_references": ["entry_id", "magazine_id"],
    "id_band_conflicts": ["id", "problem"], "original_publisher_conflicts": ["id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    repeated = df.groupBy(*KEYS[name]).count().filter(F.col("count") > 1)
    assert repeated.count() == 0, repeated.limit(5).collect()
