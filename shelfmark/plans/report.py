"""All quality findings in one table, for a daily health report.

Every rule's rows are cast to one shape: severity, rule name, the entry the
finding is about (NULL for findings about labels, issues, magazines or
files) with its title, what the rule looks for, and the remaining columns as JSON text.  The union is sorted by entry
id and details; the sort is a range-partitioned shuffle, so it scales with
the number of findings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.plans import details, health, kinds, tags
from shelfmark.plans.parallel import build_all, union_all
from shelfmark.sources.catalog import Catalog

# (rule, severity, column holding the entry id or None)
RULES = [
    ("author_sequence_gaps", "error", "entry_id"),
    ("entries_without_release", "error", "id"),
    ("release_sequence_gaps", "error", "entry_id"),
    ("program_sequence_gaps", "error", "container_id"),
    ("publisher_sequence_gaps", "error", "entry_id"),
    ("needless_label_qualifiers", "error", None),
    ("team_not_company", "error", "entry_id"),
    ("id_band_conflicts", "error", "id"),
    ("nickname_owner_not_person", "error", None),
    ("download_link_conventions", "error", "entry_id"),
    ("screen_file_conventions", "error", "entry_id"),
    ("duplicate_issues", "error", None),
    ("supplement_conflicts", "error", None),
    ("container_not_collection", "error", "id"),
    ("emagazine_type_conflicts", "error", None),
    ("unreleased_with_rereleases", "error", "entry_id"),
    ("missing_issue", "error", "id"),
    ("deprecated_still_used", "error", "id"),
    ("issue_with_wrong_genre", "error", "id"),
    ("label_and_owner_credited", "error", "entry_id"),
    ("recovered_without_playable", "error", "id"),
    ("never_released_with_playable", "error", "entry_id"),
    ("deprecation_conflicts", "error", "id"),
    ("masked_magazine_without_issues", "error", None),
    ("double_origin_relations", "error", "entry_id"),
    ("content_alias_equals_title", "error", "id"),
    ("editor_genre_conflicts", "error", "id"),
    ("covertape_date_conflicts", "error", "id"),
    ("multiple_original_appearances", "error", "id"),
    ("duplicate_type_ins", "error", None),
    ("reciprocal_relations", "error", "entry_id"),
    ("nickname_country_mismatch", "error", None),
    ("nested_compilations", "error", "entry_id"),
    ("hardware_relation_conflict", "error", "entry_id"),
    ("small_machine_loading_screens", "error", "entry_id"),
    ("archive_download_links", "error", "entry_id"),
    ("identical_tag_sets", "error", None),
    ("tag_membership_problems", "error", None),
    ("unrecognised_links", "error", "entry_id"),
    ("duplicate_ports", "error", "entry_id"),
    ("type_name_conflicts", "error", "entry_id"),
    ("original_publisher_conflicts", None, "id"),
    ("team_member_not_person", "warning", "entry_id"),
    ("needless_title_qualifiers", "warning", "id"),
    ("covertape_release_currency", "warning", "entry_id"),
    ("reference_problems", "warning", None),
    ("book_download_release", "warning", "entry_id"),
    ("release_year_inversions", "warning", "entry_id"),
    ("repeated_tape_names", "warning", None),
    ("empty_collections", "warning", "id"),
    ("original_date_conflicts", "warning", "id"),
    ("original_price_conflicts", "warning", "id"),
    ("magazine_label_name_clash", "warning", None),
    ("mixed_review_references", "warning", "entry_id"),
]


# Rules whose findings are written by one job.
RULES_AT_ONCE = 9


def _finding(df: DataFrame, rule: str, severity: str | None, entry_col: str | None) -> DataFrame:
    rest = [c for c in df.columns if c not in (entry_col, "severity")]
    entry = F.col(entry_col).cast("long") if entry_col else F.lit(None).cast("long")
    level = F.lit(severity) if severity else F.col("severity")
    return df.select(level.alias("severity"), F.lit(rule).alias("rule"), entry.alias("entry_id"),
                     F.to_json(F.struct(*rest)).alias("details"))


# Tables the rules read; opened before the rule plans are built side by side.
RULE_TABLES = ["entries", "releases", "authors", "publishers", "contents", "relations",
               "magrefs", "downloads", "issues", "magazines", "cat_labels", "tags", "entry_details"]


def _rule(name: str) -> Callable[[Catalog], DataFrame]:
    return next(getattr(module, name) for module in (health, tags, details, kinds) if hasattr(module, name))


def rule_message(name: str) -> str:
    """What a rule reports, in one line."""
    return _rule(name).__doc__.strip().splitlines()[0]


def rule_findings(cat: Catalog, rules: list[str] | None = None,
                  parallelism: int = 8) -> DataFrame:
    """The findings of the selected rules in the common shape, unsorted.

    Building a rule's plan is analysis work on the Spark driver; the plans do
    not depend on each other, so they are built from several threads.
    """
    selected = [r for r in RULES if rules is None or r[0] in rules]
    for name in RULE_TABLES:
        cat[name]
    return union_all(build_all(
        [lambda rule=rule: _finding(_rule(rule[0])(cat), *rule) for rule in selected],
        parallelism))


def write_findings(cat: Catalog, path: str, rules: list[str] | None = None) -> None:
    """Write the findings of the selected rules to the new folder ``path``, some rules after the others.

    All rules in one job would broadcast their tables together.
    """
    selected = [rule[0] for rule in RULES if rules is None or rule[0] in rules]
    for first in range(0, max(1, len(selected)), RULES_AT_ONCE):
        findings = rule_findings(cat, selected[first:first + RULES_AT_ONCE])
        findings.write.mode("append" if first else "errorifexists").parquet(path)


def sort_findings(cat: Catalog, findings: DataFrame) -> DataFrame:
    """``findings`` with the title of their entry and the message of their rule, sorted."""
    message = F.create_map(*(F.lit(text) for rule in RULES for text in (rule[0], rule_message(rule[0]))))
    titles = cat.entries.select(F.col("id").alias("entry_id"), "title").dropDuplicates(["entry_id"])
    return (findings.join(titles, "entry_id", "left")
            .select("severity", "rule", "entry_id", "title", message[F.col("rule")].alias("message"), "details")
            .orderBy(F.col("entry_id").asc_nulls_first(), "details", "rule"))


def health_report(cat: Catalog, rules: list[str] | None = None) -> DataFrame:
    """(severity, rule, entry_id, title, message, details) of every finding, by entry id, then details."""
    return sort_findings(cat, rule_findings(cat, rules))
