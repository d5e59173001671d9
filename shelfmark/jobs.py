"""Named catalogue jobs: each opens the catalogue at a location and returns its result.

Every job takes ``(spark, location)``, where ``location`` is the folder with
one ``<table>.parquet`` dataset per catalogue table, plus optional
parameters.  Jobs that write (snapshots, file checks, the streaming state)
put their output under ``out_dir``, by default a folder inside the session's
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.changes import changed_lists, merged_lists
from shelfmark.operators.registry import registered
from shelfmark.plans import (citations, details, files, groups, health, integrity, kinds, links, magazines,
                             origins, partner_feed, review_runs, reviews, search, stats, tags)
from shelfmark.plans.documents import entry_documents as documents_of
from shelfmark.plans.parallel import union_all
from shelfmark.plans.report import sort_findings, write_findings
from shelfmark.plans.snapshot import rebuild_search_tables as rebuild_snapshot
from shelfmark.session import session_with, shared_dir
from shelfmark.sources.catalog import load_catalog, table_path
from shelfmark.sources import sql_export
from shelfmark.sources.dumps import (dump_statements, dump_tuples, statement_lines, statement_rows, typed_rows,
                                     unquoted)
from shelfmark.sources.schemas import CATALOG_SCHEMAS
from shelfmark.sources.snapshots import commit_snapshot, exists, file_versions, new_snapshot, write_tables
from shelfmark.streaming.file_scan import current_file_state, run_file_scan

# Search term used when a search job is run without one.
DEFAULT_TERM = "dra"

# Estimated bytes up to which the health report broadcasts a table; in memory it can be 30 times as large.
REPORT_BROADCAST = 1 << 20

# Bytes of exported rows that a task reads to deal them out; a shuffle to many tasks can hold all of them in memory.
EXPORT_SPLIT = 8 << 20


def _output_root(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or f"{shared_dir(spark)}/shelfmark/{job}").rstrip("/")


def _cat(spark: SparkSession, location: str):
    return load_catalog(spark, location)


# ------------------------------------------------------------- search tables

def title_index(spark, location): return search.title_index(_cat(spark, location))
def name_index(spark, location): return search.name_index(_cat(spark, location))
def author_index(spark, location): return search.author_index(_cat(spark, location))
def publisher_index(spark, location): return search.publisher_index(_cat(spark, location))
def reference_index(spark, location): return search.reference_index(_cat(spark, location))
def issue_names(spark, location): return magazines.issue_names(_cat(spark, location))
def magazine_publishers(spark, location): return magazines.magazine_publishers(_cat(spark, location))
def entry_origins(spark, location): return origins.entry_origins(_cat(spark, location))


def publication_text(spark, location, origin_texts: dict[str, str] | None = None) -> DataFrame:
    """A readable citation of where each entry first appeared."""
    cat = _cat(spark, location)
    texts = spark.createDataFrame(list((origin_texts or citations.ORIGIN_TEXTS).items()), "id string, text string")
    return citations.publication_text(cat, origins.entry_origins(cat), texts) \
        .select("entry_id", "origintype_id", "publication")


def alias_index(spark, location, articles=citations.DEFAULT_ARTICLES) -> DataFrame:
    """Alternate titles of entries with their search keys and their form for alphabetic lists."""
    return citations.alias_index(citations.content_aliases(_cat(spark, location)), articles)


def library_titles(spark, location, articles=None, exemptions=()):
    """Entry titles with a leading article moved to the end."""
    from shelfmark.functions.titles import DEFAULT_ARTICLES
    return search.library_titles(_cat(spark, location), articles or DEFAULT_ARTICLES, exemptions)


def _indexes(spark, snapshot: str | None):
    """The search tables of a built snapshot, or None to derive them from the catalogue."""
    if snapshot is None:
        return None
    return {name: spark.read.parquet(f"{snapshot.rstrip('/')}/{name}")
            for name in search.SEARCH_TABLES}


def search_titles(spark, location, term: str = DEFAULT_TERM, snapshot: str | None = None):
    return search.search_titles(_cat(spark, location), term, _indexes(spark, snapshot))


def search_names(spark, location, term: str = DEFAULT_TERM, snapshot: str | None = None):
    return search.search_names(_cat(spark, location), term, _indexes(spark, snapshot))


def search_by_author(spark, location, term: str = DEFAULT_TERM, snapshot: str | None = None):
    return search.search_by_author(_cat(spark, location), term, _indexes(spark, snapshot))


def search_by_publisher(spark, location, term: str = DEFAULT_TERM, snapshot: str | None = None):
    return search.search_by_publisher(_cat(spark, location), term, _indexes(spark, snapshot))


def search_everything(spark, location, term: str = DEFAULT_TERM, snapshot: str | None = None):
    return search.search_everything(_cat(spark, location), term, _indexes(spark, snapshot))


def rebuild_search_tables(spark, location, out_dir: str | None = None) -> DataFrame:
    """Write the eight derived tables to a new snapshot; return their row counts."""
    root = _output_root(spark, "search_tables", out_dir)
    _, counts = rebuild_snapshot(_cat(spark, location), root)
    return counts


def import_dump(spark, dump_path, out_dir: str | None = None) -> DataFrame:
    """Load the catalogue tables of a SQL dump into a new catalogue folder; return row counts.

    ``dump_path`` is a MySQL dump or the ``sql`` folder of an export.  It is parsed once into
    tuples staged by table name; each table is then typed from its own part of
    the staging and written as ``<table>.parquet``, so ``load_catalog`` opens the
    snapshot folder.  Lines of tuples that can't be read are written to ``quarantined``.
    """
    folder = new_snapshot(_output_root(spark, "catalogue", out_dir))
    staging, tables = f"{folder}/_staging", list(CATALOG_SCHEMAS)
    if exists(spark, f"{dump_path}/{sql_export.STATEMENT_END}"):
        statements = sql_export.read_export(spark, dump_path, tables)
    else:
        statements = dump_statements(spark, dump_path, tables) \
            .withColumn("tuples", F.transform("tuples", unquoted))
    # A line is kept only where it is needed, to be written apart.
    statements.withColumn("line", F.when(F.col("tuples").isNull(), F.col("line"))) \
        .write.mode("errorifexists").partitionBy("table").parquet(staging)
    staged = spark.read.schema("line string, tuples array<array<string>>, table string").parquet(staging)
    tuples = dump_tuples(staged.filter("tuples is not null"))
    write_tables({**{f"{name}.parquet": typed_rows(tuples, name, schema) for name, schema in CATALOG_SCHEMAS.items()},
                  "quarantined": staged.filter("tuples is null").select("table", "line")}, folder)
    commit_snapshot(spark, folder)
    return union_all([spark.read.parquet(table_path(folder, name))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name in CATALOG_SCHEMAS])


def export_sql(spark, location, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as SQL text files; return every row as it stands there, with its statement."""
    cat = _cat(spark, location)
    folder = new_snapshot(_output_root(spark, "sql_export", out_dir))
    tables = integrity.CATALOG_TABLES
    written = f"{folder}/rows"
    write_tables({f"table_name={name}": sql_export.unnumbered_rows(cat[name]) for name in tables}, written,
                 options={"parquet.block.size": EXPORT_SPLIT})
    parts = sql_export.part_starts(spark.read.parquet(written))
    finely = session_with(spark, {"spark.sql.files.maxPartitionBytes": str(EXPORT_SPLIT)})
    sql_export.write_export(cat, finely.read.parquet(written), parts, f"{folder}/sql", tables,
                            dict(integrity.PRIMARY_KEYS), integrity.FOREIGN_KEYS)
    commit_snapshot(spark, folder)
    return sql_export.statement_rows(spark.read.parquet(written), parts)


def entry_documents(spark, location, out_dir: str | None = None) -> DataFrame:
    """Write every entry as a JSON document, one a line; return the documents as they stand there."""
    folder = new_snapshot(_output_root(spark, "entry_documents", out_dir))
    documents = documents_of(_cat(spark, location))
    documents.write.mode("errorifexists").json(f"{folder}/documents")
    commit_snapshot(spark, folder)
    return spark.read.schema(documents.schema).json(f"{folder}/documents")


def restore_dump(spark, location, out_dir: str | None = None) -> DataFrame:
    """The data rows of the dump in ``dump_lines``; lines that cannot be read are written apart."""
    folder = new_snapshot(_output_root(spark, "restored_dump", out_dir))
    write_tables({"lines": statement_lines(_cat(spark, location).dump_lines)}, folder)
    lines = spark.read.parquet(f"{folder}/lines")
    write_tables({"rows": statement_rows(lines), "quarantined": lines.filter("not readable")}, folder)
    commit_snapshot(spark, folder)
    return spark.read.parquet(f"{folder}/rows")


# ------------------------------------------------------------- partner sites

def reconcile_partner_links(spark, location): return partner_feed.reconcile_partner_links(_cat(spark, location))
def reconcile_port_links(spark, location): return partner_feed.reconcile_port_links(_cat(spark, location))


def _own_root(spark, source: str, job: str, out_dir: str | None) -> str:
    """A folder for what a job keeps from run to run, one for each source."""
    return f"{_output_root(spark, job, out_dir)}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def register_parties(spark, location, out_dir: str | None = None) -> DataFrame:
    """Give the partner site's parties that no tag is named after lasting ids; return them all.

    The ids are kept below ``out_dir``: a later run for the same location gives a party the same id.
    """
    cat = _cat(spark, location)
    parties = partner_feed.unknown_parties(cat)
    highest = cat.tags.agg(F.max("id")).first()[0] or 0
    ids = registered(parties, _own_root(spark, location, "party_ids", out_dir), highest)
    return parties.join(ids, "name").select(F.col("name").alias("party_name"), F.col("id").alias("tag_id"), "link")


def import_party_memberships(spark, location, out_dir: str | None = None) -> DataFrame:
    """Write the party items that tags lack, with the tags and categories they need; return the items.

    The written items carry the ids of their tags; new tags get theirs from ``register_parties``.
    """
    cat = _cat(spark, location)
    folder = new_snapshot(_output_root(spark, "party_memberships", out_dir))
    write_tables({"tags": register_parties(spark, location, out_dir).select(
        F.col("tag_id").alias("id"), F.col("party_name").alias("name"), F.lit("D").alias("tagtype_id"), "link")}, folder)
    tags = (cat.tags.select("id", F.rtrim("name").alias("party_name"))
            .unionByName(spark.read.parquet(f"{folder}/tags").select("id", F.col("name").alias("party_name")))
            .groupBy("party_name").agg(F.min("id").alias("tag_id")))
    write_tables({"memberships": partner_feed.party_memberships(cat).join(tags, "party_name", "left")}, folder)
    memberships = spark.read.parquet(f"{folder}/memberships")
    write_tables({"categories": partner_feed.missing_categories(cat, memberships)}, folder)
    commit_snapshot(spark, folder)
    return memberships.select("entry_id", "party_name", "category", "member_seq", "variant")


def replace_site_links(spark, location, out_dir: str | None = None) -> DataFrame:
    """Replace the links to the partner site by those in its records; return all links of the catalogue.

    Only entries whose links to the site change are written; the rest is read from the catalogue.
    """
    cat = _cat(spark, location)
    folder = new_snapshot(_output_root(spark, "site_links", out_dir))
    links = cat.entry_details.select("entry_id", F.inline("webrefs")).filter("link is not null")
    own = links.filter(F.col("website_id") == partner_feed.PARTNER_SITE)
    write_tables({"changes": changed_lists(own, partner_feed.latest_site_links(cat), "entry_id", "link")}, folder)
    commit_snapshot(spark, folder)
    site = F.lit(partner_feed.PARTNER_SITE).cast("bigint")
    return (links.filter(~F.col("website_id").eqNullSafe(site)).select("entry_id", "website_id", "link").distinct()
            .unionByName(merged_lists(own, spark.read.parquet(f"{folder}/changes"), "entry_id", "link")
                         .select("entry_id", site.alias("website_id"), "link")))


def retract_reviews(spark, location, runs: Sequence[DataFrame], out_dir: str | None = None) -> DataFrame:
    """Merge reviews into the magazine references run by run, then take the last run back.

    ``runs`` holds the reviews of each run; those without entry or issue are left out.
    Both states are written; the references that are left are returned with their history.
    """
    folder = new_snapshot(_output_root(spark, "review_runs", out_dir))
    history = review_runs.with_history(_cat(spark, location).magrefs)
    for run, reviews_of_run in enumerate(runs, 1):
        usable = reviews_of_run.filter("game_id is not null and issue_id is not null")
        write_tables({f"run={run}": review_runs.merge_run(history, usable, run)}, folder)
        history = spark.read.parquet(f"{folder}/run={run}")
    write_tables({"restored": review_runs.retract_run(history, len(runs))}, folder)
    commit_snapshot(spark, folder)
    return spark.read.parquet(f"{folder}/restored")


def merge_reviews(spark, location, out_dir: str | None = None) -> DataFrame:
    """Write references, texts, scores and captions with a partner's reviews merged in; return the reviews.

    Reviews without entry or issue are written apart.
    """
    cat = _cat(spark, location)
    folder = new_snapshot(_output_root(spark, "merged_reviews", out_dir))
    received = reviews.partner_reviews(cat.partner_feed)
    usable = received.filter("game_id is not null and issue_id is not null")
    earlier = cat.magrefs.withColumn("review_id", F.lit(None).cast("long"))
    matched, references = reviews.match_references(reviews.stage_reviews(usable), earlier)
    scores = usable.select("review_id", F.inline("scores")).withColumn("score_text", F.lit(None).cast("string"))
    texts = usable.dropDuplicates(["text_id"]).filter("text_id is not null") \
        .withColumn("review_rating", F.lit(None).cast("string"))
    write_tables({"reviews": reviews.merged_reviews(usable, matched),
                  "references": reviews.attach_reviews(references, matched, usable),
                  "texts": reviews.clean_reviews(texts),
                  "scores": reviews.flag_overall(reviews.review_scores(matched, scores)),
                  "captions": reviews.review_captions(usable, matched),
                  "quarantined": received.filter("game_id is null or issue_id is null")}, folder)
    commit_snapshot(spark, folder)
    return spark.read.parquet(f"{folder}/reviews")


def review_ratings(spark, location) -> DataFrame:
    """The average score of each entry in a partner's magazine reviews."""
    received = reviews.partner_reviews(_cat(spark, location).partner_feed)
    return reviews.review_ratings(received.filter("game_id is not null and issue_id is not null"))


# ------------------------------------------------------------- magazines and links

def magazine_page_links(spark, location): return magazines.magazine_page_links(_cat(spark, location))
def magazine_archive_links(spark, location): return magazines.magazine_archive_links(_cat(spark, location))


def website_links(spark, location, masks: dict[int, str] | None = None):
    return links.entry_links(_cat(spark, location), masks or links.LINK_MASKS)


def resolve_file_urls(spark, location, hosts: dict[str, str] | None = None):
    return files.resolve_file_urls(_cat(spark, location), hosts)


# ------------------------------------------------------------- summaries

def entry_profile(spark, location): return origins.entry_profile(_cat(spark, location))
def entry_reference_counts(spark, location): return stats.entry_reference_counts(_cat(spark, location))
def label_credit_counts(spark, location): return stats.label_credit_counts(_cat(spark, location))
def preservation_report(spark, location): return stats.preservation_report(_cat(spark, location))


def top_referenced_entries(spark, location, k: int = 10):
    return stats.top_referenced_entries(_cat(spark, location), k)


def approx_entries_per_magazine(spark, location, relative_error: float = 0.01):
    return stats.approx_entries_per_magazine(_cat(spark, location), relative_error)


def relation_duplicate_groups(spark, location): return groups.relation_duplicate_groups(_cat(spark, location))
def credit_closure(spark, location): return groups.credit_closure(_cat(spark, location))


# ------------------------------------------------------------- loading and keys

def load_catalog_report(spark, location) -> DataFrame:
    """Open every catalogue table with its declared schema and report its key counts."""
    return integrity.catalog_report(_cat(spark, location))


def key_violations(spark, location): return integrity.key_violations(_cat(spark, location))


# ------------------------------------------------------------- stored files

def validate_file_listing(spark, location, out_dir: str | None = None) -> DataFrame:
    """Split the storage listing into usable and quarantined rows, both written out."""
    folder = new_snapshot(_output_root(spark, "file_listing", out_dir))
    checked = files.checked_listing(_cat(spark, location).stored_files)
    write_tables({"usable": checked.filter(F.col("reason").isNull()),
                  "quarantined": checked.filter(F.col("reason").isNotNull())}, folder)
    commit_snapshot(spark, folder)
    return (spark.read.parquet(f"{folder}/usable")
            .unionByName(spark.read.parquet(f"{folder}/quarantined"))
            .select(*files.LISTING_COLUMNS))


def import_file_listing(spark, location, out_dir: str | None = None) -> DataFrame:
    """Report untracked and dangling files and write downloads refreshed from the listing."""
    cat = _cat(spark, location)
    folder = new_snapshot(_output_root(spark, "file_import", out_dir))
    write_tables({"untracked_files": files.untracked_files(cat),
                  "dangling_files": files.dangling_files(cat),
                  "downloads": files.refreshed_downloads(cat)}, folder)
    commit_snapshot(spark, folder)
    return spark.read.parquet(f"{folder}/downloads").select(*cat.downloads.columns)


def untracked_files(spark, location): return files.untracked_files(_cat(spark, location))
def dangling_files(spark, location): return files.dangling_files(_cat(spark, location))
def identify_files(spark, location): return files.identified_files(_cat(spark, location))
def mirror_reconcile(spark, location): return files.mirror_reconcile(_cat(spark, location))
def archive_reconcile(spark, location): return files.archive_reconcile(_cat(spark, location))


def latest_file_scan(spark, location, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, run: str | None = None) -> DataFrame:
    """Stream the storage listing into per-file state; return the state after all rows.

    A call after a stop goes on where the last one ended, as long as the listing consists of the
    same files.  Where files are only ever added, name the ``run``: its state then stays
    valid, and a later call reads just the new files.
    """
    source = table_path(location, "stored_files")
    run_dir = _own_root(spark, run or "\n".join([source, *file_versions(spark, source)]), "file_scan", out_dir)
    run_file_scan(spark, source, run_dir, max_files_per_trigger)
    return current_file_state(spark, run_dir)


def identical_tag_sets(spark, location): return tags.identical_tag_sets(_cat(spark, location))
def tag_membership_problems(spark, location): return tags.tag_membership_problems(_cat(spark, location))


def unrecognised_links(spark, location): return details.unrecognised_links(_cat(spark, location))
def duplicate_ports(spark, location): return details.duplicate_ports(_cat(spark, location))
def type_name_conflicts(spark, location): return kinds.type_name_conflicts(_cat(spark, location))


# ------------------------------------------------------------- quality rules

def _rule(name):
    rule = getattr(health, name)

    def job(spark, location):
        return rule(_cat(spark, location))
    job.__name__ = name
    job.__doc__ = rule.__doc__
    return job


author_sequence_gaps = _rule("author_sequence_gaps")
release_sequence_gaps = _rule("release_sequence_gaps")
program_sequence_gaps = _rule("program_sequence_gaps")
publisher_sequence_gaps = _rule("publisher_sequence_gaps")
team_not_company = _rule("team_not_company")
team_member_not_person = _rule("team_member_not_person")
nickname_owner_not_person = _rule("nickname_owner_not_person")
nickname_country_mismatch = _rule("nickname_country_mismatch")
label_and_owner_credited = _rule("label_and_owner_credited")
needless_label_qualifiers = _rule("needless_label_qualifiers")
needless_title_qualifiers = _rule("needless_title_qualifiers")
entries_without_release = _rule("entries_without_release")
container_not_collection = _rule("container_not_collection")
unreleased_with_rereleases = _rule("unreleased_with_rereleases")
missing_issue = _rule("missing_issue")
issue_with_wrong_genre = _rule("issue_with_wrong_genre")
recovered_without_playable = _rule("recovered_without_playable")
never_released_with_playable = _rule("never_released_with_playable")
deprecation_conflicts = _rule("deprecation_conflicts")
double_origin_relations = _rule("double_origin_relations")
reciprocal_relations = _rule("reciprocal_relations")
nested_compilations = _rule("nested_compilations")
hardware_relation_conflict = _rule("hardware_relation_conflict")
empty_collections = _rule("empty_collections")
multiple_original_appearances = _rule("multiple_original_appearances")
covertape_release_currency = _rule("covertape_release_currency")
release_year_inversions = _rule("release_year_inversions")
download_link_conventions = _rule("download_link_conventions")
screen_file_conventions = _rule("screen_file_conventions")
repeated_tape_names = _rule("repeated_tape_names")
duplicate_issues = _rule("duplicate_issues")
supplement_conflicts = _rule("supplement_conflicts")
reference_problems = _rule("reference_problems")
emagazine_type_conflicts = _rule("emagazine_type_conflicts")
masked_magazine_without_issues = _rule("masked_magazine_without_issues")
covertape_date_conflicts = _rule("covertape_date_conflicts")
id_band_conflicts = _rule("id_band_conflicts")
content_alias_equals_title = _rule("content_alias_equals_title")
editor_genre_conflicts = _rule("editor_genre_conflicts")
original_publisher_conflicts = _rule("original_publisher_conflicts")
original_price_conflicts = _rule("original_price_conflicts")
book_download_release = _rule("book_download_release")
duplicate_type_ins = _rule("duplicate_type_ins")
original_date_conflicts = _rule("original_date_conflicts")
magazine_label_name_clash = _rule("magazine_label_name_clash")
mixed_review_references = _rule("mixed_review_references")
deprecated_still_used = _rule("deprecated_still_used")
small_machine_loading_screens = _rule("small_machine_loading_screens")
archive_download_links = _rule("archive_download_links")


def health_report(spark, location, rules: list[str] | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Every quality finding as (severity, rule, entry_id, title, message, details), sorted.

    The findings are written once to a new folder and sorted from there: a
    global sort samples its input before the shuffle, and sampling the small
    written findings is cheaper than running every rule a second time.
    A few rules are run at a time, and only small tables are broadcast, so that the
    Spark driver never holds the tables of all rules at once.
    """
    folder = new_snapshot(_output_root(spark, "health_report", out_dir))
    careful = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": str(REPORT_BROADCAST),
                                   "spark.sql.adaptive.autoBroadcastJoinThreshold": str(REPORT_BROADCAST)})
    write_findings(_cat(careful, location), f"{folder}/findings", rules)
    commit_snapshot(spark, folder)
    return sort_findings(_cat(spark, location), spark.read.parquet(f"{folder}/findings"))
