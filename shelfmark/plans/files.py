"""Stored files: validating the storage listing and reconciling it with downloads.

The listing has one row per observation of a file, so the same path may
appear many times (rescans, exact repeats, late rows).  Every comparison
first reduces the listing to distinct paths, a partial aggregate that
shrinks repeats before they are shuffled, and then anti-joins on the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.affixes import has_affix
from shelfmark.functions.keys import search_key
from shelfmark.functions.paths import resolve_url
from shelfmark.sources.catalog import Catalog

CATALOG_TREE = "/cat/"
MIRROR_TREE = "/pub/"
ARCHIVE_TREE = "/nvg/"
STORAGE_TREES = (CATALOG_TREE, MIRROR_TREE, ARCHIVE_TREE)
# Holds a folder for each entry, named by its id.
ENTRIES_FOLDER = "/cat/games/entries/"
# A checksum as the tool prints it starts with 32 lower-case hex digits.
MD5_PATTERN = r"^[0-9a-f]{32}\z"

# Base URLs serving each storage tree; callers pass their own hosts.
DEFAULT_FILE_HOSTS = {
    MIRROR_TREE: "https://mirror.example.org/pub",
    ARCHIVE_TREE: "https://archive.example.org/nvg",
    CATALOG_TREE: "https://files.example.org/cat",
}

LISTING_COLUMNS = ["file_link", "scanned_at", "file_size", "md5", "reason"]


def checked_listing(stored_files: DataFrame) -> DataFrame:
    """Every listing row with the first rejection reason that applies (NULL when usable)."""
    link, md5 = F.col("file_link"), F.col("file_md5")
    head = F.substring(md5, 1, 32)
    in_tree = None
    for tree in STORAGE_TREES:
        test = link.startswith(tree)
        in_tree = test if in_tree is None else in_tree | test
    reason = (F.when(~in_tree, "bad_path")
              .when(F.col("file_size").isNull(), "no_size")
              .when(md5.isNotNull() & ~head.rlike(MD5_PATTERN), "bad_md5"))
    return stored_files.select(
        "file_link", "scanned_at", "file_size",
        F.when(reason.isNull() & md5.isNotNull(), head).alias("md5"),
        reason.alias("reason"))


def latest_listing(stored_files: DataFrame) -> DataFrame:
    """One row per path: the observation with the latest scan time.

    Ties on the scan time keep the largest (size, checksum), so reruns agree.
    """
    latest = F.max(F.struct("scanned_at", "file_size", "file_md5")).alias("s")
    return (stored_files.groupBy("file_link").agg(latest)
            .select("file_link", F.col("s.scanned_at").alias("scanned_at"),
                    F.col("s.file_size").alias("file_size"),
                    F.substring(F.col("s.file_md5"), 1, 32).alias("md5")))


def _stored_paths(cat: Catalog, tree: str) -> DataFrame:
    return cat.stored_files.filter(F.col("file_link").startswith(tree)).select("file_link") \
        .distinct()


def untracked_files(cat: Catalog, tree: str = CATALOG_TREE) -> DataFrame:
    """Stored paths under a tree that no download points to."""
    links = cat.downloads.select("file_link").distinct()
    return _stored_paths(cat, tree).join(links, on="file_link", how="left_anti")


def dangling_files(cat: Catalog, tree: str = CATALOG_TREE) -> DataFrame:
    """Downloads pointing into a tree at a path the listing does not hold."""
    downloads = cat.downloads.filter(F.col("file_link").startswith(tree))
    return (downloads.join(_stored_paths(cat, tree), on="file_link", how="left_anti")
            .select("id", "entry_id", "file_link"))


def identified_files(cat: Catalog, entries_folder: str = ENTRIES_FOLDER) -> DataFrame:
    """(file_link, method, entry_id, candidates): which entry each stored file without download belongs to.

    ``folder``: the file lies in the folder of an entry.  ``name``: its name has the search key of
    ``candidates`` entries' titles; ``entry_id`` is null if there are several.  ``none``: neither.
    """
    link = F.col("file_link")
    untracked = (cat.stored_files.filter(has_affix(link, STORAGE_TREES, at_end=False)).select("file_link").distinct()
                 .join(cat.downloads.select("file_link"), "file_link", "left_anti"))
    inside = F.when(link.startswith(entries_folder), F.substring(link, len(entries_folder) + 1, 1 << 30))
    name = F.substring_index(F.substring_index(link, "/", -1), ".", 1)
    titles = (cat.entries.groupBy(search_key(F.col("title")).alias("key")).agg(
        F.count("*").alias("titled"), F.min("id").alias("titled_id")).filter("key != ''"))
    in_folder, titled = F.col("folder_id").isNotNull(), F.coalesce("titled", F.lit(0))
    return (untracked.withColumn("folder", F.regexp_extract(inside, "^([0-9]+)/", 1).try_cast("bigint"))
            .join(cat.entries.select(F.col("id").alias("folder"), F.col("id").alias("folder_id")), "folder", "left")
            .withColumn("key", F.when(~in_folder, search_key(name)))
            .join(titles, "key", "left")
            .select("file_link",
                    F.when(in_folder, "folder").when(titled > 0, "name").otherwise("none").alias("method"),
                    F.coalesce("folder_id", F.when(titled == 1, F.col("titled_id"))).alias("entry_id"),
                    F.when(in_folder, F.lit(1)).otherwise(titled).cast("bigint").alias("candidates")))


def _reconcile(dangling: DataFrame, untracked: DataFrame) -> DataFrame:
    return (dangling.select(F.lit("dangling").alias("kind"), "id", "file_link")
            .unionByName(untracked.select(F.lit("untracked").alias("kind"),
                                          F.lit(None).cast("long").alias("id"), "file_link")))


def mirror_reconcile(cat: Catalog) -> DataFrame:
    """Dangling '/pub/' downloads and untracked mirror files outside the magazines folder."""
    untracked = untracked_files(cat, MIRROR_TREE) \
        .filter(~F.col("file_link").startswith("/pub/magazines/"))
    return _reconcile(dangling_files(cat, MIRROR_TREE), untracked)


def archive_reconcile(cat: Catalog) -> DataFrame:
    """Dangling '/nvg/' downloads and untracked '/nvg/soft/' files, message files ignored."""
    untracked = untracked_files(cat, "/nvg/soft/") \
        .filter(~F.col("file_link").endswith(".message"))
    return _reconcile(dangling_files(cat, ARCHIVE_TREE), untracked)


def refreshed_downloads(cat: Catalog) -> DataFrame:
    """Downloads with sizes and checksums refreshed from the latest listing.

    Checksums are cleared everywhere; catalogue-tree downloads found in the
    listing take its size and checksum (a NULL size replaces too).
    """
    listing = latest_listing(cat.stored_files).filter(F.col("file_link").startswith(CATALOG_TREE)) \
        .select("file_link", F.col("file_size").alias("l_size"), F.col("md5").alias("l_md5"),
                F.lit(True).alias("listed"))
    d = cat.downloads
    joined = d.join(listing, on="file_link", how="left")
    matched = F.col("listed").isNotNull()
    columns = []
    for name in d.columns:
        if name == "file_size":
            columns.append(F.when(matched, F.col("l_size")).otherwise(F.col("file_size"))
                           .alias(name))
        elif name == "file_md5":
            columns.append(F.when(matched, F.col("l_md5")).alias(name))
        else:
            columns.append(F.col(name))
    return joined.select(*columns)


def resolve_file_urls(cat: Catalog, hosts: dict[str, str] | None = None) -> DataFrame:
    """(id, file_link, url): every download path as a URL on the host serving it."""
    bases = hosts or DEFAULT_FILE_HOSTS
    return cat.downloads.select("id", "file_link",
                                resolve_url(F.col("file_link"), bases).alias("url"))
