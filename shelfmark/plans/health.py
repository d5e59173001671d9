"""Data-quality rules over the catalogue.

Each rule is a function of the catalogue that returns the offending rows;
nothing is written.  Rules are built from a handful of shapes: anti- and
semi-joins for required and forbidden companions, equi-joins for pairs that
share a key, and single-pass projections that flag several problems of one
row at once.  Joins are always on equality keys, so no rule needs a
Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.paths import padded_id
from shelfmark.operators.gaps import sequence_gaps
from shelfmark.operators.inversions import order_inversions
from shelfmark.operators.problems import flag_problems
from shelfmark.operators.qualifiers import needless_qualifiers
from shelfmark.sources.catalog import Catalog

# Genre codes the rules depend on.
COMPILATION_GENRES = (80, 111, 112, 113, 114)
COVERTAPE_GENRE = 81
EMAGAZINE_GENRE = 82
# Download types that can be loaded and played.
PLAYABLE_TYPES = (8, 10, 11, 17)
# Screen types: loading, running and opening screen.
SCREEN_TYPES = (1, 2, 3)
# Download types for source code.
SOURCE_TYPES = (32, 71)
# Valid sizes of a screen dump file.
SCREEN_SIZES = (6912, 6928, 6976, 12288, 12289)
ENTRY_TREE = "/cat/games/entries/"
# Reference type of a review.
REVIEW_TYPE = 10

# The one accepted form of a link into the archive.org site.
ARCHIVE_DOWNLOAD = "https://archive.org/download/"


def _exists(df: DataFrame, other: DataFrame, left: str, right: str) -> DataFrame:
    return df.join(other.select(F.col(right).alias(left)).distinct(), on=left, how="left_semi")


def _lacks(df: DataFrame, other: DataFrame, left: str, right: str) -> DataFrame:
    return df.join(other.select(F.col(right).alias(left)).filter(F.col(left).isNotNull())
                   .distinct(), on=left, how="left_anti")


# ---------------------------------------------------------------- positions

def author_sequence_gaps(cat: Catalog) -> DataFrame:
    """Entries whose author positions (from 1) skip a number."""
    return sequence_gaps(cat.authors, ["entry_id"], "author_seq", 1)


def release_sequence_gaps(cat: Catalog) -> DataFrame:
    """Entries whose release positions (from 0) skip a number."""
    return sequence_gaps(cat.releases, ["entry_id"], "release_seq", 0)


def program_sequence_gaps(cat: Catalog) -> DataFrame:
    """Containers whose program positions within a medium and side skip a number."""
    return sequence_gaps(cat.contents, ["container_id", "media_seq", "media_side"], "prog_seq", 1)


def publisher_sequence_gaps(cat: Catalog) -> DataFrame:
    """Releases whose publisher positions (from 1) skip a number."""
    return sequence_gaps(cat.publishers, ["entry_id", "release_seq"], "publisher_seq", 1)


def release_year_inversions(cat: Catalog) -> DataFrame:
    """Every pair of releases of one entry where the earlier one has the later year."""
    releases = _exists(cat.releases, cat.entries, "entry_id", "id")
    pairs = order_inversions(releases, ["entry_id"], "release_seq", "release_year")
    return pairs.select("entry_id", "seq1", F.col("value1").alias("year1"), "seq2",
                        F.col("value2").alias("year2"))


# ---------------------------------------------------------------- labels

def team_not_company(cat: Catalog) -> DataFrame:
    """Author credits whose team is a person, a nickname or untyped."""
    teams = cat.cat_labels.select(F.col("id").alias("team_id"),
                                  F.col("labeltype_id").alias("team_type"))
    return (cat.authors.filter(F.col("team_id").isNotNull()).join(teams, on="team_id")
            .filter(F.col("team_type").isNull() | F.col("team_type").isin("+", "-"))
            .select("entry_id", "author_seq", "team_id", "team_type"))


def team_member_not_person(cat: Catalog) -> DataFrame:
    """Credits inside a team whose author is neither a person nor a nickname."""
    labels = cat.cat_labels.select(F.col("id").alias("label_id"),
                                   F.col("labeltype_id").alias("label_type"))
    return (cat.authors.filter(F.col("team_id").isNotNull()).join(labels, on="label_id")
            .filter(F.col("label_type").isNotNull() & ~F.col("label_type").isin("+", "-"))
            .select("entry_id", "author_seq", "label_id", "label_type"))


def _owners(cat: Catalog) -> DataFrame:
    return cat.cat_labels.select(F.col("id").alias("owner_id"),
                                 F.col("labeltype_id").alias("owner_type"),
                                 F.col("country_id").alias("owner_country"))


def nickname_owner_not_person(cat: Catalog) -> DataFrame:
    """Nicknames whose owner exists and is typed as something other than a person."""
    nicks = cat.cat_labels.filter((F.col("labeltype_id") == "-") & F.col("owner_id").isNotNull())
    return (nicks.join(_owners(cat), on="owner_id")
            .filter(F.col("owner_type").isNotNull() & (F.col("owner_type") != "+"))
            .select("id", "name", "owner_id", "owner_type"))


def nickname_country_mismatch(cat: Catalog) -> DataFrame:
    """Nicknames whose country differs from their owner's."""
    nicks = cat.cat_labels.filter(F.col("labeltype_id") == "-")
    return (nicks.join(_owners(cat), on="owner_id")
            .filter(F.col("country_id").isNotNull() & F.col("owner_country").isNotNull()
                    & (F.col("country_id") != F.col("owner_country")))
            .select("id", "country_id", "owner_id", "owner_country"))


def label_and_owner_credited(cat: Catalog) -> DataFrame:
    """Entries crediting a label and its owner, or two nicknames of one owner.

    Both cases are equi-joins of author rows on (entry, label or owner), so
    only pairs that qualify are ever formed.
    """
    labels = cat.cat_labels.select(F.col("id").alias("label_id"), "owner_id", "labeltype_id")
    credited = cat.authors.select("entry_id", "label_id").join(labels, on="label_id")
    a1, a2 = credited.alias("a1"), credited.alias("a2")
    owner_pairs = a1.join(a2, (F.col("a1.entry_id") == F.col("a2.entry_id"))
                          & (F.col("a1.owner_id") == F.col("a2.label_id")))
    nick1 = credited.filter((F.col("labeltype_id") == "-") & F.col("owner_id").isNotNull())
    n1, n2 = nick1.alias("a1"), nick1.alias("a2")
    sibling_pairs = n1.join(n2, (F.col("a1.entry_id") == F.col("a2.entry_id"))
                            & (F.col("a1.owner_id") == F.col("a2.owner_id"))
                            & (F.col("a1.label_id") < F.col("a2.label_id"))) \
        .filter(F.col("a1.owner_id") != F.col("a2.label_id"))
    cols = [F.col("a1.entry_id").alias("entry_id"), F.col("a1.label_id").alias("label_id"),
            F.col("a2.label_id").alias("other_label_id")]
    return owner_pairs.select(*cols).unionByName(sibling_pairs.select(*cols))


def needless_label_qualifiers(cat: Catalog) -> DataFrame:
    """Label names with a number qualifier that no other name makes necessary."""
    return needless_qualifiers(cat.cat_labels, "id", "name")


def needless_title_qualifiers(cat: Catalog) -> DataFrame:
    """Entry titles with a number qualifier that no other title makes necessary."""
    return needless_qualifiers(cat.entries, "id", "title")


# ---------------------------------------------------------------- entries

def entries_without_release(cat: Catalog) -> DataFrame:
    """Entries with no release at all."""
    return _lacks(cat.entries, cat.releases, "id", "entry_id").select("id", "title")


def container_not_collection(cat: Catalog) -> DataFrame:
    """Entries used as containers that are not compilations, covertapes or e-magazines."""
    contents = cat.contents
    self_containing = contents.filter(F.col("container_id") == F.col("entry_id"))
    used = _exists(cat.entries, contents, "id", "container_id")
    return (_lacks(used, self_containing, "id", "container_id")
            .filter(F.col("genretype_id").isNull() | (F.col("genretype_id") < 80))
            .select("id", "title", "genretype_id"))


def unreleased_with_rereleases(cat: Catalog) -> DataFrame:
    """Re-releases of never-released or recovered entries."""
    entries = cat.entries.filter(F.col("availabletype_id").isin("N", "R")) \
        .select(F.col("id").alias("entry_id"), "availabletype_id")
    return (cat.releases.filter(F.col("release_seq") > 0).join(entries, on="entry_id")
            .select("entry_id", "release_seq", "availabletype_id"))


def missing_issue(cat: Catalog) -> DataFrame:
    """Covertapes, e-magazines and issue-titled entries with no magazine issue."""
    e = cat.entries
    return (e.filter(F.col("issue_id").isNull()
                     & (F.col("availabletype_id").isNull() | (F.col("availabletype_id") != "*"))
                     & (F.col("genretype_id").isin(COVERTAPE_GENRE, EMAGAZINE_GENRE)
                        | F.col("title").contains(" issue ")))
            .select("id", "title"))


def issue_with_wrong_genre(cat: Catalog) -> DataFrame:
    """Entries tied to an issue that are neither covertape nor e-magazine."""
    e = cat.entries
    return (e.filter(F.col("issue_id").isNotNull()
                     & (F.col("genretype_id").isNull()
                        | ~F.col("genretype_id").isin(COVERTAPE_GENRE, EMAGAZINE_GENRE)))
            .select("id", "title", "genretype_id"))


def _playable(cat: Catalog) -> DataFrame:
    return cat.downloads.filter(F.col("filetype_id").isin(*PLAYABLE_TYPES)
                                & (F.col("is_demo") == 0))


def recovered_without_playable(cat: Catalog) -> DataFrame:
    """Recovered entries with no playable, non-demo download."""
    recovered = cat.entries.filter(F.col("availabletype_id") == "R")
    return _lacks(recovered, _playable(cat), "id", "entry_id").select("id", "title")


def never_released_with_playable(cat: Catalog) -> DataFrame:
    """Playable, non-demo downloads of never-released entries."""
    never = cat.entries.filter(F.col("availabletype_id") == "N")
    return (_exists(_playable(cat), never, "entry_id", "id")
            .select("entry_id", F.col("id").alias("download_id"), "file_link"))


def deprecation_conflicts(cat: Catalog) -> DataFrame:
    """Deprecated entries without a duplicate relation or used as an original; unmarked duplicates."""
    e, rel = cat.entries, cat.relations
    duplicates = rel.filter(F.col("relationtype_id") == "*")
    deprecated = e.filter(F.col("availabletype_id") == "*")
    no_relation = _lacks(deprecated, duplicates, "id", "entry_id") \
        .select("id", "title", F.lit("no_duplicate_relation").alias("problem"))
    is_original = _exists(deprecated, rel, "id", "original_id") \
        .select("id", "title", F.lit("is_original").alias("problem"))
    not_marked = (_exists(e, duplicates, "id", "entry_id")
                  .filter(F.col("availabletype_id").isNull() | (F.col("availabletype_id") != "*"))
                  .select("id", "title", F.lit("not_deprecated").alias("problem")))
    return no_relation.unionByName(is_original).unionByName(not_marked)


def double_origin_relations(cat: Catalog) -> DataFrame:
    """Entries with two different targets under origin relation 'p' or 'u'."""
    return (cat.relations.filter(F.col("relationtype_id").isin("p", "u"))
            .groupBy("entry_id", "relationtype_id")
            .agg(F.count_distinct("original_id").alias("targets"))
            .filter(F.col("targets") >= 2))


def reciprocal_relations(cat: Catalog) -> DataFrame:
    """Relations that run both ways, self-relations included, between existing entries."""
    rel = _exists(_exists(cat.relations, cat.entries, "entry_id", "id"),
                  cat.entries, "original_id", "id")
    r1, r2 = rel.alias("r1"), cat.relations.alias("r2")
    return (r1.join(r2, (F.col("r2.entry_id") == F.col("r1.original_id"))
                    & (F.col("r2.original_id") == F.col("r1.entry_id")))
            .select("r1.entry_id", "r1.original_id", "r1.relationtype_id"))


def nested_compilations(cat: Catalog) -> DataFrame:
    """Compilations found inside another compilation."""
    compilations = cat.entries.filter(F.col("genretype_id").isin(*COMPILATION_GENRES))
    inner = _exists(cat.contents, compilations, "entry_id", "id")
    return _exists(inner, compilations, "container_id", "id").select("entry_id", "container_id")


def hardware_relation_conflict(cat: Catalog) -> DataFrame:
    """Entries with both an 'h' and a 't' relation to the same target (one row per pair)."""
    rel = cat.relations.select("entry_id", "original_id", "relationtype_id")
    h = rel.filter(F.col("relationtype_id") == "h").drop("relationtype_id")
    t = rel.filter(F.col("relationtype_id") == "t").drop("relationtype_id")
    return h.join(t, on=["entry_id", "original_id"]).select("entry_id", "original_id")


def empty_collections(cat: Catalog) -> DataFrame:
    """Compilations, covertapes and collection genres without contents."""
    collections = cat.entries.filter(F.col("genretype_id").isin(80, 81)
                                     | (F.col("genretype_id") >= 110))
    return _lacks(collections, cat.contents, "id", "container_id") \
        .select("id", "title", "genretype_id")


def multiple_original_appearances(cat: Catalog) -> DataFrame:
    """Entries counted as first published in more than one place.

    Each source is reduced per entry before the join, so a heavily
    referenced entry never fans out before the distinct count.
    """
    in_contents = (cat.contents.filter((F.col("is_original") == 1) & F.col("entry_id").isNotNull())
                   .select(F.col("entry_id").alias("id")).distinct()
                   .withColumn("from_contents", F.lit(1)))
    magazines = (cat.magrefs.filter((F.col("is_original") == 1) & F.col("entry_id").isNotNull())
                 .select("entry_id", "issue_id")
                 .join(cat.issues.select(F.col("id").alias("issue_id"), "magazine_id"),
                       on="issue_id")
                 .groupBy(F.col("entry_id").alias("id"))
                 .agg(F.count_distinct("magazine_id").alias("magazines")))
    counted = (cat.entries.select("id", "title")
               .join(in_contents, on="id", how="left").join(magazines, on="id", how="left")
               .select("id", "title", (F.coalesce("from_contents", F.lit(0))
                                       + F.coalesce("magazines", F.lit(0))).cast("long")
                       .alias("origins")))
    return counted.filter(F.col("origins") > 1)


def covertape_release_currency(cat: Catalog) -> DataFrame:
    """Covertape releases that carry a price currency."""
    covertapes = cat.entries.filter(F.col("genretype_id") == COVERTAPE_GENRE)
    return (_exists(cat.releases.filter(F.col("currency_id").isNotNull()), covertapes,
                    "entry_id", "id")
            .select("entry_id", "release_seq", "currency_id"))


def covertape_date_conflicts(cat: Catalog) -> DataFrame:
    """Issue-tied entries, not originally published elsewhere, whose release 0 date differs."""
    issues = cat.issues.select(F.col("id").alias("issue_id"), "date_year", "date_month", "date_day")
    originals = (cat.contents.filter(F.col("is_original") == 1).select("entry_id")
                 .unionByName(cat.magrefs.filter(F.col("is_original") == 1).select("entry_id")))
    candidates = (cat.entries.filter(F.col("issue_id").isNotNull()
                                     & (F.col("genretype_id").isNull()
                                        | (F.col("genretype_id") != COVERTAPE_GENRE)))
                  .select("id", "title", "issue_id"))
    candidates = _lacks(candidates, originals, "id", "entry_id").join(issues, on="issue_id")
    first = cat.releases.filter(F.col("release_seq") == 0) \
        .select(F.col("entry_id").alias("released_id"), "release_year", "release_month", "release_day")
    differs = ~(F.col("release_year").eqNullSafe(F.col("date_year"))
                & F.col("release_month").eqNullSafe(F.col("date_month"))
                & F.col("release_day").eqNullSafe(F.col("date_day")))
    return (candidates.join(first, (F.col("id") == F.col("released_id")) & differs, "left_semi")
            .select("id", "title", "issue_id"))


# ---------------------------------------------------------------- files

def download_link_conventions(cat: Catalog) -> DataFrame:
    """Downloads breaking path conventions: remote links, source types, blocked hosts, folders."""
    d = _exists(cat.downloads, cat.entries, "entry_id", "id")
    link, kind = F.col("file_link"), F.col("filetype_id")
    rules = [
        ("remote_not_http", (kind == 0) & ~link.startswith("http")),
        ("remote_itch", (kind == 0) & link.contains("itch.io")),
        ("source_type", link.contains("SourceCode") & ~kind.isin(*SOURCE_TYPES)),
        ("wrong_folder", link.startswith("/cat/games/entries")
         & ~link.contains(padded_id(F.col("entry_id")))),
    ]
    return flag_problems(d, rules).select(
        "entry_id", F.col("id").alias("download_id"), "file_link", "problem")


def screen_file_conventions(cat: Catalog) -> DataFrame:
    """Screen files with a wrong name, a non-standard size or an impossible border."""
    entries = cat.entries.select(F.col("id").alias("entry_id"),
                                 F.col("machinetype_id").alias("entry_machine"),
                                 F.col("title").alias("entry_title"))
    d = cat.downloads.join(entries, on="entry_id")
    link, kind = F.col("file_link"), F.col("filetype_id")
    machine = F.coalesce(F.col("machinetype_id"), F.col("entry_machine"))
    in_tree = link.rlike("/cat/games/entries/[0-9]*/[0-9]{3}")

    def well_named(tag: str) -> F.Column:
        return link.rlike(f"^/cat/games/entries/[0-9]{{7}}/[0-9]{{7}}-{tag}-[0-9]\\.")

    rules = [
        ("border", machine.between(18, 24) & kind.between(1, 3) & (F.col("scr_border") != 7)),
        ("load_name", (kind == 1) & in_tree & ~well_named("load")),
        ("run_name", (kind == 2) & in_tree & ~well_named("run") & ~link.contains("-RUN-")),
        ("open_name", (kind == 3) & in_tree & ~well_named("open")
         & ~link.contains(F.concat(F.lit("/"), F.replace(F.col("entry_title"), F.lit(" "),
                                                         F.lit("")), F.lit("-OPEN-")))),
        ("size", link.endswith(".scr") & F.col("file_size").isNotNull()
         & ~F.col("file_size").isin(*SCREEN_SIZES)),
    ]
    return flag_problems(d, rules).select(
        "entry_id", F.col("id").alias("download_id"), "file_link", "problem")


def repeated_tape_names(cat: Catalog) -> DataFrame:
    """Tape archive base names held by more than one download in the entries tree."""
    link = F.col("file_link")
    tapes = cat.downloads.filter(link.startswith(ENTRY_TREE)
                                 & (link.endswith(".tap.zip") | link.endswith(".tzx.zip")))
    return (tapes.groupBy(F.substring_index(link, "/", -1).alias("base_name"))
            .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))


# ---------------------------------------------------------------- magazines

def duplicate_issues(cat: Catalog) -> DataFrame:
    """Pairs of issues of one magazine that look like the same issue."""
    i = cat.issues.select("id", "magazine_id", "volume", "number", "date_year", "date_month",
                          "date_day", F.coalesce("special", F.lit("")).alias("sp"),
                          F.coalesce("supplement", F.lit("")).alias("su"))
    a, b = i.alias("a"), i.alias("b")
    cond = [F.col("a.magazine_id") == F.col("b.magazine_id"),
            F.col("a.volume").eqNullSafe(F.col("b.volume")),
            F.col("a.sp") == F.col("b.sp"), F.col("a.su") == F.col("b.su"),
            F.col("a.number").eqNullSafe(F.col("b.number")),
            F.col("a.date_year").eqNullSafe(F.col("b.date_year")),
            F.col("a.id") < F.col("b.id")]
    pairs = a.join(b, cond).filter(
        F.col("a.number").isNotNull()
        | (F.col("a.date_month").eqNullSafe(F.col("b.date_month"))
           & F.col("a.date_day").eqNullSafe(F.col("b.date_day"))))
    return pairs.select(F.col("a.id").alias("id1"), F.col("b.id").alias("id2"),
                        F.when(F.col("a.number").isNotNull(), F.lit("numbered"))
                        .otherwise(F.lit("unnumbered")).alias("kind"))


def supplement_conflicts(cat: Catalog) -> DataFrame:
    """Supplements disagreeing with their parent issue, or whose parent is a supplement."""
    compared = ["magazine_id", "label_id", "label2_id", "date_year", "date_month", "date_day",
                "volume", "number", "special"]
    parents = cat.issues.select(F.col("id").alias("parent_id"),
                                F.col("parent_id").alias("p_parent"),
                                *[F.col(c).alias(f"p_{c}") for c in compared])
    joined = cat.issues.filter(F.col("parent_id").isNotNull()).join(parents, on="parent_id")
    same = None
    for c in compared:
        test = F.col(c).eqNullSafe(F.col(f"p_{c}"))
        same = test if same is None else same & test
    rules = [("mismatch", ~same), ("nested", F.col("p_parent").isNotNull())]
    return flag_problems(joined, rules, out="kind").select(
        F.col("id").alias("issue_id"), "parent_id", "kind")


def reference_problems(cat: Catalog) -> DataFrame:
    """References with no subject, or on a page before the issue's cover."""
    covers = cat.issues.select(F.col("id").alias("issue_id"), "cover_page")
    refs = cat.magrefs.join(covers, on="issue_id", how="left")
    rules = [
        ("no_subject", F.col("entry_id").isNull() & F.col("label_id").isNull()
         & F.col("topic_id").isNull()),
        ("before_cover", F.col("cover_page").isNotNull() & (F.col("page") < F.col("cover_page"))),
    ]
    return flag_problems(refs, rules).select(
        F.col("id").alias("magref_id"), "issue_id", "page", "problem")


def emagazine_type_conflicts(cat: Catalog) -> DataFrame:
    """Type 'E' magazines without an e-magazine entry, others with one, and masked e-magazines."""
    emag_issues = cat.entries.filter(F.col("genretype_id") == EMAGAZINE_GENRE) \
        .select(F.col("issue_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    with_entry = (cat.issues.join(emag_issues, on="id", how="left_semi")
                  .select(F.col("magazine_id").alias("id")).distinct()
                  .withColumn("has_entry", F.lit(True)))
    m = cat.magazines.join(with_entry, on="id", how="left") \
        .withColumn("has_entry", F.coalesce("has_entry", F.lit(False)))
    rules = [
        ("e_without_entry", (F.col("magtype_id") == "E") & ~F.col("has_entry")),
        ("entry_not_e", F.col("has_entry") & (F.col("magtype_id").isNull()
                                              | (F.col("magtype_id") != "E"))),
        ("e_with_mask", F.col("has_entry") & (F.col("link_mask").isNotNull()
                                              | F.col("archive_mask").isNotNull())),
    ]
    return flag_problems(m, rules).select(F.col("id").alias("magazine_id"), "name", "problem")


def masked_magazine_without_issues(cat: Catalog) -> DataFrame:
    """Magazines with a link mask but no issues."""
    masked = cat.magazines.filter(F.col("link_mask").isNotNull())
    return _lacks(masked, cat.issues, "id", "magazine_id").select("id", "name")


# ---------------------------------------------------------------- further rules

# Genre codes of books and hardware, and the id bands they must use.
BOOK_GENRES = (90, 95)
HARDWARE_GENRES = (100, 109)
BOOK_BAND = (2_000_000, 2_999_999)
HARDWARE_BAND = (1_000_000, 1_999_999)
# Genre codes of game editors with and without an identified game.
EDITOR_GENRE = 52
GAME_EDITOR_GENRE = 53
# Entries above this id must not combine an original publisher with an original appearance.
ORIGINAL_PUBLISHER_ID_LIMIT = 39000


def id_band_conflicts(cat: Catalog) -> DataFrame:
    """Books and hardware outside their id band, and ids in a band with another genre."""
    e, g, i = cat.entries, F.col("genretype_id"), F.col("id")
    is_book = g.between(*BOOK_GENRES)
    is_hardware = g.between(*HARDWARE_GENRES)
    rules = [
        ("book_outside_band", is_book & ~i.between(*BOOK_BAND)),
        ("hardware_outside_band", is_hardware & ~i.between(*HARDWARE_BAND)),
        ("book_band_not_book", i.between(*BOOK_BAND) & (g.isNull() | ~is_book)),
        ("hardware_band_not_hardware", i.between(*HARDWARE_BAND) & (g.isNull() | ~is_hardware)),
    ]
    return flag_problems(e, rules).select("id", "title", "genretype_id", "problem")


def content_alias_equals_title(cat: Catalog) -> DataFrame:
    """Content rows whose printed alias only repeats the entry's own title."""
    titles = cat.entries.select(F.col("id").alias("entry_id"), "title")
    return (cat.contents.join(titles, on="entry_id").filter(F.col("alias") == F.col("title"))
            .select(F.col("entry_id").alias("id"), "title", "container_id"))


def editor_genre_conflicts(cat: Catalog) -> DataFrame:
    """Game editors typed against their 'e' (editor of) relations."""
    editors = cat.relations.filter(F.col("relationtype_id") == "e").select("entry_id")
    e = cat.entries
    misclassified = _exists(e.filter(F.col("genretype_id") == EDITOR_GENRE), editors, "id",
                            "entry_id").withColumn("problem", F.lit("editor_misclassified"))
    unidentified = _lacks(e.filter(F.col("genretype_id") == GAME_EDITOR_GENRE), editors, "id",
                          "entry_id").withColumn("problem", F.lit("editor_without_game"))
    return misclassified.unionByName(unidentified).select("id", "title", "genretype_id", "problem")


def _original_entries(cat: Catalog) -> DataFrame:
    """(entry_id) of entries first published in a container, a magazine or, as a listing, a book."""
    return (cat.contents.filter(F.col("is_original") == 1).select("entry_id")
            .unionByName(cat.magrefs.filter(F.col("is_original") == 1).select("entry_id"))
            .unionByName(cat.entry_details.filter(F.exists("typeins", lambda book: book["is_original"] == 1))
                         .select("entry_id"))
            .filter(F.col("entry_id").isNotNull()).distinct())


def original_publisher_conflicts(cat: Catalog) -> DataFrame:
    """Entries with a release-0 publisher that also first appeared inside something else.

    Above the id limit this is an error, below it a warning.
    """
    first_publishers = cat.publishers.filter(F.col("release_seq") == 0).select("entry_id")
    e = _exists(_exists(cat.entries, first_publishers, "id", "entry_id"),
                _original_entries(cat), "id", "entry_id")
    return e.select("id", "title",
                    F.when(F.col("id") > ORIGINAL_PUBLISHER_ID_LIMIT, "error")
                    .otherwise("warning").alias("severity"))


def original_price_conflicts(cat: Catalog) -> DataFrame:
    """Entries whose release 0 has a price although they first appeared inside something else."""
    priced = cat.releases.filter((F.col("release_seq") == 0) & F.col("currency_id").isNotNull()) \
        .select(F.col("entry_id").alias("id"), "currency_id")
    e = _exists(cat.entries.select("id", "title"), _original_entries(cat), "id", "entry_id")
    return e.join(priced, on="id").select("id", "title", "currency_id")


def book_download_release(cat: Catalog) -> DataFrame:
    """Release-0 downloads of books whose path carries ')' and so probably names a later edition."""
    books = cat.entries.filter(F.col("id").between(BOOK_BAND[0], BOOK_BAND[1] + 1))
    d = cat.downloads.filter((F.col("release_seq") == 0) & F.col("file_link").contains(")"))
    return _exists(d, books, "entry_id", "id").select(
        "entry_id", F.col("id").alias("download_id"), "file_link")


def duplicate_type_ins(cat: Catalog) -> DataFrame:
    """Pairs of unrelated entries with one title printed as originals in the same issue.

    They must share the page, or either page must be unknown (0).  The pair
    is found by an equi-join on (issue, title); relations in either direction
    are removed by an anti-join on the ordered pair.
    """
    titles = cat.entries.select(F.col("id").alias("entry_id"), "title")
    refs = (cat.magrefs.filter((F.col("is_original") == 1) & F.col("entry_id").isNotNull())
            .select("issue_id", "entry_id", "page").join(titles, on="entry_id"))
    r1, r2 = refs.alias("r1"), refs.alias("r2")
    pairs = r1.join(r2, (F.col("r1.issue_id") == F.col("r2.issue_id"))
                    & (F.col("r1.title") == F.col("r2.title"))
                    & (F.col("r2.entry_id") > F.col("r1.entry_id"))) \
        .filter((F.col("r1.page") == 0) | (F.col("r2.page") == 0)
                | (F.col("r1.page") == F.col("r2.page"))) \
        .select(F.col("r1.issue_id").alias("issue_id"), F.col("r1.title").alias("title"),
                F.col("r1.entry_id").alias("entry_id1"), F.col("r2.entry_id").alias("entry_id2"))
    related = cat.relations.select(F.least("entry_id", "original_id").alias("entry_id1"),
                                   F.greatest("entry_id", "original_id").alias("entry_id2")) \
        .distinct()
    return pairs.join(related, on=["entry_id1", "entry_id2"], how="left_anti") \
        .select("issue_id", "title", "entry_id1", "entry_id2")


def original_date_conflicts(cat: Catalog) -> DataFrame:
    """Release-0 dates that differ from the entry's first original container, book or magazine issue.

    Only entries whose release 0 has a year are checked.  The container and the book are
    the lowest-id original ones (they must have a release 0); the issue is the
    lowest-id issue of an original magazine reference.
    """
    first = (cat.releases.filter((F.col("release_seq") == 0) & F.col("release_year").isNotNull())
             .select(F.col("entry_id").alias("id"), "release_year", "release_month",
                     "release_day").dropDuplicates(["id"]))
    base = cat.entries.select("id", "title").join(first, on="id")
    lowest_container = (cat.contents.filter((F.col("is_original") == 1)
                                            & F.col("entry_id").isNotNull())
                        .groupBy(F.col("entry_id").alias("id"))
                        .agg(F.min("container_id").alias("source_id")))
    container_dates = (cat.releases.filter(F.col("release_seq") == 0)
                       .select(F.col("entry_id").alias("source_id"),
                               F.col("release_year").alias("y"), F.col("release_month").alias("m"),
                               F.col("release_day").alias("d")).dropDuplicates(["source_id"]))
    lowest_book = (cat.entry_details.select(F.col("entry_id").alias("id"), F.inline("typeins"))
                   .filter("is_original = 1").groupBy("id").agg(F.min("book_id").alias("source_id")))
    by_container = (lowest_container.withColumn("source", F.lit("container"))
                    .unionByName(lowest_book.withColumn("source", F.lit("book")))
                    .join(container_dates, on="source_id"))
    lowest_issue = (cat.magrefs.filter((F.col("is_original") == 1) & F.col("entry_id").isNotNull())
                    .groupBy(F.col("entry_id").alias("id"))
                    .agg(F.min("issue_id").alias("source_id")))
    magazines = cat.magazines.select(F.col("id").alias("magazine_id"))
    issue_dates = (cat.issues.join(magazines, on="magazine_id", how="left_semi")
                   .select(F.col("id").alias("source_id"), F.col("date_year").alias("y"),
                           F.col("date_month").alias("m"), F.col("date_day").alias("d")))
    by_issue = lowest_issue.join(issue_dates, on="source_id").withColumn("source", F.lit("magazine"))
    sources = by_container.select(*by_issue.columns).unionByName(by_issue)
    same = (F.col("release_year").eqNullSafe(F.col("y")) & F.col("release_month").eqNullSafe(F.col("m"))
            & F.col("release_day").eqNullSafe(F.col("d")))
    return base.join(sources, on="id").filter(~same).select("id", "title", "source", "source_id")


def magazine_label_name_clash(cat: Catalog) -> DataFrame:
    """Magazines and labels sharing a name exactly."""
    labels = cat.cat_labels.select(F.col("id").alias("label_id"), "name")
    return cat.magazines.select(F.col("id").alias("magazine_id"), "name") \
        .join(labels, on="name").select("magazine_id", "label_id", "name")


def mixed_review_references(cat: Catalog) -> DataFrame:
    """Entries with review references in one magazine both with and without a review text.

    Reported once per (entry, magazine) with both counts, rather than once per
    pair of references, so a heavily reviewed entry stays one row.
    """
    reviews = (cat.magrefs.filter((F.col("referencetype_id") == REVIEW_TYPE)
                                  & F.col("entry_id").isNotNull())
               .select("entry_id", "issue_id", "review_id")
               .join(cat.issues.select(F.col("id").alias("issue_id"), "magazine_id"), on="issue_id")
               .join(cat.entries.select(F.col("id").alias("entry_id")), on="entry_id",
                     how="left_semi"))
    counts = reviews.groupBy("entry_id", "magazine_id").agg(
        F.count(F.when(F.col("review_id").isNull(), F.lit(1))).alias("without_text"),
        F.count(F.when(F.col("review_id").isNotNull(), F.lit(1))).alias("with_text"))
    return counts.filter((F.col("without_text") > 0) & (F.col("with_text") > 0))


def deprecated_still_used(cat: Catalog) -> DataFrame:
    """Deprecated entries still referenced by credits, contents, references, relations or files.

    All referencing columns are unioned into one key set, so this is a single
    semi-join however many columns there are.  A deprecated entry's own
    duplicate relation is allowed.
    """
    rel = cat.relations
    uses = (cat.authors.select("entry_id")
            .unionByName(cat.publishers.select("entry_id"))
            .unionByName(cat.contents.select("entry_id"))
            .unionByName(cat.contents.select(F.col("container_id").alias("entry_id")))
            .unionByName(cat.magrefs.select("entry_id"))
            .unionByName(rel.filter(F.col("relationtype_id") != "*").select("entry_id"))
            .unionByName(rel.select(F.col("original_id").alias("entry_id")))
            .unionByName(cat.downloads.select("entry_id")))
    deprecated = cat.entries.filter(F.col("availabletype_id") == "*")
    return _exists(deprecated, uses.filter(F.col("entry_id").isNotNull()), "id", "entry_id") \
        .select("id", "title")


def small_machine_loading_screens(cat: Catalog) -> DataFrame:
    """Loading screens for machine types 18 to 24, which show none while loading.

    The download's own machine overrides the entry's.
    """
    entries = cat.entries.select(F.col("id").alias("entry_id"),
                                 F.col("machinetype_id").alias("entry_machine"))
    d = cat.downloads.filter(F.col("filetype_id") == 1).join(entries, on="entry_id")
    machine = F.coalesce(F.col("machinetype_id"), F.col("entry_machine"))
    return d.filter(machine.between(18, 24)).select(
        "entry_id", F.col("id").alias("download_id"), "file_link", machine.alias("machinetype_id"))


def archive_download_links(cat: Catalog) -> DataFrame:
    """Downloads linking into the archive.org site other than through its HTTPS download path."""
    d = _exists(cat.downloads, cat.entries, "entry_id", "id")
    link = F.col("file_link")
    return d.filter(link.contains("/archive.org/") & ~link.startswith(ARCHIVE_DOWNLOAD)).select(
        "entry_id", F.col("id").alias("download_id"), "file_link")
