"""Entries whose genre, machine or id contradicts what relations, files and parties say about them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.problems import flag_problems
from shelfmark.sources.catalog import Catalog

PROGRAMMING, UTILITY, DEMOSCENE = range(40, 50), range(50, 60), range(70, 80)
# Genres of the demo scene that an intro may have.
INTROS = (74, 75)
SMALL_MACHINES, LARGE_MACHINES, TIMEX_MACHINES = range(18, 25), (3, 4, 8, 9), range(30, 33)
# Ids kept for Timex software, and the first one above those of ordinary entries.
TIMEX_IDS, FIRST_SPECIAL_ID = (4_000_000, 4_999_999), 1_000_000


def _one_of(column: Column, values: Collection[int]) -> Column:
    """Whether the value is among ``values``; a missing one is not."""
    return F.coalesce(column.isin(*values), F.lit(False))


def type_name_conflicts(cat: Catalog, programming: Collection[int] = PROGRAMMING,
                        utility: Collection[int] = UTILITY, demoscene: Collection[int] = DEMOSCENE,
                        small: Collection[int] = SMALL_MACHINES, large: Collection[int] = LARGE_MACHINES,
                        timex: Collection[int] = TIMEX_MACHINES) -> DataFrame:
    """Entries whose genre or machine doesn't fit their relations, files, parties or id.

    What the other tables say about an entry is reduced to distinct (entry, role) rows first, so that
    entries are joined once for all rules.
    """
    genre, machine, role = F.col("genretype_id"), F.col("machinetype_id"), F.col("role")
    entries = cat.entries.select(F.col("id").alias("entry_id"), "genretype_id", "machinetype_id")
    related = lambda kind: cat.relations.filter(F.col("relationtype_id") == kind)
    emulated = (related("z").select("entry_id", "original_id")
                .join(entries.select(F.col("entry_id").alias("original_id"), "machinetype_id"), "original_id")
                .select("entry_id", F.when(_one_of(machine, small), "emulates_small").otherwise("emulates_other")))
    demos = cat.downloads.filter((F.col("is_demo") == 0) & F.col("filetype_id").between(8, 11)
                                 & F.lower("file_link").contains("(demo"))
    category = F.col("category")
    intros = cat.tags.select(F.inline("members")).filter(category.contains("Intro") & ~category.contains("Intro/Demo"))
    roles = (related("a").select(F.col("original_id").alias("entry_id"), F.lit("tool").alias("role"))
             .union(related("e").select("entry_id", F.lit("editor")))
             .union(demos.select("entry_id", F.lit("demo")))
             .union(intros.select("entry_id", F.lit("intro")))
             .union(emulated).distinct())
    by_role = flag_problems(roles.join(entries, "entry_id"), [
        ("not_a_tool", (role == "tool") & ~genre.isin(*utility, *programming)),
        ("editor_not_utility", (role == "editor") & ~genre.isin(*utility)),
        ("unmarked_demo", (role == "demo") & ~genre.isin(*demoscene)),
        ("intro_type", (role == "intro") & genre.isin(*demoscene) & ~genre.isin(*INTROS)),
        ("wrong_emulation", (role == "emulates_other") | (role == "emulates_small") & ~_one_of(machine, large))])
    by_id = flag_problems(entries, [
        ("low_timex_id", machine.isin(*timex) & (F.col("entry_id") < FIRST_SPECIAL_ID)),
        ("not_timex", F.col("entry_id").between(*TIMEX_IDS) & ~_one_of(machine, timex))])
    return by_role.select("problem", "entry_id").union(by_id.select("problem", "entry_id")).distinct()
