"""Citations of first appearances and alias shelf titles, on hand-built rows."""

from __future__ import annotations
from shelfmark.plans import citations


def test_alias_index(spark):
    aliases = spark.createDataFrame([(1, 0, "The Maze II"), (1, 1, "The Maze II"), (2, 0, "Other"),
                                     (3, 0, "the end"), (3, 0, " The X"), (4, 0, "An "), (4, 0, "A-B [SAM]")],
                                    "entry_id long, release_seq short, title string")
    got = sorted(tuple(r) for r in citations.alias_index(aliases).collect())
    assert got == [(1, "The Maze II", ["themaze2", "themazeii"], "Maze II, The"), (2, "Other", ["other"], "Other"),
                   (3, " The X", ["thex"], " The X"), (3, "the end", ["theend"], "the end"),
                   (4, "A-B [SAM]", ["ab"], "A-B [SAM]"), (4, "An ", ["an"], ", An")]
