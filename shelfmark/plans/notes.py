"""Checks of the free texts that accompany entries.

A note may refer to another entry as ``{title|id|kind}``.  Notes that state a
fact for which the catalogue has a table belong there instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.problems import flag_problems

# How notes begin that belong into another table.
MISPLACED = [("alias", ("aka. ", "a.k.a. ")), ("license", ("Based",)), ("compilation_or_relation", ("Came",)),
             ("relation", ("Almost",)), ("relation_or_license", ("Conversion of",))]


def malformed_reference(text: Column) -> Column:
    """Whether a reference in ``text`` has fewer than three parts, or ends in a letter."""
    return text.rlike(r"\{[^}|]*(?:\|[^}|]*)?\}") | text.rlike(r"[A-Za-z]\}")


def note_problems(notes: DataFrame) -> DataFrame:
    """(problem, entry_id, text), distinct, of the notes (entry_id, text); a note can have several problems."""
    text = F.col("text")
    rules = [("malformed_reference", malformed_reference(text)),
             ("contents", text.startswith("[") & text.endswith("]") & text.contains("+"))]
    for problem, beginnings in MISPLACED:
        starts = F.lit(False)
        for beginning in beginnings:
            starts = starts | text.startswith(beginning)
        rules.append((problem, starts))
    return flag_problems(notes, rules).select("problem", "entry_id", "text").distinct()
