"""Library titles: a leading article moved to the end ("The Maze" becomes "Maze, The")."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading articles moved by default, each with its trailing space.
DEFAULT_ARTICLES = ("The ", "A ", "An ")


def library_title(title: Column, articles: Sequence[str] = DEFAULT_ARTICLES,
                  exemptions: Sequence[str] = (), ignore_case: bool = True) -> Column:
    """The title with its longest leading article moved to the end.

    Matching ignores case by default.  Titles starting with an exemption (such as
    "The End") are left alone, as are titles without an article.
    """
    folded = str.lower if ignore_case else str
    start = F.lower(title) if ignore_case else title
    exempt = F.lit(False)
    for text in exemptions:
        exempt = exempt | start.startswith(folded(text))
    moved = None
    for article in sorted(articles, key=len, reverse=True):
        n = len(article)
        rewritten = F.trim(F.concat(F.substring(title, n + 1, 1 << 30), F.lit(", "),
                                    F.substring(title, 1, n)))
        test = start.startswith(folded(article))
        moved = F.when(test, rewritten) if moved is None else moved.when(test, rewritten)
    if moved is None:
        return title
    return F.when(exempt, title).otherwise(moved.otherwise(title))
