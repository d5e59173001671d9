"""Testing texts against a list of endings or beginnings."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_affix(text: Column, affixes: Iterable[str], at_end: bool = True) -> Column:
    """Whether ``text`` ends (or begins) with any of ``affixes``, compared exactly.

    The affixes form a dictionary for each of their lengths.  A text is cut to each length and
    looked up by hash, so the work depends on the number of lengths, not of affixes.
    """
    by_length: dict[int, list[str]] = {}
    for affix in sorted(set(affixes)):
        by_length.setdefault(len(affix), []).append(affix)
    cut = lambda n: (F.substring(text, F.greatest(F.length(text) - n + 1, F.lit(1)), F.lit(n)) if at_end
                     else F.substring(text, F.lit(1), F.lit(n)))
    return reduce(Column.__or__, (cut(n).isin(known) for n, known in by_length.items()), F.lit(False))
