"""URL templates ("masks") stored with magazines and expanded per issue or page.

Tokens, where ``#`` is a digit giving a minimum width:

* ``{i#}`` number, ``{v#}`` volume, ``{y#}`` year, ``{m#}`` month,
  ``{d#}`` day, ``{p#}`` page: decimal, left-padded with zeros;
* ``{M#}``: the first ``#`` letters of the English month name;
* ``{s#}`` / ``{u#}``: here ``#`` is any one character put before the
  special or supplement text; a missing value expands to nothing.

A missing value behind any other token makes the whole URL NULL.  The mask
is split into literal pieces and tokens with one regular expression and
reassembled with ``aggregate``, so the expansion stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]

# Split before every "{" and after every "}" so tokens stand alone.
_SPLIT = r"(?=\{)|(?<=\})"
_NUMERIC_TOKEN = r"^\{[ivymdp][0-9]+\}$"
_MONTH_TOKEN = r"^\{M[0-9]+\}$"
_AFFIX_TOKEN = r"^\{[su].\}$"


def padded(value: Column, width: Column) -> Column:
    """Decimal text padded with zeros to at least ``width`` characters (never cut)."""
    text = value.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def month_name(month: Column) -> Column:
    """English month name for 1-12, NULL otherwise."""
    return F.get(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int") - 1)


def expand_mask(mask: Column, number: Column, volume: Column, year: Column, month: Column,
                day: Column, page: Column, special: Column, supplement: Column) -> Column:
    """Expand one mask; NULL when the mask is NULL or needs a missing value."""
    parts = F.split(mask, _SPLIT)

    def piece(part: Column) -> Column:
        letter = F.substring(part, 2, 1)
        arg = F.substring(part, 3, F.length(part) - 3)
        numeric_value = (F.when(letter == "i", number.cast("string"))
                         .when(letter == "v", volume.cast("string"))
                         .when(letter == "y", year.cast("string"))
                         .when(letter == "m", month.cast("string"))
                         .when(letter == "d", day.cast("string"))
                         .when(letter == "p", page.cast("string")))
        affix_value = F.when(letter == "s", special).otherwise(supplement)
        return (F.when(part.rlike(_NUMERIC_TOKEN),
                       padded(numeric_value, arg.cast("int")))
                .when(part.rlike(_MONTH_TOKEN),
                      F.substring(month_name(month), 1, arg.cast("int")))
                .when(part.rlike(_AFFIX_TOKEN),
                      F.when(affix_value.isNull(), F.lit("")).otherwise(F.concat(arg, affix_value)))
                .otherwise(part))

    # concat propagates NULL, so one missing value nulls the URL.
    return F.aggregate(F.transform(parts, piece), F.lit(""), lambda acc, x: F.concat(acc, x))


def expand_entry_mask(mask: Column, entry_id: Column) -> Column:
    """A website's link mask with every ``{e#}``, # from 1 to 9, replaced by the entry id padded to # digits."""
    parts = F.split(mask, _SPLIT)

    def piece(part: Column) -> Column:
        width = F.substring(part, 3, F.length(part) - 3).cast("int")
        return F.when(part.rlike(r"^\{e[1-9]\}\z"), padded(entry_id, width)).otherwise(part)

    return F.aggregate(F.transform(parts, piece), F.lit(""), lambda acc, x: F.concat(acc, x))
