"""File paths: padded entry folders and URLs on the hosts that serve them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_id(value: Column, width: int = 7) -> Column:
    """Decimal id left-padded with zeros to at least ``width`` digits (never cut)."""
    text = value.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def resolve_url(path: Column, bases: dict[str, str]) -> Column:
    """Full URL of a stored path.

    ``bases`` maps a top folder prefix such as ``/pub/`` to the base URL that
    serves it; the prefix's folder is replaced by the base with exactly one
    ``/`` in between.  Remote ``http://`` and ``https://`` links are copied;
    any other path gives NULL.
    """
    url = F.when(path.startswith("http://") | path.startswith("https://"), path)
    for prefix, base in bases.items():
        rest = F.regexp_replace(F.substring(path, len(prefix) + 1, 1 << 30), "^/+", "")
        url = url.when(path.startswith(prefix), F.concat(F.lit(base.rstrip("/") + "/"), rest))
    return url
