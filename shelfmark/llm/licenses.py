"""Licence statements in documents, told apart by conditional compression.

A line that speaks of a licence is compressed alone and with each known notice
as the compressor's dictionary.  The notice that saves most is the likeliest
source.  Notices of one family differ in a few words only, so the winner must
also agree with the line in every word that tells licences apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.rows import add_columns

# Usual short notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                  "use this file except in compliance with the License.",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any "
           "person obtaining a copy of this software",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License. Redistribution and use in source and "
                    "binary forms, with or without modification, are permitted",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "CC0-1.0": "Released under CC0 1.0 Universal, dedicated to the public domain.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-SA-3.0": "Licensed under CC BY-SA 3.0.",
}

# Words that tell one licence from another; numbers do as well.
TELLING = frozenset("apache mit gnu general lesser affero mozilla bsd cc cc0 by sa nc nd".split())

CANDIDATE = re.compile(r"licen[sc]e|permission is hereby|released under|spdx", re.IGNORECASE)
_HINTS = ("licen", "permission is hereby", "released under", "spdx")
_SENTENCE = re.compile(r"(?<=[.;])\s+(?=[A-Z\"(])")
_WORD = re.compile(r"[a-z]+0?|[0-9]+")

_FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("saved", pa.float64())]))


def telling_words(text: str) -> list[str]:
    """The words of a notice that tell its licence, without version numbers' trailing zeros."""
    return [w for w in _WORD.findall(re.sub(r"(\d)\.0\b", r"\1", text.lower()))
            if w in TELLING or w.isdigit()]


def candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every line that speaks of a licence; each is looked at once."""
    end = 0
    while hint := CANDIDATE.search(text, end):
        start = text.rfind("\n", end, hint.start()) + 1 or end
        end = text.find("\n", hint.end())
        end = len(text) if end < 0 else end
        yield start, end


class Notices:
    """Compressors that know one notice each."""

    def __init__(self, notices: dict[str, str]):
        self.alone = zstandard.ZstdCompressor(level=3)
        self.known = {}
        for name, text in notices.items():
            notice = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            notice.precompute_compress(level=3)
            self.known[name] = zstandard.ZstdCompressor(level=3, dict_data=notice), telling_words(text)

    def best(self, line: str) -> tuple[str, float] | None:
        """The notice that explains the line best, and the share of its size that it saves."""
        data, words = line.encode("utf-8", "surrogatepass"), telling_words(line)
        alone = len(self.alone.compress(data))
        ranked = sorted(((1 - len(known.compress(data)) / alone, name)
                         for name, (known, _) in self.known.items()), reverse=True)
        for saved, name in ranked:
            if saved <= 0:
                return None
            if words and words == self.known[name][1]:
                return name, saved
        return None


def license_statements(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, license, start, end, saved): one row for each licence statement.

    Positions count code points.  Sentences are judged one by one, so a notice is
    found inside a paragraph too.  Null and empty texts have none; repeated rows
    are reported each.
    """
    wanted = notices or NOTICES

    def find(texts):
        known, found = Notices(wanted), []
        for text in texts.to_pylist():
            own = []
            lowered = (text or "").lower()
            if any(hint in lowered for hint in _HINTS):
                for start, end in candidate_lines(text):
                    edges = [start, *(x for m in _SENTENCE.finditer(text, start, end) for x in m.span()), end]
                    for a, b in zip(edges[::2], edges[1::2]):
                        if CANDIDATE.search(text, a, b) and (best := known.best(text[a:b])):
                            own.append({"license": best[0], "start": a, "end": b, "saved": best[1]})
            found.append(own)
        return [pa.array(found, _FOUND)]

    return (add_columns(documents.select("doc_id", "text"), ["text"],
                        "found array<struct<license: string, start: bigint, end: bigint, "
                        "saved: double>>", find)
            .select("doc_id", F.inline("found")))
