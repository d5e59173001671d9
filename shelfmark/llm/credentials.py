"""Secrets in text: known formats, and strings that look random rather than written.

Known formats are assignments to names such as ``password``, access key ids and
long hexadecimal strings.  They also label the training data of two character
Markov models: the strings they find are random, all other words of the same
texts are ordinary.  A string of another format is a secret when the first
model explains its characters much better than the second.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.rows import add_columns, put_back, set_aside

# Kinds in the order in which spans at one place are listed.
BASE_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ASSIGN_VALUE_CHARS = 6
# Matches of these are as long as possible, so a shorter run never hides a longer one.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings that the models judge, and the log-likelihood ratio a secret must reach.  Shorter strings
# can't reach it.  Parts of web addresses and numbers without letters are not judged.
CANDIDATE = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://\S+|((?=[0-9+/=_-]*[A-Za-z])[A-Za-z0-9+/=_-]{12,})")
MIN_EVIDENCE = 12.0

# Most words are short.  Long hexadecimal strings and strings to judge lie within one of these.
LONG_WORD = re.compile(r"\S{12,}")

# Characters by which a symbol's own successors weigh as much as those of all symbols.
PRIOR_CHARS = 200

# Start of a string or part, 0-9, A-Z, a-z, and all that separates parts.
SYMBOLS, SEPARATOR = 64, 63
_CODES = np.full(128, 63)
_CODES[48:58] = np.arange(1, 11)
_CODES[65:91] = np.arange(11, 37)
_CODES[97:123] = np.arange(37, 63)
# What a symbol adds to the step after it.
_BEFORE = np.where(np.arange(SYMBOLS) == SEPARATOR, 0, np.arange(SYMBOLS)) * SYMBOLS

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"


def _in_words(pattern: re.Pattern, text: str, words: list[tuple[int, int]]) -> Iterator[re.Match]:
    return (m for start, end in words for m in pattern.finditer(text, start, end))


def long_words(text: str) -> list[tuple[int, int]]:
    """(start, end) of every long word."""
    return [m.span() for m in LONG_WORD.finditer(text)]


def base_spans(text: str, words: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every string of a known format; ``words`` are the text's ``long_words``."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= ASSIGN_VALUE_CHARS]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in _in_words(HEX, text, words)]


def _steps(string: str) -> np.ndarray:
    """Each character and the one before it, as one number; a part of a string begins like a string."""
    steps = _CODES[np.frombuffer(string.encode("ascii", "replace"), dtype=np.uint8)]
    steps[1:] += _BEFORE[steps[:-1]]
    return steps


def _transitions(texts: pa.Array) -> list[pa.Array]:
    """For each text with a string of a known format, the steps of its random and of its ordinary strings."""
    random, ordinary = [], []
    for text in texts.to_pylist():
        spans = base_spans(text or "", long_words(text or ""))
        values = [text[a:b] if kind != "assign" else ASSIGN.match(text, a)[2]
                  for kind, a, b in spans]
        words = re.findall(r"[^\W_]+", text, re.ASCII) if values else []
        known = {w for w in set(words) if any(w in v for v in values)}
        random.append(np.concatenate([_steps(v) for v in values]) if values else [])
        # Each word begins like a string, as it follows a space; the steps to the spaces are none of its own.
        steps = _steps(" ".join(w for w in words if w not in known))
        ordinary.append(steps[steps % SYMBOLS != SEPARATOR])
    kind = pa.list_(pa.int64())
    return [pa.array(random, kind), pa.array(ordinary, kind)]


def _with_known_words(documents: DataFrame) -> DataFrame:
    """The texts that may hold an assignment or an access key id."""
    # Put in an array, the text in lower case is made once for all words.
    assigns = F.exists(F.array(F.lower("text")), lambda text: reduce(or_, map(text.contains, ASSIGN_WORDS)))
    return documents.select("text").filter(assigns | F.col("text").contains("AKIA"))


def train(documents: DataFrame) -> np.ndarray:
    """How much more likely each step is in a random string than in ordinary text, as logarithms.

    Every text that holds a string of a known format takes part.  The first row judges by the random
    strings found there; as these may use a few characters only, the second takes all characters
    for equally likely.  Without examples all are 0.
    """
    steps = add_columns(_with_known_words(documents), ["text"], "random array<bigint>, ordinary array<bigint>",
                        _transitions)
    counts = np.zeros((2, SYMBOLS * SYMBOLS))
    both = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(name).alias("steps"))
                               for k, name in enumerate(("random", "ordinary")))))
    for row in (steps.select(both.alias("of")).select("of.k", F.explode("of.steps").alias("step"))
                .groupBy("k", "step").count().toLocalIterator()):
        counts[row["k"], row["step"]] = row["count"]
    if not counts.any(axis=1).all():
        return np.zeros((2, SYMBOLS * SYMBOLS))
    counts = counts.reshape(2, SYMBOLS, SYMBOLS)
    # Separators tell nothing: base64 strings hold some, and so do paths.
    counts[:, :, SEPARATOR] = 0
    overall = counts.sum(axis=1, keepdims=True) + 1
    overall /= overall.sum(axis=2, keepdims=True)
    chances = (counts + PRIOR_CHARS * overall) / (counts.sum(axis=2, keepdims=True) + PRIOR_CHARS)
    evidence = np.log(np.stack([chances[0], np.full((SYMBOLS, SYMBOLS), 1 / (SYMBOLS - 2))]) / chances[1])
    evidence[:, :, SEPARATOR] = 0
    return evidence.reshape(2, -1)


def randomness(string: str, evidence: np.ndarray) -> float:
    """The log-likelihood ratio of the better random model and the ordinary one.

    Words in capitals are read like others.
    """
    return evidence[:, _steps(string.lower() if string.isupper() else string)].sum(axis=1).max()


_ORDER = {kind: k for k, kind in enumerate((*BASE_KINDS, RANDOM_KIND))}


def _secrets(text: str | None, evidence: np.ndarray, min_evidence: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the text, by start, then kind."""
    words = long_words(text or "")
    spans = base_spans(text or "", words)
    for m in _in_words(CANDIDATE, text or "", words):
        if m[1] and randomness(m[1], evidence) >= min_evidence and not any(
                a < m.end() and m.start() < b for _, a, b in spans):
            spans.append((RANDOM_KIND, *m.span()))
    return sorted(spans, key=lambda s: (s[1], _ORDER[s[0]]))


def secret_spans(documents: DataFrame, min_evidence: float = MIN_EVIDENCE) -> DataFrame:
    """``documents`` with ``secrets``: (kind, start, end) of every secret in ``text``.

    Positions count code points, ``end`` is exclusive.  Spans are ordered by
    start, then kind; those of different kinds may overlap, but the models only
    add strings that no known format covers.  A null or empty text has none.
    """
    evidence = train(documents)

    def find(texts):
        return [pa.array([[{"kind": kind, "start": a, "end": b} for kind, a, b in
                           _secrets(text, evidence, min_evidence)] for text in texts.to_pylist()], _SPANS)]

    return add_columns(documents, ["text"], f"secrets {_SPANS_DDL}", find)


def without_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; n_chars follows."""
    parts = set_aside(documents, ["text"])
    evidence = train(parts)

    # Secrets are found and covered in one step, so that a task needs one Python worker.
    def cover(texts):
        out = []
        for text in texts.to_pylist():
            spans = _secrets(text, evidence, MIN_EVIDENCE)
            if spans:
                pieces, at = [], 0
                for _, start, end in spans:
                    if start >= at:
                        pieces += [text[at:start], mask]
                    at = max(at, end)
                text = "".join([*pieces, text[at:]])
            out.append(text)
        return [pa.array(out, pa.string())]

    clean = put_back(add_columns(parts, ["text"], "text string", cover), documents, ["text"])
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))
