"""Collocations agree with a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from shelfmark.llm import collocations

RNG = random.Random(5)


def plain_collocations(rows, least, share, most):
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    for lang, found in counts.items():
        phrases = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        scored = []
        for phrase, n in phrases.items():
            score, cut = min((2_000_000 * n // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = lambda p: any(p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))
            if not any(len(p) > len(phrase) and inside(p) and 100 * m >= share * n for p, m in phrases.items()):
                scored.append((-score, -n, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, n, phrase, first, rest) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -n, first, rest, totals[lang], -score))
    return sorted(out)


def made(spark, rows):
    # A column named like a result must not disturb the operator.
    return spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int")


def results(table):
    return sorted(tuple(row)[:8] for row in table.collect())


def test_collocations(spark):
    words = "a the Éa éa big red car b-c".split()
    line = lambda: "".join(RNG.choice(words) + RNG.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\v"])
                           for _ in range(RNG.randint(1, 60)))
    rows = [(line(), RNG.choice(["en", "en", "en", "de", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", "en"), (" \t.", None), ("only once", "fr"), ("big red car " * 3000, "es")] + rows[:20]
    for least, most in ((5, 2000), (12, 7), (300, 2000)):
        want = plain_collocations(rows, least, 80, most)
        assert results(collocations.collocations(made(spark, rows), least, most=most)) == want
        assert want


def test_shared_counters_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_frequent_runs",
                        lambda texts, least, bits: np.full(1 << bits - 2, 255, dtype=np.uint8))
    rows = [("x y z x y. x z y x y z", "en")] * 4
    assert results(collocations.collocations(made(spark, rows), 4)) == plain_collocations(rows, 4, 80, 2000)


def test_no_documents(spark):
    assert results(collocations.collocations(made(spark, []))) == []
