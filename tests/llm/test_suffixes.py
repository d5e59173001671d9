"""Shared text is what a plain search for repeated strings finds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfmark.llm import suffixes

RNG = random.Random(12)


def plain_shared(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        parts = []
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                if parts and i <= parts[-1][1]:
                    parts[-1][1] = i + length
                else:
                    parts.append([i, i + length])
        out.append([tuple(p) for p in parts])
    return out


def words(n):
    return " ".join("".join(RNG.choices("abcdefghijé", k=RNG.randint(1, 7))) for _ in range(n))


def test_multikey_order():
    rng = np.random.default_rng(1)
    keys = [rng.integers(-3, 3, 50_000), rng.integers(-50, 50, 50_000)]
    order = suffixes.multikey_order(keys)
    assert sorted(order) == list(range(50_000))
    rows = list(zip(keys[0][order], keys[1][order]))
    assert rows == sorted(rows)


@pytest.mark.parametrize("length", [200, 61])
def test_shared_spans(spark, monkeypatch, length):
    common, line = words(120), words(9)
    texts = [words(RNG.randint(1, 150)) for _ in range(60)]
    # Copies of every size around the least one, at any place, some with edits.
    for _ in range(150):
        size, start = RNG.randint(length - 3, 3 * length), RNG.randint(0, 200)
        part = common[start:start + size]
        if RNG.random() < 0.3:
            part = part[:RNG.randint(0, size)] + "#" + part[RNG.randint(0, size):]
        i = RNG.randrange(60)
        at = RNG.randint(0, len(texts[i]))
        texts[i] = texts[i][:at] + part + texts[i][at:]
    texts += [None, "", "short", "a" * 3000, "ab" * 700, (line + "\n") * 40, "x" + (line + "\n") * 30, common, common, common[3:]]
    rows = [(None if i % 9 == 0 else i // 2, text, "old") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, shared string").repartition(5)
    want = Counter((*row[:2], tuple(parts)) for row, parts in
                   zip(rows + rows[:3], plain_shared([r[1] for r in rows + rows[:3]], length)))
    found = lambda: Counter((r.doc_id, r.text, tuple(map(tuple, r.shared)))
                            for r in suffixes.shared_spans(table, length).collect())
    assert found() == want
    # The same without a table that goes to all tasks.
    monkeypatch.setattr(suffixes, "BROADCAST_BYTES", -1)
    assert found() == want


def test_each_string_has_one_anchor(monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 500)
    texts = ["", words(300), "a" * 700, None, words(20), words(30)]
    covered = Counter()
    for columns in suffixes.anchors(texts, 100):
        for text, _, _, first, last in zip(*columns):
            covered.update((int(text), at) for at in range(first, last + 1))
    assert covered == Counter((i, at) for i, text in enumerate(texts)
                              for at in range(len((text or "").encode()) - 99))


def test_kept_bytes(spark):
    part = words(60)
    rows = [(1, "é" + part + "end"), (2, part), (3, None), (4, "left alone")]
    kept = {r.doc_id: bytes(r.kept) for r in
            suffixes.without_shared(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: "é".encode() + b"end", 2: b"", 3: b"", 4: b"left alone"}
    assert suffixes.without_shared(spark.createDataFrame([], "doc_id long, text string")).collect() == []
