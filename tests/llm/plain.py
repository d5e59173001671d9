"""Plain, slow versions of the operators, for comparison with small inputs."""

from __future__ import annotations

import hashlib
import math
import re


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def personal(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """The spans of each kind of personal data of a known format."""
    text = text or ""

    def luhn(digits: str) -> bool:
        total = 0
        for i, digit in enumerate(reversed(digits)):
            value = int(digit) * (1 + i % 2)
            total += value - 9 * (value > 9)
        return total % 10 == 0

    def digits(match) -> str:
        return re.sub("[^0-9]", "", match[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if valid(m)]
            for kind, (pattern, valid) in rules.items()}


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret of a known format, by start, then kind."""
    text = text or ""
    rules = [
        ("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                   r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text) if valid(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def similar(rows: list[tuple[int, str | None]]) -> list[tuple[int, int, int]]:
    """(doc_id, n_shingles, component_id) by comparing all pairs that share a shingle."""
    sets = [shingles(text) for _, text in rows]
    leader = list(range(len(rows)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    holders: dict = {}
    for i, own in enumerate(sets):
        near: dict[int, int] = {}
        for shingle in own:
            for j in holders.setdefault(shingle, []):
                near[j] = near.get(j, 0) + 1
            holders[shingle].append(i)
        for j, same in near.items():
            if 100 * same >= 80 * (len(own) + len(sets[j]) - same):
                leader[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return [(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)]


def overlap(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    """(words, words inside item windows, ids of the items with such windows as sorted strings)."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    words = split(text)
    hit, found = set(), set()
    for item_id, item in items:
        own = split(item)
        size = min(10, len(own))
        wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1) if wanted else []:
            if tuple(words[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def best(rows: list[tuple[int, list[float] | None]], k: int = 20) -> list[tuple[int, int, int, int]]:
    """(query_id, rank, vec_id, score) for ids divisible by 20, against all other rows."""
    whole = [(i, vec_id, [math.floor(64 * x) for x in vector]) for i, (vec_id, vector) in enumerate(rows)
             if vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for i, query_id, query in whole:
        if query_id is not None and query_id % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, other)), vec_id is None, vec_id or 0, j)
                            for j, vec_id, other in whole if j != i)
            out += [(query_id, rank, None if missing else vec_id, -score)
                    for rank, (score, missing, vec_id, _) in enumerate(scored[:k], 1)]
    return out
