"""Hashes of words and of runs of consecutive words, computed for many texts at once.

The texts of a block are joined into one byte array and hashed with numpy, so
the cost per word does not include a Python call.  Words are compared through
64-bit hashes: two different runs of words share one with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Bytes of text hashed together; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 19

_RUN = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95


class Runs(NamedTuple):
    """Hashes of all texts in one array; those of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


_BYTES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


def byte_values(separators: bytes) -> np.ndarray:
    """A 64-bit value for each byte: 0 for separators, the same for both cases of A-Z."""
    values = _BYTES.copy()
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


# Words are everything between white space.
SPACED_WORDS = byte_values(b" \t\n\v\f\r")
# Words are letters and digits; every other ASCII character separates them.
PLAIN_WORDS = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD = _powers(_STEP, BLOCK_BYTES + 1)
_BACKWARD = _powers(pow(_STEP, -1, 2**64), BLOCK_BYTES + 1)


def blocks(texts: Sequence[str | bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, UTF-8 texts) of consecutive blocks; null is an empty text."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
        if block and size + len(data) >= BLOCK_BYTES:
            yield first, block
            first, block, size = i, [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


def words(block: Sequence[bytes], values: np.ndarray) -> Runs:
    """The hash of every word of every text, in text order."""
    data = np.frombuffer(b"\n".join([*block, b""]), dtype=np.uint8)
    valued = values[data]
    inside = valued != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    forward, backward = _FORWARD, _BACKWARD
    if len(data) > len(forward):
        forward = _powers(_STEP, len(data))
        backward = _powers(pow(_STEP, -1, 2**64), len(data))
    sums = np.cumsum(valued * forward[:len(data)], dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), sums])
    hashes = _mix((sums[ends] - sums[starts]) * backward[starts])
    text_ends = np.cumsum([0, *(len(x) + 1 for x in block)])
    return Runs(hashes, np.searchsorted(starts, text_ends))


def windows(found: Runs, size: int) -> Runs:
    """The hash of every ``size`` consecutive words, in text order.

    A text with fewer words, but not none, has one window that holds them all.
    """
    hashes, bounds = found
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], made)
    last = np.repeat(bounds[1:], made)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    total = np.minimum(last - at, size).astype(np.uint64)
    for j in range(size):
        total = np.where(at + j < last, total * _RUN + padded[at + j], total)
    return Runs(_mix(total), out)


def digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest, as a signed number, of each part of the text; letter case counts."""
    data = np.frombuffer(text, dtype=np.uint8)
    forward, backward = _FORWARD, _BACKWARD
    if len(data) >= len(forward):
        forward = _powers(_STEP, len(data) + 1)
        backward = _powers(pow(_STEP, -1, 2**64), len(data) + 1)
    sums = np.cumsum(_BYTES[data] * forward[:len(data)], dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), sums])
    return _mix((sums[ends] - sums[starts]) * backward[starts]
                + (ends - starts).astype(np.uint64)).view(np.int64)
