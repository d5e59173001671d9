"""Tokenised documents packed into training sequences without padding.

A document longer than a sequence fills whole sequences first; what remains is
shorter than one.  Each further sequence takes the longest remainder and the
multiset of others that comes closest to filling it (minimum bin slack).  The
reachable totals are the bits of one integer: adding a length shifts it.  Only
how many remainders have each length matters, so the search does not grow with
their number.  If a gap stays, it is filled with the front of another remainder.

Every task packs the documents of its own partition and holds a bounded number
of tokens, so no rows move between tasks.  What is left at the end of a
partition goes to sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

# Tokens that wait for company, so that lengths to choose from don't run out.
WAITING_TOKENS = 1 << 20

# Words whose ids a task remembers; it starts afresh beyond that.  Common words are soon back, and most others
# occur once, so more words would take memory and save little.
REMEMBERED_WORDS = 100_000

_ASCII_SPACE = re.compile("[\t\n\r]")
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LATIN_WORD = re.compile(f"([{_LETTERS}{_LETTERS.replace('ß', '').replace('ÿ', '').upper()}]+)([!-&(-/:-@\\[-`{{-~]*)")


class Piece(NamedTuple):
    """Part of a document: its ids are ``ids[4 * start:4 * (start + length)]``."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int


class Encoder:
    """The ids of texts, 4 little-endian bytes each, from a tokenizer that never joins words.

    White space ends a token, so each word has the same ids in every text; they
    are looked up for all words that were seen before.  A word of plain letters
    with punctuation behind it is looked up in lower case, in parts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(x): spell(x)[0][0] for x in _LETTERS}
        self.seen: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        dtype="<u4").tobytes()

    def _part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            if len(self.parts) >= REMEMBERED_WORDS:
                self.parts = {"": b""}
            tokens = self.tokenizer.model.tokenize(text.translate(self.spelling))
            ids = self.parts[text] = b"".join([x.id.to_bytes(4, "little") for x in tokens])
        return ids

    def _word(self, word: str) -> bytes:
        plain = _LATIN_WORD.fullmatch(word)
        ids = self._part(plain[1].lower()) + self._part(plain[2]) if plain else self._encode(word)
        if len(self.seen) >= REMEMBERED_WORDS:
            self.seen = {}
        if len(word) < 64:
            self.seen[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        words = _ASCII_SPACE.sub(" ", text).split(" ")
        found = list(map(self.seen.get, words))
        if None in found:
            found = [ids if ids is not None else self._word(word)
                     for ids, word in zip(found, words)]
        return b"".join(found)


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length, taken from ``counts``, fill ``room`` best."""
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left and not reached >> room:
            take = min(many, left)
            steps.append((reached, length, take))
            reached |= (reached << (length * take)) & mask
            left -= take
            many *= 2
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, defaultdict(int)
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return used


class _Packer:
    """Pieces that wait, by length, and the sequences made of them."""

    def __init__(self, first_id: int, size: int):
        self.size, self.next_id, self.tokens = size, first_id, 0
        self.waiting: dict[int, list[Piece]] = {}

    def put(self, piece: Piece) -> None:
        self.waiting.setdefault(piece.length, []).append(piece)
        self.tokens += piece.length

    def take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def sequence(self, pieces: list[Piece]) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            yield piece, self.next_id, at
            at += piece.length
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        for start in range(0, total - self.size + 1, self.size):
            yield from self.sequence([Piece(doc_id, ids, start, self.size)])
        if total % self.size:
            self.put(Piece(doc_id, ids, total - total % self.size, total % self.size))

    def fill(self, keep: int) -> Iterator[tuple]:
        """Full sequences, as long as more than ``keep`` tokens and one sequence wait."""
        while self.tokens >= max(keep, self.size):
            pieces = [self.take(max(self.waiting))]
            counts = {length: len(x) for length, x in self.waiting.items()}
            for length, many in best_fill(counts, self.size - pieces[0].length).items():
                pieces += [self.take(length) for _ in range(many)]
            if gap := self.size - sum(piece.length for piece in pieces):
                cut = self.take(max(self.waiting))
                pieces.append(cut._replace(length=gap))
                self.put(cut._replace(start=cut.start + gap, length=cut.length - gap))
            yield from self.sequence(pieces)

    def rest(self) -> Iterator[tuple]:
        """What waits, in sequences whose lengths are powers of two."""
        pieces = [piece for length in sorted(self.waiting) for piece in self.waiting[length]]
        while self.tokens:
            room, own = 1 << (self.tokens.bit_length() - 1), []
            self.tokens -= room
            while room:
                piece = pieces.pop()
                if piece.length > room:
                    pieces.append(piece._replace(start=piece.start + room,
                                                 length=piece.length - room))
                    piece = piece._replace(length=room)
                own.append(piece)
                room -= piece.length
            yield from self.sequence(own)


_SCHEMA = ("doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in _SCHEMA.split(",")]
    columns = [[p.doc_id for p, _, _ in rows], [p.start for p, _, _ in rows],
               [p.ids[4 * p.start:4 * (p.start + p.length)] for p, _, _ in rows],
               [len(p.ids) // 4 for p, _, _ in rows], [s for _, s, _ in rows],
               [at for _, _, at in rows]]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, pa.binary() if name == "ids" else pa.int64())
         for name, x in zip(names, columns)], names=names)


def packed(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
           waiting: int = WAITING_TOKENS) -> DataFrame:
    """One row for each piece of a document: its ids, and its place in a sequence.

    A document is the ids of its text (null: none) and an end mark.  ``start``
    counts the document's ids before the piece, ``ids`` holds 4 little-endian
    bytes for each id, ``offset`` is the piece's place in the sequence.
    ``size`` must be a power of two; the file's tokenizer must drop white space.
    Rows with equal or null ids are separate documents.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def pack(batches):
        # It ends with the task: what it remembers would stay in the worker process through all later steps.
        encode = Encoder(definition.value)
        packer = _Packer(TaskContext.get().partitionId() << 40, size)
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += packer.add(doc_id, encode(text.as_py() or "") + end)
                if packer.tokens > 2 * waiting:
                    rows += packer.fill(waiting)
                if len(rows) > 4096:
                    yield _batch(rows)
                    rows = []
        rows += packer.fill(0)
        rows += packer.rest()
        yield _batch(rows)

    return documents.select("doc_id", "text").mapInArrow(pack, _SCHEMA)
