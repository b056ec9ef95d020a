"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern.  A minimal perfect hash over the
vocabulary finds the pre-tokens that are tokens as a whole.  All others are merged from single
bytes: a heap holds the ranks of neighbouring pairs over a linked list of parts, and the lowest rank
merges first.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the public byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 4
MASK = (1 << 64) - 1
CACHED_PIECES = 120_000
LONGEST_CACHED = 48  # characters; text without spaces has long pieces, which seldom come back


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


def _place(h, shift, n: int):
    """A place below n for a 64-bit hash, another one for each shift; also for arrays of them."""
    return ((h * (2 * shift + 1) & MASK) >> 20) % n


def _fit(hashes: list[int], free: np.ndarray) -> tuple[int, list[int]]:
    """The first shift that sends all hashes to different free places, and these places."""
    for start in range(0, 1 << 24, 256):
        shifts = np.arange(start, start + 256, dtype=np.uint64)
        tries = np.array([_place(np.uint64(h), shifts, len(free)) for h in hashes])
        fits = free[tries].all(axis=0)
        for k in np.flatnonzero(fits).tolist():
            if len(set(places := tries[:, k].tolist())) == len(places):
                return start + k, places
    raise ValueError("no shift fits: two tokens have equal hashes")


class TokenTable:
    """Minimal perfect hash: n tokens fill exactly n places, and one comparison decides a lookup.

    Keys are dealt to buckets.  For each bucket, the fullest first, a shift is searched that sends
    all its keys to free places.  A bucket of one key simply names its place, as -1 - place.
    """

    def __init__(self, ranks: dict[bytes, int]):
        keys, n = list(ranks), len(ranks)
        self.shifts = [0] * (n // KEYS_PER_BUCKET + 1)
        self.tokens: list[bytes] = [b""] * n
        self.ids: list[int] = [0] * n
        members: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            members.setdefault(h % len(self.shifts), []).append((h, key))
        free = np.ones(n, dtype=bool)
        for bucket, inside in sorted(members.items(), key=lambda item: -len(item[1])):
            if len(inside) == 1:
                places = [int(np.argmax(free))]
                self.shifts[bucket] = -1 - places[0]
            else:
                self.shifts[bucket], places = _fit([h for h, _ in inside], free)
            for place, (_, key) in zip(places, inside):
                free[place] = False
                self.tokens[place], self.ids[place] = key, ranks[key]

        self.digest = xxhash.xxh3_128_hexdigest(repr((self.tokens, self.ids)).encode())

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenTable) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def find(self, token: bytes) -> int | None:
        if not self.tokens:
            return None
        h = xxhash.xxh3_64_intdigest(token)
        shift = self.shifts[h % len(self.shifts)]
        place = -1 - shift if shift < 0 else _place(h, shift, len(self.tokens))
        return self.ids[place] if self.tokens[place] == token else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge single bytes by rank, the leftmost of equal pairs first."""
    n, rank_of, push, pop = len(word), ranks.get, heapq.heappush, heapq.heappop
    end = list(range(1, n + 1))  # of the part that starts here; 0: merged into an earlier part
    before = list(range(-1, n - 1))  # start of the part before
    pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, start, stop = pop(pairs)
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the parts has merged with another meanwhile
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (rank := rank_of(word[start : end[stop]])) is not None:
                push(pairs, (rank, start, end[stop]))
        if start and (rank := rank_of(word[before[start] : stop])) is not None:
            push(pairs, (rank, before[start], stop))
    found, start = [], 0
    while start < n:
        found.append(ranks[word[start : end[start]]])
        start = end[start]
    return found


class Encoder:
    """Encodes texts to packed 32-bit ids; remembers the ids of the pieces that it has seen."""

    def __init__(self, table: TokenTable, split: str = SPLIT):
        self.table = table
        self.ranks = dict(zip(table.tokens, table.ids))
        self.packed = {number: number.to_bytes(4, "little") for number in table.ids}
        self.split = regex.compile(split).findall
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _lookup(self, word: str) -> bytes:
        token = word.encode("utf-8", "replace")
        whole = self.table.find(token)
        found = merge_bytes(token, self.ranks) if whole is None else [whole]
        return b"".join(map(self.packed.__getitem__, found))

    def _word(self, word: str) -> bytes:
        """Ids of a pre-token that is no piece by itself."""
        ids = self.words.get(word)
        if ids is None:
            ids = self._lookup(word)
            if len(word) > LONGEST_CACHED:
                return ids
            if len(self.words) >= CACHED_PIECES // 4:
                self.words.clear()
            self.words[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece with a space before it; the pieces not met for long are forgotten."""
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.older.get(piece)
            if ids is None:
                ids = self._lookup(" " + piece) if piece.isalpha() else self._plain(" " + piece)
            if len(piece) > LONGEST_CACHED:
                return ids
            if len(self.pieces) >= CACHED_PIECES:
                self.older, self.pieces = self.pieces, {}
            self.pieces[piece] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        """Ids of a text cut by the split pattern alone."""
        words = self.split(text)
        return b"".join([self._piece(w[1:]) if w[0] == " " and w[1:].isalpha() else self._word(w) for w in words])

    def encode(self, text: str) -> bytes:
        """Packed ids of a text.

        The split pattern never joins what stands before a space to a non-space after it, so a text
        can be cut there and each piece looked up as a whole.  A text with white space after a space
        is cut by the pattern alone.
        """
        first, *rest = text.split(" ")
        found = [self._plain(first)]
        for piece in rest:
            ids = self.pieces.get(piece)
            if ids is None:
                if not piece or piece[0].isspace():
                    return self._plain(text)
                ids = self._piece(piece)
            found.append(ids)
        return b"".join(found)


@lru_cache(maxsize=1)
def _shared_encoder(table: TokenTable) -> Encoder:
    """One encoder for all tasks that a Python worker runs with this vocabulary."""
    return Encoder(table)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; special tokens are ordinary text.

    A NULL text counts as empty and gives an empty array.  A column named like ``ids`` is replaced,
    all others stay.  ``ranks`` must hold every single byte; it goes to the executors as a table of
    the vocabulary's size.
    """
    table = TokenTable(ranks)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _shared_encoder(table)
        for texts in batches:
            packed = [encoder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
            values = np.frombuffer(b"".join(packed), dtype="<i4")
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    return docs.withColumn(ids, encoded(text))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; an unknown id fails the job.

    NULL ids give no bytes.  A column named like ``data`` is replaced, all others stay.
    """
    tokens = {number: token for token, number in ranks.items()}

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
        found = (b"".join(map(tokens.__getitem__, values[a:b].tolist())) for a, b in zip(ends, ends[1:]))
        return pa.array(found, pa.binary())

    return docs.withColumn(data, decoded(ids))
