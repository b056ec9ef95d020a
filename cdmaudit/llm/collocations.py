"""Phrases whose words stand together more often than their parts suggest.

Counting all word pairs of a large corpus is the costly step.  Frequent words are numbered by
frequency, and ranges of these numbers with equal shares of the corpus divide the pairs into tiles.
Tasks add up the pairs of their texts tile by tile; the owner of a tile then counts it in an array with
one place per pair if the tile is small enough for that, else as sorted coordinates.  Frequent pairs
are numbered by frequency again and become the left parts of the next longer phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch

PIECE_END = b"\xff"  # no UTF-8 text holds this byte
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + PIECE_END * 10)
TEXT_SLICE = 1 << 20
TAIL = 1 << 62  # codes from here on are hashes, smaller ones are ranks
TILE_SIDE = 1 << 16
FILTER_BITS = 1 << 26
BUFFERED = 1 << 21
WORDS_KEPT = 400_000


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, some at a time, with A-Z lower-cased and a ``PIECE_END`` between pieces."""
    clean = (text or b"").translate(CLEAN).replace(PIECE_END, b" " + PIECE_END + b" ")
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + TEXT_SLICE)
        end = len(clean) if end < 0 else end
        yield clean[start:end].split()
        start = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by language, and of all words under a NULL word."""
    counts: dict[str, Counter] = {}

    def rows() -> pa.RecordBatch:
        langs, words, numbers = [], [], []
        for lang, found in counts.items():
            found.pop(PIECE_END, None)
            langs += [lang] * (len(found) + 1)
            words += [None, *found]
            numbers += [sum(found.values()), *found.values()]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(numbers, pa.int64())], names=["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            own = counts.setdefault(lang, Counter())
            for words in words_of(text.as_py()):
                own.update(words)
            if len(own) > WORDS_KEPT:
                yield rows()
        if sum(map(len, counts.values())) > WORDS_KEPT:
            yield rows()
    yield rows()


# --- codes of words and phrases -------------------------------------------------------------------


class TailFilter:
    """Tells hashed codes that may be frequent from those that can't be; of fixed size."""

    def __init__(self, codes: DataFrame):
        slot = F.pmod("code", F.lit(FILTER_BITS)) + 1
        buckets = codes.where(F.col("code") >= TAIL).groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        self.bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for bucket, bits in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
            self.bits[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        slots = codes % FILTER_BITS
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


class WordCodes:
    """The rank of each of the most frequent words, and hashes for other frequent ones."""

    def __init__(self, words: list[bytes], tail: TailFilter | None = None):
        self.words, self.tail = words, tail

    def hashed(self, word: bytes) -> int:
        code = TAIL | xxhash.xxh64_intdigest(word, 42) >> 2
        return code if self.tail is None or self.tail.holds(np.array([code]))[0] else -1

    def lookup(self) -> dict[bytes, int]:
        """A dictionary that finds every word; -1 stands for rare words and the ends of pieces."""
        codes = self

        class Lookup(dict):
            def __missing__(self, word: bytes) -> int:
                code = -1 if codes.tail is None else codes.hashed(word)
                if len(self) < len(codes.words) + WORDS_KEPT:
                    self[word] = code
                return code

        found = Lookup(zip(codes.words, range(len(codes.words))))
        found[PIECE_END] = -1
        return found


class PairCodes:
    """The rank of each of the most frequent pairs of codes, and hashes for other frequent ones."""

    def __init__(self, left: np.ndarray, right: np.ndarray, tail: TailFilter | None = None):
        hashed = self.hashed(left, right)
        self.ranks = np.argsort(hashed)
        self.sorted, self.tail = hashed[self.ranks], tail

    @staticmethod
    def hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """A code from TAIL on: both ranks side by side, or a mixture if one isn't a rank."""
        a, b = left.astype(np.uint64), right.astype(np.uint64)
        mixed = (a ^ b >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) ^ (b ^ a >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
        ranks = (left < 1 << 31) & (right < 1 << 31)
        return (np.where(ranks, a << np.uint64(31) | b, mixed >> np.uint64(2)) | np.uint64(TAIL)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Codes of pairs; -1 stands for rare ones."""
        codes = self.hashed(left, right)
        rare = -1 if self.tail is None else np.where(self.tail.holds(codes), codes, -1)
        if not len(self.sorted):
            return np.full(len(codes), -1) if self.tail is None else rare
        place = np.minimum(np.searchsorted(self.sorted, codes), len(self.sorted) - 1)
        return np.where(self.sorted[place] == codes, self.ranks[place], rare)


def phrase_codes(words: np.ndarray, levels: list[PairCodes]) -> np.ndarray:
    """For each word, the code of the frequent phrase that starts there, or -1.

    ``levels`` holds the frequent phrases of two words, three words and so on.
    """
    phrases = words
    for length, level in enumerate(levels, start=2):
        found = np.full(max(0, len(phrases) - 1), -1)
        likely = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0))
        found[likely] = level.find(phrases[likely], words[likely + length - 1])
        phrases = found
    return phrases


# --- tiles ----------------------------------------------------------------------------------------


class Side:
    """One side of the tiles: ranges of ranks that hold equal shares of all occurrences."""

    def __init__(self, counts: np.ndarray, ranges: int):
        before = np.cumsum(counts) - counts
        share = before * ranges // max(1, counts.sum())
        ranks = np.arange(len(counts))
        new = np.diff(share, prepend=-1) > 0
        # No range is wider than the side of a tile.
        starts = np.union1d(ranks[new], ranks[::TILE_SIDE])
        self.starts = starts
        self.widths = np.diff(starts, append=len(counts))
        self.range_of = (np.searchsorted(starts, ranks, side="right") - 1).astype(np.int32)


def add_up(cells: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each cell once, with the sum of its counts."""
    if size <= 4 * len(cells):
        sums = np.bincount(cells, weights=counts, minlength=size).astype(np.int64)
        found = np.flatnonzero(sums)
        return found, sums[found]
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def add_up_pairs(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row of ``pairs`` once, with the sum of its counts."""
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])[: len(pairs)])
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class Tiles:
    """Cuts pairs into tiles.  Tile numbers below 0 hold pairs with a hashed code, by a hash."""

    def __init__(self, left: Side, right: Side):
        self.left, self.right = left, right
        self.across = max(1, len(right.starts))

    def size(self, tile: int) -> int:
        return int(self.left.widths[tile // self.across] * self.right.widths[tile % self.across])

    def cut(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """Tile, cells and their counts, packed."""
        ranked = (left < TAIL) & (right < TAIL)
        a, b = left[ranked], right[ranked]
        if len(a):
            row, column = self.left.range_of[a], self.right.range_of[b]
            tile = row.astype(np.int64) * self.across + column
            cell = (a - self.left.starts[row]) * self.right.widths[column] + b - self.right.starts[column]
            places = np.sort(tile << 32 | cell)
            first = np.flatnonzero(np.diff(places, prepend=-1))
            counts = np.diff(first, append=len(places)).astype("<u4")
            places = places[first]
            tiles, cells = places >> 32, (places & 0xFFFFFFFF).astype("<u4")
            starts = np.flatnonzero(np.diff(tiles, prepend=-1))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(tiles)]):
                yield int(tiles[start]), cells[start:end].tobytes(), counts[start:end].tobytes()
        if not ranked.all():
            pairs = np.stack([left[~ranked], right[~ranked]], axis=1)
            pairs, counts = add_up_pairs(pairs, np.ones(len(pairs), dtype=np.int64))
            owner = PairCodes.hashed(pairs[:, 0], pairs[:, 1]) % max(16, self.across**2)
            order = np.argsort(owner, kind="stable")
            starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
            for part in np.split(order, starts[1:]):
                yield -1 - int(owner[part[0]]), pairs[part].tobytes(), counts[part].astype("<u4").tobytes()

    def count(self, tile: int, chunks: Iterator[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Left codes, right codes and counts of a whole tile; what has piled up is added up in between."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        total, settled = 0, 0

        def settle() -> tuple[np.ndarray, np.ndarray]:
            if not held:
                return np.zeros((0, 2) if tile < 0 else 0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            cells, counts = (np.concatenate(x) for x in zip(*held))
            return add_up_pairs(cells, counts) if tile < 0 else add_up(cells, counts, self.size(tile))

        for cells, counts in chunks:
            numbers = np.frombuffer(counts, dtype="<u4").astype(np.int64)
            found = np.frombuffer(cells, dtype="<i8").reshape(-1, 2) if tile < 0 else np.frombuffer(cells, dtype="<u4").astype(np.int64)
            held.append((found, numbers))
            total += len(numbers)
            if total > BUFFERED + 2 * settled:
                held = [settle()]
                total = settled = len(held[0][1])
        cells, counts = settle()
        if tile < 0:
            return cells[:, 0], cells[:, 1], counts
        row, column = divmod(tile, self.across)
        a, b = np.divmod(cells, max(1, int(self.right.widths[column])))
        return a + self.left.starts[row], b + self.right.starts[column], counts


# --- the corpus -----------------------------------------------------------------------------------


def _encode(texts: DataFrame, codes: WordCodes) -> DataFrame:
    """The texts as packed word codes, each with a -1 at its end."""
    end = np.array([-1], dtype="<i8").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codes.lookup().__getitem__
        for batch in batches:
            packed = []
            for text in batch.column("text"):
                parts = (np.fromiter(map(code, words), "<i8", len(words)).tobytes() for words in words_of(text.as_py()))
                packed.append(b"".join([*parts, end]))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], names=["lang", "codes"])

    return texts.mapInArrow(encode, "lang string, codes binary")


def _count_pairs(encoded: DataFrame, levels: list[PairCodes], tiles: Tiles, fewest: int) -> DataFrame:
    """Pairs of a frequent phrase and the word after it that occur at least ``fewest`` times in a language."""
    length = len(levels) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        total = 0

        def rows() -> pa.RecordBatch:
            found = [(lang, *chunk) for lang, parts in held.items() for chunk in tiles.cut(*(np.concatenate(x) for x in zip(*parts)))]
            held.clear()
            columns = list(zip(*found)) or [(), (), (), ()]
            types = (pa.string(), pa.int64(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "tile", "cells", "counts"])

        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, packed in zip(batch.column("lang").to_pylist(), batch.column("codes").to_pylist()):
                texts.setdefault(lang, []).append(packed)
            for lang, parts in texts.items():
                words = np.frombuffer(b"".join(parts), dtype="<i8")
                for start in range(0, len(words), BUFFERED):  # neighbouring parts share the words of one phrase
                    part = words[start : start + BUFFERED + length]
                    phrases = phrase_codes(part, levels)
                    likely = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0))
                    likely = likely[likely < BUFFERED]
                    held.setdefault(lang, []).append((phrases[likely], part[likely + length]))
                    total += len(likely)
                    if total > BUFFERED:
                        yield rows()
                        total = 0
        yield rows()

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, tile = (x.as_py() for x in key)
        chunks = ((a.as_py(), b.as_py()) for batch in batches for a, b in zip(batch.column("cells"), batch.column("counts")))
        left, right, counts = tiles.count(tile, chunks)
        often = counts >= fewest
        columns = [pa.array(x[often], pa.int64()) for x in (left, right, counts)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * int(often.sum()), pa.string()), *columns], names=["lang", "left", "right", "n"])

    chunks = encoded.mapInArrow(cut, "lang string, tile long, cells binary, counts binary")
    return chunks.groupBy("lang", "tile").applyInArrow(count, "lang string, left long, right long, n long")


def _ranked(counts: DataFrame, keys: list[str], most: int) -> tuple[pa.Table, bool]:
    """The ``most`` most frequent keys over all languages, in this order, and whether there are more."""
    found = counts.groupBy(*keys).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), *keys).limit(most + 1).toArrow()
    return found.slice(0, most), found.num_rows > most


def frequent_phrases(
    docs: DataFrame, fewest: int = 100, longest: int = 5, ranked: int = 1 << 19, tile_pairs: int = 1 << 22
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``fewest`` times in a language.

    Returns ``lang``, ``phrase``, ``length`` and ``n``, and a table of each language's number of
    ``words``.  The driver and each task hold the ``ranked`` most frequent words and phrases at most;
    further ones have hashed codes, and a filter of fixed size keeps most rare ones from being counted.
    ``tile_pairs`` is the number of pairs that a tile should get.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = scratch.save(counted.where(F.col("word").isNull() | (F.col("n") >= fewest)), "words")
    totals = counted.where("word IS NULL").select("lang", F.col("n").alias("words"))
    counted = counted.where("word IS NOT NULL")

    head, more = _ranked(counted, ["word"], ranked)
    codes = WordCodes(head.column("word").to_pylist())

    def with_word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = dict(zip(codes.words, range(len(codes.words))))
        for batch in batches:
            found = [ranks[w] if w in ranks else codes.hashed(w) for w in batch.column("word").to_pylist()]
            yield batch.append_column("code", pa.array(found, pa.int64()))

    coded = counted.mapInArrow(with_word_codes, "lang string, word binary, n long, code long")
    phrases = scratch.save(coded.select("lang", "code", F.col("word").cast("string").alias("phrase"), "n"), "phrases-1")
    names = words = phrases.select("code", "phrase").distinct()
    if more:
        codes = WordCodes(codes.words, TailFilter(phrases.select("code")))
    encoded = scratch.save(_encode(texts, codes), "encoded")

    found, levels = [phrases.withColumn("length", F.lit(1))], []
    word_counts = left_counts = head.column("n").to_numpy()
    for length in range(2, longest + 1):
        ranges = max(1, int(np.ceil(np.sqrt(left_counts.sum() / tile_pairs))))
        tiles = Tiles(Side(left_counts, ranges), Side(word_counts, ranges))
        pairs = scratch.save(_count_pairs(encoded, levels, tiles, fewest), f"pairs-{length}")
        head, more = _ranked(pairs, ["left", "right"], ranked)
        if not head.num_rows:
            break
        left, right, left_counts = (head.column(c).to_numpy() for c in ("left", "right", "n"))
        level = PairCodes(left, right)
        phrases = scratch.save(_named(pairs, level, names, words), f"phrases-{length}")
        names = phrases.select("code", "phrase").distinct()
        levels.append(PairCodes(left, right, TailFilter(phrases.select("code"))) if more else level)
        found.append(phrases.withColumn("length", F.lit(length)))
    return reduce(DataFrame.unionByName, found).select("lang", "phrase", "length", "n"), totals


def _named(pairs: DataFrame, level: PairCodes, names: DataFrame, words: DataFrame) -> DataFrame:
    """The code and text of each counted pair."""

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy() for c in ("left", "right"))
            codes = level.find(left, right)
            yield batch.append_column("code", pa.array(np.where(codes < 0, level.hashed(left, right), codes), pa.int64()))

    coded = pairs.mapInArrow(with_codes, "lang string, left long, right long, n long, code long")
    before = names.select(F.col("code").alias("left"), F.col("phrase").alias("before"))
    last = words.select(F.col("code").alias("right"), F.col("phrase").alias("last"))
    return coded.join(before, "left").join(last, "right").select("lang", "code", F.concat_ws(" ", "before", "last").alias("phrase"), "n")


def _part(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add to each phrase of two or more words its weakest cut.

    A phrase that occurs ``a`` times among ``n`` words is cut into parts that occur ``l`` and ``r``
    times.  The score is 1000 * a * n / (l * r), rounded down, of the cut with the lowest score; the
    earliest one counts in a tie.
    """
    known = phrases.select("lang", "phrase", "n")
    cut, length = F.col("cut"), F.col("length")
    cuts = (
        phrases.where("length > 1")
        .select("lang", "phrase", "length", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
        .select("lang", "phrase", "length", "a", "cut", _part(1, cut).alias("first"), _part(cut + 1, length - cut).alias("rest"))
        .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    # Products may exceed 64 bits; 38 decimal digits hold them.
    score = F.expr("(CAST(a AS DECIMAL(18, 0)) * CAST(words AS DECIMAL(16, 0)) * 1000) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    weakest = F.min(F.struct(score.cast("long").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "length", "a", F.col("words").alias("n")).agg(weakest)
    return scored.select("lang", "phrase", "length", "a", "n", "weakest.l", "weakest.r", "weakest.score")


def without_parts(scored: DataFrame) -> DataFrame:
    """The phrases that also occur outside every longer phrase.

    If a phrase occurs no more often than a longer one that holds it, so does each phrase between the
    two; one word more is enough to look at.
    """
    length = F.col("length")
    inner = F.explode(F.array(_part(1, length - 1), _part(2, length - 1)))
    longer = scored.where("length > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    return scored.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")


def top_collocations(
    docs: DataFrame, fewest: int = 100, longest: int = 5, most: int = 2000, ranked: int = 1 << 19, tile_pairs: int = 1 << 22
) -> DataFrame:
    """The ``most`` best-scored phrases of each language.

    ``docs`` needs ``text`` and ``lang`` and may have any other columns.  A-Z are lower-cased, words end
    at spaces and tabs, and no phrase crosses one of ``. , ; : ! ?`` or a line end.  A NULL ``lang``
    counts as ``und``, a NULL or empty text has no words, and repeated rows count each time.  Returns
    ``lang``, ``rank``, ``phrase`` and the figures of ``score_phrases``; ties go by ``a``, then by the
    phrase in code-point order.  See ``frequent_phrases`` for ``ranked`` and ``tile_pairs``.
    """
    phrases, totals = frequent_phrases(docs, fewest, longest, ranked, tile_pairs)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = without_parts(score_phrases(phrases, totals)).withColumn("rank", F.row_number().over(best).cast("long"))
    return kept.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
