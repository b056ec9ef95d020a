"""Group spelling variants: words that differ by one character from a much more frequent word.

Comparing all words with each other is avoided by pivotal grams.  The bigrams of a word are ordered by
rarity, and the rarest ones form its prefix.  Two of these that don't overlap are its pivots.  A single
edit can damage only one of them, so the other also stands in the prefix of the edited word, or the
other way round.  Frequent bigrams would still join far too many words, so the limits on a pivot's
position are used in full: the edit lies in a part of the text before or after the unharmed pivot, and
everything outside this part is equal.  Words are joined on what is equal and then compared in full.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch

GRAM = 2
PIVOTS = 2  # one more than the number of edits
WORDS_KEPT = 400_000


def _misspelt(word: str, prefix_crc: int, one_in: int) -> str:
    """The word, without one of its characters if its checksum is divisible by ``one_in``."""
    checksum = zlib.crc32(word.encode(), prefix_crc)
    if checksum % one_in:
        return word
    place = checksum % len(word)
    return word[:place] + word[place + 1 :]


def count_words(docs: DataFrame, shortest: int = 6, fewest: int = 5, misspell_one_in: int | None = None) -> DataFrame:
    """Words of ``shortest`` or more letters that occur ``fewest`` or more times in all texts.

    Words are runs of A-Z, a-z and the characters from U+00C0 to U+00FF; only A-Z are lower-cased.
    ``misspell_one_in`` takes one character from some occurrences, always the same ones, for measuring
    how many variants are found.  Returns ``word`` and ``n``.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = runs((text.as_py() or b"").lower().decode("utf-8", "replace"))
                if misspell_one_in is None:
                    seen.update(words)
                else:
                    start = zlib.crc32(f"{doc_id or ''}:".encode())
                    for word, n in Counter(words).items():
                        seen[_misspelt(word, start, misspell_one_in)] += n
                if len(seen) > WORDS_KEPT:
                    yield rows()
        yield rows()

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").where(F.length("word") >= shortest)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def prefix_places(word: str, rarity: Mapping[str, int]) -> tuple[list[int], list[int]]:
    """Places of the rarest bigrams, one more than an edit can damage, and the same with repetitions.

    An edit may shift a repeated bigram by some of its occurrences, so the second list holds more of the
    last bigram's.
    """
    order = sorted((rarity.get(word[i : i + GRAM], 0), word[i : i + GRAM], i) for i in range(len(word) - GRAM + 1))
    needed = (PIVOTS - 1) * GRAM + 1
    last = order[min(needed, len(order)) - 1][1]
    repeated = [place for _, gram, place in order if gram == last][: needed + GRAM + 1]
    rarest = [place for _, _, place in order[:needed]]
    return sorted(rarest), sorted({*rarest, *repeated})


def pivot_places(word: str, places: Sequence[int], rarity: Mapping[str, int]) -> list[int]:
    """Places of ``PIVOTS`` bigrams that don't overlap and are together the least frequent.

    ``best[k]`` is the cheapest choice of k bigrams so far; each place extends the best choice of k - 1
    that ends before it.
    """
    ending: list[tuple[int, list[tuple[float, tuple[int, ...]]]]] = []
    best: list[tuple[float, tuple[int, ...]]] = [(0, ())] + [(float("inf"), ())] * PIVOTS
    for place in places:
        while ending and ending[0][0] <= place:
            best = [min(a, b) for a, b in zip(best, ending.pop(0)[1])]
        cost = rarity.get(word[place : place + GRAM], 0)
        extended = [(float("inf"), ())] + [(total + cost, (*chosen, place)) for total, chosen in best[:-1]]
        ending.append((place + GRAM, extended))
    for _, extended in ending:
        best = [min(a, b) for a, b in zip(best, extended)]
    return list(best[PIVOTS][1])


def _unharmed(word: bytes, length: int, place: int, before: bool) -> Iterator[int]:
    """Hashes of what an edit leaves as it is, if it turns a word of this length into ``word``.

    ``word`` is in UTF-32.  The bigram at ``place`` of the original word is unharmed.  The edit lies in
    the first or the second half of the text before it, or else of the text after it; the rest is equal.
    """
    low, high = (0, place) if before else (place + GRAM, length)
    middle, longer = (low + high) // 2, len(word) // 4 - length
    for start, end in ((low, middle), (middle, high)):
        if start <= end + longer:
            equal = word[: 4 * start] + word[4 * (end + longer) :]
            yield xxhash.xxh3_64_intdigest(equal, (length << 40 | place << 20 | start) % (1 << 64)) - (1 << 63)


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Both directions of all pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct words of four or more characters in ``word``.  Returns ``word`` and ``near``.
    """
    grams = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - GRAM + 1), lambda i: F.substring("word", i, F.lit(GRAM))))
    # Letters form some thousand bigrams, however many words there are.
    rarity = {row["gram"]: row["count"] for row in words.select(grams.alias("gram")).groupBy("gram").count().collect()}

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, pivots = [], [], []
            for number, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
                data, n = word.encode("utf-32-le"), len(word)
                rarest, prefix = prefix_places(word, rarity)
                chosen = pivot_places(word, rarest, rarity)
                found = [(key, True) for place in chosen for before in (True, False) for key in _unharmed(data, n, place, before)]
                for length in (n - 1, n, n + 1):
                    for place in prefix:
                        # An edit before a bigram moves it.
                        moved = place - n + length
                        if moved >= 0:
                            found += [(key, False) for key in _unharmed(data, length, moved, True)]
                        if place <= length - GRAM:
                            found += [(key, False) for key in _unharmed(data, length, place, False)]
                keys += [key for key, _ in found]
                pivots += [pivot for _, pivot in found]
                ids += [number] * len(found)
            columns = [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(pivots, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "pivot"])

    words = scratch.save(words.select("word").withColumn("id", F.monotonically_increasing_id()), "numbered")
    index = scratch.save(words.mapInArrow(parts, "id long, part long, pivot boolean"), "parts")
    pivots = index.where("pivot").select("part", F.col("id").alias("a"))
    others = index.where("NOT pivot").select("part", F.col("id").alias("b"))
    pairs = (
        pivots.join(others, "part")
        .where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(words.select(F.col("id").alias("a"), F.col("word").alias("word")), "a")
        .join(words.select(F.col("id").alias("b"), F.col("word").alias("near")), "b")
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near")
    )
    pairs = scratch.save(pairs, "pairs")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The form that each word is a variant of.

    ``words`` has distinct words in ``word``, of four or more characters, and their counts in ``n``.  A word's ``form`` is its
    most frequent near word (in a tie, the first in code-point order) if that one is at least ``times``
    as frequent, else NULL.  Returns ``word``, ``form``, ``root`` (the last form when forms are followed,
    or the word itself), ``n``, ``n_near`` (its number of near words) and ``form_n``.
    """
    scratch = Scratch(words.sparkSession, "variants")
    words = scratch.save(words.select("word", "n"), "words")
    near = near_words(words, scratch).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    frequent = -F.col("best.minus") >= F.col("n") * times
    grouped = words.join(best, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.minus")).alias("form_n"),
    )
    grouped = scratch.save(grouped, "forms")
    return grouped.join(_roots(grouped, scratch), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """The end of each word's chain of forms.  Every turn doubles the steps taken; counts grow along a
    chain, so it has no cycle."""
    steps = scratch.save(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots-0")
    turn = 0
    while True:
        turn += 1
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        joined = scratch.save(joined, f"roots-{turn}")
        if joined.where("moved").isEmpty():
            return joined.select("word", "root")
        steps = joined.select("word", "root")
