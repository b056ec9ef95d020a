"""Near-duplicate lines by an exact set-similarity join.

Two lines are similar when the Jaccard similarity of their word sets reaches a threshold.  Each
line's words are put in one global order, rare words first.  Similar lines then share a word among
their first few, so only these prefixes are joined.  The lengths of the lines, the places of the
shared word and a 64-bit sketch of either set rule out nearly all other candidates, and the word sets
of the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch

SPACES = r"[\x20\x09-\x0D]+"
RARITY_BITS = 20
RARITY_BINS = 1 << RARITY_BITS
WIDE_SKETCH = ("sketch_0", "sketch_1", "sketch_2", "sketch_3")


def _words(line: Column) -> Column:
    """Words of a line that has one; words end at ASCII white space."""
    # Splitting at a single character needs no regular expression and takes a third of the time.
    plain = ~(line.rlike(r"[\x09-\x0D]") | line.contains("  ") | line.startswith(" ") | line.endswith(" "))
    return F.when(plain, F.split(line, " ")).otherwise(F.split(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), SPACES))


def _bin(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(RARITY_BINS - 1))


def _rarity(texts: DataFrame) -> Column:
    """For each bin of word hashes, how frequent its words are, from 0 in steps of half a doubling.

    The counts cover all texts.  They are kept by bin, so that every task can hold them however many
    words there are; a rare word that shares its bin with a frequent one only comes later in its lines.
    """
    words = texts.select(F.explode(F.split("text", "\n")).alias("line")).select(F.explode(_words(F.col("line"))).alias("word"))
    counts = words.groupBy(_bin(F.xxhash64("word")).alias("id")).count()
    level = F.coalesce(F.floor(2 * F.log2("count")), F.lit(0)).cast("tinyint")
    bins = texts.sparkSession.range(RARITY_BINS).join(counts, "id", "left").select(F.struct("id", level.alias("level")).alias("bin"))
    levels = bins.agg(F.to_json(F.sort_array(F.collect_list("bin"))["level"])).first()[0]
    return F.from_json(F.lit(levels), "array<bigint>")


def _with_prefix(lines: DataFrame, rarity: Column, similarity: float) -> DataFrame:
    """Add the distinct ``words`` as numbers, how many they are, ``n``, a ``sketch`` of them and the ``prefix``.

    A word's number consists of the rarity of its bin and the rest of its hash, so that numbers are as
    distinct as the hashes and sort by rarity.  In the sketch, each word flips one bit.
    """

    def number(word_hash: Column) -> Column:
        # Arrays that can't hold a NULL are sorted as plain numbers.
        rare = F.coalesce(F.get(rarity, _bin(word_hash).cast("int")), F.lit(0).cast("long"))
        return F.shiftleft(rare, 56).bitwiseOR(F.shiftrightunsigned(word_hash, 8))

    def flip(sketch: Column, word: Column) -> Column:
        return sketch.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int")))

    numbers = F.transform(F.array_distinct(F.transform(_words(F.col("line")), lambda word: F.xxhash64(word))), number)
    # Exploding an array of one array keeps the optimizer from computing it again for each use.
    ordered = lines.select("*", F.explode(F.array(F.sort_array(numbers))).alias("words"))
    n = F.size("words")
    return ordered.select(
        *lines.columns,
        "words",
        n.alias("n"),
        F.aggregate("words", F.lit(0).cast("long"), flip).alias("sketch"),
        F.slice("words", 1, n - F.ceil(n * similarity - 1e-9).cast("int") + 1).alias("prefix"),
    )


def _with_wide_sketch(lines: DataFrame) -> DataFrame:
    """The lines with a sketch of 256 bits in four columns, without their ``words``.

    In 64 bits, long lines look alike whatever their words are.
    """
    word = F.col("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(word, 2).bitwiseAND(F.lit(63)).cast("int"))
    flips = (F.when(word.bitwiseAND(F.lit(3)) == k, bit).otherwise(F.lit(0).cast("long")) for k in range(len(WIDE_SKETCH)))
    return (
        lines.withColumn("row", F.monotonically_increasing_id())  # a line in two equal rows would cancel its own flips
        .select("row", "id", "first", "n", "prefix", F.explode("words").alias("word"))
        .groupBy("row", "id", "first", "n", "prefix")
        .agg(*(F.bit_xor(flip).alias(name) for name, flip in zip(WIDE_SKETCH, flips, strict=True)))
        .drop("row")
    )


def _prefixes(lines: DataFrame, sketch: Sequence[str] = ("sketch",)) -> DataFrame:
    """One row per line and prefix word."""
    return lines.select("id", "first", "n", *sketch, F.posexplode("prefix").alias("place", "word"))


def _needed(similarity: float) -> Column:
    """How many words the lines ``a`` and ``b`` must share to be similar."""
    return (F.col("a.n") + F.col("b.n")) * (similarity / (1 + similarity)) - 1e-9


def _possible(similarity: float, sketch: Sequence[str] = ("sketch",)) -> Column:
    """Whether lengths, places of the shared word and sketches let ``a`` and ``b`` be similar."""
    # The shared words all stand at or after the first one.
    after = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    # Every bit in which the sketches differ stands for a word that only one of the lines has.
    apart = reduce(add, (F.bit_count(F.col(f"a.{part}").bitwiseXOR(F.col(f"b.{part}"))) for part in sketch))
    return (after >= _needed(similarity)) & (F.col("a.n") + F.col("b.n") - apart >= 2 * _needed(similarity))


def _with_partner(lines: DataFrame, similarity: float) -> DataFrame:
    """The ``id`` of each line that may be similar to another one.

    A line's search ends at the first such partner, so a large group of near copies gives one row per
    line and prefix word, not one per pair.  Both sides of the join read one shuffle if the columns of
    ``lines`` start with those that ``_prefixes`` keeps, in its order.
    """
    prefixes = _prefixes(lines)
    other = (F.col("a.word") == F.col("b.word")) & (F.col("a.id") != F.col("b.id")) & _possible(similarity)
    return prefixes.alias("a").join(prefixes.alias("b"), other, "left_semi").select("id").distinct()


def _confirmed(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``id`` of each line that is similar to its ``earlier`` one, by all their words.

    Words count as equal if 56 bits of their hashes and their rarity are.
    """
    words = lines.select("id", "n", "words")
    similar = F.size(F.array_intersect("a.words", "b.words")) >= _needed(similarity)
    return (
        pairs.alias("pair")
        .join(words.alias("a"), F.col("pair.id") == F.col("a.id"))
        .join(words.alias("b"), F.col("pair.earlier") == F.col("b.id"))
        .where(similar)
        .select("pair.id")
        .distinct()
    )


def _resembling(lines: DataFrame, scratch: Scratch, similarity: float) -> DataFrame:
    """The ``id`` of each line with a similar one ``first`` seen before it.

    Each line is compared with the earliest line that shares a prefix word and eight bits of the sketch.
    Near copies often have these bits in common and unrelated lines rarely do, so that this settles most
    lines of a group of near copies with one comparison each, also if their words are frequent elsewhere.
    Only those still open are then compared with every earlier line that may be similar.
    """
    possible = (F.col("b.first") < F.col("a.first")) & _possible(similarity, WIDE_SKETCH)
    prefixes = _prefixes(scratch.save(_with_wide_sketch(lines), "wide-sketches"), WIDE_SKETCH)
    start = (F.col("word").bitwiseAND(F.lit(7)) * 8).cast("int")
    eighth = F.call_function("shiftrightunsigned", F.col(WIDE_SKETCH[0]), start).bitwiseAND(F.lit(0xFF))
    head = F.min(F.struct("first", "id", "n", *WIDE_SKETCH, "place")).over(Window.partitionBy("word", eighth))
    nearest = F.min(F.struct("b.first", "b.id"))["id"].alias("earlier")
    earliest = prefixes.alias("a").withColumn("b", head).where(possible).groupBy("a.id").agg(nearest)
    settled = scratch.save(_confirmed(earliest, lines, similarity), "resembling-earliest")

    still_open = prefixes.join(settled, "id", "left_anti")
    pairs = (
        still_open.alias("a")
        .join(prefixes.alias("b"), (F.col("a.word") == F.col("b.word")) & possible)
        .select("a.id", F.col("b.id").alias("earlier"))
        .distinct()
    )
    return settled.unionByName(_confirmed(scratch.save(pairs, "pairs"), lines, similarity))


def find_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The lines of each document that repeat an earlier line.

    ``docs`` needs ``doc_id`` and ``text`` and may have any other columns.  Lines end at ``\\n``; they
    are ordered by ``doc_id`` (NULL last), then by their place in the text.  A line is repeated if any
    earlier one has the same or a similar set of words.  Lines without a word are never repeated.
    Returns ``doc_id``, ``text_hash``, ``n_lines`` and ``repeated_lines``, sorted places from 0, for
    every row of ``docs``.  Rows that are equal in id and text have equal results, as one document.
    NULL texts have no lines.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    # Place in the corpus as one number: id, some bits of the text's hash, place in the text.
    document = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(str(1 << 63)).cast("decimal(20,0)"))
    within = F.shiftleft(F.col("text_hash").bitwiseAND(F.lit((1 << 30) - 1)), 31) + F.col("line_no")
    key = ["hash", "hash_2"]
    lines = (
        docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("position", document * F.lit(1 << 61).cast("decimal(19,0)") + within)
        .withColumns({"hash": F.xxhash64("line"), "hash_2": F.xxhash64(F.lit(1), "line")})
    )
    rarity = _rarity(docs)
    distinct = (
        _with_prefix(lines.select(*key, "position", "line"), rarity, similarity)
        .groupBy(*key, "n", "sketch", "prefix")
        .agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("id"), "first", "n", "sketch", "prefix", "copies", *key)
    )
    distinct = scratch.save(distinct, "lines")

    # Only lines that may have a partner are compared by all their words.
    possible = scratch.save(_with_partner(distinct, similarity), "with-partner")
    possible = scratch.save(distinct.join(possible, "id", "left_semi").select("id", "first", *key), "possible")
    compared = _with_prefix(lines.select(*key, "position", "line").join(possible, key).where("position = first"), rarity, similarity)
    compared = scratch.save(compared.select("id", "first", "n", "prefix", "words"), "compared")
    later = scratch.save(_resembling(compared, scratch, similarity), "resembling").withColumn("resembles", F.lit(True))

    known = distinct.select("id", "first", "copies", *key).join(later, "id", "left").where("resembles OR copies > 1")
    repeated = (
        lines.select("doc_id", "text_hash", "line_no", "position", *key)
        .join(scratch.save(known.select("first", "resembles", *key), "known"), key)
        .where(F.col("resembles") | (F.col("position") != F.col("first")))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("line_no")).alias("repeated_lines"))
        .select(F.struct("doc_id", "text_hash").alias("document"), "repeated_lines")
    )
    every = docs.select("doc_id", "text_hash", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return every.join(repeated, F.struct("doc_id", "text_hash") == F.col("document"), "left").select(
        "doc_id", "text_hash", "n_lines", F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines")
    )


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at these places."""
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda line, place: ~F.array_contains(places, place)), "\n")
