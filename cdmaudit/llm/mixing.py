"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Each document is first copied as often as its expected
number of copies makes certain; the rest is drawn.  Documents are ranked by their random odds
divided by their inclusion odds, and the lowest ranks that fit are taken until the source's remaining
words are used up.  So the sample has a fixed size in words, and documents of higher weight come in more
often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 4096


def source_targets(sizes: DataFrame, shares: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table with ``source`` and ``source_size``.

    The sources, in code-point order with NULL last, weigh ``shares`` in turn and divide the sum of
    all sizes.  No target exceeds ``most_copies`` times its source; the excess is divided again by
    weight.  In order of limit for weight, the sources that fill up come first, so running sums give
    the result of all rounds of dividing at once.  The windows hold one row per source, however many
    documents there are.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), (F.col("source_no") - 1) % len(shares) + 1)
    limit = F.col("source_size") * F.lit(float(most_copies))
    order = Window.orderBy(limit / weight, "source_no")
    filled = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
        # The first source that doesn't fill up has the highest level of those, and it holds for all.
        .withColumn("level", F.max(F.when(F.col("level") * weight <= limit, F.col("level"))).over(everything))
        .withColumn("target", F.least(limit, F.col("level") * weight))
        .drop("level")
    )


def _with_ranks(rows: DataFrame, most_copies: int) -> DataFrame:
    """Add the certain ``copies`` and the Pareto ``rank`` (0 to 1; NULL: no further copy)."""
    expected = F.least(F.lit(float(most_copies)), F.try_divide(F.col("target") * F.col("weight"), F.col("weighted")))
    odds = F.col("draw") / (1 - F.col("draw"))
    return (
        rows.withColumn("expected", F.coalesce(expected, F.lit(0.0)))
        .withColumn("copies", F.floor(F.col("expected") + 1e-9))
        .withColumn("chance", F.col("expected") - F.col("copies"))
        .withColumn("rank", F.when(F.col("chance") > 1e-9, odds / (odds + F.col("chance") / (1 - F.col("chance")))))
        .drop("expected", "chance")
    )


def _cuts(draws: DataFrame) -> DataFrame:
    """For each source with more words in ``draws`` than its ``gap``, the rank up to which they fit.

    ``left`` is what the documents up to this ``cut`` leave of the gap.  Sums over bins of the rank find
    the bin in which the words run out; only the documents of that bin are put in order.
    """
    binned = draws.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    earlier = Window.partitionBy("source_no").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        binned.groupBy("source_no", "gap", "bin")
        .agg(F.sum("size").alias("words"), F.max("rank").alias("top"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .withColumn("top", F.coalesce(F.max("top").over(earlier), F.lit(-1.0)))
        .where("before <= gap AND before + words > gap")
        .select("source_no", "bin", "before", "top")
    )
    words = F.col("before") + F.sum("size").over(Window.partitionBy("source_no").orderBy("rank"))
    fits = F.col("words") <= F.col("gap")
    return (
        binned.join(bins, ["source_no", "bin"])
        .withColumn("words", words)
        .groupBy("source_no")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.first("top")).alias("cut"),
            (F.first("gap") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.first("before"))).alias("left"),
        )
    )


def _taken(steps: Column) -> Column:
    """Whether one of a source's filling steps takes the document."""
    return F.coalesce(
        F.exists(steps, lambda s: (F.col("rank") > s["after"]) & (F.col("rank") <= s["upto"]) & (F.col("size") <= s["most"])), F.lit(False)
    )


def _filled(draws: DataFrame, scratch: Scratch, closeness: float) -> DataFrame:
    """For each source, the ``steps`` that fill it, and the ``gap`` in words that they leave.

    A step takes documents in order of rank until one doesn't fit.  The next one goes on behind it, with
    documents that fit the gap.  A source is done when all of these are taken or its gap is small.
    """
    target, certain = F.first("target"), F.sum(F.col("copies") * F.col("size"))
    state = draws.groupBy("source_no").agg(
        target.alias("target"),
        (target - certain).cast("double").alias("gap"),
        F.lit(-1.0).alias("after"),
        F.lit(True).alias("open"),
        F.array().cast("array<struct<after:double,upto:double,most:double>>").alias("steps"),
    )
    state, number = scratch.save(state, "filling-0"), 0
    ranked = draws.where("rank IS NOT NULL").select("source_no", "rank", "size")
    while not state.where("open").isEmpty():
        number += 1
        fitting = ranked.join(state.where("open").select("source_no", "gap", "after"), "source_no").where("rank > after AND size <= gap")
        step = F.struct("after", F.coalesce("cut", F.lit(1.0)).alias("upto"), F.col("gap").alias("most"))
        gap = F.coalesce("left", F.when(F.col("open"), F.lit(0.0)), "gap")
        state = state.join(_cuts(fitting), "source_no", "left").select(
            "source_no",
            "target",
            gap.cast("double").alias("gap"),
            F.greatest("after", F.coalesce("cut", "after")).alias("after"),
            (F.col("left") > F.col("target") * closeness).alias("open"),
            F.when(F.col("open"), F.array_append("steps", step)).otherwise(F.col("steps")).alias("steps"),
        )
        state = scratch.save(state.fillna(False, ["open"]), f"filling-{number}")
    return state.select("source_no", "gap", "steps")


def _closing(draws: DataFrame, filled: DataFrame) -> DataFrame:
    """For each source, the rank of one more document whose size best fits the missing words."""
    left = draws.join(filled, "source_no").where(F.col("rank").isNotNull() & (F.col("size") > 0) & ~_taken(F.col("steps")))
    miss = F.abs(F.col("size") - F.col("gap"))
    best = left.groupBy("source_no").agg(F.min(F.struct(miss.alias("miss"), "rank")).alias("best"))
    # Repeated rows have one rank and are taken together, if they still fit together.
    return (
        left.join(best.select("source_no", F.col("best.rank").alias("closing")), "source_no")
        .where("rank = closing")
        .groupBy("source_no", "closing")
        .agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
        .where("abs(size - gap) < gap")
        .select("source_no", "closing")
    )


def mix_sources(
    docs: DataFrame,
    shares: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    weight: Column | None = None,
    seed: int = 42,
    closeness: float = 0.001,
) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` and may have any other columns.  Returns
    ``doc`` (the whole row as a struct, so no column name can clash), ``size`` (words of the text;
    NULL: 0), ``source_size``, ``target`` (see ``source_targets``) and ``copies`` (0 to
    ``most_copies``).  ``weight`` is an optional non-negative expression over the columns of
    ``docs``: within a source, expected copies are in proportion to it.  NULL sources are one
    source.  A document that doesn't fit the remaining words is passed over, until a source is within
    ``closeness`` of its target or no document fits.  Draws are hashes of ``seed``, ``doc_id`` and ``text``, so reruns agree and rows that
    are equal in both are drawn together.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) + 0.5) / float(1 << 53)
    rows = docs.select(
        F.struct("*").alias("doc"), (F.lit(1.0) if weight is None else F.coalesce(weight.cast("double"), F.lit(0.0))).alias("weight")
    ).select(
        "doc",
        "weight",
        F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        uniform.alias("draw"),
    )
    draws = scratch.save(rows.select(F.col("doc.source").alias("source"), "size", "weight", "draw"), "draws")
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighted"))
    targets = scratch.save(source_targets(sizes, shares, most_copies), "targets")

    def planned(table: DataFrame, source: Column) -> DataFrame:
        plan = targets.withColumnRenamed("source", "planned_source")
        return _with_ranks(table.join(plan, source.eqNullSafe(F.col("planned_source"))), most_copies)

    ranked = planned(draws, F.col("source"))
    filled = _filled(ranked, scratch, closeness)
    ends = scratch.save(filled.join(_closing(ranked, filled), "source_no", "left").select("source_no", "steps", "closing"), "ends")
    drawn = F.col("rank").isNotNull() & (_taken(F.col("steps")) | F.coalesce(F.col("rank") == F.col("closing"), F.lit(False)))
    return (
        planned(rows, F.col("doc.source"))
        .join(ends, "source_no", "left")
        .select("doc", "size", "source_size", "target", (F.col("copies") + drawn.cast("long")).alias("copies"))
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it has copies."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
