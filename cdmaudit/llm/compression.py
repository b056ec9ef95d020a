"""Quality rules from compression: repetitive text packs too well, noise too badly.

The whole text and each of its fixed chunks are compressed with Zstandard; one more chunk covers the
end of the text, where the others leave a rest.  The ratio of packed to plain bytes falls with the length of a text, so the limits of the band that it must lie in depend on
the length.  They are read off documents that are known to be good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

LEVEL = 3
CHUNK_BYTES = 4096
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
TEXT_STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " bytes long, ratio double, chunk_low double, chunk_high double"
)


def repeated_words(words: Sequence[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    first: dict[tuple, int] = {}
    if len(set(windows)) == len(windows):
        return 0
    inside = bytearray(len(words))
    for i, found in enumerate(windows):
        start = first.setdefault(found, i)
        if start != i:
            inside[start : start + window] = inside[i : i + window] = b"\1" * window
    return sum(inside)


def measure(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    """The statistics of ``TEXT_STATISTICS`` for one text; NULL and empty texts have ratio 1."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    starts = list(range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    packed = [len(packer.compress(data[i : i + CHUNK_BYTES])) for i in starts]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data),
        len(packer.compress(data)) / len(data) if data else 1.0,
        min(packed) / CHUNK_BYTES if packed else None,
        max(packed) / CHUNK_BYTES if packed else None,
    )


def with_statistics(docs: DataFrame, name: str = "statistics") -> DataFrame:
    """Add a struct of ``TEXT_STATISTICS`` for each whole ``text``; a column of that name is replaced."""

    @F.arrow_udf(TEXT_STATISTICS)
    def statistics(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        rows = zip(*(measure(t.as_py(), packer) for t in texts)) if len(texts) else [[]] * 9
        fields = [part.strip().split() for part in TEXT_STATISTICS.split(",")]
        types = {"long": pa.int64(), "double": pa.float64()}
        return pa.StructArray.from_arrays(
            [pa.array(list(column), types[kind]) for column, (_, kind) in zip(rows, fields)], names=[n for n, _ in fields]
        )

    return docs.withColumn(name, statistics("text"))


@dataclass(frozen=True)
class Bands:
    """Limits of the ratio by length: a text of 2 ** log_bytes[i] bytes must lie within low[i] to high[i].

    Limits between two lengths are interpolated; beyond the ends the last ones hold.
    """

    log_bytes: tuple[float, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]
    chunk_low: float
    chunk_high: float


# For running text in alphabetic scripts, where no documents of known quality are at hand.
PROSE = Bands((5, 7, 9, 11, 13, 20), (0.75, 0.5, 0.38, 0.3, 0.25, 0.2), (1.6, 1.1, 0.9, 0.8, 0.75, 0.7), 0.2, 0.75)


def fit_bands(good: DataFrame, tail: float = 0.002, fewest: int = 40) -> Bands:
    """Bands that hold the good documents, but for a share of about ``tail`` at either end.

    ``good`` has ``bytes``, ``ratio``, ``chunk_low`` and ``chunk_high``.  Lengths are taken by half
    powers of two, and only one row per class reaches the driver.  A class of ``fewest`` documents has
    a standard deviation of room beyond its quantiles, larger ones less.  Where a class has fewer
    documents, its neighbours decide; outside of all classes, and without any, the bands for prose hold.
    """
    names = ("ratio", "chunk_low", "chunk_high")
    ends = F.array(F.lit(tail), F.lit(1 - tail))
    figures = [F.struct(F.count(x).alias("n"), F.percentile_approx(x, ends).alias("ends"), F.stddev(x).alias("spread")).alias(x) for x in names]
    length = (F.floor(2 * F.log2("bytes")) / 2).alias("length")
    classes = {row["length"]: row for row in good.where("bytes > 0").rollup(length).agg(*figures).collect()}
    total = classes.pop(None, None)  # the row of all lengths

    def limits(found: Row) -> tuple[float, float]:
        room = found["spread"] * (fewest / found["n"]) ** 0.5
        return found["ends"][0] - room, found["ends"][1] + room

    points = [(c + 0.25, *limits(row["ratio"])) for c, row in sorted(classes.items()) if row["ratio"]["n"] >= fewest]
    if not points:
        return PROSE
    prose = list(zip(PROSE.log_bytes, PROSE.low, PROSE.high))
    points = [p for p in prose if p[0] < points[0][0] - 0.5] + points + [p for p in prose if p[0] > points[-1][0] + 0.5]
    chunk_low, chunk_high = PROSE.chunk_low, PROSE.chunk_high
    if total["chunk_low"]["n"] >= fewest:
        chunk_low, chunk_high = limits(total["chunk_low"])[0], limits(total["chunk_high"])[1]
    return Bands(*map(tuple, zip(*points)), chunk_low, chunk_high)


def _interpolated(x: Column, points: Sequence[float], values: Sequence[float]) -> Column:
    """Piecewise linear function through the points, constant beyond the ends."""
    result = F.lit(values[0])
    for (a, u), (b, v) in zip(zip(points, values), zip(points[1:], values[1:])):
        result = F.when(x > a, u + (F.least(x, F.lit(b)) - a) * ((v - u) / (b - a))).otherwise(result)
    return result


def with_verdict(measured: DataFrame, bands: Bands, name: str = "statistics") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that have their statistics.

    The base rules reject texts of fewer than 10 words, and texts of whose words more than a fifth
    stands in repeated windows.  The bands reject what packs too well or too badly, as a whole or in
    any chunk.  NULL and empty texts fail the base rules.
    """
    words, repeated, ratio = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words"), F.col(f"{name}.ratio")
    length = F.log2(F.greatest(F.col(f"{name}.bytes"), F.lit(1)))
    fits = (
        ratio.between(_interpolated(length, bands.log_bytes, bands.low), _interpolated(length, bands.log_bytes, bands.high))
        & F.coalesce(F.col(f"{name}.chunk_low") >= bands.chunk_low, F.lit(True))
        & F.coalesce(F.col(f"{name}.chunk_high") <= bands.chunk_high, F.lit(True))
    )
    return measured.withColumn("base_failed", (words < 10) | (100 * repeated > 20 * words)).withColumn(
        "kept", ~F.col("base_failed") & fits
    )


def learn_bands(measured: DataFrame, labels: DataFrame, name: str = "statistics") -> Bands:
    """Bands from all documents that ``labels`` marks with quality 1 and that pass the base rules.

    ``measured`` has ``doc_id`` and the statistics of each text.  Store it first if it is used again, so
    that texts are compressed once.  Without good documents, the bands for prose are returned.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    passed = with_verdict(measured.select("doc_id", name), PROSE, name).where("NOT base_failed")
    return fit_bands(passed.select("doc_id", *[f"{name}.{c}" for c in ("bytes", "ratio", "chunk_low", "chunk_high")]).join(good, "doc_id"))
