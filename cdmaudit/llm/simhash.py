"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two fingerprints that differ in few bits must be compared without comparing all pairs.  The 64 bits
are cut into blocks, so that one block of a near pair differs in at most ``distance // blocks`` bits.
Within a block, the words of a perfect Hamming code, extended by free bits, are the anchors: every
block value has an anchor within one bit, the covering radius.  A fingerprint is replicated to every
anchor within the covering radius plus the block's distance.  A near pair then meets at the anchor
closest to either of the two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmaudit.llm.components import connected_components
from cdmaudit.llm.scratch import Scratch

HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash over the word shingles of a text.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words has one shingle,
    one without words the fingerprint 0.  Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[i : i + HASHES_AT_ONCE]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, carry: Sequence[str] = ("*",)) -> DataFrame:
    """``doc``, a struct of the carried columns, and ``fingerprint`` as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select(F.struct(*carry).alias("doc"), fingerprints("text").alias("fingerprint"))


def anchor_masks(bits: int, distance: int) -> list[list[int]]:
    """For each syndrome of a block value, the bit flips that lead to its anchors.

    The longest Hamming code that fits the block takes its lower bits, where position i has syndrome
    i + 1; the other bits are free.  An anchor is a value of syndrome 0.  Flips reach all anchors
    within ``distance`` of the value's free bits and within 1 + ``distance`` of the whole value.
    """
    length = (1 << ((bits + 1).bit_length() - 1)) - 1
    masks: list[list[int]] = [[] for _ in range(length + 1)]
    for weight in range(distance + 2):
        for flips in combinations(range(bits), weight):
            if sum(i >= length for i in flips) <= distance:
                syndrome = 0
                for i in flips:
                    syndrome ^= i + 1 if i < length else 0
                masks[syndrome].append(sum(1 << i for i in flips))
    return masks


def _syndromes(values: np.ndarray, length: int) -> np.ndarray:
    found = np.zeros(len(values), dtype=np.int64)
    for i in range(length):
        found ^= np.where(values >> np.uint64(i) & np.uint64(1), i + 1, 0)
    return found


def replicate(fingerprints: np.ndarray, blocks: int, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row number, block, anchor and whether it is the closest one, for every anchor in reach."""
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    found = []
    for block, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        values = fingerprints >> np.uint64(low) & np.uint64((1 << int(high - low)) - 1)
        masks = anchor_masks(int(high - low), distance // blocks)
        syndromes = _syndromes(values, len(masks) - 1)
        for syndrome, flips in enumerate(masks):
            rows = np.flatnonzero(syndromes == syndrome)
            for k, flip in enumerate(flips):  # the shortest flip comes first
                found.append((rows, np.full(len(rows), block), values[rows] ^ np.uint64(flip), np.full(len(rows), k == 0)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _replicas(batches: Iterator[pd.DataFrame], blocks: int, distance: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        own = batch["fingerprint"].to_numpy()
        rows, block, anchor, closest = replicate(own.view(np.uint64), blocks, distance)
        yield pd.DataFrame({"block": block, "anchor": anchor.astype(np.int64), "fingerprint": own[rows], "closest": closest})


def near_links(fingerprints: DataFrame, scratch: Scratch, distance: int = 4, blocks: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``distance`` bits.

    Fewer ``blocks`` give more anchors: each fingerprint is replicated more often, but fewer meet at
    an anchor.  Three suit up to some hundred million distinct fingerprints, two the sizes beyond.
    """
    columns = "block int, anchor long, fingerprint long, closest boolean"
    replicas = fingerprints.mapInPandas(partial(_replicas, blocks=blocks, distance=distance), columns)
    replicas = scratch.save(replicas, "replicas")
    homes = replicas.where("closest").select("block", "anchor", F.col("fingerprint").alias("a"))
    guests = replicas.select("block", "anchor", F.col("fingerprint").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return homes.join(guests, ["block", "anchor"]).where(near).select("a", "b").distinct()


def group_near_copies(
    docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 3, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Every row of ``docs`` with its group of near copies.

    ``docs`` needs ``doc_id`` and ``text`` and may have any other columns.  Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and links chain.  Returns ``doc``
    (a struct of the columns named in ``carry``, so no column name can clash), ``fingerprint``,
    ``component_id`` (the smallest ``doc_id`` of the group; NULL if it has none) and ``kept``.  One
    row of each group is kept: that with the smallest ``doc_id``, NULL last, and one of the rows that
    repeat it.  Texts without words, NULL ones included, have the fingerprint 0 and are linked like
    any other.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    rows = with_fingerprints(docs, shingle, carry).withColumn("row", F.monotonically_increasing_id())
    rows = scratch.save(rows, "rows")
    first = F.min(F.struct(F.col("doc.doc_id").isNull().alias("none"), F.col("doc.doc_id").alias("id"), "row"))
    distinct = scratch.save(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct")
    links = near_links(distinct.select("fingerprint"), scratch, distance, blocks)
    nodes = connected_components(links, scratch).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(nodes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = scratch.save(groups, "groups")
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    ids = groups.join(smallest, "component").select("fingerprint", "smallest")
    return rows.join(ids, "fingerprint").select(
        "doc", "fingerprint", F.col("smallest.id").alias("component_id"), (F.col("row") == F.col("smallest.row")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 3) -> DataFrame:
    """One row of each group of near copies, with the columns of ``docs``; see ``group_near_copies``."""
    return group_near_copies(docs, shingle, distance, blocks).where("kept").select("doc.*")
