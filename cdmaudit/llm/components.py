"""Connected components of a graph given as a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns of one orderable type.  Self-links and links with a NULL end are
    ignored, repeated and reversed links count once.  Returns ``node`` and ``component``, the
    smallest node reachable; an empty input gives an empty result.

    Alternating star contraction: each node hands its larger neighbours, then its smaller ones, to
    its smallest neighbour, until every component is a star around its smallest node.  The number
    of rounds grows with the logarithm of the component size, also on long chains.  A round only
    aggregates minima and joins them back, so no node's neighbours are gathered in one task.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, state = _save(links.distinct(), scratch, "links-0")
    turn = 0
    while state[0]:
        turn += 1
        links, after = _save(_smaller_star(_larger_star(links)), scratch, f"links-{turn}")
        if after == state:
            break
        state = after
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)


def _save(links: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, tuple]:
    """Store the links; their number and checksum tell whether a round changed anything."""
    seen = Observation()
    row = F.xxhash64("node", "to")
    saved = scratch.save(links.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("sum")), name)
    return saved, (seen.get["n"], seen.get["sum"])


def _larger_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    return (
        both.where("to > node")
        .join(least, "node")
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
        .distinct()
    )


def _smaller_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    handed = links.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return handed.unionByName(least.withColumnRenamed("least", "to")).distinct()
