"""Transitive closure of the vocabulary hierarchy.

The closure is computed level by level (semi-naive evaluation): the pairs reachable in exactly
k edges are joined with the edge list to give the pairs reachable in k + 1, until no new pair
appears.  Each level is de-duplicated before the next join, so the work is bounded by the
number of reachable pairs, not by the number of paths, and each level is checkpointed to the
shared checkpoint folder so the plan never grows with the depth and a lost executor only
recomputes one level.  The depth need not be known in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmaudit.schemas import DB
from cdmaudit.session import checkpoint_root

ANCESTOR = "ancestor_concept_id"
DESCENDANT = "descendant_concept_id"


def hierarchy_edges(concept_relationship: DataFrame, relationship_id: str = "Subsumes") -> DataFrame:
    """Parent → child edges of one relationship, each edge once, whatever its validity."""
    return (
        concept_relationship.where(F.col("relationship_id") == relationship_id)
        .select(DB, F.col("concept_id_1").alias(ANCESTOR), F.col("concept_id_2").alias(DESCENDANT))
        .distinct()
    )


def concept_descendants(
    concept: DataFrame, concept_relationship: DataFrame, relationship_id: str = "Subsumes"
) -> DataFrame:
    """Every (ancestor, descendant) pair of the hierarchy with the fewest and most levels between.

    Every concept is also paired with itself at level 0.  A concept that is its own ancestor makes
    the job fail, naming it.
    """
    checkpoint_root(concept.sparkSession)
    edges = hierarchy_edges(concept_relationship, relationship_id).checkpoint()
    frontier = edges
    levels = [edges.withColumn("level", F.lit(1))]
    depth = 1
    while True:
        f, e = frontier.alias("f"), edges.alias("e")
        step = (
            f.join(e, (F.col(f"f.{DB}") == F.col(f"e.{DB}")) & (F.col(f"f.{DESCENDANT}") == F.col(f"e.{ANCESTOR}")))
            .select(F.col(f"f.{DB}").alias(DB), F.col(f"f.{ANCESTOR}"), F.col(f"e.{DESCENDANT}"))
            .distinct()
            .checkpoint()
        )
        pairs = step.agg(F.count(F.lit(1)).alias("n"), F.min(F.when(F.col(ANCESTOR) == F.col(DESCENDANT), F.col(ANCESTOR))).alias("cyclic")).first()
        if pairs["cyclic"] is not None:
            raise ValueError(f"concept {pairs['cyclic']} is its own ancestor through {relationship_id!r} links")
        if not pairs["n"]:
            break
        depth += 1
        levels.append(step.withColumn("level", F.lit(depth)))
        frontier = step
    chains = levels[0]
    for level in levels[1:]:
        chains = chains.unionByName(level)
    closed = chains.groupBy(DB, ANCESTOR, DESCENDANT).agg(
        F.min("level").cast("int").alias("min_levels_of_separation"),
        F.max("level").cast("int").alias("max_levels_of_separation"),
    )
    selves = concept.select(
        DB,
        F.col("concept_id").alias(ANCESTOR),
        F.col("concept_id").alias(DESCENDANT),
        F.lit(0).alias("min_levels_of_separation"),
        F.lit(0).alias("max_levels_of_separation"),
    ).distinct()
    # The closure is read by several consumers (code lists, cohort definitions); storing it once
    # also gives them a plain scan instead of the level-by-level union.
    return closed.unionByName(selves).checkpoint()
