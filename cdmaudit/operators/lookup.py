"""Lookups against the person and concept tables.

Lookups run after counting: the large side is first reduced to one row per key, so the join is
small and the skew on popular keys (concept 0, a very active person) stays out of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmaudit.functions.columns import sex_label
from cdmaudit.schemas import DB


def add_concept(
    df: DataFrame,
    concept: DataFrame,
    id_col: str,
    attrs: Sequence[str] | dict[str, str] = ("concept_name",),
) -> DataFrame:
    """Left-join concept attributes by ``id_col`` within the release.

    ``attrs`` is a list of concept columns, or a mapping from concept column to output name.
    Unknown and NULL ids keep their rows, with NULL attributes.  The concept side is pruned to
    the key and the needed columns.
    """
    names = dict(attrs) if isinstance(attrs, dict) else {a: a for a in attrs}
    right = concept.select(
        F.col(DB),
        F.col("concept_id").alias(id_col),
        *[F.col(src).alias(dst) for src, dst in names.items()],
    )
    return df.join(right, [DB, id_col], "left")


def add_sex(df: DataFrame, person: DataFrame, id_col: str = "person_id") -> DataFrame:
    """Add ``sex`` by person id within the release (left join; repeated person rows multiply).

    A row without a person keeps ``sex`` NULL.
    """
    right = person.select(F.col(DB), F.col("person_id").alias(id_col), sex_label().alias("sex"))
    return df.join(right, [DB, id_col], "left")


def vocabulary_counts(
    df: DataFrame, concept: DataFrame, id_col: str, count: str = "n_total_voc"
) -> DataFrame:
    """Rows per vocabulary of the concept in ``id_col``; unknown or NULL ids give vocabulary NULL.

    Rows are counted per concept id first, so the lookup joins one row per distinct id.
    """
    per_id = df.groupBy(DB, id_col).agg(F.count(F.lit(1)).alias("__n"))
    named = add_concept(per_id, concept, id_col, ("vocabulary_id",))
    return named.groupBy(DB, "vocabulary_id").agg(F.sum("__n").cast("bigint").alias(count))
