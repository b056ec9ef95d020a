"""Counting operators: masks, record and subject counts, yearly counts, value classes, nulls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmaudit.functions.columns import masked, value_class
from cdmaudit.schemas import DB


def suppress_small_counts(df: DataFrame, cols: Iterable[str], min_count: int = 5) -> DataFrame:
    """Set each count in ``cols`` to NULL when it is below ``min_count``; every row is kept.

    Columns are masked independently.  Masking is idempotent and is applied as the last
    projection of a result, so raw small counts never leave the plan.
    """
    return df.withColumns({c: masked(c, min_count) for c in cols})


def record_subject_counts(
    df: DataFrame,
    by: Sequence[str] = (DB,),
    person_col: str = "person_id",
    approximate: bool = False,
    lg_config_k: int = 14,
) -> DataFrame:
    """Rows (``n_rec``) and distinct non-NULL persons (``n_sub``) per key.

    The exact distinct count is planned by Spark as a two-level aggregation keyed on
    (key, person), so a hot key is spread over many tasks before the final merge.  With
    ``approximate`` the person count is a mergeable HLL sketch estimate (2^lg_config_k buckets,
    about 0.8% standard error at the default), built map-side with no shuffle on persons; small
    groups stay in the sketch's exact list mode, so they are not undercounted by collisions.
    """
    if approximate:
        n_sub = F.hll_sketch_estimate(F.hll_sketch_agg(person_col, lg_config_k)).cast("double")
    else:
        n_sub = F.count_distinct(F.col(person_col))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rec"), n_sub.alias("n_sub"))


def yearly_counts(
    df: DataFrame, date_col: str, by: Sequence[str] = (DB,), name: str = "year", count: str = "n"
) -> DataFrame:
    """Rows per key and calendar year of ``date_col``; NULL dates form their own group."""
    return df.groupBy(*by, F.year(date_col).cast("int").alias(name)).agg(
        F.count(F.lit(1)).alias(count)
    )


def value_completeness(
    df: DataFrame, value_col: str, by: Sequence[str] = (DB,), name: str = "value_class"
) -> DataFrame:
    """Rows per key and value class: NULL (missing), 'zero value', 'non-zero value'."""
    return df.groupBy(*by, value_class(value_col).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def null_profile(
    df: DataFrame, by: Sequence[str] = (DB,), exclude: Iterable[str] = ()
) -> DataFrame:
    """Per key and column: NULL count, row count and the NULL percentage, in one pass.

    One aggregation computes every column's NULL count at once (no query per column), and the
    wide row is then unpivoted to ``variable, n_na``.  Empty strings and NaN are values.
    """
    skip = set(by) | set(exclude)
    cols = [c for c in df.columns if c not in skip]
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n_total"), *aggs)
    long = wide.unpivot([*by, "__n_total"], cols, "variable", "n_na")
    return long.select(
        *by,
        "variable",
        F.col("n_na").cast("bigint").alias("n_na"),
        F.col("__n_total").alias("n_total"),
        (F.try_divide(F.col("n_na").cast("double"), F.col("__n_total")) * 100.0).alias("pct_na"),
    )
