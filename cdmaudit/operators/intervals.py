"""Person periods, continuous observation eras and monthly interval endpoint counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmaudit.functions.columns import month_start, sex_label
from cdmaudit.schemas import DB


def person_periods(person: DataFrame, observation_period: DataFrame) -> DataFrame:
    """Each person with birth year and sex, left-joined to their observation periods.

    Period dates are floored to the first day of the month.  A person without a period keeps one
    row with NULL dates; repeated rows on either side multiply, as in any join.
    """
    p = person.select(DB, "person_id", "year_of_birth", sex_label().alias("sex"))
    op = observation_period.select(
        DB,
        "person_id",
        month_start("observation_period_start_date").alias("observation_period_start_date"),
        month_start("observation_period_end_date").alias("observation_period_end_date"),
    )
    return p.join(op, [DB, "person_id"], "left")


def observation_eras(observation_period: DataFrame) -> DataFrame:
    """Each person's observation periods, merged where they overlap or one follows the other by a day.

    Periods without an end, or with an end before their start, are left out.  Repeated rows change
    nothing.  Returns ``db``, ``person_id``, ``era_start_date``, ``era_end_date`` and ``n_periods``.
    """
    start, end = F.col("observation_period_start_date"), F.col("observation_period_end_date")
    by_start = Window.partitionBy(DB, "person_id").orderBy(start, end)
    # An era begins where no earlier period reaches the day before.
    reached = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.datediff(start, reached) <= 1, 0).otherwise(1)
    return (
        observation_period.where(end >= start)
        .withColumn("begins", begins)
        .withColumn("era", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(DB, "person_id", "era")
        .agg(
            F.min(start).alias("era_start_date"),
            F.max(end).alias("era_end_date"),
            F.count_distinct("observation_period_id").alias("n_periods"),
        )
        .drop("era")
    )


def interval_endpoint_counts(
    df: DataFrame,
    start: str,
    end: str,
    by: Sequence[str] = (DB,),
    how: str = "left",
    month: str = "month",
) -> DataFrame:
    """Intervals starting (``n_start``) and ending (``n_end``) in each calendar month.

    One scan: each interval contributes its two endpoint months, and a single aggregation counts
    both kinds per month.  ``how="left"`` keeps months in which some interval starts (``n_end``
    NULL where none ends); ``how="full"`` keeps every month with a start or an end, a zero count
    shown as NULL.  NULL end dates are never counted; NULL start dates form a row with a NULL
    month and a NULL ``n_end``.
    """
    if how not in ("left", "full"):
        raise ValueError("how must be 'left' or 'full'")
    endpoints = df.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("is_start"), month_start(start).alias(month)),
                F.struct(F.lit(False).alias("is_start"), month_start(end).alias(month)),
            )
        ),
    )
    counts = endpoints.groupBy(*by, month).agg(
        F.count_if(F.col("is_start")).alias("n_start"),
        F.count_if(~F.col("is_start") & F.col(month).isNotNull()).alias("n_end"),
    )
    if how == "left":
        kept = counts.where(F.col("n_start") > 0)
    else:
        kept = counts.where((F.col("n_start") > 0) | (F.col("n_end") > 0))
        kept = kept.withColumn("n_start", F.when(F.col("n_start") > 0, F.col("n_start")))
    return kept.withColumn("n_end", F.when(F.col("n_end") > 0, F.col("n_end")))
