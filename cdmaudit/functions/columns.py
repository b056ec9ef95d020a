"""Column expressions with the profile's conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender concepts of the common data model and the labels the profile reports for them.
MALE_CONCEPT_ID = 8507
FEMALE_CONCEPT_ID = 8532


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sex_label(gender_concept_id: str | Column = "gender_concept_id") -> Column:
    """'Male' for 8507, 'Female' for 8532, the text 'None' for anything else, NULL included."""
    g = _col(gender_concept_id)
    return (
        F.when(g == MALE_CONCEPT_ID, F.lit("Male"))
        .when(g == FEMALE_CONCEPT_ID, F.lit("Female"))
        .otherwise(F.lit("None"))
    )


def value_class(value: str | Column) -> Column:
    """NULL for a missing value, 'zero value' for 0, 'non-zero value' otherwise (negatives too)."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v == 0, F.lit("zero value")).otherwise(
        F.lit("non-zero value")
    )


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a DATE (NULL stays NULL)."""
    return F.trunc(_col(d), "month")


def masked(count: str | Column, min_count: int = 5) -> Column:
    """The count when it is at least ``min_count``; NULL when it is smaller (zero included)."""
    c = _col(count)
    return F.when(c >= F.lit(min_count), c)


def null_guarded(agg: Column, value: str | Column) -> Column:
    """``agg`` over a group, or NULL when any ``value`` in the group is NULL (a masked count).

    This is how an aggregate behaves when missing values are not skipped: one masked cell makes
    the whole sum or mean unknown.
    """
    v = _col(value)
    return F.when(F.count(v) == F.count(F.lit(1)), agg)


def pct_text(part: str | Column, whole: str | Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half-to-even, as text without a trailing '.0' (50, 6.2)."""
    pct = F.bround(F.try_divide(_col(part) * F.lit(100.0), _col(whole)), digits)
    text = F.format_string(f"%.{digits}f", pct)
    return F.when(pct.isNotNull(), F.regexp_replace(text, r"\.0+$", ""))


def share_label(part: str | Column, whole: str | Column) -> Column:
    """'<part> (<pct>%)'; NULL if either input is NULL or the whole is 0."""
    p, w = _col(part), _col(whole)
    return F.when(
        p.isNotNull() & w.isNotNull() & (w != 0),
        F.concat(p.cast("string"), F.lit(" ("), pct_text(p, w), F.lit("%)")),
    )
