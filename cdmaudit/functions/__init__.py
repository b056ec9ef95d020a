"""Column expressions shared by the jobs; all built-in Spark functions, so they stay in codegen."""

from cdmaudit.functions.columns import (
    masked,
    month_start,
    null_guarded,
    pct_text,
    sex_label,
    share_label,
    value_class,
)

__all__ = [
    "masked",
    "month_start",
    "null_guarded",
    "pct_text",
    "sex_label",
    "share_label",
    "value_class",
]
