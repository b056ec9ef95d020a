"""Quality profiling and release comparison for clinical data lakes in a common data model.

A lake holds one or more releases of the same database side by side; every table carries the
release label in ``cdm_release``.  The package profiles every release into small, masked result
tables (demographics, record counts, trends, completeness, vocabulary mapping, cohorts) and
compares the profiles of two releases to show what was added, removed, changed or reduced.
All work runs as Spark DataFrame plans: releases are a grouping key, never a driver-side loop.
"""

from cdmaudit.sources.lake import Lake

__all__ = ["Lake"]
