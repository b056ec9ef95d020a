"""Plain-SQL statements of what many jobs return, for cross-checking them on another engine.

Each ``<job>.sql`` states one job's result over the lake tables registered as views under their
own names (raw columns, release label in ``cdm_release``).  Comparisons state the two latest
releases.  They are written for DuckDB and are used by the test-suite; the jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
