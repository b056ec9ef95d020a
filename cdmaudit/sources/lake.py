"""Open the releases of a lake with declared column types.

A lake is a folder (or catalog database) of tables; each table holds every release, told apart
by ``cdm_release``.  ``Lake.table`` returns one table with the release label renamed to ``db``,
required columns cast to their declared types and every other column untouched, so Catalyst can
still prune unused columns and push filters (including a release filter) into the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cdmaudit.schemas import DB, RELEASE_COLUMN, TABLE_COLUMNS
from cdmaudit.sources import fs


def release_order(label: str) -> list[tuple[int, int, str]]:
    """Sort key that compares the numbers in a label as numbers: 2024.9 comes before 2024.10."""
    return [(0, int(part), "") if part.isdecimal() else (1, 0, part) for part in re.split(r"(\d+)", label)]


class MissingColumnError(ValueError):
    """A table lacks a column that the profiling jobs read."""


def typed(df: DataFrame, name: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Cast the declared columns of table ``name``; fail, naming the table, if one is missing."""
    declared = TABLE_COLUMNS.get(name, {}) if columns is None else columns
    present = set(df.columns)
    missing = [c for c in declared if c not in present]
    if missing:
        raise MissingColumnError(f"table {name} lacks required column(s): {', '.join(missing)}")
    casts = {c: F.col(c).cast(t) for c, t in declared.items()}
    if RELEASE_COLUMN in present:
        casts[RELEASE_COLUMN] = F.col(RELEASE_COLUMN).cast("string")
    out = df.withColumns(casts)
    if RELEASE_COLUMN in present:
        out = out.withColumnRenamed(RELEASE_COLUMN, DB)
    return out


class Lake:
    """The tables of one or more releases.

    ``location`` is a folder holding ``<table>.parquet`` (a file or a folder of files, possibly
    partitioned by ``cdm_release``) or, with ``catalog=True``, a catalog database name.
    ``releases`` restricts every table to those release labels.  ``tables`` holds DataFrames that take
    the place of stored tables, or add to them: an extension table built elsewhere, a corrected table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        releases: Iterable[str] | None = None,
        catalog: bool = False,
        file_format: str = "parquet",
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.releases = tuple(releases) if releases is not None else None
        self.catalog = catalog
        self.file_format = file_format
        self.tables = dict(tables or {})
        self._cache: dict[str, DataFrame] = {}

    def only(self, *releases: str) -> "Lake":
        """The same lake restricted to some releases."""
        return Lake(self.spark, self.location, releases, self.catalog, self.file_format, self.tables)

    def _path(self, name: str) -> str:
        return fs.join(self.location, f"{name}.{self.file_format}")

    def has(self, name: str) -> bool:
        if name in self.tables:
            return True
        if self.catalog:
            return bool(self.spark.catalog.tableExists(f"{self.location}.{name}"))
        return fs.exists(self.spark, self._path(name))

    def raw(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.catalog:
            return self.spark.table(f"{self.location}.{name}")
        path = self._path(name)
        df = self.spark.read.format(self.file_format).load(path)
        if any(entry.startswith(f"{RELEASE_COLUMN}=") for entry in fs.list_names(self.spark, path)):
            # Folder names are text: as a number, release 2025.10 would become 2025.1.
            fields = [StructField(f.name, StringType()) if f.name == RELEASE_COLUMN else f for f in df.schema]
            df = self.spark.read.format(self.file_format).schema(StructType(fields)).load(path)
        return df

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = typed(self.raw(name), name)
            if self.releases is not None and DB in df.columns:
                df = df.where(F.col(DB).isin(list(self.releases)))
            self._cache[name] = df
        return self._cache[name]

    def release_labels(self) -> list[str]:
        """Labels of the releases present (a one-column distinct over the person table)."""
        if self.releases is not None:
            return list(self.releases)
        rows = self.table("person").select(DB).distinct().collect()
        return sorted((r[0] for r in rows if r[0] is not None), key=release_order)
