"""Jobs that store and reuse profiles, and compare two stored profiles.

The driver only orchestrates here: it lists folders and starts one Spark write per result.
Every result is computed, filtered and written by executors; what returns to the driver is one
small row per written result (its name and row count).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmaudit.plans import compare as C
from cdmaudit.plans.profile import MIN_COUNT, UNMASKED_RESULTS, ReleaseInfo, ReleaseProfile
from cdmaudit.schemas import DB, RESULT_SCHEMAS
from cdmaudit.sources import fs, store
from cdmaudit.sources.lake import Lake

COMPARISONS_FOLDER = "comparisons"
T = TypeVar("T")

# Profile results shown side by side by compare_distribution.
DISTRIBUTIONS = (
    "birth",
    "death_by_year",
    "fact_relationship",
    "table_counts",
    "procedures_by_vocabulary",
    "drug_days_supply",
    "cancer_sex",
)


def run_together(spark: SparkSession, names: Iterable[str], work: Callable[[str], T], at_once: int) -> dict[str, T]:
    """Run ``work`` for every name, some at a time, each in a scheduler pool of its own name.

    Small results then fill the gaps that large ones leave on the cluster.  If some fail, the others are
    finished first; the error names all that failed.
    """

    def run(name: str) -> T:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return work(name)

    with ThreadPoolExecutor(max(1, at_once)) as threads:
        running = {name: threads.submit(inheritable_thread_target(spark)(run), name) for name in names}
    failed = {name: job.exception() for name, job in running.items() if job.exception()}
    if failed:
        causes = "; ".join(f"{name}: {str(error).splitlines()[0] if str(error) else type(error).__name__}" for name, error in failed.items())
        raise RuntimeError(f"{len(failed)} of {len(running)} results failed: {causes}") from next(iter(failed.values()))
    return {name: job.result() for name, job in running.items()}


def update_profile(
    lake: Lake,
    root: str,
    labels: Sequence[str] | None = None,
    min_count: int = MIN_COUNT,
    extras: bool = False,
    info: Mapping[str, ReleaseInfo] | None = None,
    snapshot_date: dt.date | None = None,
    file_format: str = "csv",
    reuse: bool = True,
    compare_inputs: bool = False,
    at_once: int = 4,
) -> DataFrame:
    """Store each profile result of the given releases under ``<root>/<db>/<result>``.

    With ``reuse``, a result stays as it is if it was stored completely and masked with the same
    ``min_count``.  With ``compare_inputs`` as well, only if the rows of its tables haven't changed since:
    each table is read once for a checksum, and the checksums are noted beside the results.  A result
    without a note of its mask is computed again.

    A result is computed once for all releases that need it and kept while their parts are written.
    ``at_once`` results are computed at the same time.  Returns (db, result, n_rows, status) with status
    'computed' or 'reused'.
    """
    spark = lake.spark
    labels = list(labels) if labels is not None else lake.release_labels()
    profile = ReleaseProfile(lake.only(*labels), min_count, info, snapshot_date, extras=extras)
    names = profile.names()
    sums = {}
    if compare_inputs:
        sums = store.table_checksums(profile.lake, sorted({table for name in names for table in profile.tables_of(name)}))

    def origin(label: str, name: str) -> dict:
        found: dict = {"min_count": None if name in UNMASKED_RESULTS else min_count}
        if name == "cdm_snapshot" and info and label in info:
            found["info"] = str(info[label])
        if compare_inputs:
            found["tables"] = {table: sums.get((table, label)) for table in profile.tables_of(name)}
        return found

    def stored_rows(label: str, name: str) -> int | None:
        """Rows of the stored result if it can stay."""
        path = store.result_path(root, label, name)
        if not (reuse and store.is_complete(spark, path)):
            return None
        noted, expected = store.read_origin(spark, path), origin(label, name)
        if any(noted.get(key) != value for key, value in expected.items()):
            return None
        if "n_rows" in noted:
            return noted["n_rows"]
        return store.read_result(spark, path, RESULT_SCHEMAS[name], file_format).count()

    def update(name: str) -> list[tuple[str, str, int, str]]:
        kept = {label: stored_rows(label, name) for label in labels}
        stale = [label for label, n_rows in kept.items() if n_rows is None]
        if stale:
            result = profile.result(name).where(F.col(DB).isin(stale)).persist(StorageLevel.MEMORY_AND_DISK)
            # One small job counts every release's rows of the kept result (one row per release).
            counts = {row[0]: row[1] for row in result.groupBy(DB).count().collect()}
            for label in stale:
                path = store.result_path(root, label, name)
                store.write_result(result.where(F.col(DB) == label).drop(DB), path, file_format)
                store.write_origin(spark, path, origin(label, name) | {"n_rows": counts.get(label, 0)})
            result.unpersist()
            kept |= {label: counts.get(label, 0) for label in stale}
        return [(label, name, kept[label], "computed" if label in stale else "reused") for label in labels]

    try:
        done = run_together(spark, names, update, at_once)
    finally:
        profile.release_shared()
    rows = [row for found in done.values() for row in found]
    return spark.createDataFrame(rows, "db STRING, result STRING, n_rows BIGINT, status STRING")


def profile_release(
    lake: Lake,
    root: str,
    min_count: int = MIN_COUNT,
    extras: bool = False,
    info: Mapping[str, ReleaseInfo] | None = None,
    snapshot_date: dt.date | None = None,
    file_format: str = "csv",
    at_once: int = 4,
) -> DataFrame:
    """Profile every release of the lake afresh; see ``update_profile``.  Returns (db, result, n_rows)."""
    return update_profile(
        lake, root, None, min_count, extras, info, snapshot_date, file_format, reuse=False, at_once=at_once
    ).drop("status")


def ensure_profile(
    lake: Lake,
    root: str,
    label: str,
    min_count: int = MIN_COUNT,
    extras: bool = False,
    info: Mapping[str, ReleaseInfo] | None = None,
    snapshot_date: dt.date | None = None,
    file_format: str = "csv",
    at_once: int = 4,
) -> DataFrame:
    """Profile one release only where its stored results are missing, incomplete or masked otherwise.

    A stopped run resumes with the results it had not finished, and an old release stays comparable
    when its tables are gone.  Returns (db, result, n_rows, status); see ``update_profile``.
    """
    return update_profile(lake, root, [label], min_count, extras, info, snapshot_date, file_format, at_once=at_once)


def refresh_profile(
    lake: Lake, root: str, min_count: int = MIN_COUNT, extras: bool = False, file_format: str = "csv", at_once: int = 4
) -> DataFrame:
    """Bring the stored profiles of all releases up to date with their tables; see ``update_profile``."""
    return update_profile(lake, root, None, min_count, extras, file_format=file_format, compare_inputs=True, at_once=at_once)


def comparisons(old_profile: Mapping[str, DataFrame], new_profile: Mapping[str, DataFrame], old: str, new: str) -> dict[str, DataFrame]:
    """Every comparison whose inputs exist: stacking ones use whichever release has the result,
    diffs need both releases."""

    def stacked(name: str) -> DataFrame | None:
        parts = [p[name] for p in (old_profile, new_profile) if name in p]
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else C.stack_releases(parts[0], parts[1])

    def both(name: str) -> DataFrame | None:
        if name in old_profile and name in new_profile:
            return C.stack_releases(old_profile[name], new_profile[name])
        return None

    out: dict[str, DataFrame] = {}
    if (s := stacked("cdm_snapshot")) is not None:
        out["compare_snapshots"] = C.compare_snapshots(s, old, new)
    for name in DISTRIBUTIONS:
        if (s := stacked(name)) is not None:
            out[f"compare_distribution:{name}"] = C.compare_distribution(s, old, new)
    if (s := stacked("observation_period_months")) is not None:
        out["compare_endpoints"] = C.compare_endpoints(s, old, new)
        out["trim_boundary_endpoints"] = C.trim_boundary_endpoints(out["compare_endpoints"])
    if "visits_by_year" in new_profile:
        out["visit_trend"] = C.visit_trend(new_profile["visits_by_year"], new)
    if (s := stacked("visits_by_year")) is not None:
        out["mean_visits_per_year"] = C.mean_visits_per_year(s, old, new)
    if (b := both("measurements_concepts")) is not None:
        out["diff_measurements"] = C.diff_measurements(b, old, new)
    if (b := both("observation_source_values")) is not None:
        out["diff_observation_sources"] = C.diff_observation_sources(b, old, new)
    if (b := both("obs_nationality")) is not None:
        out["compare_nationality"] = C.compare_nationality(b, old, new)
    if (s := stacked("drug_quantity")) is not None:
        out["compare_drug_quantity"] = C.compare_drug_quantity(s, old, new)
    if (s := stacked("drug_source_values")) is not None:
        out["unmapped_source_share"] = C.unmapped_source_share(s, old, new)
    s0, s1 = stacked("drug_source_values_id0_n"), stacked("drugs_id_n")
    if s0 is not None and s1 is not None:
        out["unmapped_record_share"] = C.unmapped_record_share(s0, s1, old, new)
    if (s := stacked("conditions_medications")) is not None:
        out["cohort_trend_panels"] = C.cohort_trend_panels(s, old, new)
    if (b := both("source_to_concept_copy")) is not None:
        out["diff_source_map"] = C.diff_source_map(b, old, new)
    return out


def compare_releases(
    spark: SparkSession, root: str, old: str, new: str, file_format: str = "csv", at_once: int = 4
) -> DataFrame:
    """Compare the stored profiles of two releases and write each comparison under
    ``<root>/comparisons/<name>``.  Results are listed when this runs, after any profiling.
    Returns (comparison, n_rows)."""
    old_profile = store.read_profile(spark, root, old, file_format=file_format)
    new_profile = store.read_profile(spark, root, new, file_format=file_format)
    found = comparisons(old_profile, new_profile, old, new)

    def write(name: str) -> int:
        path = fs.join(root, COMPARISONS_FOLDER, name.replace(":", "-"))
        store.write_result(found[name], path, file_format)
        if file_format == "csv":
            return spark.read.options(**store.CSV_READ_OPTIONS).schema(found[name].schema).csv(path).count()
        return spark.read.format(file_format).load(path).count()

    return spark.createDataFrame(list(run_together(spark, found, write, at_once).items()), "comparison STRING, n_rows BIGINT")


def release_report(
    lake: Lake, root: str, old: str, new: str, min_count: int = MIN_COUNT, file_format: str = "csv"
) -> DataFrame:
    """Profile both releases where results are missing, then compare and store the comparisons.

    Safe to rerun after a stop: finished profile results are reused, unfinished ones redone.
    """
    update_profile(lake, root, [old, new], min_count, file_format=file_format)
    return compare_releases(lake.spark, root, old, new, file_format)
