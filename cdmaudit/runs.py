"""Runnable jobs: each takes a Spark session and a lake folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Comparisons default to the two
latest releases of the lake (by label order); jobs that store results write into a fresh folder
under the session's shared checkpoint folder unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmaudit.operators import cohorts as K
from cdmaudit.operators.counts import (
    null_profile as _null_profile,
    record_subject_counts as _record_subject_counts,
    suppress_small_counts as _suppress_small_counts,
    value_completeness as _value_completeness,
    yearly_counts as _yearly_counts,
)
from cdmaudit.operators.intervals import interval_endpoint_counts as _interval_endpoint_counts
from cdmaudit.operators.intervals import observation_eras as _observation_eras
from cdmaudit.operators.intervals import person_periods as _person_periods
from cdmaudit.operators.lookup import add_concept as _add_concept
from cdmaudit.operators.lookup import add_sex as _add_sex
from cdmaudit.operators.lookup import vocabulary_counts as _vocabulary_counts
from cdmaudit.plans import audit as A
from cdmaudit.plans import compare as C
from cdmaudit.plans import explain as E
from cdmaudit.plans import jobs as J
from cdmaudit.plans import profile as P
from cdmaudit.schemas import CLINICAL_TABLES, DB, TABLE_COLUMNS, VOCABULARY_TABLES
from cdmaudit.session import work_dir
from cdmaudit.sources import fs, store
from cdmaudit.sources.jdbc import JdbcLake, copy_tables
from cdmaudit.sources.lake import Lake
from cdmaudit.streaming import measurement_counts as S

MIN_COUNT = P.MIN_COUNT


def latest_two(lake: Lake) -> tuple[str, str]:
    """The previous and the latest release labels of the lake."""
    labels = lake.release_labels()
    if len(labels) < 2:
        raise ValueError(f"need two releases to compare, found {labels}")
    return labels[-2], labels[-1]


def _pair(lake: Lake, old: str | None, new: str | None) -> tuple[str, str]:
    if old and new:
        return old, new
    o, n = latest_two(lake)
    return old or o, new or n


# --- sources ----------------------------------------------------------------------------------


def table_release_counts(lake, names) -> DataFrame:
    """Rows and distinct non-NULL persons of each named table per release, as one union."""
    parts = []
    for name in names:
        t = lake.table(name)
        persons = F.count_distinct("person_id") if "person_id" in TABLE_COLUMNS[name] else F.lit(None)
        parts.append(
            t.groupBy(DB).agg(F.count(F.lit(1)).alias("n_rows"), persons.cast("bigint").alias("n_persons"))
            .select(F.lit(name).alias("table_name"), DB, "n_rows", "n_persons")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def open_release(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and distinct persons of every table and release, read with declared types."""
    return table_release_counts(Lake(spark, lake_dir), CLINICAL_TABLES + VOCABULARY_TABLES)


def open_release_jdbc(
    spark: SparkSession,
    connections: dict[str, str],
    properties: dict[str, str] | None = None,
    tables: tuple[str, ...] = ("person", "measurement"),
    schema: str | None = None,
    rows_per_slice: int = 1_000_000,
) -> DataFrame:
    """``open_release`` over releases held in SQL databases, one JDBC URL per release label.

    Fact tables are read in parallel person_id slices; the counts equal those of the same rows
    read from files.
    """
    lake = JdbcLake(spark, connections, properties, schema=schema, rows_per_slice=rows_per_slice)
    return table_release_counts(lake, tables)


def optional_table(spark: SparkSession, lake_dir: str, name: str | None = "pregnancy_episode") -> DataFrame:
    present = P.optional_table_present(Lake(spark, lake_dir), name)
    return spark.createDataFrame([(name, present)], "table_name STRING, present BOOLEAN")


def write_profile(spark: SparkSession, lake_dir: str, root: str | None = None) -> DataFrame:
    """Store observation_source_values of every release and return it read back."""
    lake = Lake(spark, lake_dir)
    root = root or work_dir(spark, "store")
    result = P.observation_source_values(lake)
    labels = lake.release_labels()
    for label in labels:
        store.write_result(result.where(F.col(DB) == label).drop(DB), store.result_path(root, label, "observation_source_values"))
    parts = [store.read_profile(spark, root, label)["observation_source_values"] for label in labels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_release(spark: SparkSession, lake_dir: str, root: str | None = None, min_count: int = MIN_COUNT) -> DataFrame:
    return J.profile_release(Lake(spark, lake_dir), root or work_dir(spark, "profile"), min_count)


def profile_release_jdbc(
    spark: SparkSession,
    connections: dict[str, str],
    properties: dict[str, str] | None = None,
    root: str | None = None,
    min_count: int = MIN_COUNT,
    schema: str | None = None,
    rows_per_slice: int = 1_000_000,
) -> DataFrame:
    """``profile_release`` over releases held in SQL databases, one JDBC URL per release label.

    Each table is read once; the profile is computed from the copy.
    """
    source = JdbcLake(spark, connections, properties, schema=schema, rows_per_slice=rows_per_slice)
    copy = copy_tables(source, work_dir(spark, "copied-tables"))
    return J.profile_release(copy, root or work_dir(spark, "profile"), min_count)


def refresh_profile(spark: SparkSession, lake_dir: str, root: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Recompute the results stored under ``root`` whose tables or mask changed; reuse the rest."""
    return J.refresh_profile(Lake(spark, lake_dir), root, min_count)


def read_profile(spark: SparkSession, lake_dir: str, root: str | None = None) -> DataFrame:
    """Profile the lake into a store (unless given one), then load each release's results."""
    lake = Lake(spark, lake_dir)
    if root is None:
        root = work_dir(spark, "profile")
        J.profile_release(lake, root)
    rows = []
    for label in lake.release_labels():
        for name, df in store.read_profile(spark, root, label).items():
            rows.append((label, name, df.count()))
    return spark.createDataFrame(rows, "db STRING, result STRING, n_rows BIGINT")


def ensure_profile(
    spark: SparkSession, lake_dir: str, root: str | None = None, release: str | None = None, min_count: int = MIN_COUNT
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    root = root or work_dir(spark, "profile")
    labels = [release] if release else lake.release_labels()
    out = None
    for label in labels:
        part = J.ensure_profile(lake, root, label, min_count)
        out = part if out is None else out.unionByName(part)
    return out


def compare_releases(
    spark: SparkSession, lake_dir: str, root: str | None = None, old: str | None = None, new: str | None = None
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    old, new = _pair(lake, old, new)
    if root is None:
        root = work_dir(spark, "profile")
        J.profile_release(lake.only(old, new), root)
    return J.compare_releases(spark, root, old, new)


def release_report(
    spark: SparkSession, lake_dir: str, root: str | None = None, old: str | None = None, new: str | None = None
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    old, new = _pair(lake, old, new)
    return J.release_report(lake, root or work_dir(spark, "report"), old, new)


def materialize_cohorts(
    spark: SparkSession, lake_dir: str, root: str | None = None, prefix: str = "cdmaudit_", reuse: bool = False
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return store.materialize(P.concept_cohorts(lake), root or work_dir(spark, "work"), "concept_cohorts", prefix, reuse)


def stream_measurement_counts(spark: SparkSession, lake_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the lake's measurement files into per-concept counts (resumable via ``state_dir``)."""
    state = state_dir or work_dir(spark, "stream")
    # A table in one file is streamed from the lake's folder, by its exact name.
    file = "measurement.parquet"
    folder = fs.is_dir(spark, fs.join(lake_dir, file))
    source, glob = (fs.join(lake_dir, file), None) if folder else (lake_dir, file)
    return S.stream_measurement_counts(spark, source, fs.join(state, "checkpoint"), fs.join(state, "changes"), glob)


# --- reusable operators on lake tables --------------------------------------------------------


def suppress_small_counts(spark: SparkSession, lake_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    m = Lake(spark, lake_dir).table("measurement")
    counts = m.groupBy(DB, "measurement_concept_id").agg(F.count(F.lit(1)).alias("n"))
    return _suppress_small_counts(counts, ["n"], min_count)


def add_sex(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    periods = lake.table("observation_period").select(DB, "observation_period_id", "person_id")
    return _add_sex(periods, lake.table("person")).select(DB, "observation_period_id", "person_id", "sex")


def person_periods(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return _person_periods(lake.table("person"), lake.table("observation_period"))


def observation_eras(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _observation_eras(Lake(spark, lake_dir).table("observation_period"))


def record_subject_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _record_subject_counts(Lake(spark, lake_dir).table("drug_exposure"), (DB, "drug_type_concept_id"))


def null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _null_profile(Lake(spark, lake_dir).table("drug_exposure"))


def add_concept(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    counts = lake.table("procedure_occurrence").groupBy(DB, "procedure_concept_id").agg(F.count(F.lit(1)).alias("n"))
    return _add_concept(counts, lake.table("concept"), "procedure_concept_id", ("concept_name", "vocabulary_id"))


def interval_endpoint_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    visits = Lake(spark, lake_dir).table("visit_occurrence")
    return _interval_endpoint_counts(visits, "visit_start_date", "visit_end_date")


def value_completeness(spark: SparkSession, lake_dir: str) -> DataFrame:
    m = Lake(spark, lake_dir).table("measurement")
    return _value_completeness(m, "value_as_number", (DB, "measurement_type_concept_id"))


def vocabulary_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return _vocabulary_counts(lake.table("drug_exposure"), lake.table("concept"), "drug_concept_id")


def yearly_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    c = Lake(spark, lake_dir).table("condition_occurrence")
    return _yearly_counts(c, "condition_start_date", (DB, "condition_type_concept_id"))


# --- the release profile ----------------------------------------------------------------------


def cdm_snapshot(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.cdm_snapshot(Lake(spark, lake_dir))


def birth(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.birth(Lake(spark, lake_dir))


def birth_persons(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.birth(Lake(spark, lake_dir), unit="person")


def observation_period_months(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.observation_period_months(Lake(spark, lake_dir))


def observation_period_months_full(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.observation_period_months(Lake(spark, lake_dir), how="full")


def death_by_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.death_by_year(Lake(spark, lake_dir))


def table_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.table_counts(Lake(spark, lake_dir))


def table_counts_literal(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.table_counts(Lake(spark, lake_dir), literal=True)


def fact_relationship(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.fact_relationship(Lake(spark, lake_dir))


def pregnancies(spark: SparkSession, lake_dir: str, table: str = "pregnancy_episode") -> DataFrame:
    return P.pregnancies(Lake(spark, lake_dir), table)


def source_to_concept_copy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.source_to_concept_copy(Lake(spark, lake_dir))


def procedures_by_vocabulary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.procedures_by_vocabulary(Lake(spark, lake_dir))


def conditions_source_vocabularies(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.conditions_source_vocabularies(Lake(spark, lake_dir))


def observation_source_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.observation_source_values(Lake(spark, lake_dir))


def observation_source_values_literal(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.observation_source_values(Lake(spark, lake_dir), literal=True)


def obs_nationality(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.obs_nationality(Lake(spark, lake_dir))


def obs_nationality_persons(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.obs_nationality(Lake(spark, lake_dir), unit="person")


def measurements_concepts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.measurements_concepts(Lake(spark, lake_dir))


def approx_measurement_subjects(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.measurements_concepts(Lake(spark, lake_dir), min_count=None, approximate=True)


def visits_by_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.visits_by_year(Lake(spark, lake_dir))


def drug_exposure_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.drug_exposure_summary(Lake(spark, lake_dir))


def drug_quantity(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.drug_quantity(Lake(spark, lake_dir))


def drug_days_supply(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.drug_days_supply(Lake(spark, lake_dir))


def drug_source_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.drug_source_values(Lake(spark, lake_dir))


def drug_source_values_id0_n(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.drug_source_values_id0_n(Lake(spark, lake_dir))


def drugs_id_n(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.drugs_id_n(Lake(spark, lake_dir))


def table_cols_na(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.table_cols_na(Lake(spark, lake_dir))


# --- vocabulary hierarchy and cohorts ---------------------------------------------------------


def concept_descendants(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.descendants(Lake(spark, lake_dir))


def code_lists(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return K.code_lists(lake.table("concept"), lake.table("concept_relationship"), P.descendants(lake))


def select_concept_sets(spark: SparkSession, lake_dir: str) -> DataFrame:
    return K.select_concept_sets(code_lists(spark, lake_dir))


def concept_cohorts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.concept_cohorts(Lake(spark, lake_dir))


def defined_cohorts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.defined_cohorts(Lake(spark, lake_dir))


def criteria_cohorts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.criteria_cohorts(Lake(spark, lake_dir))


def add_cohort_name(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.named_defined_cohorts(Lake(spark, lake_dir))


def cancer_sex(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.cancer_sex(Lake(spark, lake_dir))


def conditions_medications(spark: SparkSession, lake_dir: str) -> DataFrame:
    return P.conditions_medications(Lake(spark, lake_dir))


# --- comparisons of the two latest releases ---------------------------------------------------


def stack_releases(spark: SparkSession, lake_dir: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """measurements_concepts profiled for each release on its own, then stacked."""
    lake = Lake(spark, lake_dir)
    old, new = _pair(lake, old, new)
    return C.stack_releases(P.measurements_concepts(lake.only(old)), P.measurements_concepts(lake.only(new)))


def _compared(spark: SparkSession, lake_dir: str, old: str | None, new: str | None):
    lake = Lake(spark, lake_dir)
    old, new = _pair(lake, old, new)
    return lake.only(old, new), old, new


def compare_snapshots(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.compare_snapshots(P.cdm_snapshot(lake), old, new)


def compare_distribution(spark, lake_dir, result: str = "table_counts", old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    profile = P.ReleaseProfile(lake)
    return C.compare_distribution(profile.result(result), old, new)


def compare_endpoints(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.compare_endpoints(P.observation_period_months(lake), old, new)


def trim_boundary_endpoints(spark, lake_dir, old=None, new=None) -> DataFrame:
    return C.trim_boundary_endpoints(compare_endpoints(spark, lake_dir, old, new))


def visit_trend(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.visit_trend(P.visits_by_year(lake.only(new)), new)


def mean_visits_per_year(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.mean_visits_per_year(P.visits_by_year(lake), old, new)


def diff_measurements(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.diff_measurements(P.measurements_concepts(lake), old, new)


def diff_measurements_literal(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.diff_measurements(P.measurements_concepts(lake), old, new, literal=True)


def diff_observation_sources(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.diff_observation_sources(P.observation_source_values(lake), old, new)


def diff_observation_sources_by_concept(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.diff_observation_sources(
        P.observation_source_values(lake), old, new, keys=("observation_source_value", "obs_concept_id")
    )


def compare_nationality(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.compare_nationality(P.obs_nationality(lake), old, new)


def compare_nationality_literal(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.compare_nationality(P.obs_nationality(lake), old, new, literal=True)


def compare_drug_quantity(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.compare_drug_quantity(P.drug_quantity(lake), old, new)


def unmapped_source_share(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.unmapped_source_share(P.drug_source_values(lake), old, new)


def _record_share(spark, lake_dir, old, new, skip_masked: bool) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    summary = P.drug_exposure_summary(lake)
    return C.unmapped_record_share(
        P.drug_source_values_id0_n(lake, summary=summary), P.drugs_id_n(lake, summary=summary), old, new, skip_masked
    )


def unmapped_record_share(spark, lake_dir, old=None, new=None) -> DataFrame:
    return _record_share(spark, lake_dir, old, new, skip_masked=False)


def unmapped_record_share_skip_masked(spark, lake_dir, old=None, new=None) -> DataFrame:
    return _record_share(spark, lake_dir, old, new, skip_masked=True)


def cohort_trend_panels(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.cohort_trend_panels(P.conditions_medications(lake), old, new)


def diff_source_map(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.diff_source_map(P.source_to_concept_copy(lake), old, new)


def diff_source_map_literal(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.diff_source_map(P.source_to_concept_copy(lake), old, new, literal=True)


def diff_source_map_unmatched(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.diff_source_map(P.source_to_concept_copy(lake), old, new, unmatched=True)


def compare_pregnancies(spark, lake_dir, table: str | None = "pregnancy_register", old=None, new=None) -> DataFrame:
    """Monthly pregnancy starts and ends of both releases, from the site's own extension table."""
    lake, old, new = _compared(spark, lake_dir, old, new)
    return C.compare_endpoints(P.pregnancies(lake, table), old, new, "pregnancy_date")


# --- what explains a comparison ---------------------------------------------------------------


def describe_releases(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.describe_releases(Lake(spark, lake_dir))


def event_date_checks(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.event_date_checks(Lake(spark, lake_dir))


def diff_table_counts(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return A.diff_table_counts(P.table_counts(lake), old, new)


def diff_drug_unmapped_sources(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return A.diff_drug_unmapped_sources(P.drug_source_values_id0_n(lake), old, new, MIN_COUNT)


def diff_vocabulary(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return A.diff_vocabulary(lake, old, new)


def reconcile_records(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return A.reconcile_records(lake, old, new)


def concept_moves(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return E.concept_moves(lake, old, new, MIN_COUNT)


def concept_use_checks(spark: SparkSession, lake_dir: str) -> DataFrame:
    return E.concept_use_checks(Lake(spark, lake_dir))


def mapping_checks(spark: SparkSession, lake_dir: str) -> DataFrame:
    return E.mapping_checks(Lake(spark, lake_dir))


def value_shifts(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return E.value_shifts(lake, old, new, MIN_COUNT)


def lost_subjects(spark, lake_dir, root: str | None = None, old=None, new=None) -> DataFrame:
    """Persons lost and gained per measurement concept, from summaries stored under ``root``."""
    lake, old, new = _compared(spark, lake_dir, old, new)
    root = root or work_dir(spark, "subjects")
    for label in (old, new):
        E.store_measurement_subjects(lake, root, label)
    return E.lost_subjects(spark, root, old, new)


def renamed_source_codes(spark, lake_dir, old=None, new=None) -> DataFrame:
    lake, old, new = _compared(spark, lake_dir, old, new)
    return E.renamed_source_codes(lake.table("source_to_concept_map"), old, new)


def release_issues(spark, lake_dir, root: str | None = None, old=None, new=None) -> DataFrame:
    """Everything that the comparisons flag, stored as one table under ``root`` and read back."""
    issues = A.release_issues(
        diff_table_counts(spark, lake_dir, old, new),
        diff_measurements(spark, lake_dir, old, new),
        diff_observation_sources(spark, lake_dir, old, new),
        diff_drug_unmapped_sources(spark, lake_dir, old, new),
        diff_source_map(spark, lake_dir, old, new),
    )
    path = fs.join(root or work_dir(spark, "issues"), "release_issues")
    issues.write.mode("overwrite").parquet(path)
    return spark.read.schema(issues.schema).parquet(path)
