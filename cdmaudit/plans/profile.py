"""The release profile: small result tables describing every release of a lake.

Every function takes a ``Lake`` and returns one lazy DataFrame covering all its releases, with
the release label in ``db`` as a grouping key: one scan of each table serves every release.
Counts are aggregated before any lookup, and masked results apply the mask as their last step,
so no raw small count is ever stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from threading import RLock

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmaudit.functions.columns import sex_label, value_class
from cdmaudit.operators import cohorts as K
from cdmaudit.operators.counts import (
    null_profile,
    record_subject_counts,
    suppress_small_counts,
    yearly_counts,
)
from cdmaudit.operators.hierarchy import concept_descendants
from cdmaudit.operators.intervals import interval_endpoint_counts, observation_eras, person_periods
from cdmaudit.operators.lookup import add_concept, add_sex, vocabulary_counts
from cdmaudit.schemas import DB, EVENT_TABLES, NULL_PROFILED_TABLES, RESULT_SCHEMAS
from cdmaudit.session import stored
from cdmaudit.sources.lake import Lake

MIN_COUNT = 5
NATIONALITY_CONCEPT_ID = 4087925

# Domains searched for concept-set cohorts: table, concept column, event date column.
COHORT_DOMAINS: tuple[tuple[str, str, str], ...] = (
    ("condition_occurrence", "condition_concept_id", "condition_start_date"),
    ("drug_exposure", "drug_concept_id", "drug_exposure_start_date"),
)


# Event tables whose summary also counts each concept.
COUNTED_CONCEPTS = {"measurement": "measurement_concept_id"}


@dataclass(frozen=True)
class ReleaseInfo:
    """Descriptive values of one release that the data itself does not hold."""

    cdm_name: str | None = None
    cdm_version: str | None = None
    cdm_release_date: dt.date | None = None
    vocabulary_version: str | None = None


def empty_result(lake: Lake, name: str) -> DataFrame:
    return lake.spark.createDataFrame([], f"{DB} STRING, {RESULT_SCHEMAS[name]}")


# --- demographics and time series -------------------------------------------------------------


def cdm_snapshot(
    lake: Lake,
    info: Mapping[str, ReleaseInfo] | None = None,
    snapshot_date: dt.date | None = None,
) -> DataFrame:
    """One row per release: descriptive values, person rows and the latest observation end.

    The descriptive values are those that ``info`` gives for a release, unchanged, and NULL without it.
    ``audit.describe_releases`` reads them from the lake's own metadata tables instead.
    """
    persons = lake.table("person").groupBy(DB).agg(F.count(F.lit(1)).alias("person_count"))
    latest = lake.table("observation_period").groupBy(DB).agg(
        F.max("observation_period_end_date").alias("latest_observation_period_end_date")
    )
    rows = [(k, v.cdm_name, v.cdm_version, v.cdm_release_date, v.vocabulary_version) for k, v in (info or {}).items()]
    given = lake.spark.createDataFrame(
        rows, f"{DB} STRING, cdm_name STRING, cdm_version STRING, cdm_release_date DATE, vocabulary_version STRING"
    )
    snap = F.lit(snapshot_date).cast("date") if snapshot_date else F.current_date()
    return (
        persons.join(latest, DB, "full")
        .join(F.broadcast(given), DB, "left")
        .select(
            DB,
            "cdm_name",
            "cdm_version",
            "cdm_release_date",
            "vocabulary_version",
            "person_count",
            "latest_observation_period_end_date",
            snap.alias("snapshot_date"),
        )
    )


def birth(lake: Lake, min_count: int = MIN_COUNT, unit: str = "row", periods: DataFrame | None = None) -> DataFrame:
    """Person periods by year of birth and sex; ``unit="person"`` counts distinct persons."""
    pp = periods if periods is not None else person_periods(lake.table("person"), lake.table("observation_period"))
    n = F.count(F.lit(1)) if unit == "row" else F.count_distinct("person_id")
    counts = pp.groupBy(DB, "year_of_birth", "sex").agg(n.alias("n"))
    return suppress_small_counts(counts, ["n"], min_count)


def observation_period_months(
    lake: Lake, min_count: int = MIN_COUNT, how: str = "left", periods: DataFrame | None = None
) -> DataFrame:
    """Observation period starts and ends per month over person periods."""
    pp = periods if periods is not None else person_periods(lake.table("person"), lake.table("observation_period"))
    counts = interval_endpoint_counts(
        pp, "observation_period_start_date", "observation_period_end_date", how=how, month="date"
    )
    return suppress_small_counts(counts.select(DB, "date", "n_start", "n_end"), ["n_start", "n_end"], min_count)


def death_by_year(lake: Lake, min_count: int = MIN_COUNT) -> DataFrame:
    counts = yearly_counts(lake.table("death"), "death_date", name="death_date")
    return suppress_small_counts(counts, ["n"], min_count)


def table_summary(lake: Lake, nulls: bool = False) -> DataFrame:
    """Records and distinct persons of each event table, overall and for some tables per concept.

    One scan of a table gives all of its counts.  Returns ``db``, ``table``, ``whole`` (true in the row
    of the whole table), ``concept_id``, ``n_rec``, ``n_sub`` and ``n_na``: with ``nulls``, the number of
    NULLs in each column of a whole table.
    """
    parts = []
    for name in EVENT_TABLES:
        if not lake.has(name):
            continue
        rows = lake.table(name)
        columns = [c for c in rows.columns if c != DB] if nulls and name in NULL_PROFILED_TABLES else []
        n_na = F.create_map(*[x for c in columns for x in (F.lit(c), F.count_if(F.col(f"`{c}`").isNull()))]) if columns else F.lit(None)
        concept = COUNTED_CONCEPTS.get(name)
        sets = [[DB], [DB, concept]] if concept else [[DB]]
        counts = rows.groupingSets(sets, *sets[-1]).agg(
            F.count(F.lit(1)).alias("n_rec"),
            F.count_distinct("person_id").alias("n_sub"),
            n_na.cast("map<string,bigint>").alias("n_na"),
            (F.grouping_id() > 0 if concept else F.lit(True)).alias("whole"),
        )
        concept_id = (F.col(concept) if concept else F.lit(None)).cast("bigint").alias("concept_id")
        parts.append(counts.select(DB, F.lit(name).alias("table"), "whole", concept_id, "n_rec", "n_sub", "n_na"))
    return reduce(DataFrame.unionByName, parts)


def table_counts(lake: Lake, literal: bool = False, summary: DataFrame | None = None) -> DataFrame:
    """Records and distinct persons in each event table; zeros where a table is absent or empty.

    ``literal`` reproduces a subject count that counts one constant: 1 for a table with rows.
    """
    # Releases come from the persons and from the counts themselves; each table is read once.
    found = lake.table("person").select(DB).distinct().withColumns(
        {"n_rec": F.lit(0).cast("bigint"), "n_sub": F.lit(0).cast("bigint"), "table": F.lit(None).cast("string")}
    )
    if summary is not None:
        found = found.unionByName(summary.where("whole").select(DB, "n_rec", "n_sub", "table"))
    else:
        for name in EVENT_TABLES:
            if lake.has(name):
                found = found.unionByName(record_subject_counts(lake.table(name)).withColumn("table", F.lit(name)))

    def of(table: str, count: str):
        return F.sum(F.when(F.col("table") == table, F.col(count)).otherwise(0)).cast("bigint").alias(count)

    per_release = found.groupBy(DB).agg(
        *[F.struct(F.lit(t).alias("table"), of(t, "n_rec"), of(t, "n_sub")).alias(t) for t in EVENT_TABLES]
    )
    out = per_release.select(DB, F.inline(F.array(*EVENT_TABLES)))
    if literal:
        out = out.withColumn("n_sub", F.when(F.col("n_rec") > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    return out


def fact_relationship(lake: Lake, min_count: int = MIN_COUNT) -> DataFrame:
    """Links per relationship concept with its name; empty when the lake has no such table."""
    if not lake.has("fact_relationship"):
        return empty_result(lake, "fact_relationship")
    return relationship_counts(lake.table("fact_relationship"), lake.table("concept"), min_count)


def relationship_counts(links: DataFrame, concept: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Count links per release and relationship concept, then name the concept and mask."""
    counts = links.groupBy(DB, "relationship_concept_id").agg(F.count(F.lit(1)).alias("n"))
    named = add_concept(counts, concept, "relationship_concept_id")
    return suppress_small_counts(named.select(DB, "relationship_concept_id", "concept_name", "n"), ["n"], min_count)


def optional_table_present(lake: Lake, name: str | None, columns=("pregnancy_start_date", "pregnancy_end_date")) -> bool:
    """Whether an optional extension table is configured, exists and has the needed columns."""
    if not name or not lake.has(name):
        return False
    present = set(lake.raw(name).columns)
    return all(c in present for c in columns)


def pregnancies(lake: Lake, table: str | None = "pregnancy_episode", min_count: int = MIN_COUNT) -> DataFrame:
    """Pregnancy episode starts and ends per month; empty when the extension table is absent."""
    if not optional_table_present(lake, table):
        return empty_result(lake, "pregnancies")
    from cdmaudit.sources.lake import typed

    episodes = typed(lake.raw(table), "pregnancy_episode")
    if lake.releases is not None and DB in episodes.columns:
        episodes = episodes.where(F.col(DB).isin(list(lake.releases)))
    return pregnancy_endpoints(episodes, min_count)


def pregnancy_endpoints(episodes: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Monthly episode starts and ends per release (``db``), masked."""
    counts = interval_endpoint_counts(episodes, "pregnancy_start_date", "pregnancy_end_date", month="date")
    return suppress_small_counts(counts.select(DB, "date", "n_start", "n_end"), ["n_start", "n_end"], min_count)


# --- vocabulary and mapping -------------------------------------------------------------------


def source_to_concept_copy(lake: Lake) -> DataFrame:
    """The whole local source-to-concept map of each release, as stored."""
    cols = [c.split(" ")[0] for c in RESULT_SCHEMAS["source_to_concept_copy"].split(", ")]
    return lake.table("source_to_concept_map").select(DB, *cols)


def procedures_by_vocabulary(lake: Lake, min_count: int = MIN_COUNT) -> DataFrame:
    counts = vocabulary_counts(lake.table("procedure_occurrence"), lake.table("concept"), "procedure_concept_id")
    return suppress_small_counts(counts, ["n_total_voc"], min_count)


def conditions_source_vocabularies(lake: Lake) -> DataFrame:
    return vocabulary_counts(
        lake.table("condition_occurrence"),
        lake.table("concept"),
        "condition_source_concept_id",
        count="n_total_source_voc",
    )


def observation_source_values(lake: Lake, min_count: int = MIN_COUNT, literal: bool = False) -> DataFrame:
    """Observation rows per (source value, concept), traced to the vocabulary and the local map.

    The source value is matched to ``concept_code`` in any vocabulary, that concept to its
    'Maps to' targets, and to the local map's targets; each match gives its own row (so ``n``
    repeats and must not be summed).  ``literal`` reproduces a local-map filter on the
    relationship name, which matches no real code.
    """
    obs = lake.table("observation")
    counts = obs.groupBy(
        DB, "observation_source_value", F.col("observation_concept_id").alias("obs_concept_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    by_code = lake.table("concept").select(
        DB,
        F.col("concept_code").alias("observation_source_value"),
        F.col("concept_id").alias("source_concept_id"),
        F.col("concept_name").alias("source_concept_name"),
    )
    maps_to = lake.table("concept_relationship").where(F.col("relationship_id") == "Maps to").select(
        DB,
        F.col("concept_id_1").alias("source_concept_id"),
        F.col("concept_id_2").alias("concept_relationship_target_concept_id"),
    )
    stcm = lake.table("source_to_concept_map")
    if literal:
        stcm = stcm.where(F.col("source_code") == "Maps to")
    local = stcm.select(
        DB,
        F.col("source_code").alias("observation_source_value"),
        F.col("target_concept_id").alias("source_to_concept_map_target_concept_id"),
    )
    traced = (
        counts.join(by_code, [DB, "observation_source_value"], "left")
        .join(maps_to, [DB, "source_concept_id"], "left")
        .join(local, [DB, "observation_source_value"], "left")
    )
    out = traced.select(
        DB,
        "observation_source_value",
        "obs_concept_id",
        "n",
        "source_concept_id",
        "source_concept_name",
        "concept_relationship_target_concept_id",
        "source_to_concept_map_target_concept_id",
    )
    return suppress_small_counts(out, ["n"], min_count)


def obs_nationality(
    lake: Lake, min_count: int = MIN_COUNT, unit: str = "row", concept_id: int = NATIONALITY_CONCEPT_ID
) -> DataFrame:
    """Persons by stated nationality; persons without a statement form the NULL group.

    The concept filter runs before the left join, on the right side, where it restricts the
    statements rather than the persons.
    """
    statements = (
        lake.table("observation")
        .where(F.col("observation_concept_id") == concept_id)
        .select(DB, "person_id", F.col("value_as_string").alias("nationality"))
    )
    pairs = lake.table("person").select(DB, "person_id").join(statements, [DB, "person_id"], "left")
    n = F.count(F.lit(1)) if unit == "row" else F.count_distinct("person_id")
    counts = pairs.groupBy(DB, "nationality").agg(n.alias("n"))
    return suppress_small_counts(counts, ["n"], min_count)


def measurements_concepts(
    lake: Lake, min_count: int | None = MIN_COUNT, approximate: bool = False, summary: DataFrame | None = None
) -> DataFrame:
    """Records and distinct persons per measurement concept, with the concept name."""
    if summary is not None:
        found = summary.where("table = 'measurement' AND NOT whole")
        counts = found.select(DB, F.col("concept_id").alias("measurement_concept_id"), "n_rec", "n_sub")
    else:
        counts = record_subject_counts(lake.table("measurement"), (DB, "measurement_concept_id"), approximate=approximate)
    named = add_concept(counts, lake.table("concept"), "measurement_concept_id").select(
        DB, "measurement_concept_id", "concept_name", "n_rec", "n_sub"
    )
    if min_count is None:
        return named
    return suppress_small_counts(named, ["n_rec", "n_sub"], min_count)


def visits_by_year(lake: Lake, min_count: int = MIN_COUNT) -> DataFrame:
    counts = yearly_counts(lake.table("visit_occurrence"), "visit_start_date", (DB, "visit_concept_id"), name="date_visit")
    named = add_concept(counts, lake.table("concept"), "visit_concept_id", {"concept_name": "type_visit"})
    return suppress_small_counts(named.select(DB, "visit_concept_id", "date_visit", "n", "type_visit"), ["n"], min_count)


# --- drugs: one shared summary, five checks ---------------------------------------------------


def drug_exposure_summary(lake: Lake) -> DataFrame:
    """Drug rows per (source value, record type, mapping, quantity class, supply class).

    Every drug check derives from this one aggregation, so the drug table is scanned once.
    """
    drug = lake.table("drug_exposure")
    mapping = F.when(F.col("drug_concept_id") == 0, F.lit("unmapped")).when(
        F.col("drug_concept_id").isNotNull(), F.lit("mapped")
    )
    return drug.groupBy(
        DB,
        "drug_source_value",
        "drug_type_concept_id",
        mapping.alias("mapping"),
        value_class("quantity").alias("quantity_val"),
        value_class("days_supply").alias("days_supply_val"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _summary(lake: Lake, summary: DataFrame | None) -> DataFrame:
    return summary if summary is not None else drug_exposure_summary(lake)


def drug_quantity(lake: Lake, min_count: int = MIN_COUNT, summary: DataFrame | None = None) -> DataFrame:
    return _drug_value_classes(lake, "quantity_val", min_count, summary)


def drug_days_supply(lake: Lake, min_count: int = MIN_COUNT, summary: DataFrame | None = None) -> DataFrame:
    return _drug_value_classes(lake, "days_supply_val", min_count, summary)


def _drug_value_classes(lake: Lake, cls: str, min_count: int, summary: DataFrame | None) -> DataFrame:
    counts = _summary(lake, summary).groupBy(DB, "drug_type_concept_id", cls).agg(
        F.sum("n").cast("bigint").alias("n")
    )
    named = add_concept(counts, lake.table("concept"), "drug_type_concept_id")
    return suppress_small_counts(named.select(DB, "drug_type_concept_id", "concept_name", cls, "n"), ["n"], min_count)


def drug_source_values(lake: Lake, summary: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL source values, and source values (NULL as one) with an unmapped row."""
    per_value = _summary(lake, summary).groupBy(DB, "drug_source_value").agg(
        F.bool_or(F.col("mapping") == "unmapped").alias("any_unmapped")
    )
    return per_value.groupBy(DB).agg(
        F.count("drug_source_value").alias("n"),
        F.count_if(F.coalesce(F.col("any_unmapped"), F.lit(False))).alias("n_id0"),
    )


def drug_source_values_id0_n(lake: Lake, min_count: int = MIN_COUNT, summary: DataFrame | None = None) -> DataFrame:
    """Unmapped rows per source value and record type, largest (unmasked) count first."""
    counts = (
        _summary(lake, summary)
        .where(F.col("mapping") == "unmapped")
        .groupBy(DB, "drug_source_value", "drug_type_concept_id")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .orderBy(F.col(DB), F.col("n").desc(), F.col("drug_source_value").asc_nulls_last(), "drug_type_concept_id")
    )
    return suppress_small_counts(counts, ["n"], min_count)


def drugs_id_n(lake: Lake, min_count: int = MIN_COUNT, summary: DataFrame | None = None) -> DataFrame:
    """Mapped rows (concept neither 0 nor NULL) per record type."""
    counts = (
        _summary(lake, summary)
        .where(F.col("mapping") == "mapped")
        .groupBy(DB, "drug_type_concept_id")
        .agg(F.sum("n").cast("bigint").alias("n_rec"))
    )
    return suppress_small_counts(counts, ["n_rec"], min_count)


# --- completeness -----------------------------------------------------------------------------


def table_cols_na(lake: Lake, summary: DataFrame | None = None) -> DataFrame:
    """Null profile of every column of each non-empty event table, percentage to 3 places."""
    if summary is not None:
        long = summary.where("whole").select(DB, "table", F.col("n_rec").alias("n_total"), F.explode("n_na").alias("variable", "n_na"))
        share = F.bround(F.try_divide(F.col("n_na").cast("double"), F.col("n_total")) * 100.0, 3).alias("pct_na")
        return long.select(DB, "table", "variable", "n_na", "n_total", share)
    out = lake.spark.createDataFrame([], f"{DB} STRING, {RESULT_SCHEMAS['table_cols_na']}")
    for name in NULL_PROFILED_TABLES:
        if not lake.has(name):
            continue
        prof = null_profile(lake.table(name)).where(F.col("n_total") > 0)
        out = out.unionByName(
            prof.select(DB, F.lit(name).alias("table"), "variable", "n_na", "n_total", F.bround("pct_na", 3).alias("pct_na"))
        )
    return out


# --- cohorts ----------------------------------------------------------------------------------


def descendants(lake: Lake) -> DataFrame:
    return concept_descendants(lake.table("concept"), lake.table("concept_relationship"))


def domain_events(lake: Lake, domains=COHORT_DOMAINS) -> DataFrame:
    frames = [
        lake.table(t).select(DB, "person_id", F.col(c).alias("concept_id"), F.col(d).alias("event_date"))
        for t, c, d in domains
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def concept_cohorts(lake: Lake, desc: DataFrame | None = None, patterns=K.DEFAULT_SET_PATTERNS) -> DataFrame:
    desc = desc if desc is not None else descendants(lake)
    sets = K.select_concept_sets(
        K.code_lists(lake.table("concept"), lake.table("concept_relationship"), desc), patterns
    )
    return K.concept_cohorts(sets, domain_events(lake), lake.table("observation_period"))


def defined_cohorts(lake: Lake, desc: DataFrame | None = None, definitions=K.DEFAULT_COHORT_DEFINITIONS) -> DataFrame:
    desc = desc if desc is not None else descendants(lake)
    events = domain_events(lake, (COHORT_DOMAINS[0],))
    return K.defined_cohorts(
        K.cohort_definitions(lake.spark, definitions), desc, events, lake.table("observation_period")
    )


def criteria_cohorts(
    lake: Lake, desc: DataFrame | None = None, entries=K.DEFAULT_ENTRIES, requirements=K.DEFAULT_REQUIREMENTS
) -> DataFrame:
    """Cohorts from full criteria; a diagnosis also counts under the ancestors of its concept."""
    desc = desc if desc is not None else descendants(lake)
    wanted = sorted({e[1] for e in entries} | {r[2] for r in requirements if r[1] == "diagnosis"})
    covered = desc.where(F.col(K.ANCESTOR).isin(wanted)).select(DB, F.col(K.ANCESTOR).alias("concept_id"), F.col(K.DESCENDANT).alias("recorded"))
    conditions = lake.table("condition_occurrence").select(
        DB, "person_id", F.col("condition_concept_id").alias("recorded"), F.col("condition_start_date").alias("event_date")
    )
    diagnoses = conditions.join(stored(covered, "covered-concepts"), [DB, "recorded"]).withColumn("domain", F.lit("diagnosis")).drop("recorded")
    visits = lake.table("visit_occurrence").select(
        DB, "person_id", F.col("visit_concept_id").alias("concept_id"), F.col("visit_start_date").alias("event_date"), F.lit("visit").alias("domain")
    )
    visits = visits.where(F.col("concept_id").isin(sorted({r[2] for r in requirements if r[1] == "visit"})))
    return K.criteria_cohorts(
        K.entry_criteria(lake.spark, entries),
        K.further_criteria(lake.spark, requirements),
        diagnoses.unionByName(visits),
        observation_eras(lake.table("observation_period")),
    )


def named_defined_cohorts(lake: Lake, desc: DataFrame | None = None, names=K.DEFAULT_COHORT_NAMES) -> DataFrame:
    return K.add_cohort_name(defined_cohorts(lake, desc), K.cohort_settings(lake.spark, names))


def cancer_sex(lake: Lake, min_count: int = MIN_COUNT, desc: DataFrame | None = None) -> DataFrame:
    """Cohort entries per cohort and sex (a person row missing gives sex 'None')."""
    entries = named_defined_cohorts(lake, desc)
    with_sex = add_sex(entries, lake.table("person"), "subject_id").withColumn(
        "sex", F.coalesce(F.col("sex"), sex_label(F.lit(None)))
    )
    counts = with_sex.groupBy(DB, "cohort_name", "sex").agg(F.count(F.lit(1)).alias("n"))
    return suppress_small_counts(counts, ["n"], min_count)


def conditions_medications(lake: Lake, min_count: int = MIN_COUNT, cohorts: DataFrame | None = None) -> DataFrame:
    """Concept-set cohort entries per cohort and entry year."""
    entries = cohorts if cohorts is not None else concept_cohorts(lake)
    counts = yearly_counts(entries, "cohort_start_date", (DB, "cohort_name"), name="cohort_start_date")
    return suppress_small_counts(counts, ["n"], min_count)


# --- the whole profile ------------------------------------------------------------------------

CORE_RESULTS = (
    "cdm_snapshot",
    "birth",
    "observation_period_months",
    "death_by_year",
    "table_counts",
    "fact_relationship",
    "pregnancies",
    "source_to_concept_copy",
    "procedures_by_vocabulary",
    "observation_source_values",
    "obs_nationality",
    "measurements_concepts",
    "visits_by_year",
    "drug_quantity",
    "drug_days_supply",
    "drug_source_values",
    "drug_source_values_id0_n",
    "drugs_id_n",
    "cancer_sex",
    "conditions_medications",
)
EXTRA_RESULTS = ("table_cols_na", "conditions_source_vocabularies")

# The tables from which each result is computed.  That of "pregnancies" has a name of the site's choice.
RESULT_TABLES: dict[str, tuple[str, ...]] = {
    "cdm_snapshot": ("person", "observation_period"),
    "birth": ("person", "observation_period"),
    "observation_period_months": ("person", "observation_period"),
    "death_by_year": ("death",),
    "table_counts": EVENT_TABLES,
    "fact_relationship": ("fact_relationship", "concept"),
    "pregnancies": (),
    "source_to_concept_copy": ("source_to_concept_map",),
    "procedures_by_vocabulary": ("procedure_occurrence", "concept"),
    "observation_source_values": ("observation", "concept", "concept_relationship", "source_to_concept_map"),
    "obs_nationality": ("person", "observation"),
    "measurements_concepts": ("measurement", "concept"),
    "visits_by_year": ("visit_occurrence", "concept"),
    "drug_quantity": ("drug_exposure", "concept"),
    "drug_days_supply": ("drug_exposure", "concept"),
    "drug_source_values": ("drug_exposure",),
    "drug_source_values_id0_n": ("drug_exposure",),
    "drugs_id_n": ("drug_exposure",),
    "cancer_sex": ("condition_occurrence", "observation_period", "person", "concept", "concept_relationship"),
    "conditions_medications": ("condition_occurrence", "drug_exposure", "observation_period", "concept", "concept_relationship"),
    "table_cols_na": NULL_PROFILED_TABLES,
    "conditions_source_vocabularies": ("condition_occurrence", "concept"),
}
UNMASKED_RESULTS = (
    "cdm_snapshot",
    "table_counts",
    "source_to_concept_copy",
    "drug_source_values",
    "table_cols_na",
    "conditions_source_vocabularies",
)


class ReleaseProfile:
    """Lazy result tables of a lake's releases that share their intermediates.

    Person periods, the table and drug summaries and the hierarchy closure are each computed once
    and persisted (memory, spilling to disk) when the first result that needs them runs; lost blocks
    are recomputed from the plan.  Several threads may ask for results at the same time.
    """

    def __init__(
        self,
        lake: Lake,
        min_count: int = MIN_COUNT,
        info: Mapping[str, ReleaseInfo] | None = None,
        snapshot_date: dt.date | None = None,
        pregnancy_table: str | None = "pregnancy_episode",
        extras: bool = False,
    ):
        self.lake = lake
        self.min_count = min_count
        self.info = info
        self.snapshot_date = snapshot_date
        self.pregnancy_table = pregnancy_table
        self.extras = extras
        self._shared: dict[str, DataFrame] = {}
        self._sharing = RLock()

    def _persisted(self, key: str, build) -> DataFrame:
        with self._sharing:
            if key not in self._shared:
                self._shared[key] = build().persist(StorageLevel.MEMORY_AND_DISK)
            return self._shared[key]

    def tables_of(self, name: str) -> tuple[str, ...]:
        """The tables of this lake from which a result is computed."""
        tables = (self.pregnancy_table,) if name == "pregnancies" else RESULT_TABLES[name]
        return tuple(t for t in tables if t and self.lake.has(t))

    def release_shared(self) -> None:
        for df in self._shared.values():
            df.unpersist()
        self._shared.clear()

    def names(self) -> list[str]:
        """Results this lake supports: optional tables absent means their results are skipped."""
        names = list(CORE_RESULTS)
        if not self.lake.has("fact_relationship"):
            names.remove("fact_relationship")
        if not optional_table_present(self.lake, self.pregnancy_table):
            names.remove("pregnancies")
        if self.extras:
            names += list(EXTRA_RESULTS)
        return names

    def result(self, name: str) -> DataFrame:
        lake, k = self.lake, self.min_count

        def periods() -> DataFrame:
            return self._persisted(
                "periods", lambda: person_periods(lake.table("person"), lake.table("observation_period"))
            )

        def summary() -> DataFrame:
            return self._persisted("drugs", lambda: drug_exposure_summary(lake))

        def desc() -> DataFrame:
            return self._persisted("descendants", lambda: descendants(lake))

        def tables() -> DataFrame:
            return self._persisted("tables", lambda: table_summary(lake, nulls=self.extras))

        build = {
            "cdm_snapshot": lambda: cdm_snapshot(lake, self.info, self.snapshot_date),
            "birth": lambda: birth(lake, k, periods=periods()),
            "observation_period_months": lambda: observation_period_months(lake, k, periods=periods()),
            "death_by_year": lambda: death_by_year(lake, k),
            "table_counts": lambda: table_counts(lake, summary=tables()),
            "fact_relationship": lambda: fact_relationship(lake, k),
            "pregnancies": lambda: pregnancies(lake, self.pregnancy_table, k),
            "source_to_concept_copy": lambda: source_to_concept_copy(lake),
            "procedures_by_vocabulary": lambda: procedures_by_vocabulary(lake, k),
            "observation_source_values": lambda: observation_source_values(lake, k),
            "obs_nationality": lambda: obs_nationality(lake, k),
            "measurements_concepts": lambda: measurements_concepts(lake, k, summary=tables()),
            "visits_by_year": lambda: visits_by_year(lake, k),
            "drug_quantity": lambda: drug_quantity(lake, k, summary()),
            "drug_days_supply": lambda: drug_days_supply(lake, k, summary()),
            "drug_source_values": lambda: drug_source_values(lake, summary()),
            "drug_source_values_id0_n": lambda: drug_source_values_id0_n(lake, k, summary()),
            "drugs_id_n": lambda: drugs_id_n(lake, k, summary()),
            "cancer_sex": lambda: cancer_sex(lake, k, desc()),
            "conditions_medications": lambda: conditions_medications(lake, k, concept_cohorts(lake, desc())),
            "table_cols_na": lambda: table_cols_na(lake, tables() if self.extras else None),
            "conditions_source_vocabularies": lambda: conditions_source_vocabularies(lake),
        }
        return build[name]()
