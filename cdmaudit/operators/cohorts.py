"""Cohorts: named concept sets from the vocabulary, and first qualifying entries per person.

A cohort entry is a person's earliest event from a set of concepts that falls inside one of the
person's observation periods; the entry lasts until the latest end among the periods holding
that date.  Everything is a join keyed on (release, person) followed by one aggregation, so a
very active person is split by adaptive skew handling rather than held in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmaudit.operators.hierarchy import ANCESTOR, DESCENDANT
from cdmaudit.schemas import DB
from cdmaudit.session import stored

# Default patterns per set kind, matched as literal, case-sensitive substrings of the set name
# (brackets included, so '[VI]' does not match '[VII]' or '[XVI]').
# ICD-10 chapters: nervous system; pregnancy and childbirth; perinatal conditions.
# ICD-10 sub-chapters: ischaemic heart, pulmonary heart, other heart diseases, cerebrovascular,
# arteries, veins, mood disorders, renal failure.
# ATC level 3: three classes of psycholeptic and psychoanaleptic drugs.
DEFAULT_SET_PATTERNS: dict[str, tuple[str, ...]] = {
    "icd_chapter": ("[VI]", "[XV]", "[XVI]"),
    "icd_subchapter": (
        "[I20-I25]",
        "[I26-I28]",
        "[I30-I52]",
        "[I60-I69]",
        "[I70-I79]",
        "[I80-I89]",
        "[F30-F38]",
        "[N17-N19]",
    ),
    "atc3": ("HYPNOTICS AND SEDATIVES", "ANTIDEPRESSANTS", "ANXIOLYTICS"),
}

# Concept classes that root the code lists, and the set kind each one gives.
ICD_CHAPTER_CLASS = "ICD10 Chapter"
ICD_SUBCHAPTER_CLASS = "ICD10 SubChapter"
ATC3_CLASS = "ATC 3rd"

# Stored cohort definitions used by the cancer-by-sex check:
# (cohort_definition_id, concept_id, include_descendants, is_excluded).
# Cohort 1 is malignant growth of the prostate gland with its descendants, less one descendant
# sub-type; cohort 2 is malignant growth of the ovary with its descendants.
DEFAULT_COHORT_DEFINITIONS: tuple[tuple[int, int, bool, bool], ...] = (
    (1, 40000201, True, False),
    (1, 40000202, False, True),
    (2, 40000203, True, False),
)
DEFAULT_COHORT_NAMES: dict[int, str] = {1: "prostate_cancer", 2: "ovarian_cancer"}


def code_lists(concept: DataFrame, concept_relationship: DataFrame, descendants: DataFrame) -> DataFrame:
    """Named concept sets built from the vocabulary.

    ICD-10 chapters and sub-chapters ('[code] name') hold the standard concepts that their
    descendant codes map to; ATC 3rd-level classes ('ATC name') hold their standard descendants.
    """
    below = descendants.where(F.col("min_levels_of_separation") >= 1).select(DB, ANCESTOR, DESCENDANT)
    standard = concept.where(F.col("standard_concept") == "S").select(DB, "concept_id")
    maps_to = concept_relationship.where(F.col("relationship_id") == "Maps to").select(
        DB, F.col("concept_id_1").alias(DESCENDANT), F.col("concept_id_2").alias("concept_id")
    )
    roots = concept.where(
        F.col("concept_class_id").isin(ICD_CHAPTER_CLASS, ICD_SUBCHAPTER_CLASS, ATC3_CLASS)
    ).select(
        DB,
        F.col("concept_id").alias(ANCESTOR),
        F.col("concept_class_id"),
        F.when(F.col("concept_class_id") == ICD_CHAPTER_CLASS, F.lit("icd_chapter"))
        .when(F.col("concept_class_id") == ICD_SUBCHAPTER_CLASS, F.lit("icd_subchapter"))
        .otherwise(F.lit("atc3"))
        .alias("set_kind"),
        F.when(
            F.col("concept_class_id") == ATC3_CLASS, F.concat(F.lit("ATC "), F.col("concept_name"))
        )
        .otherwise(F.concat(F.lit("["), F.col("concept_code"), F.lit("] "), F.col("concept_name")))
        .alias("set_name"),
    )
    under = roots.join(below, [DB, ANCESTOR])
    icd = (
        under.where(F.col("concept_class_id") != ATC3_CLASS)
        .join(maps_to, [DB, DESCENDANT])
        .select(DB, "set_kind", "set_name", "concept_id")
    )
    atc = under.where(F.col("concept_class_id") == ATC3_CLASS).select(
        DB, "set_kind", "set_name", F.col(DESCENDANT).alias("concept_id")
    )
    return icd.unionByName(atc).join(standard, [DB, "concept_id"]).select(
        DB, "set_kind", "set_name", "concept_id"
    ).distinct()


def select_concept_sets(
    concept_sets: DataFrame, patterns: Mapping[str, Iterable[str]] = DEFAULT_SET_PATTERNS
) -> DataFrame:
    """Keep the sets whose name contains one of the patterns of their kind (literal, case-sensitive)."""
    keep = F.lit(False)
    for kind, pats in patterns.items():
        for p in pats:
            keep = keep | ((F.col("set_kind") == kind) & F.col("set_name").contains(p))
    return concept_sets.where(keep)


def first_qualifying_entry(keyed_events: DataFrame, observation_period: DataFrame, key: str) -> DataFrame:
    """Earliest event per (release, key, person) inside an observation period, with its exit.

    ``keyed_events`` has columns db, ``key``, person_id and event_date.  Events are reduced to
    distinct dates first, then matched to periods on (release, person) with the date test as a
    join condition.  One aggregation picks the earliest date and, among the periods holding it,
    the latest end: the minimum of (date, -end).
    """
    events = keyed_events.where(F.col("event_date").isNotNull()).select(
        DB, key, "person_id", "event_date"
    ).distinct()
    periods = observation_period.where(
        F.col("observation_period_start_date").isNotNull()
        & F.col("observation_period_end_date").isNotNull()
    ).select(DB, "person_id", "observation_period_start_date", "observation_period_end_date")
    within = events.join(periods, [DB, "person_id"]).where(
        F.col("event_date").between(
            F.col("observation_period_start_date"), F.col("observation_period_end_date")
        )
    )
    first = within.groupBy(DB, key, "person_id").agg(
        F.min(
            F.struct(
                F.col("event_date"),
                (-F.unix_date("observation_period_end_date")).alias("neg_end"),
            )
        ).alias("first")
    )
    return first.select(
        DB,
        key,
        F.col("person_id").alias("subject_id"),
        F.col("first.event_date").alias("cohort_start_date"),
        F.date_from_unix_date(-F.col("first.neg_end")).alias("cohort_end_date"),
    )


def concept_cohorts(sets: DataFrame, events: DataFrame, observation_period: DataFrame) -> DataFrame:
    """One cohort per set, named by the set: each person's first qualifying event from it.

    ``events`` has db, person_id, concept_id, event_date (any mix of domains).
    """
    members = stored(sets.select(DB, F.col("set_name").alias("cohort_name"), "concept_id"), "members")
    keyed = events.join(members, [DB, "concept_id"]).select(DB, "cohort_name", "person_id", "event_date")
    return first_qualifying_entry(keyed, observation_period, "cohort_name")


def cohort_definitions(
    spark: SparkSession,
    definitions: Iterable[tuple[int, int, bool, bool]] = DEFAULT_COHORT_DEFINITIONS,
) -> DataFrame:
    rows = [(int(i), int(c), bool(d), bool(x)) for i, c, d, x in definitions]
    return spark.createDataFrame(
        rows,
        "cohort_definition_id INT, concept_id BIGINT, include_descendants BOOLEAN, is_excluded BOOLEAN",
    )


def cohort_settings(spark: SparkSession, names: Mapping[int, str] = DEFAULT_COHORT_NAMES) -> DataFrame:
    return spark.createDataFrame(
        [(int(i), n) for i, n in names.items()], "cohort_definition_id INT, cohort_name STRING"
    )


def defined_cohorts(
    definitions: DataFrame, descendants: DataFrame, events: DataFrame, observation_period: DataFrame
) -> DataFrame:
    """Cohorts from stored definitions: included concepts (with descendants where flagged) minus
    excluded ones (likewise), entered on the first qualifying event.

    ``definitions`` holds one row per concept of a definition.  It carries no broadcast hint:
    Spark broadcasts it when its measured size is under the threshold (a parameter table built
    on the driver always is) and shuffles it otherwise.
    """
    expanded = (
        definitions.join(
            descendants.select(DB, F.col(ANCESTOR).alias("concept_id"), DESCENDANT),
            "concept_id",
        )
        .where(F.col("include_descendants") | (F.col(DESCENDANT) == F.col("concept_id")))
        .select(DB, "cohort_definition_id", F.col(DESCENDANT).alias("member_id"), "is_excluded")
    )
    included = expanded.where(~F.col("is_excluded")).drop("is_excluded")
    excluded = expanded.where(F.col("is_excluded")).drop("is_excluded")
    members = stored(
        included.join(excluded, [DB, "cohort_definition_id", "member_id"], "left_anti")
        .distinct()
        .withColumnRenamed("member_id", "concept_id"),
        "members",
    )
    keyed = events.join(members, [DB, "concept_id"]).select(
        DB, "cohort_definition_id", "person_id", "event_date"
    )
    return first_qualifying_entry(keyed, observation_period, "cohort_definition_id")


# Cohorts with criteria in time: (cohort_definition_id, entry diagnosis, days observed before it).
# Malignant growths of the prostate gland and of the ovary, with their descendants.
DEFAULT_ENTRIES: tuple[tuple[int, int, int], ...] = ((1, 40000201, 365), (2, 40000203, 365))
# What else must happen: (cohort_definition_id, domain, concept, number of dates, first day, last day).
# A second diagnosis within a year; an outpatient visit from a month before to a year after entry.
DEFAULT_REQUIREMENTS: tuple[tuple[int, str, int, int, int, int], ...] = (
    (1, "diagnosis", 40000201, 2, 0, 365),
    (2, "visit", 40000012, 1, -30, 365),
)


def entry_criteria(spark: SparkSession, entries: Iterable[tuple] = DEFAULT_ENTRIES) -> DataFrame:
    return spark.createDataFrame(list(entries), "cohort_definition_id INT, concept_id BIGINT, days_observed INT")


def further_criteria(spark: SparkSession, requirements: Iterable[tuple] = DEFAULT_REQUIREMENTS) -> DataFrame:
    columns = "cohort_definition_id INT, domain STRING, concept_id BIGINT, n_dates INT, first_day INT, last_day INT"
    return spark.createDataFrame(list(requirements), columns)


def criteria_cohorts(entries: DataFrame, requirements: DataFrame, events: DataFrame, eras: DataFrame) -> DataFrame:
    """Each person's earliest entry diagnosis that meets all criteria of a cohort.

    ``entries`` has one row per cohort (see ``entry_criteria``).  ``requirements`` has any number per
    cohort: events of a concept on at least ``n_dates`` dates, from ``first_day`` to ``last_day`` counted
    from entry.  ``events`` has db, person_id, domain, concept_id and event_date; a diagnosis counts under
    each concept that covers it.  ``eras`` are continuous observation eras: entry must lie in one that
    began ``days_observed`` or more days before, and the entry lasts until its end.
    """
    dates = events.where(F.col("event_date").isNotNull()).select(DB, "person_id", "domain", "concept_id", "event_date").distinct()
    era_start, era_end = F.col("era_start_date"), F.col("era_end_date")
    candidates = (
        dates.where("domain = 'diagnosis'")
        .join(entries, "concept_id")
        .join(eras, [DB, "person_id"])
        .where(F.col("event_date").between(era_start, era_end) & (F.datediff("event_date", era_start) >= F.col("days_observed")))
        .select(DB, "cohort_definition_id", "person_id", F.col("event_date").alias("entry_date"), "era_end_date")
    )
    numbered = requirements.withColumn("requirement", F.monotonically_increasing_id())
    needed = numbered.groupBy("cohort_definition_id").agg(F.count(F.lit(1)).alias("needed"))
    further = dates.join(numbered, ["domain", "concept_id"]).drop("domain", "concept_id")
    entry = [DB, "cohort_definition_id", "person_id", "entry_date"]
    met = (
        candidates.join(further, [DB, "cohort_definition_id", "person_id"])
        .where(F.datediff("event_date", "entry_date").between(F.col("first_day"), F.col("last_day")))
        .groupBy(*entry, "requirement", "n_dates")
        .agg(F.count(F.lit(1)).alias("found"))
        .where("found >= n_dates")
        .groupBy(*entry)
        .agg(F.count(F.lit(1)).alias("met"))
    )
    accepted = candidates.join(met, entry, "left").join(needed, "cohort_definition_id", "left").where("coalesce(met, 0) = coalesce(needed, 0)")
    first = accepted.groupBy(DB, "cohort_definition_id", "person_id").agg(F.min(F.struct("entry_date", "era_end_date")).alias("first"))
    return first.select(
        DB,
        "cohort_definition_id",
        F.col("person_id").alias("subject_id"),
        F.col("first.entry_date").alias("cohort_start_date"),
        F.col("first.era_end_date").alias("cohort_end_date"),
    )


def add_cohort_name(cohorts: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``cohort_name`` by cohort definition id; ids without a setting get NULL.

    Settings hold one row per cohort definition; Spark broadcasts them when their measured size
    is under the threshold.
    """
    out = cohorts.join(settings, "cohort_definition_id", "left")
    return out.select(
        DB, "cohort_definition_id", "cohort_name", "subject_id", "cohort_start_date", "cohort_end_date"
    )
