"""Checks that explain a release comparison: what shrank, moved or can't be right.

All of them aggregate before they join, keep both releases in one scan of each table, and return
rows for a site to work through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmaudit.schemas import DB, RELEASE_COLUMN
from cdmaudit.sources.lake import Lake

# Clinical event tables with their id column and the column that dates a record.
DATED_TABLES = {
    "condition_occurrence": ("condition_occurrence_id", "condition_start_date"),
    "drug_exposure": ("drug_exposure_id", "drug_exposure_start_date"),
    "visit_occurrence": ("visit_occurrence_id", "visit_start_date"),
    "observation": ("observation_id", "observation_date"),
    "measurement": ("measurement_id", "measurement_date"),
    "procedure_occurrence": ("procedure_occurrence_id", "procedure_date"),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _of(label: str, column: str) -> Column:
    """The column's value in one release; NULL in rows of others."""
    return F.when(F.col(DB) == label, F.col(column))


def diff_table_counts(counts: DataFrame, old: str, new: str) -> DataFrame:
    """Records and subjects per event table in both releases, flagging tables that shrank.

    Changes are fractions of the old count, NULL where that is 0.
    """
    wide = counts.groupBy("table").agg(
        *[
            F.coalesce(F.max(_of(label, count)), F.lit(0)).alias(f"{count}_{age}")
            for count in ("n_rec", "n_sub")
            for label, age in ((old, "old"), (new, "new"))
        ]
    )

    def change(count: str) -> Column:
        return F.try_divide(F.col(f"{count}_new") - F.col(f"{count}_old"), F.col(f"{count}_old")).cast("double")

    return wide.select(
        "table",
        "n_rec_old",
        "n_rec_new",
        change("n_rec").alias("rec_change"),
        "n_sub_old",
        "n_sub_new",
        change("n_sub").alias("sub_change"),
        ((F.col("n_rec_new") < F.col("n_rec_old")) | (F.col("n_sub_new") < F.col("n_sub_old"))).alias("shrank"),
    )


def diff_drug_unmapped_sources(unmapped: DataFrame, old: str, new: str, min_count: int = 5) -> DataFrame:
    """Drug source values with more unmapped records in the new release, largest certain growth first.

    ``unmapped`` is masked.  A masked count lies between 1 and ``min_count - 1``, so growth is
    counted from the highest old to the lowest new value that the masks allow.
    """
    keys = ["drug_source_value", "drug_type_concept_id"]
    both = unmapped.groupBy(*keys).agg(
        *[F.count_if(F.col(DB) == label).alias(f"rows_{age}") for label, age in ((old, "old"), (new, "new"))],
        F.max(_of(old, "n")).alias("visible_old"),
        F.max(_of(new, "n")).alias("n_new"),
    )
    highest_old = F.when(F.col("rows_old") == 0, 0).otherwise(F.coalesce("visible_old", F.lit(min_count - 1)))
    return (
        both.where("rows_new > 0")
        .select(
            *keys,
            F.when(F.col("rows_old") == 0, F.lit(0)).otherwise(F.col("visible_old")).cast("bigint").alias("n_old"),
            "n_new",
            (F.coalesce("n_new", F.lit(1)) - highest_old).cast("bigint").alias("growth"),
        )
        .where("growth > 0")
        .orderBy(F.col("growth").desc())
    )


def describe_releases(lake: Lake) -> DataFrame:
    """Each release of ``cdm_source`` with its stored description, person count and latest observation."""
    source = lake.table("cdm_source").groupBy(DB).agg(
        F.first(F.struct("cdm_source_name", "cdm_version", "cdm_release_date")).alias("source")
    )
    vocabulary = lake.table("vocabulary").where("vocabulary_id = 'None'").groupBy(DB).agg(F.first("vocabulary_version").alias("voc_version"))
    persons = lake.table("person").groupBy(DB).agg(F.count(F.lit(1)).alias("persons"))
    latest = lake.table("observation_period").groupBy(DB).agg(F.max("observation_period_end_date").alias("latest_obs"))
    joined = source.join(vocabulary, DB, "left").join(persons, DB, "left").join(latest, DB, "left")
    return joined.select(
        F.col("source.cdm_source_name").alias("cdm"),
        F.col(DB).alias("inst"),
        F.col("source.cdm_version").alias("version"),
        F.col("source.cdm_release_date").alias("release_date"),
        "voc_version",
        F.coalesce("persons", F.lit(0)).alias("person_count"),
        "latest_obs",
        F.current_date().alias("snapshot"),
    )


def diff_vocabulary(lake: Lake, old: str, new: str) -> DataFrame:
    """Per vocabulary: its versions, and concepts added, removed, renamed, deprecated or mapped elsewhere."""
    targets = (
        lake.table("concept_relationship")
        .where("relationship_id = 'Maps to'")
        .groupBy(DB, F.col("concept_id_1").alias("concept_id"))
        .agg(F.sort_array(F.collect_set("concept_id_2")).alias("targets"))
    )
    row = F.struct("concept_name", "invalid_reason", F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets"))
    concepts = (
        lake.table("concept")
        .join(targets, [DB, "concept_id"], "left")
        .groupBy("vocabulary_id", "concept_id")
        .agg(F.max(F.when(F.col(DB) == old, row)).alias("old"), F.max(F.when(F.col(DB) == new, row)).alias("new"))
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counts = concepts.groupBy("vocabulary_id").agg(
        F.count("old").alias("n_old"),
        F.count("new").alias("n_new"),
        F.count_if(F.col("old").isNull() & F.col("new").isNotNull()).alias("n_added"),
        F.count_if(F.col("new").isNull() & F.col("old").isNotNull()).alias("n_removed"),
        F.count_if(both & ~F.col("old.concept_name").eqNullSafe(F.col("new.concept_name"))).alias("n_renamed"),
        F.count_if(both & F.col("old.invalid_reason").isNull() & F.col("new.invalid_reason").isNotNull()).alias("n_deprecated"),
        F.count_if(both & (F.col("old.targets") != F.col("new.targets"))).alias("n_remapped"),
    )
    versions = lake.table("vocabulary").groupBy("vocabulary_id").agg(
        F.max(_of(old, "vocabulary_version")).alias("version_old"), F.max(_of(new, "vocabulary_version")).alias("version_new")
    )
    numbers = [c for c in counts.columns if c != "vocabulary_id"]
    joined = versions.join(counts.withColumnRenamed("vocabulary_id", "id"), F.col("vocabulary_id").eqNullSafe(F.col("id")), "full")
    return joined.select(
        F.coalesce("vocabulary_id", "id").alias("vocabulary_id"),
        "version_old",
        "version_new",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers],
    )


def event_date_checks(lake: Lake) -> DataFrame:
    """Records per event table that lack a person, or whose date lies before birth, after death or
    outside every observation period.

    Events are first counted by person and date.  A person's birth, death and periods are one row, so
    repeated rows of these tables change nothing and no event is multiplied.
    """
    periods = lake.table("observation_period").where("person_id IS NOT NULL").groupBy(DB, "person_id").agg(
        F.collect_set(F.struct("observation_period_start_date", "observation_period_end_date")).alias("periods")
    )
    deaths = lake.table("death").groupBy(DB, "person_id").agg(F.min("death_date").alias("death_date"))
    persons = lake.table("person").groupBy(DB, "person_id").agg(F.max("year_of_birth").alias("year_of_birth"), F.lit(True).alias("known"))
    of_person = persons.join(deaths, [DB, "person_id"], "full").join(periods, [DB, "person_id"], "full")

    events = _union(
        [
            lake.table(name).groupBy(DB, "person_id", F.col(date).cast("date").alias("date")).agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(name))
            for name, (_, date) in DATED_TABLES.items()
        ]
    )
    inside = F.exists(
        F.coalesce("periods", F.array().cast("array<struct<observation_period_start_date:date,observation_period_end_date:date>>")),
        lambda p: F.coalesce(F.col("date").between(p["observation_period_start_date"], p["observation_period_end_date"]), F.lit(False)),
    )

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        events.join(of_person, [DB, "person_id"], "left")
        .groupBy(DB, "table")
        .agg(
            F.sum("n").alias("n_rec"),
            total(F.col("known").isNull()).alias("n_no_person"),
            total(F.year("date") < F.col("year_of_birth")).alias("n_before_birth"),
            total(F.col("date") > F.col("death_date")).alias("n_after_death"),
            total(~inside).alias("n_outside"),
        )
    )


def reconcile_records(lake: Lake, old: str, new: str) -> DataFrame:
    """Per event table, how many records were kept, changed, dropped or added between the releases.

    A record is one id.  Every column of the table counts; only a digest of them is shuffled.
    """
    known = lake.table("person").where(F.col(DB) == new).select("person_id").distinct().withColumn("known", F.lit(True))
    parts = []
    for name, (key, date) in DATED_TABLES.items():
        events = lake.table(name)
        columns = [F.col(f"`{c}`") for c in sorted(events.columns) if c not in (DB, RELEASE_COLUMN)]
        # Hashing passes over NULLs, so their places are hashed as well.
        digests = [F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns]).alias(f"digest_{seed}") for seed in (1, 2)]
        content = F.struct("person_id", *digests)

        def of(label: str, value: Column) -> Column:
            return F.max(F.when(F.col(DB) == label, value))

        # Ids hardly repeat, so grouping them where they are read would only sort whole input files.
        rows = events.where(F.col(key).isNotNull()).select(key, DB, date, content.alias("content")).repartition(key)
        records = rows.groupBy(key).agg(
            of(old, F.col("content")).alias("old"), of(new, F.col("content")).alias("new"), F.min(_of(new, date)).alias("date")
        )
        latest = events.where(F.col(DB) == old).agg(F.max(date).alias("latest"))
        dropped, added = F.col("new").isNull(), F.col("old").isNull()
        parts.append(
            records.withColumn("person_id", F.col("old.person_id"))
            .join(known, "person_id", "left")
            .withColumn("latest", latest.scalar())
            .agg(
                F.count("old").alias("n_old"),
                F.count("new").alias("n_new"),
                F.count_if(F.col("old") == F.col("new")).alias("n_unchanged"),
                F.count_if(~dropped & ~added & (F.col("old") != F.col("new"))).alias("n_changed"),
                F.count_if(dropped & ~added).alias("n_dropped"),
                F.count_if(dropped & ~added & F.col("known").isNull()).alias("n_dropped_person"),
                F.count_if(added & ~dropped).alias("n_added"),
                F.count_if(added & (F.col("date") <= F.col("latest"))).alias("n_late"),
            )
            .select(F.lit(name).alias("table"), "*")
        )
    return _union(parts)


def release_issues(
    table_counts: DataFrame, measurements: DataFrame, observation_sources: DataFrame, drug_sources: DataFrame, source_map: DataFrame
) -> DataFrame:
    """The rows that five comparisons flag, as one list."""

    def part(rows: DataFrame, name: str, item: str, issue: Column, n_old: str | None, n_new: str | None) -> DataFrame:
        counts = [(F.col(n) if n else F.lit(None)).cast("bigint").alias(alias) for n, alias in ((n_old, "n_old"), (n_new, "n_new"))]
        return rows.select(F.lit(name).alias("comparison"), F.col(item).cast("string").alias("item"), issue.alias("issue"), *counts)

    return _union(
        [
            part(table_counts.where("shrank"), "diff_table_counts", "table", F.lit("shrank"), "n_rec_old", "n_rec_new"),
            part(measurements, "diff_measurements", "meas_concept_id", F.col("issue"), "n_rec_old", "n_rec_new"),
            part(observation_sources, "diff_observation_sources", "observation_source_value", F.col("issue"), "n_old", "n_new"),
            part(drug_sources, "diff_drug_unmapped_sources", "drug_source_value", F.lit("more unmapped"), "n_old", "n_new"),
            part(source_map, "diff_source_map", "source_code", F.col("issue"), None, None),
        ]
    )
