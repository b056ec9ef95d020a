"""Why two releases differ: what moved, was renamed, changed its scale or disagrees with the vocabulary.

Records are reduced to one row per key before they meet another table, and both releases come from one
scan of each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdmaudit.operators.counts import suppress_small_counts
from cdmaudit.schemas import DB
from cdmaudit.session import stored
from cdmaudit.sources import store
from cdmaudit.sources.lake import Lake

# Event tables with their id, their concept column and the domain that their concepts belong to.
CONCEPT_TABLES = {
    "condition_occurrence": ("condition_occurrence_id", "condition_concept_id", "Condition"),
    "drug_exposure": ("drug_exposure_id", "drug_concept_id", "Drug"),
    "visit_occurrence": ("visit_occurrence_id", "visit_concept_id", "Visit"),
    "observation": ("observation_id", "observation_concept_id", "Observation"),
    "measurement": ("measurement_id", "measurement_concept_id", "Measurement"),
    "procedure_occurrence": ("procedure_occurrence_id", "procedure_concept_id", "Procedure"),
}
# Tables whose source values are mapped: the column to look up, and whether it holds a concept id.
MAPPED_SOURCES = {
    "condition_occurrence": ("condition_source_concept_id", True),
    "drug_exposure": ("drug_source_value", False),
    "observation": ("observation_source_value", False),
}
# Numeric values: table, value column, concept column.
VALUES = (
    ("drug_exposure", "quantity", "drug_type_concept_id"),
    ("drug_exposure", "days_supply", "drug_type_concept_id"),
    ("measurement", "value_as_number", "measurement_concept_id"),
)
SUBJECTS_FOLDER = "measurement_subjects"
SKETCH_BITS = 13  # sketches of 2 ** 13 hashes: a standard error of 1.1%, and none up to that number


def concept_moves(lake: Lake, old: str, new: str, min_count: int = 5) -> DataFrame:
    """Records of both releases whose concept changed, by old and new concept.

    A record is one id; repeated rows are copies.  A NULL concept is a value of its own.
    """
    moves = []
    for name, (key, concept, _) in CONCEPT_TABLES.items():
        row = F.struct(F.col(concept).alias("concept"), "person_id")
        records = (
            lake.table(name)
            .where(F.col(key).isNotNull())
            .select(key, DB, row.alias("row"))
            # Ids hardly repeat, so grouping them where they are read would only sort whole input files.
            .repartition(key)
            .groupBy(key)
            .agg(F.max(F.when(F.col(DB) == old, F.col("row"))).alias("old"), F.max(F.when(F.col(DB) == new, F.col("row"))).alias("new"))
            .where("old IS NOT NULL AND new IS NOT NULL AND NOT old.concept <=> new.concept")
        )
        counts = records.groupBy(F.col("old.concept").alias("concept_id_old"), F.col("new.concept").alias("concept_id_new"))
        moves.append(counts.agg(F.count(F.lit(1)).alias("n_rec"), F.count_distinct("new.person_id").alias("n_sub")).withColumn("table", F.lit(name)))
    found = reduce(DataFrame.unionByName, moves)
    for label, age in ((old, "old"), (new, "new")):
        names = lake.table("concept").where(F.col(DB) == label)
        names = names.select(F.col("concept_id").alias(f"concept_id_{age}"), F.col("concept_name").alias(f"concept_name_{age}"))
        found = found.join(names, f"concept_id_{age}", "left")
    columns = ("table", "concept_id_old", "concept_name_old", "concept_id_new", "concept_name_new", "n_rec", "n_sub")
    return suppress_small_counts(found.select(*columns), ["n_rec", "n_sub"], min_count)


def concept_use_checks(lake: Lake) -> DataFrame:
    """Records per event table whose concept is unknown, not standard or from another table's domain."""
    known = lake.table("concept").select(DB, "concept_id", "standard_concept", "domain_id", F.lit(True).alias("known"))
    checks = []
    for name, (_, concept, domain) in CONCEPT_TABLES.items():
        counts = lake.table(name).groupBy(DB, F.col(concept).alias("concept_id")).agg(F.count(F.lit(1)).alias("n"))
        mapped = F.coalesce("concept_id", F.lit(0)) != 0

        def total(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("n")).otherwise(0))

        checks.append(
            counts.join(known, [DB, "concept_id"], "left")
            .groupBy(DB)
            .agg(
                F.sum("n").alias("n_rec"),
                total(~mapped).alias("n_unmapped"),
                total(mapped & F.col("known").isNull()).alias("n_unknown"),
                total(mapped & F.col("known") & ~F.col("standard_concept").eqNullSafe("S")).alias("n_not_standard"),
                total(mapped & F.col("known") & ~F.col("domain_id").eqNullSafe(domain)).alias("n_other_domain"),
            )
            .select(DB, F.lit(name).alias("table"), "n_rec", "n_unmapped", "n_unknown", "n_not_standard", "n_other_domain")
        )
    return reduce(DataFrame.unionByName, checks)


def mapping_checks(lake: Lake) -> DataFrame:
    """Records per mapped table whose concept agrees or disagrees with the release's own code mappings.

    A condition's targets are those of its source concept; a drug's or observation's are those of its
    source value in the local map and of every concept with that code.  Each record falls under one
    count: with targets ``n_agree``, ``n_missed`` (no concept) or ``n_other``, without them
    ``n_unmapped`` or ``n_untraced``.
    """
    links = lake.table("concept_relationship").where("relationship_id = 'Maps to'")
    of_concept = links.select(DB, F.col("concept_id_1").alias("source"), F.col("concept_id_2").alias("target"))
    codes = lake.table("concept").select(DB, F.col("concept_id").alias("source"), "concept_code")
    of_code = codes.join(of_concept, [DB, "source"]).select(DB, F.col("concept_code").alias("source"), "target")
    local = lake.table("source_to_concept_map").select(DB, F.col("source_code").alias("source"), F.col("target_concept_id").alias("target"))
    of_code = of_code.unionByName(local)

    def targets(pairs: DataFrame) -> DataFrame:
        return pairs.where("target != 0").groupBy(DB, "source").agg(F.collect_set("target").alias("targets"))

    traced, agrees = F.col("targets").isNotNull(), F.array_contains("targets", F.col("concept_id"))
    unmapped = F.coalesce("concept_id", F.lit(0)) == 0
    kinds = {
        "n_agree": traced & ~unmapped & agrees,
        "n_missed": traced & unmapped,
        "n_other": traced & ~unmapped & ~agrees,
        "n_unmapped": ~traced & unmapped,
        "n_untraced": ~traced & ~unmapped,
    }
    checks = []
    for name, (source, is_concept) in MAPPED_SOURCES.items():
        concept = CONCEPT_TABLES[name][1]
        counts = lake.table(name).groupBy(DB, F.col(source).alias("source"), F.col(concept).alias("concept_id")).agg(F.count(F.lit(1)).alias("n"))
        found = counts.join(targets(of_concept if is_concept else of_code), [DB, "source"], "left").groupBy(DB)
        sums = [F.sum(F.when(kind, F.col("n")).otherwise(0)).alias(column) for column, kind in kinds.items()]
        checks.append(found.agg(F.sum("n").alias("n_rec"), *sums).select(DB, F.lit(name).alias("table"), "n_rec", *kinds))
    return reduce(DataFrame.unionByName, checks)


def value_shifts(lake: Lake, old: str, new: str, min_count: int = 5) -> DataFrame:
    """Medians of numeric values in both releases and the distance between their distributions.

    The distance is the largest difference between the shares of old and of new values up to any number
    (Kolmogorov-Smirnov).  Values are counted first.  Running sums are taken within blocks of the sorted
    values and then carried from block to block, so a concept with very many values is no single task's.
    """
    parts = [
        lake.table(table).select(DB, F.lit(column).alias("variable"), F.col(concept).alias("concept_id"), F.col(column).cast("double").alias("value"))
        for table, column, concept in VALUES
    ]
    keys, ages = ["variable", "concept_id"], ("old", "new")
    counts = (
        reduce(DataFrame.unionByName, parts)
        .where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy(*keys, "value")
        .agg(*[F.count_if(F.col(DB) == label).alias(age) for label, age in zip((old, new), ages)])
        .where("old + new > 0")
    )
    blocks = stored(counts.repartitionByRange(*keys, "value").withColumn("block", F.spark_partition_id()), "value-counts")
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy(*keys, "block").agg(*[F.sum(age).alias(age) for age in ages])
    whole = Window.partitionBy(*keys)
    before = sums.select(
        *keys,
        "block",
        *[F.coalesce(F.sum(age).over(earlier), F.lit(0)).alias(f"before_{age}") for age in ages],
        *[F.sum(age).over(whole).alias(f"n_{age}") for age in ages],
    )
    upto = Window.partitionBy(*keys, "block").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = blocks.withColumns({f"upto_{age}": F.sum(age).over(upto) for age in ages}).join(before, [*keys, "block"])
    running = running.withColumns({f"upto_{age}": F.col(f"upto_{age}") + F.col(f"before_{age}") for age in ages})
    share = {age: F.try_divide(F.col(f"upto_{age}").cast("double"), F.col(f"n_{age}")) for age in ages}
    found = running.groupBy(*keys, "n_old", "n_new").agg(
        *[F.min(F.when(2 * F.col(f"upto_{age}") >= F.col(f"n_{age}"), F.col("value"))).alias(f"median_{age}") for age in ages],
        F.max(F.abs(share["old"] - share["new"])).alias("distance"),
    )
    enough = {age: F.col(f"n_{age}") >= min_count for age in ages}
    return found.select(
        *keys,
        *[F.when(enough[age], F.col(f"n_{age}")).alias(f"n_{age}") for age in ages],
        *[F.when(enough[age], F.col(f"median_{age}")).alias(f"median_{age}") for age in ages],
        F.when(enough["old"] & enough["new"], F.col("distance")).alias("distance"),
    )


def store_measurement_subjects(lake: Lake, root: str, label: str) -> None:
    """Store a sketch of the persons of each measurement concept of a release, unless it is there."""
    path = store.result_path(root, label, SUBJECTS_FOLDER)
    if not store.is_complete(lake.spark, path):
        sketch = F.theta_sketch_agg("person_id", SKETCH_BITS).alias("subjects")
        lake.only(label).table("measurement").groupBy("measurement_concept_id").agg(sketch).write.mode("overwrite").parquet(path)


def lost_subjects(spark: SparkSession, root: str, old: str, new: str) -> DataFrame:
    """Persons that each measurement concept lost and gained, from the stored sketches alone."""
    schema = "measurement_concept_id BIGINT, subjects BINARY"
    before, after = (
        spark.read.schema(schema).parquet(store.result_path(root, label, SUBJECTS_FOLDER)).withColumnRenamed("subjects", age)
        for label, age in ((old, "old"), (new, "new"))
    )

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    def only_in(one: str, other: str) -> Column:
        missing = F.when(F.col(one).isNull(), F.lit(0.0)).when(F.col(other).isNull(), estimate(F.col(one)))
        return missing.otherwise(estimate(F.theta_difference(one, other)))

    either = F.when(F.col("old").isNull(), estimate(F.col("new"))).when(F.col("new").isNull(), estimate(F.col("old")))
    return before.join(after, "measurement_concept_id", "full").select(
        "measurement_concept_id",
        either.otherwise(estimate(F.theta_union("old", "new", SKETCH_BITS))).alias("n_either"),
        only_in("old", "new").alias("n_lost"),
        only_in("new", "old").alias("n_gained"),
    )


def renamed_source_codes(source_map: DataFrame, old: str, new: str, similarity: float = 0.5) -> DataFrame:
    """Pairs of a removed and an added local code whose descriptions share most of their trigrams.

    ``score`` is the share of common trigrams (Jaccard), ignoring case and repeated white space.  Two
    descriptions this similar share one of their rarest trigrams, so only codes that do are compared.
    """
    code = ["source_vocabulary_id", "source_code"]
    text = F.btrim(F.regexp_replace(F.lower("source_code_description"), r"\s+", " "))
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("text") - 2), lambda i: F.substring("text", i, F.lit(3))))
    ages = source_map.groupBy(*code).agg(F.count_if(F.col(DB) == old).alias("n_old"), F.count_if(F.col(DB) == new).alias("n_new"))
    changed = ages.where("(n_old > 0) != (n_new > 0)").select(*code, (F.col("n_old") > 0).alias("removed"))
    described = (
        source_map.where(F.col(DB).isin(old, new))
        .join(changed, code)
        .select(*code, "removed", text.alias("text"))
        .where("length(text) >= 3")
        .distinct()
        .select(*code, "removed", "text", grams.alias("grams"))
    )
    described = stored(described, "descriptions")
    pieces = described.select(*code, "removed", "text", F.explode("grams").alias("gram"))
    rarity = pieces.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ordered = pieces.join(rarity, "gram").groupBy(*code, "removed", "text").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    size = F.size("grams")
    first = F.slice("grams", 1, size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    prefixes = ordered.select(*code, "removed", "text", F.explode(first["gram"]).alias("gram"))

    def side(rows: DataFrame, age: str) -> DataFrame:
        kept = [c for c in rows.columns if c not in ("source_vocabulary_id", "gram", "removed")]
        return rows.where(F.col("removed") == (age == "old")).drop("removed").withColumnsRenamed({c: f"{c}_{age}" for c in kept})

    pairs = side(prefixes, "old").join(side(prefixes, "new"), ["source_vocabulary_id", "gram"]).drop("gram").distinct()
    both = pairs.join(side(described, "old"), ["source_vocabulary_id", "source_code_old", "text_old"]).join(
        side(described, "new"), ["source_vocabulary_id", "source_code_new", "text_new"]
    )
    score = F.size(F.array_intersect("grams_old", "grams_new")) / F.size(F.array_union("grams_old", "grams_new"))
    return (
        both.groupBy("source_vocabulary_id", "source_code_old", "source_code_new")
        .agg(F.max(score).alias("score"))
        .where(F.col("score") >= similarity)
    )
