"""What explains a difference between releases: planted changes are found, equal releases show none."""

import pytest
from pyspark.sql import functions as F

from cdmaudit import runs
from cdmaudit.plans import explain as E
from cdmaudit.sources.lake import Lake


def twins(spark, data_dir, change=None, table="measurement"):
    """A lake whose two releases hold the same rows, but for a change to the second one's table."""
    lake = Lake(spark, f"{data_dir}/sf0.001")
    tables = {}
    for name in ("person", "concept", "drug_exposure", "visit_occurrence", "condition_occurrence", "observation", "procedure_occurrence", "measurement", "source_to_concept_map"):
        rows = lake.raw(name).where(F.col("cdm_release") == lake.release_labels()[-1])
        other = change(rows) if change and name == table else rows
        tables[name] = rows.withColumn("cdm_release", F.lit("a")).unionByName(other.withColumn("cdm_release", F.lit("b")))
    return Lake(spark, lake.location, tables=tables)


def test_equal_releases_show_no_difference(spark, data_dir, scratch):
    lake = twins(spark, data_dir)
    assert E.concept_moves(lake, "a", "b").isEmpty()
    assert E.value_shifts(lake, "a", "b").where("distance > 0 OR NOT median_old <=> median_new").isEmpty()
    assert E.renamed_source_codes(lake.table("source_to_concept_map"), "a", "b").isEmpty()
    for label in ("a", "b"):
        E.store_measurement_subjects(lake, scratch, label)
    assert E.lost_subjects(spark, scratch, "a", "b").where("n_lost > 0 OR n_gained > 0").isEmpty()


def test_a_changed_unit_shifts_only_its_concept(spark, data_dir):
    concept = 40000101
    scaled = F.when(F.col("measurement_concept_id") == concept, F.col("value_as_number") * 10).otherwise(F.col("value_as_number"))
    lake = twins(spark, data_dir, lambda rows: rows.withColumn("value_as_number", scaled))
    shifted = E.value_shifts(lake, "a", "b").where("distance > 0.2").collect()
    assert [(r.variable, r.concept_id) for r in shifted] == [("value_as_number", concept)]
    assert shifted[0].median_new == pytest.approx(10 * shifted[0].median_old) and shifted[0].n_old == shifted[0].n_new


def test_values_spread_over_blocks_give_the_same_shifts(spark, data_dir):
    """Made-up values of one concept that fill many blocks."""
    n = 5000
    rows = spark.range(n).selectExpr("'a' AS cdm_release", "CAST(id AS DOUBLE) AS value_as_number")
    rows = rows.unionByName(spark.range(n).selectExpr("'b'", "CAST(id + 1000 AS DOUBLE)").toDF("cdm_release", "value_as_number"))
    columns = {c: F.lit(1).cast("bigint") for c in ("person_id", "measurement_concept_id", "measurement_type_concept_id")}
    lake = Lake(spark, f"{data_dir}/sf0.001", tables={"measurement": rows.withColumns(columns)})
    found = E.value_shifts(lake, "a", "b").where("variable = 'value_as_number'").collect()
    assert [(r.n_old, r.n_new, r.median_old, r.median_new, r.distance) for r in found] == [(n, n, 2499.0, 3499.0, pytest.approx(0.2))]


def test_lost_subjects_are_exact_for_small_and_close_for_large_groups(spark, data_dir, scratch):
    sizes = {1: 900, 2: 60_000}
    parts = []
    for concept, n in sizes.items():  # made-up persons: the first tenth is lost, as many are gained
        for label, start in (("a", 0), ("b", n // 10)):
            parts.append(spark.range(start, start + n).selectExpr(f"'{label}' AS cdm_release", "id AS person_id", f"{concept} AS measurement_concept_id"))
    parts.append(spark.range(7).selectExpr("'a'", "id", "3").toDF("cdm_release", "person_id", "measurement_concept_id"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.unionByName(rows.sample(0.2, 1)).withColumns(
        {"measurement_type_concept_id": F.lit(1), "value_as_number": F.lit(None).cast("double")}
    )
    lake = Lake(spark, f"{data_dir}/sf0.001", tables={"measurement": rows})
    for label in ("a", "b"):
        E.store_measurement_subjects(lake, scratch, label)
    comparison = E.lost_subjects(spark, scratch, "a", "b")
    assert "measurement.parquet" not in comparison._jdf.queryExecution().executedPlan().toString()
    found = {r.measurement_concept_id: (r.n_either, r.n_lost, r.n_gained) for r in comparison.collect()}
    assert found[1] == (990, 90, 90) and found[3] == (7, 7, 0)
    either = 66_000
    assert all(abs(x - exact) <= 0.05 * either for x, exact in zip(found[2], (either, 6000, 6000)))


def test_lost_subjects_agree_with_exact_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    old, new = Lake(spark, folder).release_labels()
    persons = Lake(spark, folder).table("measurement").groupBy("measurement_concept_id", "person_id").agg(
        F.bool_or(F.col("db") == old).alias("before"), F.bool_or(F.col("db") == new).alias("after")
    )
    exact = persons.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("after")).alias("lost"), F.count_if(~F.col("before")).alias("gained")
    )
    both = runs.lost_subjects(spark, folder).join(exact, "measurement_concept_id", "full").collect()
    assert both
    for r in both:
        slack = 0.05 * r.n if r.n > 1000 else 0
        assert abs(r.n_either - r.n) <= slack and abs(r.n_lost - r.lost) <= slack and abs(r.n_gained - r.gained) <= slack
