"""Lakes stored as single files, folders or partitions give the same rows; hand-written comparisons."""

import glob

import pytest
from pyspark.sql import functions as F

from cdmaudit import runs
from cdmaudit.plans import audit, compare
from cdmaudit.plans.profile import table_counts
from cdmaudit.sources.lake import Lake, release_order
from tests.helpers import rows_of, write_lake

RELEASES = ("2025.1", "2025.10", "2025.9")
MEASUREMENTS = [(p, 10 + p % 3, r) for r in RELEASES for p in range(1, 8)] + [(None, 10, "2025.1")]


def lake_with(spark, folder, layout):
    """Persons as a folder of files, measurements in the layout under test."""
    write_lake(spark, folder, {"person": ("person_id bigint, cdm_release string", [(1, r) for r in RELEASES])})
    rows = spark.createDataFrame(MEASUREMENTS, "person_id bigint, measurement_concept_id bigint, cdm_release string").withColumns(
        {"measurement_type_concept_id": F.lit(1).cast("bigint"), "value_as_number": F.lit(1.0)}
    )
    path = f"{folder}/measurement.parquet"
    if layout == "partitioned":
        rows.write.partitionBy("cdm_release").parquet(path)
    elif layout == "folder":
        rows.repartition(3).write.parquet(path)
    else:
        rows.coalesce(1).write.parquet(f"{folder}/whole")
        with open(glob.glob(f"{folder}/whole/part-*")[0], "rb") as source, open(path, "wb") as target:
            target.write(source.read())
    return folder


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_every_layout_gives_the_same_rows(spark, scratch, layout):
    folder = lake_with(spark, scratch, layout)
    expected = sorted((r, c, sum(m[1:] == (c, r) for m in MEASUREMENTS)) for r in RELEASES for c in (10, 11, 12))
    streamed = runs.stream_measurement_counts(spark, folder).select("db", "measurement_concept_id", "n_rec")
    assert sorted(map(tuple, streamed.collect())) == expected
    read = Lake(spark, folder).table("measurement").groupBy("db", "measurement_concept_id").count()
    assert sorted(map(tuple, read.collect())) == expected
    assert Lake(spark, folder).release_labels() == ["2025.1", "2025.9", "2025.10"]


def test_release_labels_compare_by_number():
    assert sorted(["2024.10", "2024.9", "v2", "2024.9b"], key=release_order) == ["2024.9", "2024.9b", "2024.10", "v2"]


def test_record_share_of_a_fully_mapped_and_of_a_masked_release(spark):
    unmapped = spark.createDataFrame([("masked", 7), ("masked", None)], "db string, n bigint")
    mapped = spark.createDataFrame([("full", 40), ("masked", 9)], "db string, n_rec bigint")
    shares = compare.unmapped_record_share(unmapped, mapped, "full", "masked")
    assert {(r.db, r.drug_concept_id): (r.n, r.n_tot, r.label) for r in shares.collect()} == {
        ("full", "id=0"): (0, 40, "0 (0%)"),
        ("full", "id"): (40, 40, "40 (100%)"),
        ("masked", "id=0"): (None, None, None),
        ("masked", "id"): (9, None, None),
    }


def test_growth_of_unmapped_sources_is_certain_under_masks(spark):
    rows = [("old", "a", 5), ("new", "a", 9), ("old", "b", None), ("new", "b", 6), ("old", "c", None), ("new", "c", None)]
    rows += [("new", "d", None), ("new", None, 8), ("old", None, 8), ("old", "gone", 50)]
    table = spark.createDataFrame([(db, value, 1, n) for db, value, n in rows], "db string, drug_source_value string, drug_type_concept_id bigint, n bigint")
    found = [tuple(r) for r in audit.diff_drug_unmapped_sources(table, "old", "new").collect()]
    assert found[0] == ("a", 1, 5, 9, 4)
    assert sorted(found[1:]) == [("b", 1, None, 6, 2), ("d", 1, 0, None, 1)]
    assert audit.diff_drug_unmapped_sources(table, "old", "old").where("n_new > n_old").count() == 0


def test_table_counts_read_each_event_table_once(spark, data_dir):
    plan = table_counts(Lake(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 7  # six event tables and the persons


def test_release_issues_hold_every_row_of_their_comparisons(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    issues = runs.release_issues(spark, folder).groupBy("comparison").count()
    expected = {
        "diff_measurements": runs.diff_measurements(spark, folder).count(),
        "diff_observation_sources": runs.diff_observation_sources(spark, folder).count(),
        "diff_drug_unmapped_sources": runs.diff_drug_unmapped_sources(spark, folder).count(),
        "diff_source_map": runs.diff_source_map(spark, folder).count(),
        "diff_table_counts": runs.diff_table_counts(spark, folder).where("shrank").count(),
    }
    assert dict(rows_of(issues)) == {name: n for name, n in expected.items() if n}
