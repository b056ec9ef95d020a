"""Releases read from SQL databases equal the same rows read from files.

Each release goes into its own in-memory embedded Derby database, which exists only inside the
test's JVM.  The rows are made up for the test and include NULL ids, repeated rows and text with
mixed case and spaces.
"""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from cdmaudit import runs
from cdmaudit.sources.lake import Lake
from tests.helpers import rows_of, write_lake

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
D = datetime.date(2020, 1, 1)

PERSON = (
    "cdm_release STRING, person_id BIGINT, gender_concept_id BIGINT, year_of_birth INT, "
    "race_concept_id BIGINT, person_source_value STRING",
    [
        ("r1", 1, 8507, 1950, 0, " Mixed Case "),
        ("r1", 2, 8532, 1960, 0, None),
        ("r1", 2, 8532, 1960, 0, None),
        ("r1", None, 8532, 1970, 0, "no id"),
        ("r2", 1, 8507, 1950, 0, "x"),
        ("r2", 3, None, 1980, 0, "y"),
    ],
)
MEASUREMENT = (
    "cdm_release STRING, measurement_id BIGINT, person_id BIGINT, measurement_concept_id BIGINT, "
    "measurement_date DATE, measurement_type_concept_id BIGINT, measurement_source_value STRING",
    [("r1", i, (i % 7) or None, 3000 + i % 3, D, 1, f" Code {i % 4} ") for i in range(40)]
    + [("r1", 5, 5, 3002, D, 1, " Code 1 ")]
    + [("r2", i, i % 5, 3000 + i % 2, D, 1, "c") for i in range(12)],
)


def _load(spark, folder):
    lake_dir = write_lake(spark, folder, {"person": PERSON, "measurement": MEASUREMENT})
    lake = Lake(spark, lake_dir)
    run = uuid.uuid4().hex[:10]
    connections = {}
    for label in ("r1", "r2"):
        url = f"jdbc:derby:memory:test_{run}_{label}"
        for name in ("person", "measurement"):
            rows = spark.read.parquet(f"{lake_dir}/{name}.parquet").where(F.col("cdm_release") == label)
            (rows.drop("cdm_release").write.format("jdbc").option("url", f"{url};create=true")
             .option("dbtable", name).options(**DERBY).mode("overwrite").save())
        connections[label] = url
    return lake, connections


def test_counts_equal_file_counts(spark, scratch):
    lake, connections = _load(spark, scratch)
    from_db = runs.open_release_jdbc(spark, connections, DERBY, rows_per_slice=3)
    from_files = runs.table_release_counts(lake, ("person", "measurement"))
    assert rows_of(from_db) == rows_of(from_files)
    assert ("person", "r1", 4, 2) in rows_of(from_db)
