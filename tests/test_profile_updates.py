"""Stored profiles follow their tables and their mask; failures don't take other results with them."""

import datetime
import os

import pytest
from cdmaudit.plans import profile as P
from cdmaudit.sources.lake import Lake
from tests.helpers import rows_of


def statuses(done):
    return {(r.db, r.result): r.status for r in done.collect()}


def test_given_descriptions_pass_through(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.001")  # has a cdm_source table of its own
    label = lake.release_labels()[-1]
    info = {label: P.ReleaseInfo("given name", "5.4", datetime.date(2025, 2, 1), "v9")}
    found = {r.db: r for r in P.cdm_snapshot(lake, info, datetime.date(2025, 3, 4)).collect()}
    r = found.pop(label)
    assert (r.cdm_name, r.cdm_version, r.cdm_release_date, r.vocabulary_version) == ("given name", "5.4", datetime.date(2025, 2, 1), "v9")
    assert r.snapshot_date == datetime.date(2025, 3, 4)
    assert all(other.cdm_name is None for other in found.values())


def test_one_scan_gives_table_concept_and_null_counts(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/odd")
    summary = P.table_summary(lake, nulls=True)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("measurement.parquet") == 1
    summary = summary.persist()
    for alone, shared in (
        (P.table_counts(lake), P.table_counts(lake, summary=summary)),
        (P.measurements_concepts(lake), P.measurements_concepts(lake, summary=summary)),
        (P.table_cols_na(lake), P.table_cols_na(lake, summary)),
    ):
        assert alone.columns == shared.columns and rows_of(alone) == rows_of(shared)
    summary.unpersist()
