"""Plan checks: built-in expressions only (no Python UDF), no Cartesian product, filters and
column pruning reach the Parquet scan, the null profile scans its table once."""

import pytest

from cdmaudit import runs
from cdmaudit.plans import profile as P
from cdmaudit.sources.lake import Lake

LAZY_JOBS = [
    "measurements_concepts", "diff_measurements", "diff_observation_sources", "diff_source_map",
    "observation_period_months", "birth", "obs_nationality", "table_counts", "drug_quantity",
    "drug_source_values", "unmapped_record_share", "compare_nationality", "trim_boundary_endpoints",
    "concept_cohorts", "cancer_sex", "table_cols_na", "visits_by_year", "compare_drug_quantity",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = plan_of(getattr(runs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_release_filter_and_pruning_reach_the_scan(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.001").only("2099.1")
    plan = plan_of(P.measurements_concepts(lake))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "measurement_concept_id" in line][0]
    assert "PushedFilters: [IsNotNull(cdm_release), EqualTo(cdm_release,2099.1)]" in scan
    assert "value_as_number" not in scan and "measurement_date" not in scan


def test_null_profile_scans_once(spark, data_dir):
    plan = plan_of(runs.null_profile(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["reconcile_records", "concept_moves"])
def test_records_are_grouped_only_after_the_shuffle(spark, data_dir, name):
    plan = plan_of(getattr(runs, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    shuffled = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(measurement_id" in line]
    assert shuffled and not any("Aggregate" in below for below in shuffled)
