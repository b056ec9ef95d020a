"""Hand-computed cases for the counting, lookup, interval, cohort and comparison operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdmaudit.functions.columns import share_label, value_class
from cdmaudit.operators.cohorts import first_qualifying_entry
from cdmaudit.operators.counts import null_profile, record_subject_counts, suppress_small_counts
from cdmaudit.operators.intervals import interval_endpoint_counts
from cdmaudit.plans import compare as C
from cdmaudit.plans import profile as P
from cdmaudit.sources.lake import Lake
from tests.helpers import write_lake

D = dt.date


def test_mask_keeps_rows_and_nulls_small_counts(spark):
    df = spark.createDataFrame([(1, 0), (2, 4), (3, 5), (4, None)], "k INT, n BIGINT")
    out = suppress_small_counts(df, ["n"]).orderBy("k").collect()
    assert [r.n for r in out] == [None, None, 5, None]


def test_mask_of_empty_frame_is_empty_with_same_columns(spark):
    df = spark.createDataFrame([], "k INT, n BIGINT")
    out = suppress_small_counts(df, ["n"])
    assert out.columns == ["k", "n"] and out.count() == 0


def test_subject_count_counts_distinct_persons(spark):
    df = spark.createDataFrame([("r1", 1), ("r1", 1), ("r1", 2)], "db STRING, person_id BIGINT")
    row = record_subject_counts(df).collect()[0]
    assert (row.n_rec, row.n_sub) == (3, 2)


def test_null_profile_one_null_in_three(spark):
    df = spark.createDataFrame([("r1", "a"), ("r1", None), ("r1", "")], "db STRING, v STRING")
    row = null_profile(df).collect()[0]
    assert (row.variable, row.n_na, row.n_total) == ("v", 1, 3)
    assert abs(row.pct_na - 100 / 3) < 1e-9


def test_value_classes(spark):
    df = spark.createDataFrame([(None,), (0.0,), (-1.0,), (2.5,)], "q DOUBLE")
    got = [r[0] for r in df.select(value_class("q")).collect()]
    assert got == [None, "zero value", "non-zero value", "non-zero value"]


def test_endpoints_keep_start_months_unless_full(spark):
    rows = [("r1", D(2024, 1, 15), D(2024, 3, 2))] * 5
    df = spark.createDataFrame(rows, "db STRING, s DATE, e DATE")
    left = interval_endpoint_counts(df, "s", "e").collect()
    assert [(r.month, r.n_start, r.n_end) for r in left] == [(D(2024, 1, 1), 5, None)]
    full = interval_endpoint_counts(df, "s", "e", how="full").orderBy("month").collect()
    assert [(r.month, r.n_start, r.n_end) for r in full] == [
        (D(2024, 1, 1), 5, None),
        (D(2024, 3, 1), None, 5),
    ]


def test_birth_counts_periods_or_persons(spark, scratch):
    persons = [(i, 1980, 8507) for i in range(5)]
    periods = [(i, i, D(2020, 1, 1), D(2021, 1, 1)) for i in range(5)] + [(9, 0, D(2022, 1, 1), D(2022, 6, 1))]
    lake = Lake(spark, write_lake(spark, scratch, {
        "person": ("person_id BIGINT, year_of_birth INT, gender_concept_id BIGINT", persons),
        "observation_period": (
            "observation_period_id BIGINT, person_id BIGINT, observation_period_start_date DATE, "
            "observation_period_end_date DATE", periods),
    }))
    assert P.birth(lake).collect()[0].n == 6
    assert P.birth(lake, unit="person").collect()[0].n == 5


def test_source_value_matching_two_vocabularies_repeats_count(spark, scratch):
    lake = Lake(spark, write_lake(spark, scratch, {
        "observation": ("person_id BIGINT, observation_concept_id BIGINT, observation_source_value STRING",
                        [(i, 5, "X") for i in range(7)]),
        "concept": ("concept_id BIGINT, concept_name STRING, vocabulary_id STRING, concept_code STRING",
                    [(100, "x one", "V1", "X"), (200, "x two", "V2", "X")]),
        "concept_relationship": ("concept_id_1 BIGINT, concept_id_2 BIGINT, relationship_id STRING", [(1, 1, "Is a")]),
        "source_to_concept_map": ("source_code STRING, target_concept_id BIGINT", [("Y", 3)]),
    }))
    out = P.observation_source_values(lake).collect()
    assert sorted((r.source_concept_id, r.n) for r in out) == [(100, 7), (200, 7)]


def test_nationality_groups_persons_without_statement(spark, scratch):
    lake = Lake(spark, write_lake(spark, scratch, {
        "person": ("person_id BIGINT, year_of_birth INT", [(i, 1990) for i in range(11)]),
        "observation": ("person_id BIGINT, observation_concept_id BIGINT, value_as_string STRING",
                        [(i, 4087925, "ES") for i in range(5)] + [(7, 99, "ignored")]),
    }))
    got = {r.nationality: r.n for r in P.obs_nationality(lake).collect()}
    assert got == {"ES": 5, None: 6}


def test_partly_mapped_source_value_counts_as_unmapped(spark, scratch):
    lake = Lake(spark, write_lake(spark, scratch, {
        "drug_exposure": ("person_id BIGINT, drug_source_value STRING, drug_concept_id BIGINT, drug_type_concept_id BIGINT",
                          [(1, "A", 0, 1), (2, "A", 9, 1), (3, "B", 9, 1), (4, None, 0, 1)]),
    }))
    row = P.drug_source_values(lake).collect()[0]
    assert (row.n, row.n_id0) == (2, 2)


def test_first_event_inside_observation(spark):
    events = spark.createDataFrame(
        [("r1", "c", 1, D(1999, 6, 1)), ("r1", "c", 1, D(2000, 3, 1)), ("r1", "c", 1, D(2000, 5, 1))],
        "db STRING, cohort_name STRING, person_id BIGINT, event_date DATE",
    )
    periods = spark.createDataFrame(
        [("r1", 1, D(2000, 1, 1), D(2000, 12, 31))],
        "db STRING, person_id BIGINT, observation_period_start_date DATE, observation_period_end_date DATE",
    )
    out = first_qualifying_entry(events, periods, "cohort_name").collect()
    assert [(r.cohort_start_date, r.cohort_end_date) for r in out] == [(D(2000, 3, 1), D(2000, 12, 31))]


def test_first_event_exit_is_latest_end_among_holding_periods(spark):
    events = spark.createDataFrame([("r1", "c", 1, D(2000, 3, 1))], "db STRING, cohort_name STRING, person_id BIGINT, event_date DATE")
    periods = spark.createDataFrame(
        [("r1", 1, D(2000, 1, 1), D(2000, 6, 30)), ("r1", 1, D(2000, 2, 1), D(2001, 1, 1))],
        "db STRING, person_id BIGINT, observation_period_start_date DATE, observation_period_end_date DATE",
    )
    out = first_qualifying_entry(events, periods, "cohort_name").collect()
    assert out[0].cohort_end_date == D(2001, 1, 1)


def test_trim_drops_first_start_and_last_end(spark):
    months = spark.createDataFrame(
        [("r1", D(2024, m, 1), 10, 10) for m in (1, 2, 3)], "db STRING, date DATE, n_start BIGINT, n_end BIGINT"
    )
    long = C.compare_endpoints(months, "r0", "r1")
    kept = {(r.date.month, r.obs_date) for r in C.trim_boundary_endpoints(long).collect()}
    assert kept == {(1, "n_end"), (2, "n_start"), (2, "n_end"), (3, "n_start")}


def test_mean_visits_truncates_and_nulls_on_masked(spark):
    visits = spark.createDataFrame(
        [("r0", "A", 10), ("r0", "A", 15), ("r1", "A", 10), ("r1", "A", None)], "db STRING, type_visit STRING, n BIGINT"
    )
    got = {r.db: r.mean_visits_per_year for r in C.mean_visits_per_year(visits, "r0", "r1").collect()}
    assert got == {"r0": 12, "r1": None}


def _measurements(spark, rows):
    return spark.createDataFrame(rows, "db STRING, measurement_concept_id BIGINT, concept_name STRING, n_rec BIGINT, n_sub BIGINT")


def test_diff_measurements_reads_presence_not_counts(spark):
    m = _measurements(spark, [
        ("r0", 1, "both masked", None, None), ("r1", 1, "both masked", None, None),
        ("r0", 2, "now masked", 20, 10), ("r1", 2, "now masked", None, 10),
        ("r0", 3, "gone", 9, 9), ("r1", 4, "new", 9, 9),
    ])
    got = {r.meas_concept_id: r.issue for r in C.diff_measurements(m, "r0", "r1").collect()}
    assert got == {2: "decreased n", 3: "removed", 4: "added"}
    literal = [(r.meas_concept_id, r.issue) for r in C.diff_measurements(m, "r0", "r1", literal=True).collect()]
    assert literal.count((1, "removed")) == 2 and (2, "removed") in literal


def test_diff_observation_sources_floor_and_order(spark):
    rows = [("r1", "a", 9), ("r1", "b", 10), ("r0", "c", 12), ("r1", "c", 6), ("r0", "d", 9), ("r1", "d", 6)]
    df = spark.createDataFrame(
        [(db, v, None, None, n) for db, v, n in rows],
        "db STRING, observation_source_value STRING, source_concept_name STRING, obs_concept_id BIGINT, n BIGINT",
    )
    got = [(r.observation_source_value, r.issue) for r in C.diff_observation_sources(df, "r0", "r1").collect()]
    assert got == [("b", "added"), ("c", "decreased n")]


def test_nationality_null_key_matches_once(spark):
    df = spark.createDataFrame([("r0", None, 6), ("r1", None, 7), ("r1", "ES", None)], "db STRING, nationality STRING, n BIGINT")
    got = [(r.nationality, r.n_old, r.n_new) for r in C.compare_nationality(df, "r0", "r1").collect()]
    assert got == [(None, "6", "7"), ("ES", None, "<5")]


def test_share_labels(spark):
    df = spark.createDataFrame([(1, 16), (2, 4), (None, 4), (1, 0)], "p BIGINT, w BIGINT")
    assert [r[0] for r in df.select(share_label("p", "w")).collect()] == ["1 (6.2%)", "2 (50%)", None, None]


def test_source_map_newly_mapped_is_added(spark):
    df = spark.createDataFrame(
        [("r0", "S1", "d", 0, "None"), ("r1", "S1", "d", 7, "SNOMED"), ("r0", "ONLY_OLD", "d", 1, "X")],
        "db STRING, source_code STRING, source_code_description STRING, target_concept_id BIGINT, target_vocabulary_id STRING",
    )
    assert [r.issue for r in C.diff_source_map(df, "r0", "r1").collect()] == ["added"]
    assert [r.issue for r in C.diff_source_map(df, "r0", "r1", literal=True).collect()] == ["removed"]
    unmatched = [(r.source_code, r.issue) for r in C.diff_source_map(df, "r0", "r1", unmatched=True).collect()]
    assert unmatched == [("S1", "added"), ("ONLY_OLD", "code removed")]


def test_table_counts_zero_for_absent_table(spark, scratch):
    lake = Lake(spark, write_lake(spark, scratch, {
        "person": ("person_id BIGINT, year_of_birth INT", [(1, 1990)]),
        "measurement": ("person_id BIGINT, measurement_concept_id BIGINT", [(1, 5), (1, 5)]),
    }))
    got = {r.table: (r.n_rec, r.n_sub) for r in P.table_counts(lake).collect()}
    assert got["measurement"] == (2, 1) and got["device_exposure"] == (0, 0)
    literal = {r.table: r.n_sub for r in P.table_counts(lake, literal=True).collect()}
    assert literal["measurement"] == 1 and literal["device_exposure"] == 0


def test_missing_required_column_names_the_table(spark, scratch):
    spark.createDataFrame([(1,)], "person_id BIGINT").write.parquet(f"{scratch}/death.parquet")
    lake = Lake(spark, scratch)
    try:
        lake.table("death")
    except ValueError as e:
        assert "death" in str(e) and "death_date" in str(e)
    else:
        raise AssertionError("missing column was not reported")


def test_cohort_panels_place_names(spark):
    df = spark.createDataFrame(
        [("r1", "atc ANTIDEPRESSANTS", 2020, 5), ("r1", "[I20-I25] ischaemic heart and renal", 2020, 6), ("r1", "other", 2020, 7)],
        "db STRING, cohort_name STRING, cohort_start_date INT, n BIGINT",
    )
    got = sorted((r.panel, r.cohort_name) for r in C.cohort_trend_panels(df, "r0", "r1").collect())
    assert got == [
        ("cardiovascular", "[I20-I25] ischaemic heart and renal"),
        ("medication", "atc ANTIDEPRESSANTS"),
        ("nervous_renal", "[I20-I25] ischaemic heart and renal"),
    ]


def test_unmapped_record_share_null_guard_and_skip(spark):
    id0 = spark.createDataFrame([("r1", "a", 1, 10), ("r1", "b", 1, None)], "db STRING, drug_source_value STRING, drug_type_concept_id BIGINT, n BIGINT")
    idn = spark.createDataFrame([("r1", 1, 30)], "db STRING, drug_type_concept_id BIGINT, n_rec BIGINT")
    strict = {r.drug_concept_id: (r.n, r.label) for r in C.unmapped_record_share(id0, idn, "r0", "r1").collect()}
    assert strict == {"id=0": (None, None), "id": (30, None)}
    skip = {r.drug_concept_id: (r.n, r.n_tot, r.label, r.n_masked) for r in
            C.unmapped_record_share(id0, idn, "r0", "r1", skip_masked=True).collect()}
    assert skip == {"id=0": (10, 40, "10 (25%)", 1), "id": (30, 40, "30 (75%)", 0)}


def test_a_cycle_in_the_hierarchy_fails(spark):
    from cdmaudit.operators.hierarchy import concept_descendants

    concept = spark.createDataFrame([("r1", i) for i in range(1, 5)], "db STRING, concept_id BIGINT")
    links = [("r1", 1, 2, "Subsumes"), ("r1", 2, 3, "Subsumes"), ("r1", 3, 2, "Subsumes"), ("r1", 3, 4, "Subsumes")]
    table = spark.createDataFrame(links, "db STRING, concept_id_1 BIGINT, concept_id_2 BIGINT, relationship_id STRING")
    with pytest.raises(ValueError, match="concept [23] is its own ancestor"):
        concept_descendants(concept, table)
