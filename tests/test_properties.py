"""Laws that hold on real samples: idempotent masking, self-comparisons are empty, swapping the
releases swaps added and removed, the drug checks add up, cohorts have one entry per person."""

from pyspark.sql import functions as F

from cdmaudit import runs
from cdmaudit.operators.counts import suppress_small_counts
from cdmaudit.plans import compare as C
from cdmaudit.plans import profile as P
from cdmaudit.sources.lake import Lake


def test_masking_is_idempotent_and_leaves_nothing_small(spark, data_dir):
    once = runs.suppress_small_counts(spark, f"{data_dir}/sf0.01")
    twice = suppress_small_counts(once, ["n"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("n") < 5).count() == 0


def test_release_against_itself_has_no_differences(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    new = lake.release_labels()[-1]
    m = P.measurements_concepts(lake.only(new))
    same = m.unionByName(m.withColumn("db", F.lit("copy")))
    assert C.diff_measurements(same, new, "copy").count() == 0
    stc = P.source_to_concept_copy(lake.only(new)).dropDuplicates(["source_code"])
    both = stc.unionByName(stc.withColumn("db", F.lit("copy")))
    assert C.diff_source_map(both, new, "copy").count() == 0
    osv = P.observation_source_values(lake.only(new))
    pair = osv.unionByName(osv.withColumn("db", F.lit("copy")))
    by_concept = C.diff_observation_sources(pair, new, "copy", keys=("observation_source_value", "obs_concept_id"))
    assert by_concept.where(F.col("issue") == "decreased n").count() == 0


def test_swapping_releases_swaps_added_and_removed(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    old, new = runs.latest_two(lake)
    m = P.measurements_concepts(lake)
    fwd = {(r.meas_concept_id, r.issue) for r in C.diff_measurements(m, old, new).collect() if r.issue != "decreased n"}
    swap = {"added": "removed", "removed": "added"}
    back = {(r.meas_concept_id, swap[r.issue]) for r in C.diff_measurements(m, new, old).collect() if r.issue != "decreased n"}
    assert fwd == back
    stc = P.source_to_concept_copy(lake)
    plain = sorted((r.source_code, r.issue) for r in C.diff_source_map(stc, old, new).collect())
    literal = sorted((r.source_code, swap.get(r.issue, r.issue)) for r in C.diff_source_map(stc, old, new, literal=True).collect())
    assert plain == literal


def test_drug_checks_add_up_to_the_drug_table(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    id0 = P.drug_source_values_id0_n(lake, min_count=0).groupBy("db").agg(F.sum("n").alias("a"))
    idn = P.drugs_id_n(lake, min_count=0).groupBy("db").agg(F.sum("n_rec").alias("b"))
    nulls = lake.table("drug_exposure").where(F.col("drug_concept_id").isNull()).groupBy("db").count()
    total = lake.table("drug_exposure").groupBy("db").agg(F.count(F.lit(1)).alias("t"))
    joined = total.join(id0, "db", "left").join(idn, "db", "left").join(nulls, "db", "left").fillna(0).collect()
    assert all(r.t == r.a + r.b + r["count"] for r in joined)


def test_cohorts_have_one_entry_per_set_and_person(spark, data_dir):
    cohorts = runs.concept_cohorts(spark, f"{data_dir}/sf0.01")
    assert cohorts.count() == cohorts.select("db", "cohort_name", "subject_id").distinct().count()
    assert cohorts.where(F.col("cohort_end_date") < F.col("cohort_start_date")).count() == 0


def test_repartitioning_the_input_changes_nothing(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    base = sorted(P.measurements_concepts(lake).collect())
    lake._cache["measurement"] = lake.table("measurement").repartition(13, "person_id")
    assert sorted(P.measurements_concepts(lake).collect()) == base


def test_approximate_persons_within_five_percent(spark, data_dir):
    exact = {(r.db, r.measurement_concept_id): r.n_sub for r in
             P.measurements_concepts(Lake(spark, f"{data_dir}/sf0.01"), min_count=None).collect()}
    approx = runs.approx_measurement_subjects(spark, f"{data_dir}/sf0.01").collect()
    assert len(approx) == len(exact)
    assert all(abs(r.n_sub - exact[(r.db, r.measurement_concept_id)]) <= 0.05 * exact[(r.db, r.measurement_concept_id)] for r in approx)


def test_birth_persons_never_exceed_birth_rows(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.01")
    rows = {(r.db, r.year_of_birth, r.sex): r.n for r in P.birth(lake, min_count=0).collect()}
    assert all(r.n <= rows[(r.db, r.year_of_birth, r.sex)] for r in P.birth(lake, min_count=0, unit="person").collect())
