"""The profile store: exact text round trip, per-result completion, resuming, comparing."""

import os
import shutil

from cdmaudit.plans import jobs as J
from cdmaudit.sources.lake import Lake


def test_ensure_profile_resumes_and_reuses(spark, data_dir, scratch):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    label = lake.release_labels()[-1]
    first = {r.result: (r.n_rows, r.status) for r in J.ensure_profile(lake, scratch, label).collect()}
    assert {s for _, s in first.values()} == {"computed"}
    second = {r.result: (r.n_rows, r.status) for r in J.ensure_profile(lake, scratch, label).collect()}
    assert {s for _, s in second.values()} == {"reused"}
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    # A result that lost its completion mark (a stopped write) and one deleted are redone.
    os.remove(f"{scratch}/{label}/birth/_SUCCESS")
    shutil.rmtree(f"{scratch}/{label}/drugs_id_n")
    third = {r.result: r.status for r in J.ensure_profile(lake, scratch, label).collect()}
    assert {k for k, s in third.items() if s == "computed"} == {"birth", "drugs_id_n"}


def test_report_reruns_give_the_same_comparisons(spark, data_dir, scratch):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    labels = lake.release_labels()
    old, new = labels[-2], labels[-1]
    first = sorted(tuple(r) for r in J.release_report(lake, scratch, old, new).collect())
    marks = {p: os.path.getmtime(f"{scratch}/{new}/{p}/_SUCCESS") for p in os.listdir(f"{scratch}/{new}")}
    second = sorted(tuple(r) for r in J.release_report(lake, scratch, old, new).collect())
    assert first == second
    assert marks == {p: os.path.getmtime(f"{scratch}/{new}/{p}/_SUCCESS") for p in os.listdir(f"{scratch}/{new}")}
    names = {c for c, _ in first}
    assert {"diff_measurements", "diff_source_map", "compare_distribution:table_counts"} <= names


def test_compare_skips_diffs_without_both_releases(spark, data_dir, scratch):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    labels = lake.release_labels()
    J.profile_release(lake.only(labels[-1]), scratch)
    names = {r.comparison for r in J.compare_releases(spark, scratch, labels[-2], labels[-1]).collect()}
    assert "diff_measurements" not in names and "compare_snapshots" in names and "visit_trend" in names
