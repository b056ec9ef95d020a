"""Comparing two releases' profiles.

Inputs are masked profile results carrying ``db``; ``old`` and ``new`` are release labels.
Diffs are null-safe full or anti joins keyed on the result's key, which Spark plans as
sort-merge joins, so they scale with the number of keys (source codes and concepts have no size
bound) and never pass a result through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmaudit.functions.columns import null_guarded, share_label
from cdmaudit.schemas import DB

MIN_COUNT = 5


def _only(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(DB) == label)


def _both(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.where(F.col(DB).isin(old, new))


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], lsuf: str, rsuf: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[f"{k}{lsuf}"].eqNullSafe(right[f"{k}{rsuf}"])
    return cond


def _suffixed(df: DataFrame, cols: Sequence[str], suffix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}{suffix}") for c in cols])


def stack_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append two tagged results by column name, keeping duplicates."""
    return old_df.unionByName(new_df)


def compare_snapshots(snapshot: DataFrame, old: str, new: str) -> DataFrame:
    return _both(snapshot, old, new).select(
        F.col("cdm_name").alias("cdm"),
        F.col(DB).alias("inst"),
        F.col("cdm_version").alias("version"),
        F.col("cdm_release_date").alias("release_date"),
        F.col("vocabulary_version").alias("voc_version"),
        "person_count",
        F.col("latest_observation_period_end_date").alias("latest_obs"),
        F.col("snapshot_date").alias("snapshot"),
    )


def compare_distribution(result: DataFrame, old: str, new: str) -> DataFrame:
    """Both releases' rows of one result, side by side in long form, unaggregated."""
    return _both(result, old, new)


def compare_endpoints(months: DataFrame, old: str, new: str, name: str = "obs_date") -> DataFrame:
    """Monthly start and end counts in long form: one row per month and endpoint kind."""
    long = _both(months, old, new).unpivot(["date", DB], ["n_start", "n_end"], name, "n")
    return long.select("date", DB, name, "n")


def trim_boundary_endpoints(endpoints: DataFrame, name: str = "obs_date") -> DataFrame:
    """Drop each release's first and last endpoint row (date ascending, NULL date last, starts
    before ends), which reflect the data window rather than real starts and ends.

    The first and last keys per release come from one small aggregation; no release is ever
    gathered into one task.
    """
    key = F.struct(
        F.col("date").isNull().alias("k0"),
        F.col("date").alias("k1"),
        (F.col(name) != "n_start").alias("k2"),
    )
    keyed = endpoints.withColumn("__key", key)
    bounds = keyed.groupBy(DB).agg(F.min("__key").alias("__first"), F.max("__key").alias("__last"))
    kept = keyed.join(bounds, DB).where((F.col("__key") != F.col("__first")) & (F.col("__key") != F.col("__last")))
    return kept.select("date", DB, name, "n")


def visit_trend(visits: DataFrame, new: str) -> DataFrame:
    return _only(visits, new).select("type_visit", "date_visit", "n")


def mean_visits_per_year(visits: DataFrame, old: str, new: str) -> DataFrame:
    """Mean of the yearly counts per release and visit name, truncated; NULL if any is masked."""
    return _both(visits, old, new).groupBy(DB, "type_visit").agg(
        null_guarded(F.floor(F.avg("n")), "n").cast("bigint").alias("mean_visits_per_year")
    )


def _fell(old_col: Column, new_col: Column) -> Column:
    """A count fell: visible to masked, or visible to a smaller visible count."""
    return old_col.isNotNull() & (new_col.isNull() | (new_col < old_col))


def diff_measurements(measurements: DataFrame, old: str, new: str, literal: bool = False) -> DataFrame:
    """Measurement concepts removed, added, or with fewer records or persons in the new release.

    Presence is decided by a row's existence, not by its counts, so a masked count is not read as
    an absent concept.  ``literal`` instead reads any NULL record count as absence.
    """
    cols = ["measurement_concept_id", "concept_name", "n_rec", "n_sub"]
    o = _suffixed(_only(measurements, old), cols, "_old").withColumn("__in_old", F.lit(True))
    n = _suffixed(_only(measurements, new), cols, "_new").withColumn("__in_new", F.lit(True))
    joined = o.join(n, _null_safe(o, n, ["measurement_concept_id"], "_old", "_new"), "full")
    counts = ["n_rec_old", "n_sub_old", "n_rec_new", "n_sub_new"]
    meas_id = F.coalesce("measurement_concept_id_old", "measurement_concept_id_new").alias("meas_concept_id")
    if not literal:
        in_old = F.coalesce(F.col("__in_old"), F.lit(False))
        in_new = F.coalesce(F.col("__in_new"), F.lit(False))
        issue = (
            F.when(in_old & ~in_new, F.lit("removed"))
            .when(~in_old & in_new, F.lit("added"))
            .when(
                in_old
                & in_new
                & (_fell(F.col("n_rec_old"), F.col("n_rec_new")) | _fell(F.col("n_sub_old"), F.col("n_sub_new"))),
                F.lit("decreased n"),
            )
        )
        name = F.when(in_old & ~in_new, F.col("concept_name_old")).otherwise(F.col("concept_name_new"))
        out = joined.select(meas_id, name.alias("concept_name"), *counts, issue.alias("issue"))
        return out.where(F.col("issue").isNotNull())

    issue = (
        F.when(F.col("n_rec_new").isNull(), F.lit("removed"))
        .when(F.col("n_rec_old").isNull(), F.lit("added"))
        .otherwise(F.lit("decreased n"))
    )

    def part(cond: Column, name_col: str) -> DataFrame:
        return joined.where(cond).select(meas_id, F.col(name_col).alias("concept_name"), *counts, issue.alias("issue"))

    fell = (F.col("n_rec_new") < F.col("n_rec_old")) | (F.col("n_sub_new") < F.col("n_sub_old"))
    return (
        part(F.col("n_rec_new").isNull(), "concept_name_old")
        .unionByName(part(F.col("n_rec_old").isNull(), "concept_name_new"))
        .unionByName(part(F.coalesce(fell, F.lit(False)), "concept_name_new"))
    )


def diff_observation_sources(
    sources: DataFrame,
    old: str,
    new: str,
    keys: Sequence[str] = ("observation_source_value",),
    floor: int = 10,
) -> DataFrame:
    """Observation source values added, removed or with fewer records, keeping those with at
    least ``floor`` records in either release; added first, then removed, then decreased, each
    largest first.  ``keys`` may add ``obs_concept_id`` to the match.
    """
    attrs = ["observation_source_value", "source_concept_name", "obs_concept_id", "n"]
    o = _suffixed(_only(sources, old), attrs, "_old")
    n = _suffixed(_only(sources, new), attrs, "_new")
    o, n = o.withColumn("in_old", F.lit(True)), n.withColumn("in_new", F.lit(True))
    # One full join finds all three issues, so the traced observations are read once per release.
    issue = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(F.col("n_new") < F.col("n_old"), "decreased n")
    )
    out_cols = ["observation_source_value", "source_concept_name", "obs_concept_id"]
    rank = F.when(F.col("issue") == "added", 0).when(F.col("issue") == "removed", 1).otherwise(2)
    size = F.when(F.col("issue") == "added", F.col("n_new")).otherwise(F.col("n_old"))
    return (
        o.join(n, _null_safe(o, n, keys, "_old", "_new"), "full")
        .select(
            *[F.when(F.col("in_old").isNull(), F.col(f"{c}_new")).otherwise(F.col(f"{c}_old")).alias(c) for c in out_cols],
            "n_new",
            "n_old",
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull() & ((F.col("n_new") >= floor) | (F.col("n_old") >= floor)))
        .orderBy(rank, size.desc_nulls_last(), F.col("observation_source_value").asc_nulls_last(), "obs_concept_id")
    )


def compare_nationality(
    nationality: DataFrame, old: str, new: str, literal: bool = False, min_count: int = MIN_COUNT
) -> DataFrame:
    """Nationalities side by side as display text, largest new count first.

    A count shows as its digits, '<k' when the release has the nationality but its count is
    masked, and NULL when the release lacks it.  ``literal`` shows every NULL count as NULL.
    """
    o = _suffixed(_only(nationality, old), ["nationality", "n"], "_old").withColumn("__in_old", F.lit(True))
    n = _suffixed(_only(nationality, new), ["nationality", "n"], "_new").withColumn("__in_new", F.lit(True))
    joined = o.join(n, _null_safe(o, n, ["nationality"], "_old", "_new"), "full")

    def text(count: str, present: str) -> Column:
        c = F.col(count)
        if literal:
            return F.when(c < min_count, F.lit(f"<{min_count}")).otherwise(c.cast("string"))
        return F.when(c.isNotNull(), c.cast("string")).when(F.col(present).isNotNull(), F.lit(f"<{min_count}"))

    return joined.orderBy(F.col("n_new").desc_nulls_last(), F.col("n_old").desc_nulls_last()).select(
        F.coalesce("nationality_old", "nationality_new").alias("nationality"),
        text("n_old", "__in_old").alias("n_old"),
        text("n_new", "__in_new").alias("n_new"),
    )


def compare_drug_quantity(quantity: DataFrame, old: str, new: str) -> DataFrame:
    """Both releases' quantity completeness rows, each with the total per release and record
    type name (NULL when any count in the group is masked).  A group holds one row per value
    class of one record type, so the window never grows with the data."""
    rows = _both(quantity, old, new)
    group = Window.partitionBy(DB, "concept_name")
    total = F.when(F.count("n").over(group) == F.count(F.lit(1)).over(group), F.sum("n").over(group))
    return rows.select(DB, "drug_type_concept_id", "concept_name", "quantity_val", "n", total.cast("bigint").alias("total_n"))


def unmapped_source_share(source_values: DataFrame, old: str, new: str) -> DataFrame:
    """Distinct drug source values and the unmapped ones, in long form with display labels."""
    rows = _both(source_values, old, new)
    n_rows = rows.select(DB, F.col("n").cast("string").alias("label"), F.lit("n").alias("variable"), F.col("n"))
    id0_rows = rows.select(
        DB, share_label("n_id0", "n").alias("label"), F.lit("n_id0").alias("variable"), F.col("n_id0").alias("n")
    )
    return n_rows.unionByName(id0_rows)


def unmapped_record_share(
    unmapped: DataFrame, mapped: DataFrame, old: str, new: str, skip_masked: bool = False
) -> DataFrame:
    """Unmapped ('id=0') and mapped ('id') drug records per release with their share of the total.

    By default one masked count makes the sums NULL; ``skip_masked`` sums the visible counts and
    reports how many were skipped in ``n_masked``.
    """

    def totals(df: DataFrame, col: str, label: str) -> DataFrame:
        if skip_masked:
            n = F.coalesce(F.sum(col), F.lit(0))
        else:
            n = null_guarded(F.sum(col), col)
        return _both(df, old, new).groupBy(DB).agg(
            n.cast("bigint").alias(f"n_{label}"), F.count_if(F.col(col).isNull()).alias(f"m_{label}")
        )

    per_db = totals(unmapped, "n", "id0").join(totals(mapped, "n_rec", "id"), DB, "full")
    # A side without rows has no records; a masked sum stays NULL.
    for side in ("id0", "id"):
        per_db = per_db.withColumn(f"n_{side}", F.when(F.col(f"m_{side}").isNull(), 0).otherwise(F.col(f"n_{side}")))
    per_db = per_db.fillna(0, ["m_id0", "m_id"])
    with_tot = per_db.withColumn("n_tot", F.col("n_id0") + F.col("n_id"))
    long = with_tot.select(
        DB,
        F.inline(
            F.array(
                F.struct(F.lit("id=0").alias("drug_concept_id"), F.col("n_id0").alias("n"), F.col("m_id0").alias("n_masked")),
                F.struct(F.lit("id").alias("drug_concept_id"), F.col("n_id").alias("n"), F.col("m_id").alias("n_masked")),
            )
        ),
        "n_tot",
    )
    out = long.select(DB, "drug_concept_id", "n", "n_tot", share_label("n", "n_tot").alias("label"), "n_masked")
    if not skip_masked:
        out = out.drop("n_masked")
    return out


# Topic panels for yearly cohort counts: panel name, and the name fragments that place a cohort
# in it ('ATC' in any case; the others case-sensitive).
COHORT_PANELS: tuple[tuple[str, tuple[str, ...], bool], ...] = (
    ("medication", ("ATC",), True),
    ("perinatal", ("Pregnancy", "perinatal"), False),
    ("cardiovascular", ("heart", "veins", "arteries"), False),
    ("nervous_renal", ("nervous", "renal"), False),
)


def cohort_trend_panels(yearly: DataFrame, old: str, new: str, panels=COHORT_PANELS) -> DataFrame:
    """Both releases' yearly cohort counts, one row per panel a cohort's name places it in."""
    name = F.col("cohort_name")
    tags = []
    for panel, fragments, any_case in panels:
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | (F.lower(name).contains(frag.lower()) if any_case else name.contains(frag))
        tags.append(F.when(cond, F.lit(panel)))
    return _both(yearly, old, new).select(
        F.explode(F.array_compact(F.array(*tags))).alias("panel"), DB, "cohort_name", "cohort_start_date", "n"
    )


def diff_source_map(
    source_map: DataFrame, old: str, new: str, literal: bool = False, unmatched: bool = False
) -> DataFrame:
    """Local source codes whose target concept differs between releases.

    'added' when the target vocabulary stops being 'None' (newly mapped), 'removed' when it
    becomes 'None', else 'changed'; ordered changed, added, removed.  ``literal`` swaps the two
    labels, as a reading with the releases reversed does.  ``unmatched`` also reports codes found
    in one release only ('code added', 'code removed').
    """
    cols = ["source_code", "source_code_description", "target_concept_id", "target_vocabulary_id"]
    o = _suffixed(_only(source_map, old), cols, "_old")
    n = _suffixed(_only(source_map, new), cols, "_new")
    pairs = o.join(n, o["source_code_old"] == n["source_code_new"], "inner").where(
        F.col("target_concept_id_old").isNotNull()
        & F.col("target_concept_id_new").isNotNull()
        & (F.col("target_concept_id_old") != F.col("target_concept_id_new"))
    )
    vo, vn = F.col("target_vocabulary_id_old"), F.col("target_vocabulary_id_new")
    first, second = ("removed", "added") if literal else ("added", "removed")
    issue = (
        F.when(vo.isNull() | vn.isNull(), F.lit(None).cast("string"))
        .when((vo == "None") & (vn != "None"), F.lit(first))
        .when((vn == "None") & (vo != "None"), F.lit(second))
        .otherwise(F.lit("changed"))
    )

    def shaped(df: DataFrame, code: Column, desc: Column, iss: Column) -> DataFrame:
        return df.select(
            code.alias("source_code"),
            desc.alias("source_description"),
            F.col("target_concept_id_old").alias("target_id_old"),
            F.col("target_vocabulary_id_old").alias("target_voc_old"),
            F.col("target_concept_id_new").alias("target_id_new"),
            F.col("target_vocabulary_id_new").alias("target_voc_new"),
            iss.alias("issue"),
        )

    out = shaped(pairs, F.col("source_code_old"), F.col("source_code_description_old"), issue)
    if unmatched:
        gone = o.join(n, o["source_code_old"] == n["source_code_new"], "left_anti")
        for c in cols:
            gone = gone.withColumn(f"{c}_new", F.lit(None).cast("bigint" if c == "target_concept_id" else "string"))
        came = n.join(o, n["source_code_new"] == o["source_code_old"], "left_anti")
        for c in cols:
            came = came.withColumn(f"{c}_old", F.lit(None).cast("bigint" if c == "target_concept_id" else "string"))
        out = out.unionByName(
            shaped(came, F.col("source_code_new"), F.col("source_code_description_new"), F.lit("code added"))
        ).unionByName(
            shaped(gone, F.col("source_code_old"), F.col("source_code_description_old"), F.lit("code removed"))
        )
    order = F.array_position(
        F.array(*[F.lit(x) for x in ("changed", "added", "removed", "code added", "code removed")]), F.col("issue")
    )
    return out.orderBy(
        F.when(order == 0, F.lit(99)).otherwise(order), "source_code", "target_id_old", "target_id_new"
    )
