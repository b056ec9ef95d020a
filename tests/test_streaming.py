"""Streaming counts: files arriving in several runs, with a restart, give the batch result."""

import os

from pyspark.sql import functions as F

from cdmaudit.plans import profile as P
from cdmaudit.sources.lake import Lake
from cdmaudit.streaming import measurement_counts as S


def test_stream_counts_equal_batch_counts_across_restarts(spark, data_dir, scratch):
    lake = Lake(spark, f"{data_dir}/odd")
    rows = lake.raw("measurement").withColumn("__part", F.abs(F.hash("measurement_id")) % 4)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    for part in range(4):
        rows.where(F.col("__part") == part).drop("__part").coalesce(1).write.parquet(f"{scratch}/staged{part}")
    checkpoint, output = f"{scratch}/checkpoint", f"{scratch}/changes"

    def arrive(part):
        for f in os.listdir(f"{scratch}/staged{part}"):
            if f.endswith(".parquet"):
                os.rename(f"{scratch}/staged{part}/{f}", f"{incoming}/part{part}-{f}")

    arrive(0)
    arrive(1)
    S.stream_measurement_counts(spark, incoming, checkpoint, output)
    arrive(2)
    arrive(3)
    S.stream_measurement_counts(spark, incoming, checkpoint, output)
    again = S.stream_measurement_counts(spark, incoming, checkpoint, output)
    expected = P.measurements_concepts(lake, min_count=None).select("db", "measurement_concept_id", "n_rec", "n_sub")
    assert sorted(again.collect()) == sorted(expected.collect())
