"""Intermediate tables in the shared checkpoint folder.

A table written there cuts the lineage: when an executor is lost, only the tasks after the write
run again, and every later reader sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmaudit.session import work_dir
from cdmaudit.sources import fs

# Makes Spark delete an action's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A fresh folder of one run's intermediate tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = fs.join(self.root, name)
        # The stored table is all that later steps read, so its shuffles needn't fill the disks any longer.
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)
