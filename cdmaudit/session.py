"""Session settings the jobs are designed for, and the shared folder for lineage cuts.

Iterative jobs (the hierarchy closure) and streaming state need a reliable, shared folder.  It is
read from the session's ``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cdmaudit.sources import fs

# Settings for large lakes: adaptive execution re-plans joins from runtime sizes (broadcasting only
# sides that measure under the threshold), coalesces small shuffle partitions and splits skewed
# ones, e.g. the unmapped concept 0 or a very active person.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Profile results are computed several at a time; small ones then needn't wait for large ones.
    "spark.scheduler.mode": "FAIR",
}


def build_session(master: str | None = None, app_name: str = "cdmaudit", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also makes it the checkpoint dir."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = fallback or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # Single-machine runs (tests, a laptop) have no shared folder; a fresh local one is
        # safe there because driver and executors share the disk.
        root = tempfile.mkdtemp(prefix="cdmaudit-checkpoint-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store) "
            "that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared checkpoint folder."""
    return fs.join(checkpoint_root(spark), f"cdmaudit-{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back.

    The planner then knows its size before any join runs, so a small table is broadcast and filters
    the large side where it is scanned.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
