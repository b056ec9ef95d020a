"""Per-concept record and person counts kept current while measurement files arrive.

A Structured Streaming query reads new files with a declared schema and keeps, in its state
store, one running count per (release, concept, person).  Each micro-batch writes the keys it
changed to ``<output>/batch=<id>`` (overwriting that folder, so a replayed batch after a restart
rewrites the same rows).  Counts only grow, so the current count of a key is the largest one
written, and the per-concept result is one aggregation over those rows: records are the sum of
the person counts, persons the number of non-NULL persons.  No watermark is used: a row counts
however late it arrives.  Progress lives in the checkpoint folder, so a restarted run reads no
file twice and misses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmaudit.schemas import DB, RELEASE_COLUMN
from cdmaudit.sources import fs

MEASUREMENT_STREAM_SCHEMA = f"person_id BIGINT, measurement_concept_id BIGINT, {RELEASE_COLUMN} STRING"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_measurement_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rocksdb: bool = True,
):
    """Start the streaming query; returns the ``StreamingQuery``."""
    if rocksdb and not fs.exists(spark, checkpoint):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(MEASUREMENT_STREAM_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source)
    running = rows.groupBy(
        F.col(RELEASE_COLUMN).alias(DB), "measurement_concept_id", "person_id"
    ).agg(F.count(F.lit(1)).alias("n"))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(fs.join(output, f"batch={batch_id}"))

    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The per-concept counts as of the last completed micro-batch."""
    if not any(name.startswith("batch=") for name in fs.list_names(spark, output)):
        return spark.createDataFrame(
            [], f"{DB} STRING, measurement_concept_id BIGINT, n_rec BIGINT, n_sub BIGINT"
        )
    changes = spark.read.parquet(output)
    latest = changes.groupBy(DB, "measurement_concept_id", "person_id").agg(F.max("n").alias("n"))
    return latest.groupBy(DB, "measurement_concept_id").agg(
        F.sum("n").cast("bigint").alias("n_rec"), F.count("person_id").alias("n_sub")
    )


def stream_measurement_counts(
    spark: SparkSession, source: str, checkpoint: str, output: str, file_glob: str | None = None
) -> DataFrame:
    """Process every file available now (resuming from the checkpoint) and return the counts."""
    query = start_measurement_counts(spark, source, checkpoint, output, file_glob)
    query.awaitTermination()
    return current_counts(spark, output)
