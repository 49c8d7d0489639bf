"""The collector feed as a stream, and sinks that survive restarts.

A collector lands its lines as parquet files of ``(event_offset, arrival_ts,
collector, value)``; ``read_feed`` turns a landing folder into a streaming
DataFrame.  Progress lives in each query's checkpoint folder, so a stopped
query resumes at the first file it had not committed.

Sinks:

* the parquet file sink (``append_files``) is exactly-once on its own: it
  records committed files in its ``_spark_metadata`` log, and batch readers
  of the folder see only those;
* ``batch_log_sink`` keeps a keyed table current from ``foreachBatch``: each
  micro-batch appends the rows it changed, so its cost follows the change and
  not the size of the table.  Replaying a batch after a crash replaces its own
  rows.  ``read_latest`` gives the newest row of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FEED_SCHEMA = "event_offset bigint, arrival_ts timestamp, collector string, value string"


def read_feed(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the parquet files under ``landing``, oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments (default: drain what is there)."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_files(
    df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream to parquet files, exactly once."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return with_trigger(w, trigger).start(path)


def batch_log_sink(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch under ``batch=<id>``.

    Replaying a batch overwrites its own folder, so the log holds every
    batch exactly once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        (
            rows.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(path)
        )

    return run


def read_latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key in a table written by ``batch_log_sink``."""
    rest = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("last"))
    return newest.select(*keys, "last.*")


def run_foreach_batch(
    df: DataFrame, mode: str, fn, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return with_trigger(w, trigger).start()
