"""Shared pieces of the streaming jobs: file sources and a snapshot log sink.

The jobs keep, per key, the set of distinct rows seen so far in Spark's
state store (an update-mode aggregation) and hand each micro-batch's changed
keys to ``snapshot_sink``.  The sink publishes the batch as its own table
version (``<log>/batch-<id>``), so a batch replayed after a restart replaces
its earlier attempt instead of appending twice.  The current result is the
latest snapshot of every key (``latest_snapshots``), read with one scan of
the log.

Progress (source offsets and state) lives in the query's checkpoint folder;
a restarted job resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.sources.sinks import current_version, write_table

BATCH_COL = "batch_id"

# Version of the snapshot-log layout; default work folders carry it, so a
# changed layout starts a fresh stream instead of misreading an old log.
LOG_FORMAT = "v2"


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest files first.

    ``path`` may be a folder that receives new files or a single file.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        # A file source streams folders; a single file is selected by a glob
        # on its name within its folder.
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def snapshot_sink(log_root: str):
    """foreachBatch function publishing each micro-batch under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), log_root,
                    f"batch-{batch_id:012d}")

    return write


def read_log(spark: SparkSession, log_root: str, schema: StructType) -> DataFrame:
    """All published batches of a snapshot log (empty with ``schema`` if none)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(log_root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch-"):
                folder = current_version(spark, log_root, name)
                if folder:
                    paths.append(folder + "/parquet")
    if not paths:
        empty = StructType(list(schema.fields)).add(BATCH_COL, "long")
        return spark.createDataFrame([], empty)
    return spark.read.parquet(*paths)


def latest_snapshots(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key's latest batch (a key has one snapshot per batch it changed in)."""
    latest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
    return log.withColumn("_latest", latest).where(F.col(BATCH_COL) == F.col("_latest")) \
        .drop("_latest")


def run_available(writer) -> None:
    """Start a stream writer, process everything available now, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
