"""The activity load and daily counts as Structured Streaming file streams.

Both parse the lines of landed files against the declared schema; the checkpoint records
which files were processed, so a restart reads only new files.  There is
no watermark: late events must be kept and counted in their own day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakeshore.plans.activity import HASH_COLUMN, load_lines, read_lake
from lakeshore.schemas import CORRUPT_COLUMN, PARTITION_COLUMNS, lake_schema
from lakeshore.sources.files import relative_key

SMALL_BATCH = 200
_LOOKED_UP = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def _events(spark: SparkSession, src_root: str, pattern: str, max_files: int | None) -> DataFrame:
    """Loaded rows of the files that fit ``pattern``.

    Spark is given the folders, not the files: it lists each path that it is given by
    a task of its own, which for many small files takes longer than reading them.
    """
    folders, _, name = pattern.rpartition("/")
    reader = spark.readStream.format("text").option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    key = relative_key(F.col("_metadata.file_path"), src_root)
    lines = reader.load(f"{src_root.rstrip('/')}/{folders}").select(key.alias("file_key"), F.col("value").alias("line"))
    # A file that lies where a folder is expected fits the folders' pattern too.
    return load_lines(lines.where(F.size(F.split("file_key", "/")) > len(folders.split("/"))))


def _run(stream: DataStreamWriter, spark: SparkSession, max_files: int | None, path: str | None = None) -> None:
    """Run a stream until every landed file is processed.

    Spark looks up to 32 files of a micro-batch up by itself, and more in a job with a task for
    each.  As long as micro-batches are small, such jobs take longer than the look-up.
    """
    before = spark.conf.get(_LOOKED_UP)
    spark.conf.set(_LOOKED_UP, max(int(before), min(max_files or 0, SMALL_BATCH)))
    try:
        stream.trigger(availableNow=True).start(path).awaitTermination()
    finally:
        spark.conf.set(_LOOKED_UP, before)


def ingest_event_stream(
    spark: SparkSession, src_root: str, lake_path: str, checkpoint: str,
    pattern: str = "uploaded_files/*/*/*/*", max_files: int | None = None,
) -> DataFrame:
    """Run the stream until every landed file is processed; return the lake.

    The Parquet file sink commits each micro-batch in ``_spark_metadata``
    together with the source offsets in the checkpoint, so across a stop
    and restart no file is lost or written twice.  Rows are brought together by event
    day before the write, so that a micro-batch leaves few files.
    """
    stream = (
        _events(spark, src_root, pattern, max_files)
        .hint("rebalance", spark.sparkContext.defaultParallelism, *[F.col(c) for c in PARTITION_COLUMNS])
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .option("compression", "gzip")
    )
    _run(stream, spark, max_files, lake_path)
    return read_stream_lake(spark, lake_path)


def read_stream_lake(spark: SparkSession, lake_path: str, more: Sequence[str] = ()) -> DataFrame:
    """Rows committed by the stream (the sink's log decides which files count), and the columns of ``more``."""
    rows = spark.read.schema(lake_schema().add(CORRUPT_COLUMN, "string")).parquet(lake_path)
    return rows.select(*lake_schema().fieldNames(), *more)


def _write_changes(path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch replaces its own folder, so a replayed batch is harmless.
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return run


def stream_daily_counts(
    spark: SparkSession, src_root: str, changes_path: str, checkpoint: str,
    pattern: str = "uploaded_files/*/*/*/*", max_files: int | None = None,
) -> DataFrame:
    """Keep per (day, verb) counts current as files land; return the final counts.

    The stateful aggregate keeps one counter per (day, verb, record hash) in
    the checkpointed state store; each trigger emits the counters it changed.
    Counters only grow, so the newest value of each is its maximum, and the
    report is a plain aggregation over the emitted changes.
    """
    events = _events(spark, src_root, pattern, max_files)
    per_record = events.groupBy(F.col("_partitionByDate").alias("day"), "verb", F.col(HASH_COLUMN).alias("record_hash")).agg(
        F.count(F.lit(1)).alias("n")
    )
    stream = (
        per_record.writeStream.outputMode("update")
        .foreachBatch(_write_changes(changes_path))
        .option("checkpointLocation", checkpoint)
    )
    _run(stream, spark, max_files)
    return daily_counts_from_changes(spark, changes_path)


def daily_counts_from_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    changes = spark.read.schema("day string, verb string, record_hash string, n long").parquet(changes_path)
    latest = changes.groupBy("day", "verb", "record_hash").agg(F.max("n").alias("n"))
    return latest.groupBy("day", "verb").agg(
        F.sum("n").cast("long").alias("events"), F.count("record_hash").alias("distinct_records")
    )


__all__ = ["ingest_event_stream", "stream_daily_counts", "read_lake", "read_stream_lake"]
