"""The export load as a Structured Streaming file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.export import DATE_COLUMN, output_schema, parse_export_lines
from lakeshore.sources.files import unescape_uri

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_export_ingest(
    spark: SparkSession, src_dir: str, lake_path: str, checkpoint: str,
    pattern: str = "*.gz", max_files: int | None = None,
) -> DataFrame:
    """Pick up new gzip export files, parse every line, write partitioned by file date.

    The text source decompresses gzip by extension; the checkpoint and the
    file sink's log make each file count exactly once across restarts.  No
    watermark: re-sent and late events all stay.

    Spark looks the landed files up several times before it reads the first, by a task for
    each file.  Meanwhile, it is held to as many tasks as can run at once.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        _load_new_files(spark, f"{src_dir.rstrip('/')}/{pattern}", lake_path, checkpoint, max_files)
    finally:
        spark.conf.set(_LISTING_TASKS, before)
    return spark.read.schema(output_schema()).parquet(lake_path)


def _load_new_files(spark: SparkSession, files: str, lake_path: str, checkpoint: str, max_files: int | None) -> None:
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.load(files).select(
        F.col("value").alias("line"), unescape_uri(F.col("_metadata.file_name")).alias("file_name")
    )
    rows = parse_export_lines(raw)
    query = (
        rows.writeStream.format("parquet")
        .partitionBy(DATE_COLUMN)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(lake_path)
    )
    query.awaitTermination()
