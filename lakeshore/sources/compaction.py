"""Merging the small files of a partitioned lake while others read it.

Loads write each partition in folders of their own, ``load_batch=<id>``.  A compaction
writes the rows of a partition's folders once more, in few large files, as a folder
``load_batch=compact-<id>``, and then adds one small file to ``_compactions`` that
names the new folders and those they replace.  Readers go by these lists, so they switch
from the old folders to the new ones at once.  A compaction that stops half-way has no
list: its folders don't count, and the next one starts anew.  Replaced folders stay for
readers that have already begun.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from lakeshore.workspace import cut_lineage

BATCH_COLUMN = "load_batch"
LISTS = "_compactions"
TARGET_BYTES = 128 << 20
_MADE_HERE = "compact-"


def _lists(spark: SparkSession, lake_path: str) -> DataFrame | None:
    """The folders that finished compactions made or replaced, or None if there is no such compaction yet."""
    try:
        return spark.read.parquet(f"{lake_path.rstrip('/')}/{LISTS}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _folder(columns: Sequence[str]) -> Column:
    """A text that names the folder of a row; rows without a day have one of their own."""
    return F.to_json(F.struct(*columns, BATCH_COLUMN))


def live_rows(rows: DataFrame, lake_path: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` of the lake, without those in folders that a compaction replaced or did not finish."""
    lists = _lists(rows.sparkSession, lake_path)
    ours = F.coalesce(F.startswith(BATCH_COLUMN, F.lit(_MADE_HERE)), F.lit(False))
    if lists is None:
        return rows.where(~ours)
    # A folder made by one compaction may be replaced by a later one.
    status = lists.groupBy("folder").agg(F.min("live").alias("_live"))
    known = rows.join(status, _folder(columns) == F.col("folder"), "left")
    return known.where(F.coalesce("_live", ~ours)).drop("folder", "_live")


def partition_files(spark: SparkSession, lake_path: str, schema, columns: Sequence[str]) -> DataFrame:
    """One row per data file that counts: the partition's ``columns``, folder, bytes and rows.  Only file footers are read."""
    rows = spark.read.schema(schema).parquet(lake_path)
    rows = rows.select(*columns, BATCH_COLUMN, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    files = live_rows(rows, lake_path, columns).groupBy(*columns, BATCH_COLUMN, "path", "bytes").agg(F.count("*").alias("rows"))
    return files.select(*columns, _folder(columns).alias("folder"), "bytes", "rows")


def compact(spark: SparkSession, lake_path: str, schema, columns: Sequence[str], target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of each partition into as few as ``target_bytes`` allows, and return how many partitions changed.

    ``schema`` has all columns of the files, those of the partitions and ``load_batch``
    included.  Every row stays, repeated ones too.  Partitions that can't have fewer files
    are not touched.
    """
    files = cut_lineage(partition_files(spark, lake_path, schema, columns))
    plan = files.groupBy(*columns).agg(F.count("*").alias("files"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    plan = cut_lineage(plan.withColumn("_parts", F.ceil(F.col("bytes") / target_bytes).cast("int")).where("files > _parts"))
    changed = plan.count()
    if not changed:
        return 0
    batch = f"{_MADE_HERE}{uuid.uuid4().hex[:12]}"
    same = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_plan.{c}")) for c in columns]
    rows = live_rows(spark.read.schema(schema).parquet(lake_path), lake_path, columns).drop(BATCH_COLUMN)
    for several in (False, True):
        part = plan.where(F.col("_parts") > 1 if several else F.col("_parts") <= 1)
        most = part.agg(F.max(F.ceil(F.col("rows") / F.col("_parts")))).first()[0]
        if most is None:
            continue
        chosen = rows.alias("_rows").join(part.select(*columns, "_parts").alias("_plan"), same).select("_rows.*", "_parts")
        salt = F.pmod(F.xxhash64(*rows.columns), F.col("_parts")).alias("_salt")
        dealt = chosen.select("*", salt).repartition(*[F.col(c) for c in columns], F.col("_salt")).drop("_parts", "_salt")
        dealt = dealt.withColumn(BATCH_COLUMN, F.lit(batch))
        dealt.write.mode("append").partitionBy(*columns, BATCH_COLUMN).option("compression", "gzip").option(
            "maxRecordsPerFile", int(most * 1.2) + 1 if several else 0
        ).parquet(lake_path)
    replaced = files.alias("_rows").join(plan.alias("_plan"), same, "left_semi")
    made = plan.select(*columns, F.lit(batch).alias(BATCH_COLUMN)).select(_folder(columns).alias("folder"), F.lit(True).alias("live"))
    # One file, which appears as a whole: from here on, readers take the new folders.
    replaced.select("folder", F.lit(False).alias("live")).distinct().union(made).coalesce(1).write.mode("append").parquet(f"{lake_path.rstrip('/')}/{LISTS}")
    return changed
