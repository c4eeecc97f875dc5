"""Storage reports over the bucket listing and the version listing.

Each function reads its input tables from a table folder (``root``) and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import inventory as inv
from lakeshore.sources.files import read_object_versions
from lakeshore.tables import read_table, table_path
from lakeshore.workspace import new_folder

RAW_BUCKET = "lake-raw-events"
RAW_ROOT = "uploaded_files"
LAKE_BUCKET = "lake-silver"
LAKE_ROOT = "backend_events"
EXPORT_BUCKET = "export-drop"
EXPORT_FOLDER = "740215/"
COMPLETED_FOLDER = "completed_files/"
COMPLETE_SUFFIX = "_complete"


def _objects(spark: SparkSession, root: str, bucket: str | None = None) -> DataFrame:
    df = read_table(spark, root, "bucket_objects")
    return df.where(F.col("bucket") == bucket) if bucket else df


def folder_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes under every folder marker, descendants and marker included."""
    sizes = inv.marked_folder_sizes(_objects(spark, root))
    return sizes.select("bucket", "folder", "objects", "bytes")


def implicit_folder_report(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of every folder implied by keys, with whether a marker exists."""
    return inv.folder_rollup(_objects(spark, root)).select("bucket", "folder", "objects", "bytes", "has_marker")


def largest_folders_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest marked folders of each bucket by bytes held beneath them."""
    return inv.top_folders(inv.marked_folder_sizes(_objects(spark, root)), 10)


def folder_prefix_stats(
    spark: SparkSession, root: str, bucket: str = LAKE_BUCKET, prefixes=("backend_events/", "missing/")
) -> DataFrame:
    """Object count and bytes under given prefixes of one bucket (zeros when empty)."""
    stats = inv.prefix_stats(_objects(spark, root, bucket), list(prefixes))
    return stats.select(F.lit(bucket).alias("bucket"), "prefix", "objects", "bytes")


def storage_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes per bucket and storage class."""
    return inv.storage_by_class(_objects(spark, root))


def object_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Bytes written per bucket and UTC day, with the running total over days."""
    return inv.growth_by_day(_objects(spark, root)).select("bucket", "day", "objects", "bytes", "total_bytes")


def partition_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, small and empty files per lake partition day."""
    return inv.partition_file_stats(_objects(spark, root, LAKE_BUCKET), LAKE_ROOT)


def lake_compaction_plan(spark: SparkSession, root: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Per lake partition day: files now, files after merging to ``target_bytes``, and
    whether merging is worth it (fewer files would hold the same bytes)."""
    stats = inv.partition_file_stats(_objects(spark, root, LAKE_BUCKET), LAKE_ROOT)
    target = F.greatest(F.ceil(F.col("bytes") / F.lit(target_bytes)), F.lit(1)).cast("long")
    return stats.select(
        "day", "files", "bytes", target.alias("target_files"), (F.col("files") > target).alias("compact")
    )


def list_objects_under_prefix(
    spark: SparkSession, root: str, bucket: str = RAW_BUCKET, prefix: str = "uploaded_files/2024/04/"
) -> DataFrame:
    """Every object of a bucket under one prefix; folders are keys ending in ``/``."""
    objs = inv.filter_objects(_objects(spark, root, bucket), prefix)
    return objs.select("key", "size", F.col("key").endswith("/").alias("is_folder"))


def pending_activity_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed activity files not yet recorded in the load ledger."""
    files = inv.dated_files(_objects(spark, root, RAW_BUCKET), RAW_ROOT)
    pending = inv.pending_files(files, read_table(spark, root, "load_ledger"))
    return pending.select("key", "day", "size")


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger keys recorded more than once, and recorded files that no longer exist."""
    return inv.ledger_reconciliation(read_table(spark, root, "load_ledger"), _objects(spark, root, RAW_BUCKET)).select(
        "file_key", "entries", "batches", "first_loaded_at", "present"
    )


def noncurrent_version_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Versions that are not the latest and the bytes they still hold."""
    return inv.noncurrent_bytes(read_table(spark, root, "object_versions"))


def noncurrent_bytes_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Old-version and current bytes per top-level folder of the versioned bucket."""
    return inv.version_bytes_by_prefix(read_table(spark, root, "object_versions"))


def deleted_object_report(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose latest version is a delete marker, with the bytes still held."""
    return inv.deleted_objects(read_table(spark, root, "object_versions")).select("key", "versions", "bytes", "deleted_at")


def completed_marker_plan(objects: DataFrame) -> DataFrame:
    """Move plan for export completion markers: ``740215/…_complete`` → ``completed_files/…``."""
    return inv.plan_moves(objects, EXPORT_FOLDER, COMPLETED_FOLDER, COMPLETE_SUFFIX)


# DuckDB SQL stating what each report returns, written naively
# with prefix joins so it is independent of the expansion used above.
FOLDER_SIZE_REPORT_SQL = """
SELECT f.bucket, f.key AS folder, count(*) AS objects, sum(o.size)::BIGINT AS bytes
FROM bucket_objects f JOIN bucket_objects o ON o.bucket = f.bucket AND starts_with(o.key, f.key)
WHERE ends_with(f.key, '/')
GROUP BY 1, 2
"""

IMPLICIT_FOLDER_REPORT_SQL = """
WITH folders AS (
  SELECT DISTINCT bucket, left(key, p) AS folder
  FROM (SELECT bucket, key, unnest(range(1, length(key) + 1)) AS p FROM bucket_objects)
  WHERE substr(key, p, 1) = '/'
)
SELECT f.bucket, f.folder, count(*) AS objects, sum(o.size)::BIGINT AS bytes,
       bool_or(o.key = f.folder) AS has_marker
FROM folders f JOIN bucket_objects o ON o.bucket = f.bucket AND starts_with(o.key, f.folder)
GROUP BY 1, 2
"""

LARGEST_FOLDERS_TOP10_SQL = """
WITH s AS (""" + FOLDER_SIZE_REPORT_SQL + """),
r AS (SELECT bucket, (row_number() OVER (PARTITION BY bucket ORDER BY bytes DESC, encode(folder) ASC))::INTEGER AS rank,
             folder, objects, bytes FROM s)
SELECT * FROM r WHERE rank <= 10
"""

FOLDER_PREFIX_STATS_SQL = """
SELECT 'lake-silver' AS bucket, p.prefix,
       count(o.key) AS objects, coalesce(sum(o.size), 0)::BIGINT AS bytes
FROM (VALUES ('backend_events/'), ('missing/')) p(prefix)
LEFT JOIN bucket_objects o ON o.bucket = 'lake-silver' AND starts_with(o.key, p.prefix)
GROUP BY 1, 2
"""

STORAGE_BY_CLASS_SQL = """
SELECT bucket, storage_class, count(*) AS objects, sum(size)::BIGINT AS bytes
FROM bucket_objects GROUP BY 1, 2
"""

OBJECT_GROWTH_BY_DAY_SQL = """
WITH d AS (SELECT bucket, CAST(last_modified AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS objects, sum(size)::BIGINT AS bytes
           FROM bucket_objects GROUP BY 1, 2)
SELECT bucket, day, objects, bytes, (sum(bytes) OVER (PARTITION BY bucket ORDER BY day))::BIGINT AS total_bytes FROM d
"""

PARTITION_FILE_STATS_SQL = """
WITH m AS (
  SELECT size, regexp_extract(key, '^backend_events/_partitionByYear=(\\d{4})/_partitionByMonth=(\\d{2})/_partitionByDay=(\\d{2})/([^/]+)$', ['y', 'm', 'd']) AS g
  FROM bucket_objects WHERE bucket = 'lake-silver'
    AND regexp_matches(key, '^backend_events/_partitionByYear=(\\d{4})/_partitionByMonth=(\\d{2})/_partitionByDay=(\\d{2})/([^/]+)$')
), d AS (SELECT size, try_strptime(g.y || '-' || g.m || '-' || g.d, '%Y-%m-%d')::DATE AS day FROM m)
SELECT day, count(*) AS files, sum(size)::BIGINT AS bytes,
       count(*) FILTER (WHERE size < 1048576) AS small_files, count(*) FILTER (WHERE size = 0) AS empty_files
FROM d WHERE day IS NOT NULL GROUP BY 1
"""

LIST_OBJECTS_UNDER_PREFIX_SQL = """
SELECT key, size, ends_with(key, '/') AS is_folder FROM bucket_objects
WHERE bucket = 'lake-raw-events' AND starts_with(key, 'uploaded_files/2024/04/')
"""

PENDING_ACTIVITY_FILES_SQL = """
WITH m AS (
  SELECT key, size, regexp_extract(key, '^uploaded_files/(\\d{4})/(\\d{2})/(\\d{2})/(.+)$', ['y', 'm', 'd']) AS g
  FROM bucket_objects WHERE bucket = 'lake-raw-events' AND NOT ends_with(key, '/')
    AND regexp_matches(key, '^uploaded_files/(\\d{4})/(\\d{2})/(\\d{2})/(.+)$')
)
SELECT key, try_strptime(g.y || '-' || g.m || '-' || g.d, '%Y-%m-%d')::DATE AS day, size FROM m
WHERE try_strptime(g.y || '-' || g.m || '-' || g.d, '%Y-%m-%d') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_key = m.key)
"""

LEDGER_RECONCILIATION_SQL = """
SELECT file_key, count(*) AS entries, count(DISTINCT batch_id) AS batches, min(loaded_at) AS first_loaded_at,
       EXISTS (SELECT 1 FROM bucket_objects o WHERE o.bucket = 'lake-raw-events' AND o.key = l.file_key) AS present
FROM load_ledger l GROUP BY file_key
"""

NONCURRENT_VERSION_BYTES_SQL = """
SELECT count(*) FILTER (WHERE NOT is_latest) AS versions,
       coalesce(sum(coalesce(size, 0)) FILTER (WHERE NOT is_latest), 0)::BIGINT AS bytes
FROM object_versions
"""

NONCURRENT_BYTES_BY_PREFIX_SQL = """
SELECT CASE WHEN strpos(key, '/') > 0 THEN left(key, strpos(key, '/')) ELSE key END AS prefix,
       count(*) FILTER (WHERE NOT is_latest) AS noncurrent_versions,
       coalesce(sum(coalesce(size, 0)) FILTER (WHERE NOT is_latest), 0)::BIGINT AS noncurrent_bytes,
       coalesce(sum(coalesce(size, 0)) FILTER (WHERE is_latest AND NOT is_delete_marker), 0)::BIGINT AS current_bytes
FROM object_versions GROUP BY 1
"""

DELETED_OBJECT_REPORT_SQL = """
SELECT v.key,
       count(*) FILTER (WHERE NOT v.is_delete_marker) AS versions,
       coalesce(sum(v.size) FILTER (WHERE NOT v.is_delete_marker), 0)::BIGINT AS bytes,
       max(v.last_modified) FILTER (WHERE v.is_latest) AS deleted_at
FROM object_versions v
WHERE v.key IN (SELECT key FROM object_versions WHERE is_latest AND is_delete_marker)
GROUP BY v.key
"""


def restore_versioned_bucket(spark: SparkSession, root: str, instant: str = "2024-01-01 00:00:00Z") -> DataFrame:
    """Plan how to bring the versioned bucket back to a past instant, from its stored version listing."""
    versions = read_object_versions(spark, table_path(root, "object_versions"))
    return inv.restore_plan(versions, F.lit(instant).cast("timestamp"))


def expire_old_versions(spark: SparkSession, root: str, cut_off: str = "2024-04-24 00:00:00Z") -> DataFrame:
    """Plan which versions can be removed because nobody has needed them since the cut-off."""
    versions = read_object_versions(spark, table_path(root, "object_versions"))
    return inv.expiry_plan(versions, F.lit(cut_off).cast("timestamp"))


def move_completed_markers(spark: SparkSession, objects: DataFrame, bucket_root: str, plan_path: str) -> DataFrame:
    """Move every export completion marker to the completed folder.

    The plan is checked first (no shared destination, no destination equal to
    its source or to an existing key) and rejected as a whole if it fails;
    it is then written to ``plan_path`` before any object moves, and each
    object is copied, confirmed and only then deleted.  If ``plan_path`` already
    holds a plan, that one is carried on with, so a run that stopped half-way
    can be repeated.  Returns the plan (source_key, dest_key, bytes).
    """
    from lakeshore.sources.sinks import move_objects

    try:
        saved = spark.read.parquet(plan_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        bucket = objects.where(F.col("bucket") == EXPORT_BUCKET) if "bucket" in objects.columns else objects
        plan = completed_marker_plan(bucket)
        problems = inv.move_conflicts(plan, bucket)
        if not problems.isEmpty():
            conflicts = new_folder(spark, "move-conflicts")
            problems.write.parquet(conflicts)
            raise ValueError(f"move plan rejected, nothing moved; its conflicts are in {conflicts}") from None
        plan.write.mode("errorifexists").parquet(plan_path)
        saved = spark.read.parquet(plan_path)
    report = new_folder(spark, "move-statuses")
    move_objects(saved, bucket_root, bucket_root).write.parquet(report)
    if not spark.read.parquet(report).where(~F.col("status").isin("moved", "done")).isEmpty():
        raise RuntimeError(f"some objects did not move; the status of each is in {report}")
    return saved


LAKE_COMPACTION_PLAN_SQL = """
WITH s AS (""" + PARTITION_FILE_STATS_SQL + """)
SELECT day, files, bytes, greatest(ceil(bytes / 134217728.0), 1)::BIGINT AS target_files,
       files > greatest(ceil(bytes / 134217728.0), 1) AS compact
FROM s
"""
