"""Storage-inventory analytics over object listings.

A listing is a DataFrame with at least ``key`` and ``size``; ``bucket`` is
treated as part of the folder identity when present.  A folder is a key
prefix that ends just after a ``/``; a *marker* is an object whose own key
ends in ``/``.  Every report is one pass over the listing with partial
aggregation, so a top-level folder that holds most objects costs no more
than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.timefmt import strict_date, utc_date


def _group(df: DataFrame, bucket_col: str | None) -> list[str]:
    return [bucket_col] if bucket_col and bucket_col in df.columns else []


def filter_objects(objects: DataFrame, prefix: str = "", suffix: str = "") -> DataFrame:
    """Keys with a literal prefix and suffix (both case-sensitive)."""
    cond = F.col("key").startswith(prefix) if prefix else F.lit(True)
    if suffix:
        cond = cond & F.col("key").endswith(suffix)
    return objects.where(cond)


def list_folders(objects: DataFrame) -> DataFrame:
    """Marker objects: keys that end in ``/``."""
    return objects.where(F.col("key").endswith("/"))


def ancestor_folders(key: Column) -> Column:
    """Array of every prefix of ``key`` that ends just after a ``/`` (the key itself
    included when it ends in ``/``)."""
    parts = F.split(key, "/", -1)
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
        ),
    )


def folder_rollup(objects: DataFrame, bucket_col: str | None = "bucket") -> DataFrame:
    """Objects and bytes under every implied folder, with whether it has a marker.

    Each key is expanded into its ancestor folders (as many rows as its depth)
    and the expansion is aggregated per folder; ``has_marker`` is true when a
    key equals the folder.  Folder totals overlap, so never sum them.
    """
    g = _group(objects, bucket_col)
    exploded = objects.select(
        *g, "key", "size", F.explode(ancestor_folders(F.col("key"))).alias("folder")
    )
    return exploded.groupBy(*g, "folder").agg(
        F.count(F.lit(1)).alias("objects"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        F.bool_or(F.col("key") == F.col("folder")).alias("has_marker"),
    )


def marked_folder_sizes(objects: DataFrame, bucket_col: str | None = "bucket") -> DataFrame:
    """Objects and bytes under every folder marker, the marker itself included."""
    return folder_rollup(objects, bucket_col).where("has_marker").drop("has_marker")


def prefix_stats(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Object count and total bytes under each given prefix, zeros when empty.

    One scan: the prefixes become conditional aggregates, and the rows are
    turned back into one row per prefix afterwards.
    """
    prefixes = list(prefixes)
    if not prefixes:
        raise ValueError("at least one prefix is needed")
    cond = None
    for p in prefixes:
        e = F.col("key").startswith(p)
        cond = e if cond is None else cond | e
    scanned = objects.where(cond)
    aggs = []
    for i, p in enumerate(prefixes):
        hit = F.col("key").startswith(p)
        aggs += [
            F.count(F.when(hit, F.lit(1))).alias(f"n{i}"),
            F.coalesce(F.sum(F.when(hit, F.col("size"))), F.lit(0)).cast("long").alias(f"b{i}"),
        ]
    totals = scanned.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(p).alias("prefix"), F.col(f"n{i}").alias("objects"), F.col(f"b{i}").alias("bytes"))
        for i, p in enumerate(prefixes)
    ])
    return totals.select(F.inline(rows))


def storage_by_class(objects: DataFrame) -> DataFrame:
    return objects.groupBy("bucket", "storage_class").agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes")
    )


def top_folders(folder_sizes: DataFrame, n: int = 10, bucket_col: str = "bucket") -> DataFrame:
    """The ``n`` largest folders per bucket by bytes (ties by folder key).

    The ``row_number() <= n`` filter is planned as a group limit that keeps
    only ``n`` rows per bucket in each task before the shuffle.
    """
    w = Window.partitionBy(bucket_col).orderBy(F.col("bytes").desc(), F.col("folder").asc())
    return (
        folder_sizes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(bucket_col, "rank", "folder", "objects", "bytes")
    )


def growth_by_day(objects: DataFrame) -> DataFrame:
    """Bytes written per bucket per UTC day of last modification, with running total.

    The running total runs over the per-day table (one row per bucket and
    day), which is small whatever the listing size.
    """
    daily = objects.groupBy("bucket", utc_date("last_modified").alias("day")).agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes")
    )
    w = Window.partitionBy("bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_bytes", F.sum("bytes").over(w).cast("long"))


_PARTITION_KEY = r"^{root}/_partitionByYear=(\d{{4}})/_partitionByMonth=(\d{{2}})/_partitionByDay=(\d{{2}})/([^/]+)$"


def partition_file_stats(objects: DataFrame, root: str, small_bytes: int = 1 << 20) -> DataFrame:
    """Files, bytes, small and empty files per written lake partition day."""
    pattern = _PARTITION_KEY.format(root=root.rstrip("/"))
    k = F.col("key")
    day = strict_date(
        F.concat_ws("-", F.regexp_extract(k, pattern, 1), F.regexp_extract(k, pattern, 2), F.regexp_extract(k, pattern, 3))
    )
    files = objects.where(k.rlike(pattern)).select(day.alias("day"), "size").where(F.col("day").isNotNull())
    return files.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(F.col("size") < small_bytes, 1)).alias("small_files"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty_files"),
    )


def noncurrent_bytes(versions: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Versions that are not the latest and the bytes they hold (delete markers count 0)."""
    old = ~F.col("is_latest")
    aggs = [
        F.count(F.when(old, 1)).alias("versions"),
        F.coalesce(F.sum(F.when(old, F.coalesce(F.col("size"), F.lit(0)))), F.lit(0)).cast("long").alias("bytes"),
    ]
    return versions.groupBy(*by).agg(*aggs) if by else versions.agg(*aggs)


def top_level_prefix(key: Column) -> Column:
    """The key up to and including its first ``/``, or the whole key."""
    i = F.instr(key, "/")
    return F.when(i > 0, F.substring(key, F.lit(1), i)).otherwise(key)


def version_bytes_by_prefix(versions: DataFrame) -> DataFrame:
    old = ~F.col("is_latest")
    current = F.col("is_latest") & ~F.col("is_delete_marker")
    return versions.groupBy(top_level_prefix(F.col("key")).alias("prefix")).agg(
        F.count(F.when(old, 1)).alias("noncurrent_versions"),
        F.coalesce(F.sum(F.when(old, F.coalesce(F.col("size"), F.lit(0)))), F.lit(0)).cast("long").alias("noncurrent_bytes"),
        F.coalesce(F.sum(F.when(current, F.coalesce(F.col("size"), F.lit(0)))), F.lit(0)).cast("long").alias("current_bytes"),
    )


def deleted_objects(versions: DataFrame) -> DataFrame:
    """Keys whose latest version is a delete marker, with bytes still held."""
    latest_marker = F.col("is_latest") & F.col("is_delete_marker")
    live = ~F.col("is_delete_marker")
    per_key = versions.groupBy("key").agg(
        F.bool_or(latest_marker).alias("_deleted"),
        F.count(F.when(live, 1)).alias("versions"),
        F.coalesce(F.sum(F.when(live, F.col("size"))), F.lit(0)).cast("long").alias("bytes"),
        F.max(F.when(F.col("is_latest"), F.col("last_modified"))).alias("deleted_at"),
    )
    return per_key.where("_deleted").drop("_deleted")


_RAW_KEY = r"^{root}/(\d{{4}})/(\d{{2}})/(\d{{2}})/(.+)$"


def dated_files(objects: DataFrame, root: str) -> DataFrame:
    """Objects laid out as ``<root>/yyyy/MM/dd/<name>`` with a valid date (no markers)."""
    pattern = _RAW_KEY.format(root=root.rstrip("/"))
    k = F.col("key")
    day = strict_date(
        F.concat_ws("-", F.regexp_extract(k, pattern, 1), F.regexp_extract(k, pattern, 2), F.regexp_extract(k, pattern, 3))
    )
    return objects.where(k.rlike(pattern) & ~k.endswith("/")).withColumn("day", day).where(F.col("day").isNotNull())


def files_for_dates(objects: DataFrame, root: str, start, end) -> DataFrame:
    """Files of an inclusive day range laid out as ``<root>/yyyy/MM/dd/<name>``."""
    if start > end:
        raise ValueError(f"reversed day range: {start} > {end}")
    return dated_files(objects, root).where(F.col("day").between(F.lit(start), F.lit(end)))


def pending_files(files: DataFrame, ledger: DataFrame, key_col: str = "key", ledger_key: str = "file_key") -> DataFrame:
    """Files not yet recorded in the load ledger (anti join on the exact key)."""
    done = ledger.select(F.col(ledger_key).alias(key_col)).distinct()
    return files.join(done, key_col, "left_anti")


def ledger_reconciliation(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Per ledger key: entries, batches, first load time and whether the file exists."""
    per_key = ledger.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("batch_id").alias("batches"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    present = objects.select(F.col("key").alias("file_key")).distinct().withColumn("present", F.lit(True))
    return per_key.join(present, "file_key", "left").withColumn("present", F.coalesce("present", F.lit(False)))


def plan_moves(objects: DataFrame, src: str, dst: str, suffix: str = "") -> DataFrame:
    """Map each selected key to its destination: the leading ``src`` is replaced by ``dst``."""
    selected = filter_objects(objects, src, suffix)
    return selected.select(
        F.col("key").alias("source_key"),
        F.concat(F.lit(dst), F.substring(F.col("key"), len(src) + 1, 1 << 30)).alias("dest_key"),
        F.col("size").alias("bytes"),
    )


def move_conflicts(plan: DataFrame, objects: DataFrame) -> DataFrame:
    """Plan rows that must block the move: shared, self or already existing destinations."""
    shared = plan.groupBy("dest_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        "dest_key", F.lit("shared destination").alias("problem")
    )
    self_dest = plan.where(F.col("dest_key") == F.col("source_key")).select(
        "dest_key", F.lit("destination equals source").alias("problem")
    )
    existing = plan.join(objects.select(F.col("key").alias("dest_key")).distinct(), "dest_key", "left_semi").select(
        "dest_key", F.lit("destination exists").alias("problem")
    )
    return shared.unionByName(self_dest).unionByName(existing)


def _version_state(*extra: str) -> Column:
    """A struct that is greatest for the newest version of a key."""
    return F.struct("last_modified", "is_latest", "version_id", *extra)


def restore_plan(versions: DataFrame, instant: Column) -> DataFrame:
    """What brings each key back to its state at an instant: the version to copy back, or that the object must go.

    Keys that are in that state already give no row.
    """
    state = _version_state("is_delete_marker", "size")
    both = versions.groupBy("key").agg(
        F.max(F.when(F.col("last_modified") <= instant, state)).alias("then"), F.max(state).alias("now")
    )
    existed, exists = (F.coalesce(~F.col(f"{s}.is_delete_marker"), F.lit(False)) for s in ("then", "now"))
    action = F.when(existed & (F.col("then") != F.col("now")), "restore").when(~existed & exists, "delete")
    planned = both.withColumn("action", action).where("action is not null")
    back = F.col("action") == "restore"
    return planned.select(
        "key", "action", F.when(back, F.col("then.version_id")).alias("version_id"), F.when(back, F.col("then.size")).alias("bytes")
    )


def expiry_plan(versions: DataFrame, cut_off: Column) -> DataFrame:
    """Versions that have been out of use since ``cut_off`` or longer, and delete markers that then stand alone.

    The current version of an object that exists is never in the plan.
    """
    newest_first = Window.partitionBy("key").orderBy(F.desc("last_modified"), F.desc("is_latest"), F.desc("version_id"))
    ranked = versions.select("*", F.lag("last_modified").over(newest_first).alias("since"), F.row_number().over(newest_first).alias("_nth"))
    old = (F.col("_nth") > 1) & (F.col("since") <= cut_off)
    kept = F.count(F.when((F.col("_nth") > 1) & ~old, 1)).over(Window.partitionBy("key"))
    reason = F.when(old, "old_version").when((F.col("_nth") == 1) & F.col("is_delete_marker") & (F.col("_kept") == 0), "lone_marker")
    return ranked.withColumn("_kept", kept).withColumn("reason", reason).where("reason is not null").select(
        "key", "version_id", "reason", F.col("since").alias("out_of_use_since"), F.coalesce("size", F.lit(0)).cast("long").alias("bytes")
    )
