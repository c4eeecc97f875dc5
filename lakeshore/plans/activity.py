"""The activity-event load and the reports over loaded events.

Landed files live under ``<src>/<prefix>/yyyy/MM/dd/<name>``; a file's key is
its path relative to ``<src>``.  The load reads the files of a day range
against the declared 41-field schema, turns epoch milliseconds into UTC
text, adds date partitions, a record hash and lineage, and appends gzip
Parquet partitioned by year, month and day.

Loading is exactly-once on plain Parquet: the batch's file list is saved
first, the rows are written under a ``load_batch=<id>`` partition level with
dynamic overwrite, and only then are the files recorded in the ledger.  A
rerun after a crash finds the saved list without ledger rows and rewrites
the same partitions, so nothing is duplicated; earlier batches in the same
day partitions are never touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.hashing import null_safe_hash, record_hash
from lakeshore.functions.jsontext import is_filled, is_json_object, json_object, values_as_written
from lakeshore.functions.timefmt import date_partitions, folder_day, format_epoch_millis, utc_date
from lakeshore.operators import keyed, sketches
from lakeshore.operators.inventory import files_for_dates, pending_files
from lakeshore.schemas import (
    ACTIVITY_FIELDS,
    CORRUPT_COLUMN,
    DATE_COLUMNS,
    HASH_COLUMN,
    INGEST_TIME_COLUMN,
    PARTITION_COLUMNS,
    SOURCE_COLUMN,
    lake_schema,
)
from lakeshore.sources.compaction import BATCH_COLUMN, TARGET_BYTES, compact, live_rows, partition_files
from lakeshore.sources.files import day_folders, list_objects, read_lines_of
from lakeshore.sources.sinks import mark_loaded, read_ledger, write_partitioned
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage, new_folder, prepare_workers

BYTES_PER_TASK = 64 << 20
MANIFESTS = "_manifests"
HASHED_COLUMNS = ACTIVITY_FIELDS + DATE_COLUMNS


def parse_events(lines: DataFrame, keep: Sequence[str] = (), time_type: str = "long") -> DataFrame:
    """The columns of ``keep``, the 41 fields and ``_corruptRecord`` of every line that isn't blank.

    A line that is not one JSON object gives nulls.  So does a field that is missing or
    of another type; non-text values of text fields keep their text as written.
    ``_corruptRecord`` is the line if it is no object or its event_time is something other
    than a 64-bit integer, else null.
    """
    prepare_workers(lines.sparkSession)
    schema = T.StructType([T.StructField(f, T.LongType() if f == "event_time" and time_type == "long" else T.StringType()) for f in ACTIVITY_FIELDS])
    rows = lines.where(is_filled("line")).select(
        *keep, "line", json_object("line", schema).alias("_event"), values_as_written("line", ACTIVITY_FIELDS).alias("_written")
    )

    def field(i: int, name: str) -> Column:
        value = F.col("_event")[name]
        return (value if name == "event_time" else F.coalesce(F.get("_written", F.lit(i)), value)).alias(name)

    timed = F.when(F.col("_event.event_time").isNull(), json_object("line", T.StructType().add("event_time", "string"))["event_time"])
    corrupt = F.when(F.col("_event").isNull() | timed.isNotNull(), F.col("line"))
    return rows.select(*keep, *[field(i, f) for i, f in enumerate(ACTIVITY_FIELDS)], corrupt.alias(CORRUPT_COLUMN))


def enrich_events(df: DataFrame, source: Column, ingest_time: Column) -> DataFrame:
    """The 41 parsed fields → the 48 loaded columns, and ``_corruptRecord``.

    event_time becomes ``yyyy-MM-dd HH:mm:ss.SSS`` UTC text, the four date
    columns come from it, ``_recordHash`` covers the 45 columns before it,
    and lineage holds the load time and source key.
    """
    timed = df.select(
        *[format_epoch_millis(F.col(f)).alias(f) if f == "event_time" else F.col(f) for f in ACTIVITY_FIELDS],
        source.alias(SOURCE_COLUMN), CORRUPT_COLUMN,
    )
    dated = timed.withColumns(date_partitions(F.col("event_time")))
    return dated.select(
        *ACTIVITY_FIELDS,
        *DATE_COLUMNS,
        record_hash(HASHED_COLUMNS).alias(HASH_COLUMN),
        ingest_time.cast("timestamp").alias(INGEST_TIME_COLUMN),
        SOURCE_COLUMN,
        CORRUPT_COLUMN,
    )


def load_lines(lines: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Landed lines (file_key, line) as loaded rows; nothing is written."""
    now = F.lit(clock) if clock is not None else F.current_timestamp()
    return enrich_events(parse_events(lines, ["file_key"]), F.col("file_key"), now)


def file_schema() -> T.StructType:
    """All columns of the lake's files, with those of their folders."""
    return lake_schema().add(CORRUPT_COLUMN, "string").add(BATCH_COLUMN, "string")


def read_lake(spark: SparkSession, lake_path: str, more: Sequence[str] = ()) -> DataFrame:
    """Loaded activity rows, with the partition columns read back as text, and the columns of ``more``."""
    return live_rows(spark.read.schema(file_schema()).parquet(lake_path), lake_path, PARTITION_COLUMNS).select(*lake_schema().fieldNames(), *more)


def compact_lake(spark: SparkSession, lake_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of every event day, and report what each day's partition holds then.

    day (null for rows without one), rows, distinct records, and its files before and after.
    """

    def files() -> DataFrame:
        found = partition_files(spark, lake_path, file_schema(), PARTITION_COLUMNS)
        return found.groupBy(F.concat_ws("/", *PARTITION_COLUMNS).alias("_day")).agg(F.count("*").alias("files"))

    before = cut_lineage(files().withColumnRenamed("files", "files_before"))
    compact(spark, lake_path, file_schema(), PARTITION_COLUMNS, target_bytes)
    rows = read_lake(spark, lake_path).groupBy(F.col("_partitionByDate").alias("day"), F.coalesce("_partitionByDate", F.lit("")).alias("_day"))
    rows = rows.agg(F.count("*").alias("rows"), F.countDistinct(HASH_COLUMN).alias("records"))
    return rows.join(before, "_day").join(files().withColumnRenamed("files", "files_after"), "_day").drop("_day")


def corrupt_records(lake: DataFrame) -> DataFrame:
    """The loaded rows in which parsing lost something, with the text of their line; sources are not read again."""
    return lake.where(F.col(CORRUPT_COLUMN).isNotNull()).select(SOURCE_COLUMN, HASH_COLUMN, CORRUPT_COLUMN)


def _day_roots(src_root: str, prefix: str, start: dt.date, end: dt.date) -> list[str]:
    days = (end - start).days + 1
    return [
        f"{src_root.rstrip('/')}/{prefix}/{(start + dt.timedelta(d)).strftime('%Y/%m/%d')}" for d in range(days)
    ]


def _manifest_path(lake_path: str) -> str:
    return f"{lake_path.rstrip('/')}/{MANIFESTS}"


def _write_batch(
    spark: SparkSession, keys: DataFrame, src_root: str, lake_path: str, ledger_path: str, batch_id: str, clock: dt.datetime
) -> None:
    """Write the rows of a batch's files, then record the files in the ledger.

    Files are read by key, so what was loaded before is not read again.  Rows are brought
    together by event day before the write, so that a day gets few large files.
    """
    keys = keys.select("file_key", "size").dropDuplicates(["file_key"])
    amount = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if amount[0]:
        tasks = min(amount[0], max(spark.sparkContext.defaultParallelism, amount[1] // BYTES_PER_TASK))
        rows = load_lines(read_lines_of(keys, src_root, tasks), clock)
        rows = rows.hint("rebalance", *[F.col(c) for c in PARTITION_COLUMNS]).withColumn(BATCH_COLUMN, F.lit(batch_id))
        write_partitioned(rows, lake_path, [*PARTITION_COLUMNS, BATCH_COLUMN], codec="gzip", dynamic_overwrite=True)
    mark_loaded(keys, ledger_path, batch_id, clock)


def ingest_event_log(
    spark: SparkSession,
    src_root: str,
    lake_path: str,
    ledger_path: str,
    start: dt.date,
    end: dt.date,
    prefix: str = "uploaded_files",
    clock: dt.datetime | None = None,
) -> dict:
    """Load the landed activity files of an inclusive folder-day range.

    Files already in the ledger are skipped; a day with no files adds
    nothing.  Returns a summary with the batch id and number of files.
    """
    if start > end:
        raise ValueError(f"reversed day range: {start} > {end}")
    landed = files_for_dates(_landed_files(spark, src_root, prefix, _day_roots(src_root, prefix, start, end)), prefix, start, end)
    return _load_files(spark, landed, src_root, lake_path, ledger_path, clock or dt.datetime.now(dt.timezone.utc))


def _landed_files(spark: SparkSession, src_root: str, prefix: str, roots: Sequence[str]) -> DataFrame:
    """key and size of the files in some day folders."""
    if not roots:
        return spark.createDataFrame([], "key string, size long")
    day = F.regexp_extract("root", r"(\d{4}/\d{2}/\d{2})$", 1)
    files = list_objects(spark, roots).where(~F.col("key").endswith("/"))
    return files.select(F.concat_ws("/", F.lit(prefix), day, "key").alias("key"), "size")


def _load_files(spark: SparkSession, landed: DataFrame, src_root: str, lake_path: str, ledger_path: str, clock: dt.datetime) -> dict:
    """Load the files (key, size) that the ledger doesn't name, after finishing what an earlier run has left open."""
    manifests = _manifest_path(lake_path)
    ledger = read_ledger(spark, ledger_path)

    # Finish a batch whose rows may be written but whose files are not yet recorded.
    try:
        saved = spark.read.parquet(manifests)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        saved = None
    resumed = []
    if saved is not None:
        unfinished = saved.join(ledger.select("batch_id").distinct(), "batch_id", "left_anti")
        for row in unfinished.select("batch_id").distinct().collect():
            keys = unfinished.where(F.col("batch_id") == row.batch_id)
            _write_batch(spark, keys, src_root, lake_path, ledger_path, row.batch_id, clock)
            resumed.append(row.batch_id)
        ledger = read_ledger(spark, ledger_path)

    pending = pending_files(landed, ledger).select(F.col("key").alias("file_key"), "size")
    if pending.isEmpty():
        return {"batch_id": None, "files": 0, "resumed": resumed}
    batch_id = clock.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    pending.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(manifests)
    keys = spark.read.parquet(f"{manifests}/batch_id={batch_id}")
    n = keys.count()
    _write_batch(spark, keys, src_root, lake_path, ledger_path, batch_id, clock)
    return {"batch_id": batch_id, "files": n, "resumed": resumed}


def catch_up(
    spark: SparkSession, src_root: str, lake_path: str, ledger_path: str, start: dt.date,
    prefix: str = "uploaded_files", clock: dt.datetime | None = None,
) -> DataFrame:
    """Load every landed file from the folder day ``start`` on that isn't loaded yet, however many days there are by now.

    Returns the log of the run, one row for each folder day with files: files, skipped
    (named in the ledger before), loaded, and the rows that the loaded files gave.  A
    file that lands late in an old day is loaded by the next run; files in folders that
    aren't a day stay where they are.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc)
    landed = cut_lineage(_landed_files(spark, src_root, prefix, day_folders(src_root, prefix, start)))
    known = read_ledger(spark, ledger_path).select(F.col("file_key").alias("key")).distinct().withColumn("_known", F.lit(1))
    days = landed.join(known, "key", "left").groupBy(folder_day("key").alias("day")).agg(
        F.count("*").alias("files"), F.count("_known").alias("skipped")
    )
    days = cut_lineage(days)
    done = _load_files(spark, landed, src_root, lake_path, ledger_path, clock)
    batches = [b for b in (done["batch_id"], *done["resumed"]) if b]
    new = read_lake(spark, lake_path, [BATCH_COLUMN]).where(F.col(BATCH_COLUMN).isin(batches)) if batches else None
    counts = new.groupBy(folder_day(SOURCE_COLUMN).alias("day")).agg(F.count("*").alias("rows")) if batches else days.select("day", F.lit(0).alias("rows"))
    return days.join(counts, "day", "left").select(
        "day", "files", "skipped", (F.col("files") - F.col("skipped")).alias("loaded"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


FLAGS = ("has_org_email", "trial_user", "online", "is_impersonating")


def clean_events(lines: DataFrame) -> DataFrame:
    """One row per distinct event of landed lines (file_key, line), with the lines (copies) and files that brought it.

    Lines that aren't one JSON object are left out.  Times in seconds, milliseconds or
    microseconds, as numbers or as digits in quotes, become timestamps; verbs lose case and
    outer blanks; flags are true, false or null.
    """
    events = parse_events(lines.where(is_json_object("line")), ["file_key"], time_type="string")
    clean = {
        "event_time": event_instant(F.when(F.col("event_time").rlike("^[0-9]+$"), F.col("event_time").try_cast("long"))),
        "verb": F.lower(F.trim("verb")),
    } | {flag: F.when(F.col(flag) == "true", True).when(F.col(flag) == "false", False) for flag in FLAGS}
    rows = events.select("file_key", *[clean.get(f, F.col(f)).alias(f) for f in ACTIVITY_FIELDS])
    return rows.groupBy(*ACTIVITY_FIELDS).agg(F.count("*").alias("copies"), F.countDistinct("file_key").alias("files"))


def write_clean_events(lines: DataFrame, path: str) -> DataFrame:
    """Write the clean events as a table partitioned by event day, and return it.  A rerun replaces the days that it holds."""
    events = clean_events(lines).withColumn("day", utc_date("event_time"))
    write_partitioned(events.hint("rebalance", "day"), path, ["day"], dynamic_overwrite=True)
    return lines.sparkSession.read.schema(events.schema).parquet(path)


def curate_activity_events(spark: SparkSession, root: str) -> DataFrame:
    """The landed activity as one clean table, without redelivered copies."""
    path = new_folder(spark, "clean-events")
    return write_clean_events(read_table(spark, root, "activity_lines"), path).drop("day")


# Reports over loaded events ------------------------------------------------


def daily_event_type_counts(events: DataFrame) -> DataFrame:
    """Events and distinct records per event day and verb (as loaded)."""
    return events.groupBy(F.col("_partitionByDate").alias("day"), "verb").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(HASH_COLUMN).alias("distinct_records")
    )


def course_daily_engagement(events: DataFrame) -> DataFrame:
    """Events and distinct users per course and event day."""
    rows = events.where(F.col("course").isNotNull() & F.col("_partitionByDate").isNotNull())
    return rows.groupBy("course", F.col("_partitionByDate").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user").alias("users")
    )


def duplicate_record_report(events: DataFrame) -> DataFrame:
    """Record hashes held by two or more loaded rows, with copies and source files."""
    per = events.groupBy(F.col(HASH_COLUMN).alias("record_hash")).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(SOURCE_COLUMN).alias("files")
    )
    return per.where("copies >= 2")


def event_instant(event_time: Column) -> Column:
    """The time that an integer of unknown unit counts since 1970: seconds below 10^11, milliseconds below 10^14, else microseconds.

    Null outside the years 2000 to 2099, which no event can have.
    """
    micros = F.when(event_time < 10**11, event_time * 10**6).when(event_time < 10**14, event_time * 1000).otherwise(event_time)
    return F.when((micros >= 946684800 * 10**6) & (micros < 4102444800 * 10**6), F.timestamp_micros(micros))


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per folder (arrival) day of landed lines (file_key, line): rows, rows whose event day is earlier, and the largest delay."""
    event = json_object("line", T.StructType().add("event_time", "long"))["event_time"]
    rows = lines.where(is_filled("line")).select(folder_day("file_key").alias("day"), utc_date(event_instant(event)).alias("_ev"))
    late = F.col("_ev") < F.col("day")
    return rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, F.datediff("day", "_ev"))).cast("int").alias("max_days_late"),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How many activity events landed after the day on which they happened, and how late."""
    return late_arrivals(read_table(spark, root, "activity_lines"))


def majority_verb_per_user(events: DataFrame) -> DataFrame:
    """Whether one verb (trimmed, lower case) fills more than half of a user's events."""
    rows = events.where(F.col("user").isNotNull())
    out = keyed.majority(rows, ["user"], F.lower(F.trim(F.col("verb"))))
    return out.select("user", "has_majority", F.col("value").alias("verb"))


def record_hash_null_safe(events: DataFrame) -> DataFrame:
    """Each loaded row's hash next to a hash that keeps nulls apart from shifted values."""
    return events.select(SOURCE_COLUMN, HASH_COLUMN, null_safe_hash(HASHED_COLUMNS).alias("null_safe_hash"))


def approx_distinct_users_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per event day."""
    rows = events.where(F.col("_partitionByDate").isNotNull())
    return rows.groupBy(F.col("_partitionByDate").alias("day")).agg(
        F.approx_count_distinct("user", rsd).alias("users")
    )


def approx_heavy_users(events: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Users with at least ``share`` of all events, found with bounded-memory summaries."""
    return sketches.heavy_hitters(events.where(F.col("user").isNotNull()), "user", share, slack).select(
        "user", F.col("count").alias("lines")
    )


SESSION_GAP_MS = 30 * 60 * 1000
_TIME_FORMAT_LEN = len("yyyy-MM-dd HH:mm:ss.SSS")


def event_millis(time_text) -> Column:
    """Epoch milliseconds of a loaded ``yyyy-MM-dd HH:mm:ss.SSS`` UTC time text."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, F.to_timestamp_ntz(time_text, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))


def user_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS, width_ms: int = 3_600_000) -> DataFrame:
    """Split each user's events into sessions at gaps longer than ``gap_ms``.

    Works on distinct (user, instant) pairs so equal times never straddle a
    session boundary.  The previous instant and the running session number
    are bucketed by hour, so a user sending a large share of all events is
    spread over many tasks.  One row per session: 1-based number, first and
    last event time, events (repeated lines count each time).
    """
    from lakeshore.operators.ordered import previous_value, running_sum

    rows = events.where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
    instants = rows.groupBy("user", event_millis(F.col("event_time")).alias("_ms")).agg(F.count(F.lit(1)).alias("_n"))
    prev = previous_value(instants, ["user"], "_ms", "_ms", "_prev", width_ms)
    flagged = prev.withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("_ms") - F.col("_prev") > gap_ms), 1).otherwise(0))
    numbered = running_sum(flagged, ["user"], ["_ms"], "_new", F.floor(F.col("_ms") / F.lit(width_ms)), "session")
    per = numbered.groupBy("user", "session").agg(
        F.min("_ms").alias("_start"), F.max("_ms").alias("_end"), F.sum("_n").alias("events")
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def text(c):
        return F.substring(F.timestamp_add("MILLISECOND", F.col(c), epoch).cast("string"), 1, 19)

    def millis(c):
        return F.lpad(F.pmod(F.col(c), F.lit(1000)).cast("string"), 3, "0")

    return per.select(
        "user", F.col("session").cast("long").alias("session"),
        F.concat(text("_start"), F.lit("."), millis("_start")).alias("start_time"),
        F.concat(text("_end"), F.lit("."), millis("_end")).alias("end_time"),
        F.col("events").cast("long").alias("events"),
    )


def hourly_profile(events: DataFrame) -> DataFrame:
    """Events and distinct users per course and UTC hour of day (0-23), over all days."""
    rows = events.where(F.col("course").isNotNull() & F.col("event_time").isNotNull())
    hour = F.substring(F.col("event_time"), 12, 2).cast("int")
    return rows.groupBy("course", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user").alias("users")
    )


def related_courses(events: DataFrame, most: int = 10) -> DataFrame:
    """For each course, the ``most`` courses with which it shares the most users.

    Users of a course are made distinct first; a pair of courses then takes one row for
    each user that they share, summed up before the shuffle.
    """
    users = cut_lineage(events.where(F.col("user").isNotNull() & F.col("course").isNotNull()).select("user", "course").distinct())
    sizes = users.groupBy("course").agg(F.count("*").alias("users"))
    pairs = users.join(users.withColumnRenamed("course", "related_course"), "user").where("course != related_course")
    shared = pairs.groupBy("course", "related_course").agg(F.count("*").alias("shared_users"))
    both = shared.join(sizes, "course").join(sizes.select(F.col("course").alias("related_course"), F.col("users").alias("_others")), "related_course")
    similar = both.withColumn("similarity", F.col("shared_users") / (F.col("users") + F.col("_others") - F.col("shared_users")))
    best = Window.partitionBy("course").orderBy(F.desc("shared_users"), F.desc("similarity"), "related_course")
    return similar.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "course", "rank", "related_course", "shared_users", "similarity"
    )


def field_profile(events: DataFrame) -> DataFrame:
    """Per client version and event field: how often it is filled, with how many values, and which most often.

    Equal values are counted before anything else is gathered, so a frequent value is one row a task.
    """
    fields = [f for f in ACTIVITY_FIELDS if f != "version"]
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    values = events.select("version", F.explode(pairs).alias("_p")).groupBy("version", "_p.field", "_p.value").agg(F.count("*").alias("_n"))
    filled = F.col("value").isNotNull()
    top = F.min(F.when(filled, F.struct((-F.col("_n")).alias("n"), "value")))
    return values.groupBy("version", "field").agg(
        F.sum("_n").alias("rows"), F.coalesce(F.sum(F.when(filled, F.col("_n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"), top["value"].alias("top_value"), F.coalesce(-top["n"], F.lit(0)).alias("top_rows"),
    )
