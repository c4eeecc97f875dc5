"""The daily-export load and the reports over export lines.

Export files are gzip JSON lines named ``<prefix>_yyyy-MM-dd<anything>.gz``;
the date in the name is the upload day.  Every line is parsed against the
declared 55-field schema (never inferred) and the date of its file is
added.  The lake is partitioned by that date with at most a fixed number of
files per date, and reloading a date replaces it.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.jsontext import is_json_object, json_kind, json_object
from lakeshore.functions.timefmt import first_date_in, strict_date
from lakeshore.schemas import EXPORT_FIELDS, EXPORT_TYPES, export_schema
from lakeshore.sources.files import list_objects, read_gzip_lines
from lakeshore.sources.sinks import write_bounded_files
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage

log = logging.getLogger(__name__)

FILES_PER_DATE = 5
DATE_COLUMN = "date"
#: True in one row for each loaded date.  It holds no event, but lets a date without events replace older rows.
LOADED_COLUMN = "_loaded"


def parse_export_lines(lines: DataFrame, line_col: str = "line", file_col: str = "file_name", keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty line: the 55 declared fields and the file's date text.

    All fields of a line that is not one JSON object are null.
    """
    rows = lines.where(F.col(line_col) != "").withColumn("_parsed", json_object(line_col, export_schema()))
    return rows.select(
        *keep,
        *[F.col("_parsed")[f].alias(f) for f in EXPORT_FIELDS],
        first_date_in(F.col(file_col)).alias(DATE_COLUMN),
    )


def output_schema() -> T.StructType:
    return export_schema().add(DATE_COLUMN, T.StringType())


def read_export_lake(spark: SparkSession, path: str) -> DataFrame:
    """The loaded export events; what only says that a date was loaded is left out."""
    return spark.read.schema(output_schema().add(LOADED_COLUMN, "boolean")).parquet(path).where(F.col(LOADED_COLUMN).isNull()).drop(LOADED_COLUMN)


def _name_pattern(prefix: str) -> str:
    return r"^" + re.escape(prefix) + r"_(\d{4}-\d{2}-\d{2}).*\.gz$"


def export_files(spark: SparkSession, src_dir: str, prefix: str) -> DataFrame:
    """Export files directly in ``src_dir`` with their upload day from the name."""
    listing = list_objects(spark, [src_dir]).where(~F.col("key").contains("/"))
    pattern = _name_pattern(prefix)
    return listing.where(F.col("key").rlike(pattern)).select(
        F.col("key").alias("file_name"), "size", strict_date(F.regexp_extract("key", pattern, 1)).alias("day")
    ).where(F.col("day").isNotNull())


def _day_globs(src_dir: str, prefix: str, days: Sequence[dt.date]) -> list[str]:
    return [f"{src_dir.rstrip('/')}/{prefix}_{d.isoformat()}*.gz" for d in days]


def load_export_days(spark: SparkSession, src_dir: str, dst: str, prefix: str, days: Sequence[dt.date], files_per_date: int = FILES_PER_DATE) -> None:
    """Parse and write the export files of the given upload days (each day replaced)."""
    if not days:
        return
    dates = spark.createDataFrame([(d.isoformat(),) for d in days], f"{DATE_COLUMN} string")
    _write_lines(read_gzip_lines(spark, _day_globs(src_dir, prefix, days)), dates, dst, files_per_date)


def _write_lines(lines: DataFrame, dates: DataFrame, dst: str, files_per_date: int) -> None:
    """Replace the rows of ``dates`` with those of ``lines``, also where there are none."""
    salt = F.pmod(F.xxhash64("file_name", "line"), F.lit(files_per_date)).alias("_salt")
    rows = parse_export_lines(lines, keep=[salt])
    loaded = dates.select(DATE_COLUMN, F.lit(0).cast("long").alias("_salt"), F.lit(True).alias(LOADED_COLUMN))
    rows = rows.unionByName(loaded, allowMissingColumns=True)
    write_bounded_files(rows, dst, DATE_COLUMN, "_salt")


def ingest_daily_export(
    spark: SparkSession, src_dir: str, dst: str, prefix: str = "740215",
    start: dt.date | None = None, end: dt.date | None = None, files_per_date: int = FILES_PER_DATE,
) -> DataFrame:
    """Load the export files of an upload-day range.

    Without a range, every gzip file in the folder is loaded, whatever its
    prefix.  The date is kept as the file name has it, and null if it has none.
    """
    if start is not None and end is not None and start > end:
        raise ValueError(f"reversed day range: {start} > {end}")
    if start is None and end is None:
        names = list_objects(spark, [src_dir]).where(F.col("key").rlike(r"^[^_./][^/]*\.gz$"))
        dates = cut_lineage(names.select(first_date_in("key").alias(DATE_COLUMN)).distinct())
        if not dates.isEmpty():
            _write_lines(read_gzip_lines(spark, [f"{src_dir.rstrip('/')}/*.gz"]), dates, dst, files_per_date)
        return read_export_lake(spark, dst)
    files = export_files(spark, src_dir, prefix)
    if start is not None:
        files = files.where(F.col("day") >= F.lit(start))
    if end is not None:
        files = files.where(F.col("day") <= F.lit(end))
    days = sorted(r.day for r in files.select("day").distinct().collect())
    load_export_days(spark, src_dir, dst, prefix, days, files_per_date)
    return read_export_lake(spark, dst)


def backfill(
    spark: SparkSession, src_dir: str, dst: str, start: dt.date, end: dt.date, prefix: str = "740215",
    files_per_date: int = FILES_PER_DATE,
) -> DataFrame:
    """Load every upload day of an inclusive range; a failing day is logged and skipped.

    All days with files are loaded in one job.  If it fails, the day set is
    split in halves and each half retried, down to single days, so one bad
    file costs O(log days) extra jobs and never blocks the other days.
    Returns one row per day: status 'loaded', 'empty' or 'failed', rows
    written and the error message of a failed day.
    """
    if start > end:
        raise ValueError(f"reversed day range: {start} > {end}")
    files = export_files(spark, src_dir, prefix).where(F.col("day").between(F.lit(start), F.lit(end)))
    present = sorted(r.day for r in files.select("day").distinct().collect())
    failed: dict[dt.date, str] = {}

    def attempt(days: list[dt.date]) -> None:
        if not days:
            return
        try:
            load_export_days(spark, src_dir, dst, prefix, days, files_per_date)
        except Exception as exc:  # a failing day is reported and the rest continue
            if len(days) == 1:
                message = str(exc).strip() or type(exc).__name__
                log.error("export day %s failed: %s", days[0], message)
                failed[days[0]] = message
                return
            mid = len(days) // 2
            attempt(days[:mid])
            attempt(days[mid:])

    attempt(present)
    loaded = [d for d in present if d not in failed]
    status_rows = [
        (start + dt.timedelta(i),) for i in range((end - start).days + 1)
    ]
    days_df = spark.createDataFrame(status_rows, "day date")
    counts = None
    if loaded:
        lake = read_export_lake(spark, dst).where(F.col(DATE_COLUMN).isin([d.isoformat() for d in loaded]))
        counts = lake.groupBy(F.col(DATE_COLUMN).cast("date").alias("day")).agg(F.count(F.lit(1)).alias("_rows"))
    errors = spark.createDataFrame([(d, m) for d, m in failed.items()], "day date, error string")
    out = days_df.join(errors, "day", "left")
    out = out.join(counts, "day", "left") if counts is not None else out.withColumn("_rows", F.lit(None).cast("long"))
    present_set = F.array(*[F.lit(d) for d in present]) if present else F.array().cast("array<date>")
    status = (
        F.when(F.col("error").isNotNull(), F.lit("failed"))
        .when(F.array_contains(present_set, F.col("day")), F.lit("loaded"))
        .otherwise(F.lit("empty"))
    )
    return out.select(
        "day", status.alias("status"),
        F.when(status == "loaded", F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
        "error",
    )


# Reports over export lines -------------------------------------------------


def _lines(spark, root) -> DataFrame:
    return read_table(spark, root, "export_lines")


def parsed_export(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every non-empty export line parsed as the load parses it (re-sent copies kept)."""
    return parse_export_lines(_lines(spark, root), keep=list(keep))


def dedup_latest(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One event per insert_id (JSON text): the copy with the greatest
    server_upload_time (null least), then file_name, then line_no.

    ``keep`` names further columns of ``lines`` to return of that copy.
    """
    parsed = parse_export_lines(text_id_lines(lines), keep=["file_name", "line_no", *keep])
    best = F.max(F.struct(
        F.col("server_upload_time").isNotNull().alias("_set"), F.col("server_upload_time").alias("server_upload_time"),
        F.col("file_name").alias("file_name"), F.col("line_no").alias("line_no"),
        F.col("event_time").alias("event_time"), F.col("event_type").alias("event_type"),
        F.col("analytics_id").alias("analytics_id"), *keep,
    )).alias("_b")
    agg = parsed.groupBy("insert_id").agg(best)
    return agg.select(
        "insert_id", "_b.file_name", "_b.line_no", "_b.server_upload_time", "_b.event_time", "_b.event_type", "_b.analytics_id",
        *[f"_b.{c}" for c in keep],
    )


def export_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest delivered copy of each export event."""
    return dedup_latest(_lines(spark, root))


def text_id_lines(lines: DataFrame) -> DataFrame:
    """Export lines that are JSON objects whose insert_id is JSON text."""
    return lines.where(text_member("line", "insert_id").isNotNull())


def text_member(line: str, name: str):
    """A member of a line's JSON object if it is text, else null."""
    value = json_object(line, T.StructType().add(name, "variant"))[name]
    return F.when(json_kind(value) == "string", F.try_variant_get(value, "$", "string"))


def resend_delay(lines: DataFrame) -> DataFrame:
    """Per insert_id delivered more than once: copies and the spread of upload times."""
    parsed = parse_export_lines(text_id_lines(lines))
    upload = F.col("server_upload_time").try_cast("timestamp_ntz")
    per = parsed.withColumn("_up", upload).groupBy("insert_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_up").alias("_first"), F.max("_up").alias("_last"),
        F.min("server_upload_time").alias("first_upload"), F.max("server_upload_time").alias("last_upload"),
    )
    return per.where("copies >= 2").select(
        "insert_id", "copies", "first_upload", "last_upload",
        F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).alias("delay_s"),
    )


def export_resend_delay(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent export events: how many copies and how long after the first they came."""
    return resend_delay(_lines(spark, root))


def event_day(col: str = "event_time"):
    return strict_date(F.substring(F.col(col), 1, 10))


def export_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices and events per event day, after removing re-sent copies."""
    rows = dedup_latest(_lines(spark, root)).withColumn("day", event_day()).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.countDistinct("analytics_id").alias("devices"), F.count(F.lit(1)).alias("events"))


def device_retention(rows: DataFrame) -> DataFrame:
    """Per first-seen day and days since: devices active again, and the cohort size.

    ``rows`` are de-duplicated export events.  Active (device, day) pairs are
    made distinct first, map-side and keyed on both columns, so one very busy
    device is spread over its days; the first-day window then sees at most one
    row per device and day.
    """
    active = rows.where(F.col("analytics_id").isNotNull()).select("analytics_id", event_day().alias("day")).where(
        F.col("day").isNotNull()
    ).distinct()
    first = active.withColumn("first_day", F.min("day").over(Window.partitionBy("analytics_id")))
    counts = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_devices", cohort)


def export_device_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many devices first seen on a day come back 1, 2, ... days later."""
    return device_retention(dedup_latest(_lines(spark, root))).select("first_day", "days_later", "devices", "cohort_devices")


def export_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: date, line counts, bad lines and whether the last line is cut off."""
    lines = _lines(spark, root)
    empty = F.col("line") == ""
    bad = ~empty & ~is_json_object(F.col("line"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(empty, 1)).alias("empty_lines"),
        F.count(F.when(bad, 1)).alias("bad_lines"),
        F.max_by(empty | bad, F.col("line_no")).alias("last_line_bad"),
    ).select("file_name", strict_date(first_date_in(F.col("file_name"))).alias("date"), "lines", "empty_lines", "bad_lines", "last_line_bad")


def export_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Per file date: rows, rows older than the file's day, and rows without an event day."""
    rows = parsed_export(spark, root).where(F.col(DATE_COLUMN).isNotNull())
    fd = strict_date(F.col(DATE_COLUMN))
    ev = event_day()
    return rows.groupBy(fd.alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ev < fd, 1)).alias("late_rows"),
        F.count(F.when(ev.isNull(), 1)).alias("undated"),
    )


def export_session_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Per device session: events, first and last event time."""
    rows = parsed_export(spark, root).where(
        F.col("analytics_id").isNotNull() & F.col("session_id").isNotNull() & (F.col("session_id") >= 0) & F.col("event_time").isNotNull()
    )
    return rows.groupBy("analytics_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time")
    )


def export_event_type_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct insert ids per file date and event type, as loaded."""
    rows = parsed_export(spark, root)
    return rows.groupBy(strict_date(F.col(DATE_COLUMN)).alias("date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("insert_id").alias("distinct_inserts")
    )


def _fields(lines: DataFrame) -> DataFrame:
    """field, value and, for numbers, their text; a name that a line repeats counts once."""
    maps = [json_object("line", T.MapType(T.StringType(), kind)).alias(name) for name, kind in (("_values", T.VariantType()), ("_texts", T.StringType()))]
    names = lines.select(*maps).select("*", F.explode(F.array_distinct(F.map_keys("_values"))).alias("field"))
    return names.select("field", F.element_at("_values", F.col("field")).alias("value"), F.element_at("_texts", F.col("field")).alias("text"))


def infer_export_schema(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of the export objects and the one JSON kind of their values."""
    kind = json_kind("value")
    fraction = (kind == "bigint") & F.col("text").rlike("[.eE]")  # 2.0 is no integer
    kinds = _fields(_lines(spark, root)).withColumn("kind", F.when(fraction, "double").otherwise(kind))
    per = kinds.groupBy("field").agg(
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("_kinds"),
        F.count(F.when(F.col("kind") != "null", 1)).alias("lines"),
    )
    k = F.col("_kinds")
    numeric_mix = F.forall(k, lambda x: x.isin("bigint", "double"))
    kind = (
        F.when(F.size(k) == 0, F.lit("null"))
        .when(F.size(k) == 1, k[0])
        .when(numeric_mix, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return per.select("field", kind.alias("kind"), "lines")


def infer_nested_export_schema(spark: SparkSession, root: str) -> DataFrame:
    """Full nested type of each top-level export field, merged over all lines.

    Object members, array element types and numeric widening come from the
    ``schema_of_variant_agg`` aggregate, which combines partial results on the
    map side.
    """
    fields = _fields(_lines(spark, root))
    return fields.groupBy("field").agg(
        F.schema_of_variant_agg("value").alias("data_type"),
        F.count(F.when(F.schema_of_variant("value") != "VOID", 1)).alias("lines"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per file date, field and problem, the lines whose object departs from the declared fields.

    unknown: nobody declared the field; missing: a declared field isn't there; wrong_type:
    the load turns its value into null.  Each line is read once and gives only its problems.
    """
    typed = T.StructType([T.StructField(f, t) for f, t in EXPORT_TYPES.items()])
    objects = lines.select(
        first_date_in("file_name").alias("date"), json_object("line", typed).alias("_typed"),
        json_object("line", T.MapType(T.StringType(), T.VariantType())).alias("_all"),
    ).where(F.col("_all").isNotNull())
    names, declared = F.map_keys("_all"), F.array(*map(F.lit, EXPORT_FIELDS))

    def lost(field: str):
        given = F.coalesce(json_kind(F.element_at("_all", F.lit(field))) != "null", F.lit(False))
        return F.when(given & F.col("_typed")[field].isNull(), F.lit(field))

    def all_of(fields, problem: str):
        return F.transform(fields, lambda field: F.struct(field.alias("field"), F.lit(problem).alias("problem")))

    problems = F.concat(
        all_of(F.array_except(names, declared), "unknown"), all_of(F.array_except(declared, names), "missing"),
        all_of(F.array_compact(F.array(*map(lost, EXPORT_TYPES))), "wrong_type"),
    )
    rows = objects.select("date", F.explode(problems).alias("_p")).select("date", "_p.field", "_p.problem")
    return rows.groupBy("date", "field", "problem").agg(F.count("*").alias("lines"))


def export_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where export files depart from the declared schema, which the load doesn't tell."""
    return schema_drift(_lines(spark, root))


def unusual_files(lines: DataFrame, prefix: str = "740215_") -> DataFrame:
    """Files that a load by name misses, as their name has no date or another prefix, and what they hold.

    new_events counts the insert ids that none of the usual files has.
    """
    rows = lines.select(
        "file_name", strict_date(first_date_in("file_name")).alias("date"), F.startswith("file_name", F.lit(prefix)).alias("usual_prefix"),
        is_json_object("line").alias("_object"), text_member("line", "insert_id").alias("_id"), text_member("line", "event_time").alias("_time"),
    )
    missed = F.col("date").isNull() | ~F.col("usual_prefix")
    files = rows.where(missed).groupBy("file_name", "date", "usual_prefix").agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("_object"), 1)).alias("objects"),
        F.min("_time").alias("first_event_time"), F.max("_time").alias("last_event_time"),
    )
    # One row for each event and file, the usual files being one; so no event brings many rows together.
    held = rows.where("_id is not null").select("_id", F.when(missed, F.col("file_name")).alias("file_name")).distinct()
    usual = held.where("file_name is null").select("_id", F.lit(True).alias("_usual"))
    events = held.where("file_name is not null").join(usual, "_id", "left").groupBy("file_name").agg(
        F.count("*").alias("events"), F.count(F.when(F.col("_usual").isNull(), 1)).alias("new_events")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "new_events")]
    return files.join(events, "file_name", "left").select(
        "file_name", "date", "usual_prefix", "lines", "objects", *counts, "first_event_time", "last_event_time"
    )


def export_undated_files(spark: SparkSession, root: str) -> DataFrame:
    """Export files whose name has no date or another prefix, and what they hold."""
    return unusual_files(_lines(spark, root).unionByName(read_table(spark, root, "other_export_lines")))


# DuckDB SQL (JSON extension) stating the expected result of each export report.
_OBJ = """
WITH o AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS fdate
  FROM export_lines WHERE line <> '' AND (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
), p AS (
  SELECT file_name, line_no, NULLIF(fdate, '')::DATE AS fdate,
         line->>'$.insert_id' AS insert_id,
         json_type(line, '$.insert_id') AS insert_id_type,
         line->>'$.event_time' AS event_time,
         line->>'$.event_type' AS event_type,
         line->>'$.server_upload_time' AS server_upload_time,
         CASE WHEN json_type(line, '$.analytics_id') IN ('BIGINT', 'UBIGINT') THEN (line->>'$.analytics_id')::BIGINT END AS analytics_id,
         CASE WHEN json_type(line, '$.session_id') IN ('BIGINT', 'UBIGINT') THEN (line->>'$.session_id')::BIGINT END AS session_id
  FROM o
), bad AS (
  SELECT file_name, NULLIF(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1), '')::DATE AS fdate
  FROM export_lines WHERE line <> '' AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
)
"""

EXPORT_FILE_MANIFEST_SQL = """
SELECT file_name, NULLIF(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1), '')::DATE AS date,
       count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)) AS bad_lines,
       arg_max(line = '' OR NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END), line_no) AS last_line_bad
FROM export_lines GROUP BY file_name
"""

EXPORT_LATE_EVENTS_SQL = _OBJ + """
, r AS (SELECT fdate, try_strptime(left(event_time, 10), '%Y-%m-%d')::DATE AS ev FROM p
        UNION ALL SELECT fdate, NULL FROM bad)
SELECT fdate AS date, count(*) AS rows, count(*) FILTER (WHERE ev < fdate) AS late_rows,
       count(*) FILTER (WHERE ev IS NULL) AS undated
FROM r WHERE fdate IS NOT NULL GROUP BY 1
"""

EXPORT_SESSION_LENGTHS_SQL = _OBJ + """
SELECT analytics_id, session_id, count(*) AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM p WHERE analytics_id IS NOT NULL AND session_id IS NOT NULL AND session_id >= 0 AND event_time IS NOT NULL
GROUP BY 1, 2
"""

EXPORT_EVENT_TYPE_DAILY_SQL = _OBJ + """
, r AS (SELECT fdate, event_type, insert_id FROM p UNION ALL SELECT fdate, NULL, NULL FROM bad)
SELECT fdate AS date, event_type, count(*) AS events, count(DISTINCT insert_id) AS distinct_inserts FROM r GROUP BY 1, 2
"""

EXPORT_DEDUP_LATEST_SQL = _OBJ + """
, r AS (SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY server_upload_time DESC NULLS LAST, file_name DESC, line_no DESC) AS k
        FROM p WHERE insert_id_type = 'VARCHAR')
SELECT insert_id, file_name, line_no, server_upload_time, event_time, event_type, analytics_id FROM r WHERE k = 1
"""

EXPORT_DAILY_ACTIVE_DEVICES_SQL = _OBJ + """
, r AS (SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY server_upload_time DESC NULLS LAST, file_name DESC, line_no DESC) AS k
        FROM p WHERE insert_id_type = 'VARCHAR'),
d AS (SELECT try_strptime(left(event_time, 10), '%Y-%m-%d')::DATE AS day, analytics_id FROM r
      WHERE k = 1 AND regexp_matches(left(event_time, 10), '^\\d{4}-\\d{2}-\\d{2}$'))
SELECT day, count(DISTINCT analytics_id) AS devices, count(*) AS events FROM d WHERE day IS NOT NULL GROUP BY 1
"""

# Expected result of export_device_retention: active (device, event day) pairs
# of the latest copy of each event, grouped by the device's first day.
EXPORT_DEVICE_RETENTION_SQL = _OBJ + """
, r AS (SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY server_upload_time DESC NULLS LAST, file_name DESC, line_no DESC) AS k
        FROM p WHERE insert_id_type = 'VARCHAR'),
d AS (SELECT DISTINCT analytics_id, try_strptime(left(event_time, 10), '%Y-%m-%d')::DATE AS day FROM r
      WHERE k = 1 AND analytics_id IS NOT NULL AND regexp_matches(left(event_time, 10), '^\\d{4}-\\d{2}-\\d{2}$')),
a AS (SELECT * FROM d WHERE day IS NOT NULL),
f AS (SELECT analytics_id, min(day) AS first_day FROM a GROUP BY 1),
c AS (SELECT first_day, count(*) AS cohort_devices FROM f GROUP BY 1)
SELECT f.first_day, datediff('day', f.first_day, a.day)::INTEGER AS days_later, count(*) AS devices,
       any_value(c.cohort_devices) AS cohort_devices
FROM a JOIN f USING (analytics_id) JOIN c USING (first_day) GROUP BY 1, 2
"""

EXPORT_RESEND_DELAY_SQL = _OBJ + """
SELECT insert_id, count(*) AS copies, min(server_upload_time) AS first_upload, max(server_upload_time) AS last_upload,
       floor(epoch(max(try_strptime(server_upload_time, '%Y-%m-%d %H:%M:%S.%f')))
             - epoch(min(try_strptime(server_upload_time, '%Y-%m-%d %H:%M:%S.%f'))))::BIGINT AS delay_s
FROM p WHERE insert_id_type = 'VARCHAR' GROUP BY insert_id HAVING count(*) >= 2
"""
