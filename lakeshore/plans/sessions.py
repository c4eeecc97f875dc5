"""Jobs over closed session spans ``session_spans(span_id, course, user, start_s, end_s)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import intervals
from lakeshore.plans.activity import event_millis
from lakeshore.tables import read_table


def _spans(spark, root) -> DataFrame:
    return read_table(spark, root, "session_spans")


def count_covering_spans(spark: SparkSession, root: str) -> DataFrame:
    """For each session start, how many valid sessions of its course were open then."""
    sp = _spans(spark, root)
    out = intervals.count_covering(sp, sp, ["course"], "span_id", "start_s", "start_s", "end_s")
    return out.select("span_id", "course", F.col("start_s").alias("at_s"), "covering")


def cover_spans_with_instants(spark: SparkSession, root: str) -> DataFrame:
    """Per course, the fewest instants at which every valid session is open."""
    return intervals.cover_intervals(_spans(spark, root), ["course"], "start_s", "end_s", "at_s")


def session_concurrency_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per course and UTC day, the most sessions open at the same moment."""
    return intervals.concurrency_peak(_spans(spark, root), ["course"], "start_s", "end_s")


def span_activity(spans: DataFrame, events: DataFrame) -> DataFrame:
    """For each valid session, its user's loaded events within it, and those of the session's course."""
    points = events.where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
    points = points.select("user", "course", event_millis(F.col("event_time")).alias("_at"))
    timed = intervals.valid_spans(spans).select("span_id", "user", "course", *[(1000 * F.col(c)).alias(c) for c in ("start_s", "end_s")])
    shape = {"key": "span_id", "at": "_at", "start": "start_s", "end": "end_s", "width": 1000 * intervals.DAY}
    every = intervals.count_inside(timed, points, ["user"], out="events", **shape)
    same_course = intervals.count_inside(timed, points.where("course is not null"), ["user", "course"], out="course_events", **shape)
    return every.join(same_course, "span_id")


def approx_span_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of session length per course (sketch based)."""
    sp = intervals.valid_spans(_spans(spark, root)).withColumn("_dur", F.col("end_s") - F.col("start_s"))
    q = F.percentile_approx("_dur", [0.5, 0.95], accuracy)
    out = sp.groupBy("course").agg(F.count(F.lit(1)).alias("spans"), q.alias("_q"))
    return out.select("course", "spans", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95"))


# DuckDB SQL stating the expected result of each job.
COUNT_COVERING_SPANS_SQL = """
SELECT s.span_id, s.course, s.start_s AS at_s,
       (SELECT count(*) FROM session_spans v WHERE v.course = s.course AND v.end_s IS NOT NULL AND v.start_s <= v.end_s
          AND v.start_s <= s.start_s AND s.start_s <= v.end_s) AS covering
FROM session_spans s
"""

COVER_SPANS_WITH_INSTANTS_SQL = """
WITH RECURSIVE v AS (
  SELECT course, start_s, end_s, row_number() OVER (PARTITION BY course ORDER BY end_s, start_s) AS k
  FROM session_spans WHERE end_s IS NOT NULL AND start_s <= end_s
), g AS (
  SELECT course, k, end_s AS last, true AS chosen FROM v WHERE k = 1
  UNION ALL
  SELECT v.course, v.k, CASE WHEN v.start_s > g.last THEN v.end_s ELSE g.last END, v.start_s > g.last
  FROM g JOIN v ON v.course = g.course AND v.k = g.k + 1
)
SELECT course, last AS at_s FROM g WHERE chosen
"""

SESSION_CONCURRENCY_PEAK_SQL = """
WITH v AS (SELECT course, start_s, end_s FROM session_spans WHERE end_s IS NOT NULL AND start_s <= end_s),
d AS (SELECT DISTINCT course, unnest(range(floor(start_s / 86400)::BIGINT, floor(end_s / 86400)::BIGINT + 1)) AS day FROM v),
c AS (SELECT d.course, d.day, d.day * 86400 AS t FROM d
      UNION SELECT v.course, floor(v.start_s / 86400)::BIGINT, v.start_s FROM v)
SELECT c.course, (DATE '1970-01-01' + c.day::INTEGER) AS day,
       max((SELECT count(*) FROM v WHERE v.course = c.course AND v.start_s <= c.t AND c.t <= v.end_s)) AS peak
FROM c GROUP BY 1, 2
"""
