"""How many people go on from one step to the next within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.timefmt import strict_instant, utc_date
from lakeshore.operators.ordered import running_sum
from lakeshore.plans.export import EXPORT_DEDUP_LATEST_SQL, dedup_latest
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage

STEPS = ("session_start", "join_class", "question_answered")
HOUR = 3600 * 10**6
LIMIT = 24 * HOUR


def daily_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day of a first step: people who took it, and those who took the second and the third step in time.

    ``events`` are (person, event_time, event_type).  Steps follow one another strictly, and
    the last one comes at most 24 hours after the first.

    For a given day only the latest first step before an event matters, so two running
    maxima answer it: the latest start before each join, and the latest such start before
    each answer.  Later steps count towards the starts of their own day and of the day before.
    Running maxima are cut into hours, so no busy person is one task.
    """
    start, join, answer = STEPS
    timed = events.where(F.col("person").isNotNull() & F.col("event_time").isNotNull() & F.col("event_type").isin(*STEPS))
    own = utc_date("event_time")
    days = F.when(F.col("event_type") == start, F.array(own)).otherwise(F.array(own, F.date_sub(own, 1)))
    # At the same instant later steps come first, as they don't follow it.
    order = F.when(F.col("event_type") == answer, 0).when(F.col("event_type") == join, 1).otherwise(2)
    rows = timed.select("person", F.explode(days).alias("day"), F.unix_micros("event_time").alias("at"), order.alias("order")).distinct()

    def latest(rows: DataFrame, value: F.Column, out: str) -> DataFrame:
        return running_sum(cut_lineage(rows), ["person", "day"], ["at", "order"], value, F.floor(F.col("at") / HOUR), out, agg=F.max)

    begun = latest(rows, F.when(F.col("order") == 2, F.col("at")), "begun").where("begun is not null")
    both = latest(begun, F.when(F.col("order") == 1, F.col("begun")), "begun_and_joined")
    people = both.groupBy("day", "person").agg(
        F.max((F.col("order") == 1) & (F.col("at") - F.col("begun") <= LIMIT)).alias("joined"),
        F.max((F.col("order") == 0) & F.coalesce(F.col("at") - F.col("begun_and_joined") <= LIMIT, F.lit(False))).alias("answered"),
    )
    return people.groupBy("day").agg(F.count("*").alias("started"), F.count_if("joined").alias("joined"), F.count_if("answered").alias("answered"))


def export_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, people who start a session in the export, join a class and then answer a question within 24 hours."""
    events = dedup_latest(read_table(spark, root, "export_lines"))
    return daily_funnel(events.select(F.col("analytics_id").alias("person"), strict_instant("event_time").alias("event_time"), "event_type"))


# DuckDB SQL stating the expected result.
EXPORT_DAILY_FUNNEL_SQL = f"""
WITH kept AS ({EXPORT_DEDUP_LATEST_SQL}),
timed AS (
  SELECT analytics_id AS person, event_type AS step, TRY_CAST(event_time AS TIMESTAMP) AS at FROM kept
  WHERE analytics_id IS NOT NULL AND regexp_full_match(event_time, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d\\.\\d{{6}}')
),
reached AS (
  SELECT s.person, CAST(s.at AS DATE) AS day, j.at IS NOT NULL AS joined, a.at IS NOT NULL AS answered
  FROM timed s
  LEFT JOIN timed j ON j.person = s.person AND j.step = 'join_class' AND j.at > s.at AND j.at <= s.at + INTERVAL 24 HOURS
  LEFT JOIN timed a ON a.person = s.person AND a.step = 'question_answered' AND a.at > j.at AND a.at <= s.at + INTERVAL 24 HOURS
  WHERE s.step = 'session_start' AND s.at IS NOT NULL
)
SELECT day, count(DISTINCT person) AS started, count(DISTINCT person) FILTER (joined) AS joined,
       count(DISTINCT person) FILTER (answered) AS answered
FROM reached GROUP BY day
"""
