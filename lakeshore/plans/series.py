"""Jobs over counter series ``counter_readings(series_id, pos, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import intervals, matching, sequences
from lakeshore.tables import read_table

BY = ["series_id"]


def _readings(spark, root) -> DataFrame:
    return read_table(spark, root, "counter_readings")


def locate_first_position(spark: SparkSession, root: str) -> DataFrame:
    """For each probe, the first position of its value in its series, or -1."""
    out = sequences.locate_first(_readings(spark, root), read_table(spark, root, "counter_probes"), BY, "pos", "value")
    return out.select("probe_id", "series_id", "value", "position")


def locate_position_range(spark: SparkSession, root: str) -> DataFrame:
    """For each probe, the first and last positions of its value, or -1 and -1."""
    out = sequences.locate_range(_readings(spark, root), read_table(spark, root, "counter_probes"), BY, "pos", "value")
    return out.select("probe_id", "series_id", "value", "first_pos", "last_pos")


def inversion_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of out-of-order pairs per series."""
    return sequences.inversion_count(_readings(spark, root), BY, "pos", "value")


def rotation_offset(spark: SparkSession, root: str) -> DataFrame:
    """Position of the first minimum reading of each series."""
    return sequences.rotation_offset(_readings(spark, root), BY, "pos", "value")


def counter_rollover_points(spark: SparkSession, root: str) -> DataFrame:
    """Readings below the previous non-null reading of their series."""
    return sequences.drops(_readings(spark, root), BY, "pos", "value").select("series_id", "pos", "prev_value", "value")


def common_step(spark: SparkSession, root: str) -> DataFrame:
    """gcd of each series' readings."""
    return sequences.common_step(_readings(spark, root), BY, "pos", "value")


def common_period(spark: SparkSession, root: str) -> DataFrame:
    """lcm of each series' readings (null on overflow)."""
    return sequences.common_period(_readings(spark, root), BY, "pos", "value")


def concat_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Each series' readings joined as text in position order."""
    return sequences.concat_in_order(_readings(spark, root), BY, "pos", "value")


def largest_concat_number(spark: SparkSession, root: str) -> DataFrame:
    """The largest number formed by concatenating a series' non-negative readings."""
    return sequences.largest_concat(_readings(spark, root), BY, "value")


def max_pair_product(spark: SparkSession, root: str) -> DataFrame:
    """Largest product of two readings from different rows, floored at zero."""
    return sequences.max_pair_product(_readings(spark, root), BY, "value")


def closest_reading_pair(spark: SparkSession, root: str) -> DataFrame:
    """Smallest Euclidean distance between two readings seen as points (pos, value)."""
    rows = _readings(spark, root).where(F.col("value").isNotNull())
    return matching.closest_pair(rows, BY, "pos", "value").select("series_id", "dist_sq", "distance")


def series_sequence_similarity(spark: SparkSession, root: str) -> DataFrame:
    """LCS length of the readings of each series and the next series id."""
    rd = _readings(spark, root)
    ids = rd.select("series_id").distinct()
    pairs = ids.select(F.col("series_id").alias("left")).join(
        ids.select(F.col("series_id").alias("right")), F.col("right") == F.col("left") + 1
    )
    out = matching.sequence_similarity(rd, pairs, "series_id", "pos", "value")
    return out.select(F.col("left").alias("left_series"), F.col("right").alias("right_series"), "lcs")


def thin_by_max_gap(spark: SparkSession, root: str, max_gap: int = 5000) -> DataFrame:
    """Fewest intermediate readings to keep so no gap exceeds ``max_gap``, or -1."""
    rows = _readings(spark, root).where(F.col("value").isNotNull()).select("series_id", "value").distinct()
    return intervals.thin_by_max_gap(rows, BY, "value", max_gap).select("series_id", "stops")


# DuckDB SQL stating the expected results with naive definitions.
LOCATE_FIRST_POSITION_SQL = """
SELECT p.probe_id, p.series_id, p.value,
       coalesce((SELECT min(r.pos) FROM counter_readings r WHERE r.series_id = p.series_id AND r.value = p.value), -1) AS position
FROM counter_probes p
"""

LOCATE_POSITION_RANGE_SQL = """
SELECT p.probe_id, p.series_id, p.value,
       coalesce((SELECT min(r.pos) FROM counter_readings r WHERE r.series_id = p.series_id AND r.value = p.value), -1) AS first_pos,
       coalesce((SELECT max(r.pos) FROM counter_readings r WHERE r.series_id = p.series_id AND r.value = p.value), -1) AS last_pos
FROM counter_probes p
"""

INVERSION_COUNT_SQL = """
WITH r AS (SELECT * FROM counter_readings WHERE value IS NOT NULL)
SELECT s.series_id, coalesce(i.n, 0)::BIGINT AS inversions
FROM (SELECT DISTINCT series_id FROM r) s
LEFT JOIN (SELECT a.series_id, count(*) AS n FROM r a JOIN r b ON a.series_id = b.series_id AND a.pos < b.pos AND a.value > b.value GROUP BY 1) i
ON i.series_id = s.series_id
"""

ROTATION_OFFSET_SQL = """
SELECT series_id, min(pos) AS "offset" FROM counter_readings r
WHERE value = (SELECT min(value) FROM counter_readings q WHERE q.series_id = r.series_id)
GROUP BY 1
"""

COUNTER_ROLLOVER_POINTS_SQL = """
WITH r AS (SELECT series_id, pos, value, lag(value) OVER (PARTITION BY series_id ORDER BY pos) AS prev_value
           FROM counter_readings WHERE value IS NOT NULL)
SELECT series_id, pos, prev_value, value FROM r WHERE value < prev_value
"""

COMMON_STEP_SQL = """
SELECT series_id, list_reduce(list(abs(value)), lambda a, b: gcd(a, b)) AS step
FROM counter_readings WHERE value IS NOT NULL GROUP BY 1
"""

COMMON_PERIOD_SQL = """
WITH r AS (SELECT series_id, abs(value)::HUGEINT AS v FROM counter_readings WHERE value IS NOT NULL),
l AS (SELECT series_id, bool_or(v = 0) AS z,
             list_reduce(list(v) FILTER (WHERE v <> 0), lambda a, b: CASE WHEN a > 9223372036854775807 THEN a ELSE a // gcd(a, b) * b END, 1::HUGEINT) AS m
      FROM r GROUP BY 1)
SELECT series_id, CASE WHEN z THEN 0::BIGINT WHEN m > 9223372036854775807 THEN NULL ELSE m::BIGINT END AS period FROM l
"""

CONCAT_IN_ORDER_SQL = """
SELECT series_id, string_agg(value::VARCHAR, '' ORDER BY pos) AS text
FROM counter_readings WHERE value IS NOT NULL GROUP BY 1
"""

MAX_PAIR_PRODUCT_SQL = """
WITH r AS (SELECT series_id, pos, value::HUGEINT AS v FROM counter_readings WHERE value IS NOT NULL)
SELECT s.series_id, greatest(coalesce(max(a.v * b.v), 0), 0)::DECIMAL(38,0) AS product
FROM (SELECT DISTINCT series_id FROM r) s
LEFT JOIN r a ON a.series_id = s.series_id
LEFT JOIN r b ON b.series_id = a.series_id AND b.pos <> a.pos
GROUP BY 1
"""

CLOSEST_READING_PAIR_SQL = """
WITH r AS (SELECT series_id, pos, value FROM counter_readings WHERE value IS NOT NULL),
m AS (SELECT a.series_id, min((a.pos - b.pos)::HUGEINT * (a.pos - b.pos) + (a.value - b.value)::HUGEINT * (a.value - b.value)) AS d
      FROM r a JOIN r b ON a.series_id = b.series_id AND a.pos < b.pos GROUP BY 1)
SELECT s.series_id, m.d::BIGINT AS dist_sq, sqrt(m.d::DOUBLE) AS distance
FROM (SELECT DISTINCT series_id FROM r) s LEFT JOIN m ON m.series_id = s.series_id
"""
