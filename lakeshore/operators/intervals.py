"""Interval and greedy-scan operators.

Counting operators turn intervals into start and end events and take a
running sum over them, bucketed by time so that a busy group is split over
many tasks.  Greedy selections (fewest stabbing points, fewest kept stops) are
walks along jumps that are known for all points at once (see ``jumps``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.jumps import walk
from lakeshore.operators.ordered import previous_value, running_sum
from lakeshore.workspace import cut_lineage

DAY = 86400

START, QUERY, END = 0, 1, 2


def valid_spans(spans: DataFrame, start: str = "start_s", end: str = "end_s") -> DataFrame:
    """Closed intervals with a known end that does not precede the start."""
    return spans.where(F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def count_covering(
    points: DataFrame, spans: DataFrame, by: Sequence[str], key: str, at: str, start: str, end: str, width: int = DAY
) -> DataFrame:
    """For each point, the number of spans of its group with ``start <= at <= end``.

    Spans contribute +1 at their start and -1 just after their end; points are
    queries placed between the two at equal coordinates.  A bucketed running
    sum over (coordinate, kind) gives the count at every query.  ``key`` must
    identify a point; points keep all their columns and zeros are kept.
    """
    by = list(by)
    sp = valid_spans(spans, start, end)
    events = (
        sp.select(*by, F.col(start).alias("_x"), F.lit(START).alias("_kind"), F.lit(1).alias("_d"), F.lit(None).cast("long").alias("_qid"))
        .unionByName(sp.select(*by, F.col(end).alias("_x"), F.lit(END).alias("_kind"), F.lit(-1).alias("_d"), F.lit(None).cast("long").alias("_qid")))
    )
    q = points.withColumn("_qid", F.col(key))
    queries = q.where(F.col(at).isNotNull()).select(
        *by, F.col(at).alias("_x"), F.lit(QUERY).alias("_kind"), F.lit(0).alias("_d"), F.col("_qid").cast("long")
    )
    summed = running_sum(
        events.unionByName(queries), by, ["_x", "_kind"], "_d", F.floor(F.col("_x") / F.lit(width)), "_cov"
    )
    got = summed.where(F.col("_kind") == QUERY).select("_qid", F.col("_cov").alias("covering"))
    out = q.join(got, q["_qid"] == got["_qid"], "left").drop(got["_qid"])
    return out.withColumn("covering", F.coalesce("covering", F.lit(0)).cast("long")).drop("_qid")


def count_inside(
    spans: DataFrame, points: DataFrame, by: Sequence[str], key: str, at: str, start: str, end: str, out: str, width: int = DAY
) -> DataFrame:
    """(``key``, ``out``): for each valid span, the number of points of its group with ``start <= at <= end``.

    The points up to a span's end less those before its start: both are read from one
    running count over points and span ends, bucketed by ``width``, so no span meets a point.
    ``key`` must identify a span; groups compare as equal only if no column is null.
    """
    by = list(by)
    ends = valid_spans(spans, start, end)
    events = points.select(*by, F.col(at).alias("_x"), F.lit(QUERY).alias("_kind"), F.lit(1).alias("_d"), F.lit(None).cast("long").alias("_span"))
    for column, kind in ((start, START), (end, END)):
        events = events.unionByName(ends.select(*by, F.col(column).alias("_x"), F.lit(kind).alias("_kind"), F.lit(0).alias("_d"), F.col(key).alias("_span")))
    counted = running_sum(events, by, ["_x", "_kind"], "_d", F.floor(F.col("_x") / F.lit(width)), "_n").where(F.col("_kind") != QUERY)
    inside = F.sum(F.when(F.col("_kind") == END, F.col("_n")).otherwise(-F.col("_n")))
    return counted.groupBy(F.col("_span").alias(key)).agg(inside.cast("long").alias(out))


def _day_of(c: str):
    return F.floor(F.col(c) / F.lit(DAY)).cast("long")


def concurrency_peak(spans: DataFrame, by: Sequence[str], start: str, end: str) -> DataFrame:
    """Per group and UTC day touched by a span, the most spans open at one instant.

    Within a day the count is highest either at the day's first second or at a
    span start inside the day, so both are evaluated with one running sum.
    """
    by = list(by)
    sp = valid_spans(spans, start, end)
    touched = sp.select(*by, F.explode(F.sequence(_day_of(start), _day_of(end))).alias("_day")).distinct()
    events = (
        sp.select(*by, F.col(start).alias("_x"), F.lit(START).alias("_kind"), F.lit(1).alias("_d"))
        .unionByName(sp.select(*by, F.col(end).alias("_x"), F.lit(END).alias("_kind"), F.lit(-1).alias("_d")))
        .unionByName(touched.select(*by, (F.col("_day") * DAY).alias("_x"), F.lit(QUERY).alias("_kind"), F.lit(0).alias("_d")))
    )
    summed = running_sum(events, by, ["_x", "_kind"], "_d", F.floor(F.col("_x") / F.lit(DAY)), "_open")
    cand = summed.where(F.col("_kind") != END).select(*by, F.floor(F.col("_x") / F.lit(DAY)).alias("_day"), "_open")
    peak = cand.groupBy(*by, "_day").agg(F.max("_open").alias("peak"))
    return peak.select(*by, F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), F.col("peak").cast("long"))


def cover_intervals(spans: DataFrame, by: Sequence[str], start: str, end: str, at: str, width: int = DAY) -> DataFrame:
    """Fewest instants (``by``, ``at``) touching every closed interval, chosen greedily by earliest end.

    The first instant is the earliest end of all; the next one is the earliest end among the
    intervals that start later, found for all ends at once by a running minimum from
    the last start on, in buckets of ``width``.  The walk along these instants is cut into
    chunks, so a group that is never idle is no single task.
    """
    by = list(by)
    sp = valid_spans(spans, start, end)
    ends = sp.select(*by, F.col(end).alias("_x")).distinct()
    events = ends.select(*by, "_x", F.lit(QUERY).alias("_kind"), F.lit(None).cast("long").alias("_end")).unionByName(
        sp.select(*by, F.col(start).alias("_x"), F.lit(END).alias("_kind"), F.col(end).cast("long").alias("_end"))
    )
    later = running_sum(events, by, [-F.col("_x"), "_kind"], "_end", F.floor(-F.col("_x") / F.lit(width)), "_next", agg=F.min)
    return walk(later.where(F.col("_kind") == QUERY), by, "_x", "_next").withColumnRenamed("_x", at)


def thin_by_max_gap(points: DataFrame, by: Sequence[str], pos: str, max_gap: int, width: int | None = None) -> DataFrame:
    """Fewest interior points to keep so consecutive kept points differ by at most
    ``max_gap``; the first and last are always kept; -1 if a gap is too wide.

    ``points`` should hold distinct positions per group.  From a point, the greedy rule
    goes on at the largest point at most ``max_gap`` further: a bucketed running maximum
    over points and queries in value order.  The walk along these jumps is cut into chunks,
    which spreads one group over many tasks.
    """
    by = list(by)
    width = width or max(int(max_gap), 1)
    all_pts = points.select(*by, F.col(pos).alias("_x"))
    # Impossible groups (a neighbouring gap wider than max_gap) answer -1 and skip the doubling.
    prev = previous_value(all_pts, by, "_x", "_x", "_prev", width)
    wide = cut_lineage(prev.groupBy(*by).agg(
        F.coalesce(F.bool_or((F.col("_x") - F.col("_prev")) > max_gap), F.lit(False)).alias("_wide"),
    ))
    pts = all_pts.join(wide.where(~F.col("_wide")).select(*by), by)
    # next(x): the largest point <= x + max_gap, from one running max over points and queries.
    events = pts.select(*by, F.col("_x").alias("_v"), F.lit(0).alias("_kind"), F.col("_x").alias("_pt"), F.lit(None).cast(pts.schema["_x"].dataType).alias("_q")).unionByName(
        pts.select(*by, (F.col("_x") + F.lit(max_gap)).alias("_v"), F.lit(1).alias("_kind"), F.lit(None).cast(pts.schema["_x"].dataType).alias("_pt"), F.col("_x").alias("_q"))
    )
    reach = running_sum(events, by, ["_v", "_kind"], "_pt", F.floor(F.col("_v") / F.lit(width)), "_reach", agg=F.max)
    # The last point reaches no other.
    onward = reach.where(F.col("_kind") == 1).select(*by, F.col("_q").alias("_x"), F.when(F.col("_reach") > F.col("_q"), F.col("_reach")).alias("_next"))
    kept = walk(onward, by, "_x", "_next").groupBy(*by).agg(F.count("*").alias("_kept"))
    out = wide.join(kept, by, "left")
    stops = F.when(F.col("_wide"), F.lit(-1)).otherwise(F.greatest(F.col("_kept") - 2, F.lit(0)))
    return out.select(*by, stops.cast("int").alias("stops"))
