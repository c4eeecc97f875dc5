"""The merged event table and the daily funnel, on rows made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import event_sources, funnel

FILE = "740215_2024-04-01_1#1.json.gz"
NOON = "2024-04-01 12:00:00.000250"


def export_line(insert_id, **fields):
    return json.dumps({"insert_id": insert_id, "event_time": NOON} | fields)


@pytest.fixture()
def sources(spark):
    activity = [json.dumps({"verb": " Viewed", "event_time": 1711972800, "user": "U", "org": "o", "course": c}) for c in ("c1", "c1", None)]
    exported = [
        export_line("a", event_type=" Join_Class ", user_id="u ", user_properties={"org": "o"}, groups={"course": ["c1", "c2", "c1", 7, None]}),
        export_line("b", event_type=5, user_id=7, user_properties='{"org":"o"}', groups={"course": "c1"}, server_upload_time="2"),
        export_line("b", event_type="older", server_upload_time="1"),
        export_line("c", event_time="2024-02-30 12:00:00.000000", user_properties={"org": 1}, groups=[]),
        export_line("d", event_time=NOON + "\n"), export_line(9), "broken",
    ]
    return (
        spark.createDataFrame([("f", line) for line in [*activity, "broken"]], "file_key string, line string"),
        spark.createDataFrame([(FILE, i, line) for i, line in enumerate(exported)], "file_name string, line_no int, line string"),
    )


def rows(table):
    columns = ("source", "insert_id", F.unix_micros("event_time"), "action", "user", "org", "course")
    return sorted(map(tuple, table.select(*columns).collect()), key=str)


def expected():
    noon = 1711972800 * 10**6
    return sorted([
        ("activity", None, noon, "viewed", "U", "o", "c1"), ("activity", None, noon, "viewed", "U", "o", None),
        ("export", "a", noon + 250, "join_class", "u ", "o", "c1"), ("export", "a", noon + 250, "join_class", "u ", "o", "c2"),
        ("export", "b", noon + 250, None, None, None, None), ("export", "c", None, None, None, None, None),
        ("export", "d", None, None, None, None, None),
    ], key=str)


def test_merged_events_of_both_sources(sources, tmp_path):
    for _ in range(2):
        table = event_sources.write_merged_events(*sources, f"{tmp_path}/events")
        assert rows(table) == expected()
    assert {r.day for r in table.select("day").collect()} == {dt.date(2024, 4, 1), None}


def test_a_run_that_stops_leaves_the_merged_events_as_they_were(spark, sources, tmp_path, monkeypatch):
    path = f"{tmp_path}/events"
    event_sources.write_merged_events(*sources, path)
    write = event_sources.write_partitioned

    def stop(*args):
        write(*args)
        raise RuntimeError("made-up stop before the run is listed")

    monkeypatch.setattr(event_sources, "write_partitioned", stop)
    with pytest.raises(RuntimeError):
        event_sources.write_merged_events(sources[0].limit(0), sources[1], path)
    assert rows(event_sources.read_merged_events(spark, path)) == expected()


def test_merged_events_of_empty_sources(spark, sources, tmp_path):
    nothing = [lines.where("false") for lines in sources]
    assert event_sources.write_merged_events(*nothing, f"{tmp_path}/events").count() == 0


def funnel_by_brute_force(events):
    limit, reached = dt.timedelta(hours=24), {}
    for person, start, step in events:
        if person is None or start is None or step != "session_start":
            continue
        after = [(t, s) for p, t, s in events if p == person and t is not None and start < t <= start + limit]
        joins = [t for t, s in after if s == "join_class"]
        answers = [t for t, s in after if s == "question_answered" and joins and t > min(joins)]
        was = reached.setdefault((start.date(), person), [True, False, False])
        was[1] |= bool(joins)
        was[2] |= bool(answers)
    days = {day for day, _ in reached}
    return {day: tuple(sum(r[i] for (d, _), r in reached.items() if d == day) for i in range(3)) for day in days}


def test_daily_funnel_matches_brute_force(spark):
    rng, first = random.Random(5), dt.datetime(2024, 3, 30)
    steps = [*funnel.STEPS, "page_view", None]
    # Few distinct times, so that steps often fall together or lie exactly 24 hours apart.
    events = [(rng.choice([*range(40), None]), first + dt.timedelta(hours=6 * rng.randrange(24)), rng.choice(steps)) for _ in range(500)]
    events += [(99, None, "session_start"), (100, first, "session_start"), (100, first + dt.timedelta(hours=24, microseconds=1), "join_class")]
    frame = spark.createDataFrame([(p, t and t.isoformat(" ", "microseconds") + "+00:00", s) for p, t, s in events], "person long, t string, event_type string")
    got = funnel.daily_funnel(frame.withColumn("event_time", F.col("t").cast("timestamp")))
    assert {r.day: (r.started, r.joined, r.answered) for r in got.collect()} == funnel_by_brute_force(events)
    assert funnel.daily_funnel(got.sparkSession.createDataFrame([], "person long, event_time timestamp, event_type string")).count() == 0
