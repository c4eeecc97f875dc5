"""The activity lake: strict parsing, loads without an end day, clean events and compaction, on rows made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import activity, quarantine
from lakeshore.sources import compaction
from lakeshore.streaming import activity_stream

NOON = int(dt.datetime(2024, 3, 25, 12, tzinfo=dt.timezone.utc).timestamp())
CLOCK = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

# Deliberately broken and odd lines, made up for the test: line -> (verb, event_time given, corrupt, quarantine reason).
LINES = {
    f'{{"verb":"a","event_time":{NOON}000}}': ("a", True, False, None),
    f'{{"verb":"b","event_time":"{NOON}000"}}': ("b", False, True, "no_time"),
    f'{{"verb":"c","event_time":{NOON}000.0}}': ("c", False, True, "no_time"),
    '{"verb":"d","event_time":null}': ("d", False, False, "no_time"),
    '{"verb":"e"}': ("e", False, False, "no_time"),
    '{"verb":"f","event_time":99999999999999999999}': ("f", False, True, "bad_time"),
    f'{{"verb":"g","verb":"h","event_time":{NOON}000}}': ("h", True, False, None),
    '{}': (None, False, False, "no_time"),
    "{'verb':'q'}": (None, False, True, "not_json"),
    f'{{"verb":"i","event_time":{NOON}000}} xyz': (None, False, True, "not_json"),
    '{"verb":"j"}]': (None, False, True, "not_json"),
    '[{"verb":"k"},{"verb":"l"}]': (None, False, True, "not_json"),
    '{"verb":"m"},{"verb":"n"}': (None, False, True, "not_json"),
    '{"verb":"o","event_t': (None, False, True, "not_json"),
    "null": (None, False, True, "not_json"),
    " Überfluss  ": (None, False, True, "not_json"),
}


def land(root, key, lines):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def event(user, seconds=NOON, **more):
    return json.dumps({"user": user, "verb": "viewed", "event_time": seconds * 1000} | more)


def judged(rows):
    return Counter((r.verb, r.event_time is not None, r._corruptRecord) for r in rows)


def test_every_load_judges_lines_alike(spark, tmp_path):
    want = Counter((verb, timed, line if corrupt else None) for line, (verb, timed, corrupt, _) in LINES.items())
    land(f"{tmp_path}/src", "uploaded_files/2024/03/25/a.json", [*LINES, "", "  \t"])
    day = dt.date(2024, 3, 25)
    activity.ingest_event_log(spark, f"{tmp_path}/src", f"{tmp_path}/lake", f"{tmp_path}/ledger", day, day, clock=CLOCK)
    lake = activity.read_lake(spark, f"{tmp_path}/lake", ["_corruptRecord"])
    assert judged(lake.collect()) == want
    activity_stream.ingest_event_stream(spark, f"{tmp_path}/src", f"{tmp_path}/stream", f"{tmp_path}/checkpoint")
    assert judged(activity_stream.read_stream_lake(spark, f"{tmp_path}/stream", ["_corruptRecord"]).collect()) == want
    found = activity.corrupt_records(lake).collect()
    assert sorted(r._corruptRecord for r in found) == sorted(line for line, (*_, corrupt, _) in LINES.items() if corrupt)
    assert {r._sourceFile for r in found} == {"uploaded_files/2024/03/25/a.json"} and all(len(r._recordHash) == 64 for r in found)


def test_quarantine_judges_lines_the_same_way(spark, tmp_path):
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate([*LINES, ""])], "file_key string, line_no int, line string")
    bad = quarantine.load_with_quarantine(lines, f"{tmp_path}/lake", f"{tmp_path}/bad", CLOCK)
    assert {r.line: r.reason for r in bad.collect()} == {line: reason for line, (*_, reason) in LINES.items() if reason}
    assert spark.read.parquet(f"{tmp_path}/lake").count() == 2


def test_quarantine_parses_clean_lines_once(spark):
    first, end = quarantine.MIN_EVENT_MILLIS, quarantine.END_EVENT_MILLIS
    times = {first - 1: "bad_time", first: None, end - 1: None, end: "bad_time"}
    rows = [(key, 1, f'{{"event_time":{millis}}}') for key in ("f", "f", None) for millis in times] + [("f", 2, None), ("f", 3, " \t")]
    found = quarantine.classify_lines(spark.createDataFrame(rows, "file_key string, line_no int, line string"))
    assert Counter(map(tuple, found.collect())) == Counter((*row, reason) for row, reason in zip(rows, [*times.values()] * 3))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(event_time,LongType,true)") == 1
    assert "CASE WHEN ((_millis#" in plan  # tested before anything that parses the line again


def test_values_stay_as_written(spark):
    line = '{"extras": {"a" : [1.50, 1e3],"b":"\\u00e9"} , "user":1.10, "org":"{\\"k\\": {}}", "plan" :[ ], "role":true, "app":-0, "course":12}'
    row = activity.parse_events(spark.createDataFrame([(line,)], "line string")).first()
    assert (row.extras, row.user, row.org) == ('{"a" : [1.50, 1e3],"b":"\\u00e9"}', "1.10", '{"k": {}}')
    assert (row.plan, row.role, row.app, row.course) == ("[ ]", "true", "-0", "12")


def test_clean_events_merge_copies_and_repair_times(spark, tmp_path):
    lines = [
        ("f1", event("u", online="true")), ("f2", event("u", online="true")), ("f2", event("u", online="true", verb=" VIEWED ")),
        ("f1", json.dumps({"user": "u", "verb": "viewed", "event_time": NOON, "online": "true", "new": 1})),
        ("f1", json.dumps({"user": "u", "verb": "viewed", "event_time": str(NOON * 10**6), "online": "true"})),
        ("f1", json.dumps({"user": "u", "verb": "viewed", "event_time": 5, "online": "TRUE"})), ("f3", "{}"), ("f3", "broken"),
    ]
    frame = spark.createDataFrame(lines, "file_key string, line string")
    for _ in range(2):
        table = activity.write_clean_events(frame, f"{tmp_path}/clean")
        got = {(r.user, r.verb, r.event_time and r.event_time.timestamp(), r.online): (r.copies, r.files) for r in table.collect()}
        assert got == {("u", "viewed", NOON, True): (5, 2), ("u", "viewed", None, None): (1, 1), (None, None, None, None): (1, 1)}


def test_late_arrivals_in_any_unit(spark):
    times = [NOON, NOON * 1000, NOON * 10**6, NOON - 5 * 86400, 7, "text", None]
    lines = [("uploaded_files/2024/03/26/a.json", json.dumps({"event_time": t})) for t in times] + [("uploaded_files/2024/03/26/a.json", "broken")]
    got = activity.late_arrivals(spark.createDataFrame(lines, "file_key string, line string")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 26), 8, 4, 6)]


@pytest.fixture()
def lake(spark, tmp_path):
    """Two loads with files in the same days, a repeated row and a row without a day."""
    for n, lines in enumerate(([event("a"), event("a"), event("b", NOON + 86400)], [event("c"), event("d", NOON + 2 * 86400), '{"user":"e"}'], ['{"user":"f"}'])):
        land(f"{tmp_path}/src", f"uploaded_files/2024/03/2{5 + n}/x.json", lines)
        day = dt.date(2024, 3, 25 + n)
        activity.ingest_event_log(spark, f"{tmp_path}/src", f"{tmp_path}/lake", f"{tmp_path}/ledger", day, day, clock=CLOCK)
    return f"{tmp_path}/lake"


def users(spark, lake):
    return sorted(r.user for r in activity.read_lake(spark, lake).collect())


def test_compaction_keeps_rows_and_merges_files(spark, lake):
    before = sorted(map(str, activity.read_lake(spark, lake).collect()))
    report = {r.day: (r.rows, r.records, r.files_before, r.files_after) for r in activity.compact_lake(spark, lake).collect()}
    assert report == {"2024/03/25": (3, 2, 2, 1), "2024/03/26": (1, 1, 1, 1), "2024/03/27": (1, 1, 1, 1), None: (2, 2, 2, 1)}
    assert sorted(map(str, activity.read_lake(spark, lake).collect())) == before
    files = sum(len(names) for *_, names in os.walk(lake))
    assert {r.files_before for r in activity.compact_lake(spark, lake).collect()} == {1}
    assert sum(len(names) for *_, names in os.walk(lake)) == files  # nothing was written again


def test_compaction_that_stops_half_way_changes_nothing(spark, lake, monkeypatch):
    before, reader = users(spark, lake), activity.read_lake(spark, lake)
    folder = compaction._folder

    def stop(columns):
        if stop.armed and any(name.startswith("load_batch=compact-") for _, names, _ in os.walk(lake) for name in names):
            raise RuntimeError("made-up stop before the new files are listed")
        return folder(columns)

    stop.armed = True
    monkeypatch.setattr(compaction, "_folder", stop)
    with pytest.raises(RuntimeError):
        activity.compact_lake(spark, lake)
    stop.armed = False
    assert users(spark, lake) == before
    activity.compact_lake(spark, lake)
    assert users(spark, lake) == before == sorted(r.user for r in reader.collect())
    late = activity.read_lake(spark, lake).where(F.col("user") == "c")
    assert late.count() == 1


def test_large_partitions_keep_several_files(spark, lake):
    activity.compact_lake(spark, lake)
    size = max(os.path.getsize(os.path.join(d, n)) for d, _, names in os.walk(lake) for n in names if n.endswith(".parquet"))
    assert compaction.compact(spark, lake, activity.file_schema(), activity.PARTITION_COLUMNS, target_bytes=size // 2) == 0
