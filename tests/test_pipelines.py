"""Recovery behaviour of the loads, on small made-up landed files."""

import datetime as dt
import gzip
import json
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.plans import activity, export, storage
from lakeshore.streaming import activity_stream, export_stream

UTC = dt.timezone.utc
CLOCK = dt.datetime(2024, 4, 1, tzinfo=UTC)


def _event(user, verb, millis, **extra):
    # made-up activity event
    e = {"version": "1.0", "verb": verb, "user": user, "course": "c-1", "event_time": millis}
    e.update(extra)
    return json.dumps(e)


def _ms(y, m, d, h=12):
    return int(dt.datetime(y, m, d, h, tzinfo=UTC).timestamp() * 1000)


def _land(root, key, lines, compress=False):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_event_log_empty_day_and_reversed_range(spark, work):
    src, lake, ledger = f"{work}/src", f"{work}/lake", f"{work}/ledger"
    os.makedirs(src)
    assert activity.ingest_event_log(spark, src, lake, ledger, dt.date(2024, 3, 25), dt.date(2024, 3, 25), clock=CLOCK)["files"] == 0
    with pytest.raises(ValueError):
        activity.ingest_event_log(spark, src, lake, ledger, dt.date(2024, 3, 26), dt.date(2024, 3, 25), clock=CLOCK)


def _export_line(insert_id, day):
    # made-up export event
    return json.dumps({"insert_id": insert_id, "event_time": f"{day} 10:00:00.000000", "analytics_id": 7, "app": "12", "data": {"a": 1}})


def test_backfill_isolates_a_truncated_day(spark, work):
    src, dst = f"{work}/export", f"{work}/lake"
    days = ["2024-04-01", "2024-04-02", "2024-04-03"]
    for i, d in enumerate(days):
        _land(src, f"740215_{d}_0#{i}.json.gz", [_export_line(f"{d}-{j}", d) for j in range(4)], compress=True)
    with open(os.path.join(src, "740215_2024-04-02_0#1.json.gz"), "r+b") as fh:
        fh.truncate(25)  # a deliberately corrupted file, made up for the test
    out = {r.day.isoformat(): (r.status, r.rows) for r in export.backfill(spark, src, dst, dt.date(2024, 4, 1), dt.date(2024, 4, 4)).collect()}
    assert out == {"2024-04-01": ("loaded", 4), "2024-04-02": ("failed", 0), "2024-04-03": ("loaded", 4), "2024-04-04": ("empty", 0)}
    lake = export.read_export_lake(spark, dst)
    assert lake.count() == 8 and lake.where("app is null").count() == 8 and lake.where(F.col("data") == '{"a":1}').count() == 8
    with pytest.raises(ValueError):
        export.backfill(spark, src, dst, dt.date(2024, 4, 2), dt.date(2024, 4, 1))


def test_export_reload_replaces_the_day_with_few_files(spark, work):
    src, dst = f"{work}/export", f"{work}/lake"
    for h in range(12):
        _land(src, f"740215_2024-04-01_{h}#0.json.gz", [_export_line(f"{h}-{j}", "2024-04-01") for j in range(50)], compress=True)
    export.ingest_daily_export(spark, src, dst)
    export.ingest_daily_export(spark, src, dst)
    assert export.read_export_lake(spark, dst).count() == 600
    files = [f for f in os.listdir(os.path.join(dst, "date=2024-04-01")) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 5


def test_event_stream_restart_reads_only_new_files(spark, work):
    src, lake, ck = f"{work}/src", f"{work}/lake", f"{work}/ck"
    _land(src, "uploaded_files/2024/03/25/a.json", [_event("u1", "viewed", _ms(2024, 3, 25))])
    assert activity_stream.ingest_event_stream(spark, src, lake, ck).count() == 1
    _land(src, "uploaded_files/2024/03/26/b.json", [_event("u2", "viewed", _ms(2024, 3, 20)), _event("u3", "x", None)])
    rows = activity_stream.ingest_event_stream(spark, src, lake, ck)
    assert sorted(r.user for r in rows.collect()) == ["u1", "u2", "u3"]


def test_event_stream_lists_day_folders_not_single_files(spark, work):
    src = f"{work}/src"
    for i in range(40):
        _land(src, f"uploaded_files/2024/03/25/{i}.json", [_event(f"u{i}", "viewed", _ms(2024, 3, 25))])
    _land(src, "uploaded_files/2024/03/stray.json", [_event("stray", "viewed", _ms(2024, 3, 25))])
    group = f"listing-{work}"
    spark.sparkContext.setJobGroup(group, "define the stream")
    try:
        activity_stream._events(spark, src, "uploaded_files/*/*/*/*", None)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)  # a job would take a task for each file
    rows = activity_stream.ingest_event_stream(spark, src, f"{work}/lake", f"{work}/ck")
    assert sorted(r.user for r in rows.collect()) == sorted(f"u{i}" for i in range(40))


def test_event_stream_leaves_one_file_for_a_small_day(spark, work):
    src, lake = f"{work}/src", f"{work}/lake"
    for i in range(40):
        _land(src, f"uploaded_files/2024/03/25/{i}.json", [_event(f"u{i}", "viewed", _ms(2024, 3, 25))])
    rows = activity_stream.ingest_event_stream(spark, src, lake, f"{work}/ck", max_files=40)
    assert sorted(r.user for r in rows.collect()) == sorted(f"u{i}" for i in range(40))
    assert len(rows.inputFiles()) == 1


def test_daily_count_stream_restart_does_not_double_count(spark, work):
    src, changes, ck = f"{work}/src", f"{work}/changes", f"{work}/ck"
    line = _event("u1", "viewed", _ms(2024, 3, 25))
    _land(src, "uploaded_files/2024/03/25/a.json", [line, line])
    activity_stream.stream_daily_counts(spark, src, changes, ck)
    _land(src, "uploaded_files/2024/03/26/b.json", [line, _event("u2", "viewed", _ms(2024, 3, 25))])
    got = activity_stream.stream_daily_counts(spark, src, changes, ck).collect()
    assert [(r.day, r.verb, r.events, r.distinct_records) for r in got] == [("2024/03/25", "viewed", 4, 2)]


def test_export_stream_restart(spark, work):
    src, lake, ck = f"{work}/export", f"{work}/lake", f"{work}/ck"
    _land(src, "740215_2024-04-01_0#0.json.gz", [_export_line("a", "2024-04-01")], compress=True)
    assert export_stream.stream_export_ingest(spark, src, lake, ck).count() == 1
    # "{cut" is a deliberately cut-off line made up for the test
    _land(src, "740215_2024-04-02_0#1.json.gz", [_export_line("b", "2024-04-02"), "{cut"], compress=True)
    rows = export_stream.stream_export_ingest(spark, src, lake, ck)
    assert sorted((r.insert_id or "-", r.date) for r in rows.collect()) == [("-", "2024-04-02"), ("a", "2024-04-01"), ("b", "2024-04-02")]


def test_export_stream_looks_files_up_in_few_tasks(spark, work):
    src, setting = f"{work}/export", "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    for i in range(40):
        _land(src, f"740215_2024-04-01_0#{i}.json.gz", [_export_line(f"e{i}", "2024-04-01")], compress=True)
    group, before = f"listing-{work}", spark.conf.get(setting)
    spark.sparkContext.setJobGroup(group, "look files up")
    try:
        rows = export_stream.stream_export_ingest(spark, src, f"{work}/lake", f"{work}/ck")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert sorted(r.insert_id for r in rows.collect()) == sorted(f"e{i}" for i in range(40))
    assert spark.conf.get(setting) == before


def test_user_sessions_brute_force(spark):
    import random

    rnd = random.Random(6)
    base = _ms(2024, 3, 25, 0)
    rows = []
    for u in ["u1", "u2", "svc"]:
        t = base
        for _ in range(200 if u == "svc" else 40):
            t += rnd.choice([0, 1000, 60_000, 29 * 60_000, 31 * 60_000, 3 * 3_600_000])
            rows.append((u, t))
    rows.append((None, base))
    def fmt(ms):
        return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%d %H:%M:%S.") + f"{ms % 1000:03d}"

    df = spark.createDataFrame([(u, fmt(t)) for u, t in rows], "user string, event_time string")
    got = sorted(tuple(r) for r in activity.user_sessions(df, width_ms=600_000).collect())
    want = []
    for u in ["u1", "u2", "svc"]:
        ts = sorted(t for uu, t in rows if uu == u)
        sess, start, prev, n = 0, None, None, 0
        for t in ts:
            if prev is None or t - prev > 30 * 60_000:
                if prev is not None:
                    want.append((u, sess, fmt(start), fmt(prev), n))
                sess, start, n = sess + 1, t, 0
            prev, n = t, n + 1
        want.append((u, sess, fmt(start), fmt(prev), n))
    assert got == sorted(want)


def test_event_log_reads_only_new_files_of_a_day(spark, work):
    src, lake, ledger = f"{work}/src", f"{work}/lake", f"{work}/ledger"
    for i in range(4):
        _land(src, f"uploaded_files/2024/03/25/f{i}.json", [_event(f"u{i}", "viewed", _ms(2024, 3, 25))])
    # one file is already loaded, so the day folder holds a file the batch must not read again
    spark.createDataFrame([("uploaded_files/2024/03/25/f0.json", "old", CLOCK)], "file_key string, batch_id string, loaded_at timestamp").write.parquet(ledger)
    out = activity.ingest_event_log(spark, src, lake, ledger, dt.date(2024, 3, 25), dt.date(2024, 3, 25), clock=CLOCK)
    assert out["files"] == 3
    assert sorted(r.user for r in activity.read_lake(spark, lake).collect()) == ["u1", "u2", "u3"]


def test_hourly_profile(spark):
    rows = [("c1", "u1", "2024-03-25 09:15:00.000"), ("c1", "u2", "2024-03-26 09:59:59.999"), ("c1", "u1", "2024-03-26 09:00:00.000"),
            ("c1", "u1", "2024-03-26 10:00:00.000"), (None, "u1", "2024-03-26 10:00:00.000"), ("c2", None, None)]
    df = spark.createDataFrame(rows, "course string, user string, event_time string")
    got = sorted(tuple(r) for r in activity.hourly_profile(df).collect())
    assert got == [("c1", 9, 3, 2), ("c1", 10, 1, 1)]


def test_heavy_hitters_exact_counts(spark):
    from lakeshore.operators.sketches import heavy_hitters

    rows = [("svc",)] * 300 + [("a",)] * 12 + [("b",)] * 9 + [(f"u{i}",) for i in range(700)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "user string").repartition(7)
    got = {r.user: r["count"] for r in heavy_hitters(df, "user", 0.01, 0.001).collect()}
    assert got == {"svc": 300, "a": 12}


def test_event_log_takes_file_names_as_they_are(spark, work):
    src, lake, ledger = f"{work}/src", f"{work}/lake", f"{work}/ledger"
    for name in ("g{1}.json", "a b*.json", "c%20d.json"):
        _land(src, f"uploaded_files/2024/03/25/{name}", [_event(name, "viewed", _ms(2024, 3, 25))])
    activity.ingest_event_log(spark, src, lake, ledger, dt.date(2024, 3, 25), dt.date(2024, 3, 25), clock=CLOCK)
    assert sorted(r.user for r in activity.read_lake(spark, lake).collect()) == ["a b*.json", "c%20d.json", "g{1}.json"]


def test_export_files_without_a_date_are_loaded(spark, work):
    src, dst = f"{work}/export", f"{work}/lake"
    for name in ("740215_2024-04-01_0.json.gz", "other_2024-04-02.gz", "undated.gz", "740215_2024-13-45_0.gz"):
        _land(src, name, [_export_line(name, "2024-04-01")], compress=True)
    got = {r.insert_id: r.date for r in export.ingest_daily_export(spark, src, dst).collect()}
    assert got == {
        "740215_2024-04-01_0.json.gz": "2024-04-01", "other_2024-04-02.gz": "2024-04-02", "undated.gz": None, "740215_2024-13-45_0.gz": "2024-13-45"
    }


def test_marker_moves_carry_on_with_a_saved_plan(spark, work):
    root, plan = f"{work}/bucket", f"{work}/plan"
    keys = ["740215/a_complete", "740215/b_complete"]
    for key in keys:
        _land(root, key, [key])
    listing = spark.createDataFrame([(k, len(k) + 1) for k in keys], "key string, size long")
    first = sorted(tuple(r) for r in storage.move_completed_markers(spark, listing, root, plan).collect())
    # as if the run had stopped before the second object was deleted
    _land(root, keys[1], [keys[1]])
    assert sorted(tuple(r) for r in storage.move_completed_markers(spark, listing, root, plan).collect()) == first
    assert len(first) == 2 and not any(os.path.exists(f"{root}/{key}") for key in keys)
