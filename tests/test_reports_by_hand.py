"""Reports against results worked out by hand or by brute force, on small tables made up for the tests."""

import datetime as dt
import gzip
import json
import random

import pytest

from lakeshore.plans import activity, export, identities, sessions, storage

LOADED = "user string, course string, verb string, event_time string, _partitionByDate string, _recordHash string, _sourceFile string"


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


@pytest.fixture()
def utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def text(frame, *columns):
    """Rows as tuples, times as text, so that no time zone plays a part."""
    return sorted((tuple(r) for r in frame.selectExpr(*(columns or [f"cast({c} as string)" for c in frame.columns])).collect()), key=str)


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


VERSIONS = "key string, version_id string, is_latest boolean, is_delete_marker boolean, size long, last_modified timestamp"


def test_restore_and_expiry_plans(spark, utc, tmp_path):
    rows = [
        ("same", "1", True, False, 5, day(1)),
        ("changed", "1", False, False, 6, day(1)), ("changed", "2", False, False, 7, day(3)), ("changed", "3", True, False, 8, day(9)),
        ("deleted", "1", False, False, 9, day(2)), ("deleted", "2", True, True, None, day(8)),
        ("new", "1", True, False, 10, day(7)),
        ("back", "1", False, True, None, day(1)), ("back", "2", True, False, 11, day(9)),
        ("gone", "1", False, False, 12, day(1)), ("gone", "2", True, True, None, day(2)),
        ("tied", "2", True, False, 13, day(4)), ("tied", "9", False, False, 14, day(4)),
        ("short", "1", True, True, None, day(9)),
    ]
    folder = table(spark, tmp_path, "object_versions", rows, VERSIONS)
    got = text(storage.restore_versioned_bucket(spark, folder, "2024-01-05 00:00:00Z"))
    assert got == [("back", "delete", None, None), ("changed", "restore", "2", "7"), ("deleted", "restore", "1", "9"), ("new", "delete", None, None)]
    got = text(storage.expire_old_versions(spark, folder, "2024-01-05 00:00:00Z"))
    stamp = "2024-01-{:02} 00:00:00".format
    assert got == sorted([
        ("changed", "1", "old_version", stamp(3), "6"), ("gone", "1", "old_version", stamp(2), "12"), ("gone", "2", "lone_marker", None, "0"),
        ("tied", "9", "old_version", stamp(4), "14"), ("short", "1", "lone_marker", None, "0"),
    ], key=str)


def test_identities_follow_any_chain(spark):
    def line(**ids):
        return (json.dumps(ids),)

    chain = [line(analytics_id=i // 2 + 100_000, device_id=f"d{(i + 1) // 2}") for i in range(10_000)]
    odd = [
        line(user_id="alone"), line(user_id=""), line(user_id=5, device_id=None), line(analytics_id="7", device_id="Y"), line(analytics_id=7.0, user_id="y"),
        line(user_id="A", device_id="Y"), ("broken",), ('{"user_id":"x"} {"user_id":"y"}',),
    ]
    got = {r.identifier: (r.person, r.identifiers) for r in identities.resolve_identities(spark.createDataFrame(chain + odd, "line string")).collect()}
    links = [(json.loads(c[0])["analytics_id"], json.loads(c[0])["device_id"]) for c in chain]
    ids = {f"analytics:{a}" for a, _ in links} | {f"device:{d}" for _, d in links}
    assert {got.pop(i) for i in ids} == {("analytics:100000", len(ids))}
    assert got == {"user:alone": ("user:alone", 1), "device:Y": ("device:Y", 2), "user:A": ("device:Y", 2), "user:y": ("user:y", 1)}


def test_session_activity_matches_all_pairs(spark):
    draw = random.Random(2)
    start = int(dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc).timestamp())
    spans = [(i, draw.choice("pq"), draw.choice("uvw"), s := start + draw.randint(0, 200_000), draw.choice([None, s - 1, s, s + 50_000])) for i in range(60)]
    events = [(draw.choice(["u", "v", None]), draw.choice(["p", "q", None]), start * 1000 + draw.randint(0, 250_000) * 1000 + draw.choice([0, 1, 999])) for _ in range(300)]
    events += [(user, course, 1000 * edge + late) for _, course, user, a, b in spans[:20] for edge in (a, b or a) for late in (0, 1)] * 2

    def stamp(ms):
        return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).isoformat(" ", "milliseconds")

    loaded = spark.createDataFrame([(u, c, stamp(ms)) for u, c, ms in events] + [("u", "p", None)], "user string, course string, event_time string")
    frame = spark.createDataFrame(spans, "span_id long, course string, user string, start_s long, end_s long")
    want = {}
    for i, course, user, a, b in spans:
        if b is not None and a <= b:
            inside = [c for u, c, ms in events if u == user and 1000 * a <= ms <= 1000 * b]
            want[i] = (len(inside), inside.count(course))
    assert {r.span_id: (r.events, r.course_events) for r in sessions.span_activity(frame, loaded).collect()} == want
    assert any(n for n, _ in want.values())


def test_related_courses_and_field_profile(spark):
    pairs = [("u1", "a"), ("u1", "b"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u2", "c"), ("u3", "c"), ("u4", "d"), (None, "a"), ("u4", None)]
    got = activity.related_courses(spark.createDataFrame(pairs, "user string, course string"), most=1).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "b", 2, 1.0), ("b", 1, "a", 2, 1.0), ("c", 1, "a", 1, 1 / 3)]
    lines = [('{"version":"1","verb":"b"}',), ('{"version":"1","verb":"a"}',), ('{"version":"1","verb":""}',), ('{"version":"1"}',), ("broken",)]
    profile = {(r.version, r.field): tuple(r)[2:] for r in activity.field_profile(activity.parse_events(spark.createDataFrame(lines, "line string"))).collect()}
    assert len(profile) == 80 and profile["1", "verb"] == (4, 3, 3, "", 1)
    assert profile["1", "org"] == (4, 0, 0, None, 0) and profile[None, "verb"] == (1, 0, 0, None, 0)


# Deliberately odd export lines, made up for the test.
EXPORT = [
    ("740215_2024-04-01_1.gz", 1, '{"insert_id":"a","app":"12","event_time":"2024-04-01 01:00:00.000000","extra":1}'),
    ("740215_2024-04-01_1.gz", 2, '{"insert_id":"c"} xyz'),
    ("740215_2024-04-01_1.gz", 3, '{"insert_id":"d","insert_id":"e","location_lat":2.0,"session_id":3000000000}'),
    ("740215_2024-04-01_1.gz", 4, '{"insert_id":7,"location_lat":1,"app":3000000000,"APP":null}'),
    ("740215_20240402.gz", 1, '{"insert_id":"a","event_time":5}'),
    ("740215_20240402.gz", 2, '{"insert_id":"z","event_time":"2024-04-02"}'),
    ("740215_20240402.gz", 3, ""),
    ("copy of 740215_2024-04-03.gz", 1, "plain text"),
]


def test_export_lines_are_judged_strictly(spark, tmp_path):
    schema = "file_name string, line_no int, line string"
    folder = table(spark, tmp_path, "export_lines", EXPORT[:4], schema)
    table(spark, tmp_path, "other_export_lines", EXPORT[4:], schema)
    assert sorted(r.insert_id for r in export.export_dedup_latest(spark, folder).collect()) == ["a", "e"]
    kinds = {r.field: (r.kind, r.lines) for r in export.infer_export_schema(spark, folder).collect()}
    assert kinds == {
        "insert_id": ("string", 3), "app": ("string", 2), "event_time": ("string", 1), "extra": ("bigint", 1), "location_lat": ("double", 2),
        "session_id": ("bigint", 1), "APP": ("null", 0),
    }
    nested = {r.field: (r.data_type, r.lines) for r in export.infer_nested_export_schema(spark, folder).collect()}
    assert nested["extra"] == ("BIGINT", 1) and nested["APP"] == ("VOID", 0) and len(nested) == 7
    drift = {(r.field, r.problem): r.lines for r in export.export_schema_drift(spark, folder).collect()}
    others = {f: n for (f, problem), n in drift.items() if problem == "missing"}
    assert {k: n for k, n in drift.items() if k[1] != "missing"} == {("extra", "unknown"): 1, ("APP", "unknown"): 1, ("app", "wrong_type"): 2}
    assert others["uuid"] == 3 and others["app"] == 1 and others["location_lat"] == 1 and "insert_id" not in others
    found = text(export.export_undated_files(spark, folder))
    assert found == [
        ("740215_20240402.gz", None, "true", "3", "2", "2", "1", "2024-04-02", "2024-04-02"),
        ("copy of 740215_2024-04-03.gz", "2024-04-03", "false", "1", "0", "0", "0", None, None),
    ]


def test_a_day_without_events_replaces_its_old_rows(spark, tmp_path):
    def land(name, *lines):
        (tmp_path / "src").mkdir(exist_ok=True)
        (tmp_path / "src" / name).write_bytes(gzip.compress("".join(f"{x}\n" for x in lines).encode()))

    land("740215_2024-04-01_0.gz", '{"insert_id":"a"}')
    land("740215_2024-04-02_0.gz", '{"insert_id":"b"}')
    src, lake, first, last = str(tmp_path / "src"), str(tmp_path / "lake"), dt.date(2024, 4, 1), dt.date(2024, 4, 2)
    assert export.ingest_daily_export(spark, src, lake).count() == 2
    land("740215_2024-04-01_0.gz")
    assert [r.insert_id for r in export.ingest_daily_export(spark, src, lake, start=first, end=first).collect()] == ["b"]
    land("740215_2024-04-02_0.gz")
    assert [(r.status, r.rows) for r in export.backfill(spark, src, lake, first, last).collect()] == [("loaded", 0)] * 2
    assert export.read_export_lake(spark, lake).count() == 0


def test_reports_on_loaded_events(spark):
    rows = [
        ("u", "c", "V", None, "2024/03/25", "h1", "f1"), ("u", "c", "V", None, "2024/03/25", "h1", "f2"), ("v", "c", "V", None, "2024/03/25", "h2", "f1"),
        ("v", None, "w", None, "2024/03/26", "h3", "f1"), (None, "c", "w", None, None, "h4", "f1"), (None, "c", "w", None, None, "h4", "f1"),
    ]
    events = spark.createDataFrame(rows, LOADED)
    assert text(activity.course_daily_engagement(events)) == [("c", "2024/03/25", "3", "2")]
    assert text(activity.duplicate_record_report(events)) == [("h1", "2", "2"), ("h4", "2", "1")]
    assert text(activity.daily_event_type_counts(events)) == [("2024/03/25", "V", "3", "2"), ("2024/03/26", "w", "1", "1"), (None, "w", "2", "1")]


def test_estimates_are_close(spark, tmp_path):
    events = spark.createDataFrame([(f"u{i % 3000}", "2024/03/25") for i in range(9000)] + [(None, "2024/03/25"), ("x", None)], "user string, _partitionByDate string")
    [row] = activity.approx_distinct_users_per_day(events).collect()
    assert row.day == "2024/03/25" and abs(row.users - 3000) < 120
    spans = [(i, "c", "u", 100, 100 + i) for i in range(1001)] + [(2000, "c", "u", 5, None)]
    folder = table(spark, tmp_path, "session_spans", spans, "span_id long, course string, user string, start_s long, end_s long")
    [row] = sessions.approx_span_duration_quantiles(spark, folder).collect()
    assert row.spans == 1001 and abs(row.p50 - 500) <= 1 and abs(row.p95 - 950) <= 1
