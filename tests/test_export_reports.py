"""Export reports over small rows built here, checked against a plain Python count."""

import datetime as dt
from collections import defaultdict

from lakeshore.plans import export


def _brute_retention(rows):
    days = defaultdict(set)
    for device, time_text in rows:
        if device is None or time_text is None:
            continue
        try:
            day = dt.date.fromisoformat(time_text[:10])
        except ValueError:
            continue
        days[device].add(day)
    counts = defaultdict(int)
    cohort = defaultdict(int)
    for active in days.values():
        first = min(active)
        cohort[first] += 1
        for day in active:
            counts[(first, (day - first).days)] += 1
    return {(f, k): (n, cohort[f]) for (f, k), n in counts.items()}


def test_device_retention_matches_brute_force(spark):
    # Made-up device ids and event times, with a null device, a bad time,
    # a missing time and repeated events on one day.
    rows = [
        ("a", "2024-03-01 10:00:00"),
        ("a", "2024-03-01 11:00:00"),
        ("a", "2024-03-03 09:00:00"),
        ("b", "2024-03-01 08:00:00"),
        ("b", "2024-03-02 08:00:00"),
        ("c", "2024-03-02 23:59:59"),
        ("c", "2024-03-05 00:00:00"),
        ("d", "not a time"),
        ("d", "2024-03-04 12:00:00"),
        (None, "2024-03-01 10:00:00"),
        ("e", None),
    ]
    df = spark.createDataFrame(rows, "analytics_id string, event_time string")
    got = {
        (r.first_day, r.days_later): (r.devices, r.cohort_devices)
        for r in export.device_retention(df).collect()
    }
    assert got == _brute_retention(rows)
    assert got[(dt.date(2024, 3, 1), 0)] == (2, 2)


def test_only_whole_objects_count_as_export_lines(spark):
    # Made-up lines, most of them deliberately malformed.
    lines = ['{"city":"Oslo"}', "{'city':'Oslo'}", '{"city":"Oslo"} xyz', '[{"city":"Oslo"}]', '{"city":"Oslo"},{"city":"Rome"}',
             '{"city":"Os', '{"location_lat":"NaN"}', '{"city":"Oslo","city":"Oslo"}']
    df = spark.createDataFrame([(i, "740215_2024-04-01_1#1.json.gz", line) for i, line in enumerate(lines)], "n int, file_name string, line string")
    parsed = export.parse_export_lines(df, keep=["n"])
    rows = {r.n: r for r in parsed.collect()}
    assert [i for i, r in rows.items() if r.city == "Oslo"] == [0, 7] and rows[6].location_lat is None
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_a_malformed_upload_time_does_not_end_the_resend_report(spark):
    # Made-up deliveries of one event; the second has no valid upload time.
    times = ["2024-04-01 10:00:00.000000", "soon", "2024-04-01 10:01:30.000000"]
    df = spark.createDataFrame([("740215_2024-04-01_1#1.json.gz", f'{{"insert_id":"k","server_upload_time":"{t}"}}') for t in times], "file_name string, line string")
    row = export.resend_delay(df).first()
    assert (row.copies, row.delay_s) == (3, 90)
