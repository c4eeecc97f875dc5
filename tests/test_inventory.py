import pytest
from pyspark.sql import functions as F

from lakeshore.operators import inventory as inv

OBJECTS = [("b1", "a/", 0), ("b1", "a/x.gz", 10), ("b1", "a/a/", 0), ("b1", "a/a/y_complete", 5), ("b1", "b/z.gz", 7)]


@pytest.fixture()
def objects(spark):
    return spark.createDataFrame(OBJECTS, "bucket string, key string, size long")


def test_list_folders(objects):
    assert sorted(r.key for r in inv.list_folders(objects).collect()) == ["a/", "a/a/"]


def test_marked_folder_sizes(objects):
    got = {r.folder: (r.objects, r.bytes) for r in inv.marked_folder_sizes(objects).collect()}
    assert got == {"a/": (4, 15), "a/a/": (2, 5)}


def test_implicit_folders_include_unmarked(objects):
    got = {r.folder: (r.objects, r.bytes, r.has_marker) for r in inv.folder_rollup(objects).collect()}
    assert got["b/"] == (1, 7, False)
    assert got["a/"] == (4, 15, True)


def test_plan_moves_replaces_only_the_leading_prefix(spark):
    objs = spark.createDataFrame([("a/a/y_complete", 5), ("a/x.gz", 10), ("x/a/z_complete", 1)], "key string, size long")
    plan = inv.plan_moves(objs, "a/", "done/", "_complete").collect()
    assert [(r.source_key, r.dest_key, r.bytes) for r in plan] == [("a/a/y_complete", "done/a/y_complete", 5)]


def test_move_conflicts(spark):
    objs = spark.createDataFrame([("p/1_complete", 1), ("p/2_complete", 1), ("q/1_complete", 1)], "key string, size long")
    plan = spark.createDataFrame(
        [("p/1_complete", "q/1_complete"), ("p/2_complete", "r/x"), ("p/3_complete", "r/x"), ("s", "s")],
        "source_key string, dest_key string",
    )
    problems = {(r.dest_key, r.problem) for r in inv.move_conflicts(plan, objs).collect()}
    assert problems == {("q/1_complete", "destination exists"), ("r/x", "shared destination"), ("s", "destination equals source")}


def test_noncurrent_bytes(spark):
    versions = spark.createDataFrame([(True, 9), (False, 4), (False, 6), (False, None)], "is_latest boolean, size long")
    row = inv.noncurrent_bytes(versions).first()
    assert (row.versions, row.bytes) == (3, 10)


def test_prefix_stats_reports_empty_prefixes(objects):
    got = {r.prefix: (r.objects, r.bytes) for r in inv.prefix_stats(objects, ["a/", "zzz/"]).collect()}
    assert got == {"a/": (4, 15), "zzz/": (0, 0)}


def test_files_for_dates_rejects_reversed_range(spark):
    import datetime as dt

    objs = spark.createDataFrame([("raw/2024/03/25/a.json", 1), ("raw/2024/02/30/b.json", 1), ("raw/2024/03/26/", 0)], "key string, size long")
    got = [r.key for r in inv.files_for_dates(objs, "raw", dt.date(2024, 3, 1), dt.date(2024, 3, 31)).collect()]
    assert got == ["raw/2024/03/25/a.json"]
    with pytest.raises(ValueError):
        inv.files_for_dates(objs, "raw", dt.date(2024, 3, 2), dt.date(2024, 3, 1))


def test_pending_files_is_exact_key_anti_join(spark):
    files = spark.createDataFrame([("k1",), ("k2",), ("K1",)], "key string")
    ledger = spark.createDataFrame([("k1", "b", None), ("k1", "c", None)], "file_key string, batch_id string, loaded_at timestamp")
    assert sorted(r.key for r in inv.pending_files(files, ledger).collect()) == ["K1", "k2"]
