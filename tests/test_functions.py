import hashlib

from pyspark.sql import functions as F

from lakeshore.functions.arith import array_gcd, array_lcm
from lakeshore.functions.hashing import null_safe_hash, record_hash
from lakeshore.functions.timefmt import date_partitions, first_date_in, format_epoch_millis


def test_format_epoch_millis(spark):
    df = spark.createDataFrame(
        [(1711324800007,), (1711411199999,), (999999999999,), (None,), (-1,), (253402300800000,), (1714964492901000,)],
        "t long",
    )
    got = [r[0] for r in df.select(format_epoch_millis("t")).collect()]
    assert got == [
        "2024-03-25 00:00:00.007",
        "2024-03-25 23:59:59.999",
        "2001-09-09 01:46:39.999",
        None,
        "1969-12-31 23:59:59.999",
        None,
        None,
    ]


def test_format_does_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1710052200000,)], "t long")  # 2024-03-10 06:30 UTC, a DST change day there
        assert df.select(format_epoch_millis("t")).first()[0] == "2024-03-10 06:30:00.000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_partitions(spark):
    df = spark.createDataFrame([("2024-03-05 01:02:03.004",), (None,)], "t string")
    rows = df.select(*[c.alias(n) for n, c in date_partitions("t").items()]).collect()
    assert tuple(rows[0]) == ("2024/03/05", "2024", "03", "05")
    assert tuple(rows[1]) == (None, None, None, None)


def test_record_hash_skips_nulls_and_null_safe_does_not(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    rows = df.select(record_hash(["x", "y", "z"]).alias("h"), null_safe_hash(["x", "y", "z"]).alias("n")).collect()
    assert rows[0]["h"] == rows[1]["h"] == hashlib.sha256(b"a||b").hexdigest()
    assert rows[0]["n"] != rows[1]["n"]
    assert rows[0]["n"] == hashlib.sha256(b'["a",null,"b"]').hexdigest()


def test_null_safe_hash_escapes_control_characters(spark):
    # made-up text with a quote, a backslash, a tab and two other control characters
    value = 'q"b\\t\tx\x01y\x1fé'
    df = spark.createDataFrame([(value,)], "x string")
    text = '["q\\"b\\\\t\\tx\\u0001y\\u001Fé"]'
    assert df.select(null_safe_hash(["x"])).first()[0] == hashlib.sha256(text.encode()).hexdigest()


def test_gcd_and_lcm_folds(spark):
    df = spark.createDataFrame([([12, 18, 30],), ([0, 0],), ([0, 7],), ([4611686018427387904, 3],)], "a array<long>")
    got = df.select(array_gcd("a"), array_lcm(F.filter("a", lambda x: x != 0))).collect()
    assert [tuple(r) for r in got] == [(6, 180), (0, 1), (7, 7), (1, None)]


def test_first_date_in_name(spark):
    df = spark.createDataFrame([("740215_2024-04-17_3#0.json.gz",), ("no-date.gz",)], "n string")
    assert [r[0] for r in df.select(first_date_in("n")).collect()] == ["2024-04-17", None]
