import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import sequences
from lakeshore.operators.ordered import positions, running_sum

# Search cases: (values, probe, first position); -1 when absent.
LOCATE_CASES = [
    ([52, 17, 88, 31, 64], 88, 2),
    ([52, 17, 88, 31, 64], 52, 0),
    ([52, 17, 88, 31, 64], 64, 4),
    ([-40], -40, 0),
    ([52, 17, 88], 18, -1),
    ([], 17, -1),
    ([25, 71, 71, 25, 71], 71, 1),
]


def _seq_df(spark, cases):
    rows = [(cid, pos, v) for cid, vals in enumerate(cases) for pos, v in enumerate(vals)]
    return spark.createDataFrame(rows, "case_id long, pos long, value long")


def test_locate_first_position_cases(spark):
    seq = _seq_df(spark, [c[0] for c in LOCATE_CASES])
    probes = spark.createDataFrame([(i, c[1]) for i, c in enumerate(LOCATE_CASES)], "case_id long, value long")
    got = {r.case_id: r.first_pos for r in sequences.locate(seq, probes, ["case_id"], "pos", "value").collect()}
    assert got == {i: c[2] for i, c in enumerate(LOCATE_CASES)}


def test_locate_range(spark):
    vals = [44, 90, 61, 90, 12]
    seq = _seq_df(spark, [vals])
    probes = spark.createDataFrame([(0, 90), (0, 13), (0, None)], "case_id long, value long")
    got = sorted((r.value if r.value is not None else -99, r.first_pos, r.last_pos) for r in sequences.locate(seq, probes, ["case_id"], "pos", "value").collect())
    assert got == [(-99, -1, -1), (13, -1, -1), (90, 1, 3)]


def test_locate_in_long_unsorted_series(spark):
    rows, step, kinds = 300_000, 7_919, 50_021
    seq = spark.range(rows).selectExpr("id % 2 AS case_id", "id AS pos", f"id * {step} % {kinds} AS value")
    wanted = [(case, value) for case in (0, 1) for value in (0, 3, 17_500, 50_020, 60_000)]
    first = {}
    for i in range(rows):
        first.setdefault((i % 2, i * step % kinds), i)
    probes = spark.createDataFrame(wanted, "case_id long, value long")
    got = {(r.case_id, r.value): r.first_pos for r in sequences.locate(seq, probes, ["case_id"], "pos", "value").collect()}
    assert got == {probe: first.get(probe, -1) for probe in wanted}


ROTATIONS = [([310, 475, 20, 115], 2), ([18, 36, 54], 0), ([99, 15], 1), ([60, 25, 70, 25], 1)]


def test_rotation_offset_cases(spark):
    seq = _seq_df(spark, [c[0] for c in ROTATIONS])
    got = {r.case_id: r.offset for r in sequences.rotation_offset(seq, ["case_id"], "pos", "value").collect()}
    assert got == {i: c[1] for i, c in enumerate(ROTATIONS)}


def _inversions(vals):
    return sum(1 for i, j in itertools.combinations(range(len(vals)), 2) if vals[i] > vals[j])


def test_inversion_count_matches_brute_force(spark):
    rnd = random.Random(7)
    cases = [[3, 1, 3, 2], [], [5], [1, 2, 3], [3, 2, 1], [2, 2, 2]]
    cases += [[rnd.randint(-5, 5) for _ in range(rnd.randint(1, 40))] for _ in range(30)]
    cases = [c for c in cases if c]
    seq = _seq_df(spark, cases)
    got = {r.case_id: r.inversions for r in sequences.inversion_count(seq, ["case_id"], "pos", "value", width=7).collect()}
    assert got == {i: _inversions(c) for i, c in enumerate(cases)}


def test_inversion_count_of_one_long_series_uses_buckets(spark):
    n = 3000
    rnd = random.Random(3)
    vals = [rnd.randint(0, 200) for _ in range(n)]
    seq = _seq_df(spark, [vals])
    got = sequences.inversion_count(seq, ["case_id"], "pos", "value", width=128).first().inversions
    assert got == _inversions(vals)


def test_positions_and_running_sum(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 3), rnd.randint(0, 50), rnd.randint(-3, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g long, o long, v long")
    pos = positions(df, ["g"], ["o", "v"], "p", partitions=7).collect()
    by_group = {}
    for r in pos:
        by_group.setdefault(r.g, []).append((r.p, r.o, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        assert [(o, v) for _, o, v in items] == sorted((o, v) for _, o, v in items)
    rs = running_sum(df.withColumn("id", F.monotonically_increasing_id()), ["g"], ["o", "id"], "v", F.floor(F.col("o") / 8), "s").collect()
    for r in rs:
        expect = sum(x.v for x in rs if x.g == r.g and (x.o, x.id) <= (r.o, r.id))
        assert r.s == expect


def test_max_pair_product(spark):
    seq = _seq_df(spark, [[-5, -4, 1, 3], [-2, 3], [7], [4, 4]])
    got = {r.case_id: int(r.product) for r in sequences.max_pair_product(seq, ["case_id"], "value").collect()}
    assert got == {0: 20, 1: 0, 2: 0, 3: 16}


def test_largest_concat(spark):
    seq = _seq_df(spark, [[21, 2, 9, 92], [0, 0], [0, 10, -3], [1, 11, 111, 110]])
    got = {r.case_id: r.digits for r in sequences.largest_concat(seq, ["case_id"], "value").collect()}
    assert got == {0: "992221", 1: "0", 2: "100", 3: "111111110"}


def test_common_step_and_period(spark):
    seq = _seq_df(spark, [[12, 18, 30], [0, 0], [0, 5], [-4, 6]])
    step = {r.case_id: r.step for r in sequences.common_step(seq, ["case_id"], "pos", "value", width=2).collect()}
    period = {r.case_id: r.period for r in sequences.common_period(seq, ["case_id"], "pos", "value", width=2).collect()}
    assert step == {0: 6, 1: 0, 2: 5, 3: 2}
    assert period == {0: 180, 1: 0, 2: 0, 3: 12}


def test_drops_skip_nulls(spark):
    seq = spark.createDataFrame([(0, 0, 5), (0, 1, None), (0, 2, 3), (0, 3, 4), (0, 5000, 1)], "case_id long, pos long, value long")
    got = [(r.pos, r.prev_value, r.value) for r in sequences.drops(seq, ["case_id"], "pos", "value", width=2).orderBy("pos").collect()]
    assert got == [(2, 5, 3), (5000, 4, 1)]


def test_concat_in_order(spark):
    seq = _seq_df(spark, [[3, -1, 20], [7]])
    got = {r.case_id: r.text for r in sequences.concat_in_order(seq, ["case_id"], "pos", "value", width=2).collect()}
    assert got == {0: "3-120", 1: "7"}
