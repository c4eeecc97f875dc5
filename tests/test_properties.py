"""Property tests: many generated cases per DataFrame (one group each) against brute force."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshore.operators import intervals, sequences

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
series = st.lists(st.lists(st.integers(-20, 20), min_size=1, max_size=25), min_size=1, max_size=12)


@SETTINGS
@given(cases=series, probes=st.lists(st.integers(-22, 22), min_size=1, max_size=5))
def test_inversions_and_lookups(spark, cases, probes):
    seq = spark.createDataFrame(
        [(g, p, v) for g, vals in enumerate(cases) for p, v in enumerate(vals)], "g long, pos long, value long"
    )
    inv = {r.g: r.inversions for r in sequences.inversion_count(seq, ["g"], "pos", "value", width=4).collect()}
    assert inv == {g: sum(1 for i, j in itertools.combinations(range(len(v)), 2) if v[i] > v[j]) for g, v in enumerate(cases)}
    pr = spark.createDataFrame([(g, q) for g in range(len(cases)) for q in probes], "g long, value long")
    got = {(r.g, r.value): (r.first_pos, r.last_pos) for r in sequences.locate_range(seq, pr, ["g"], "pos", "value").collect()}
    for g, vals in enumerate(cases):
        for q in probes:
            hits = [i for i, v in enumerate(vals) if v == q]
            assert got[(g, q)] == ((hits[0], hits[-1]) if hits else (-1, -1))


spans_st = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60), st.integers(-5, 30)), min_size=1, max_size=40)


@SETTINGS
@given(spans=spans_st, points=st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 95)), min_size=1, max_size=20))
def test_covering_counts(spark, spans, points):
    sdf = spark.createDataFrame([(g, s, s + d) for g, s, d in spans], "g long, start_s long, end_s long")
    pdf = spark.createDataFrame([(i, g, x) for i, (g, x) in enumerate(points)], "id long, g long, at long")
    got = {r.id: r.covering for r in intervals.count_covering(pdf, sdf, ["g"], "id", "at", "start_s", "end_s", width=7).collect()}
    want = {i: sum(1 for sg, s, d in spans if sg == g and d >= 0 and s <= x <= s + d) for i, (g, x) in enumerate(points)}
    assert got == want
