import itertools
import math
import random

from pyspark.sql import functions as F

from lakeshore.operators.jumps import walk
from lakeshore.operators import allocation, intervals, matching


def test_count_covering(spark):
    spans = spark.createDataFrame([("g", 0, 5), ("g", 5, 9), ("g", 8, 2), ("g", 1, None)], "g string, start_s long, end_s long")
    points = spark.createDataFrame([(1, "g", 5), (2, "g", 9), (3, "g", 10), (4, "h", 5)], "id long, g string, at long")
    got = {r.id: r.covering for r in intervals.count_covering(points, spans, ["g"], "id", "at", "start_s", "end_s", width=3).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 0}


def test_count_covering_brute_force(spark):
    rnd = random.Random(11)
    spans = [(rnd.choice("ab"), s, s + rnd.randint(-2, 30)) for s in (rnd.randint(0, 200) for _ in range(150))]
    pts = [(i, rnd.choice("ab"), rnd.randint(-5, 240)) for i in range(100)]
    sdf = spark.createDataFrame(spans, "g string, start_s long, end_s long")
    pdf = spark.createDataFrame(pts, "id long, g string, at long")
    got = {r.id: r.covering for r in intervals.count_covering(pdf, sdf, ["g"], "id", "at", "start_s", "end_s", width=16).collect()}
    want = {i: sum(1 for sg, s, e in spans if sg == g and s <= e and s <= at <= e) for i, g, at in pts}
    assert got == want


def test_concurrency_peak_brute_force(spark):
    rnd = random.Random(2)
    day = 86400
    spans = [("c", s, s + rnd.randint(0, 2 * day)) for s in (rnd.randint(0, 5 * day) for _ in range(60))]
    df = spark.createDataFrame(spans, "course string, start_s long, end_s long")
    got = {(r.day.toordinal(), r.peak) for r in intervals.concurrency_peak(df, ["course"], "start_s", "end_s").collect()}
    want = set()
    import datetime as dt

    days = {d for s, e in ((s, e) for _, s, e in spans) for d in range(s // day, e // day + 1)}
    for d in days:
        instants = [d * day] + [s for _, s, _ in spans if s // day == d]
        peak = max(sum(1 for _, s, e in spans if s <= t <= e) for t in instants)
        want.add(((dt.date(1970, 1, 1) + dt.timedelta(d)).toordinal(), peak))
    assert got == want


def test_cover_intervals(spark):
    spans = spark.createDataFrame([("x", 1, 4), ("x", 4, 6), ("x", 5, 8), ("y", 3, 2), ("y", 0, 0)], "course string, start_s long, end_s long")
    got = sorted(tuple(r) for r in intervals.cover_intervals(spans, ["course"], "start_s", "end_s", "at_s").collect())
    assert got == [("x", 4), ("x", 8), ("y", 0)]


def test_thin_by_max_gap(spark):
    pts = spark.createDataFrame([(1, v) for v in (0, 3, 4, 7, 10)] + [(2, v) for v in (0, 3, 4, 7, 10)] + [(3, 5)], "s long, v long")
    a = {r.s: r.stops for r in intervals.thin_by_max_gap(pts.where("s != 2"), ["s"], "v", 4).collect()}
    b = {r.s: r.stops for r in intervals.thin_by_max_gap(pts.where("s = 2"), ["s"], "v", 2).collect()}
    assert a == {1: 2, 3: 0} and b == {2: -1}


def test_closest_pair(spark):
    pts = spark.createDataFrame([(1, 0, 0), (1, 6, 8), (1, 30, 30), (2, 1, 1)], "g long, x long, y long")
    got = {r.g: (r.dist_sq, r.distance) for r in matching.closest_pair(pts, ["g"], "x", "y").collect()}
    assert got == {1: (100, 10.0), 2: (None, None)}


def test_closest_pair_brute_force(spark):
    rnd = random.Random(9)
    rows = [(g, x, rnd.randint(-1000, 1000)) for g in range(5) for x in rnd.sample(range(2000), 60)]
    df = spark.createDataFrame(rows, "g long, x long, y long")
    got = {r.g: r.dist_sq for r in matching.closest_pair(df, ["g"], "x", "y").collect()}
    for g in range(5):
        p = [(x, y) for gg, x, y in rows if gg == g]
        assert got[g] == min((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in itertools.combinations(p, 2))


def test_rank_match(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (1, 4.0, 3.0), (1, 2.0, 6.0), (2, -1.0, 1.0)], "o long, q double, p double")
    got = {r.o: r.best for r in matching.rank_match(df, ["o"], "q", "p").collect()}
    assert got == {1: 37.0, 2: 0.0}


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_pairs_brute_force(spark):
    rnd = random.Random(4)
    words = {"kitten", "sitting", "a", "", "ab", "ba", "abc", "éa", "ea", "user1", "user12", "usr1", "xuser1"}
    for _ in range(120):
        words.add("".join(rnd.choice("abé") for _ in range(rnd.randint(0, 7))))
    words = sorted(words)
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = {(r.left, r.right, r.distance) for r in matching.edit_distance_pairs(df, "s", 2).collect()}
    want = set()
    for a, b in itertools.combinations(words, 2):
        d = _lev(a, b)
        if 1 <= d <= 2:
            lo, hi = sorted([a, b], key=lambda s: s.encode("utf-8"))
            want.add((lo, hi, d))
    assert got == want
    assert not any(("kitten" in p and "sitting" in p) for p in got)


def _lcs(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            m[i + 1][j + 1] = m[i][j] + 1 if a[i] == b[j] else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def test_lcs_length_brute_force():
    rnd = random.Random(1)
    assert matching.lcs_length([1, 2, 3, 4], [2, 4, 3]) == 2
    for _ in range(200):
        a = [rnd.randint(0, 4) for _ in range(rnd.randint(0, 30))]
        b = [rnd.randint(0, 4) for _ in range(rnd.randint(0, 30))]
        assert matching.lcs_length(a, b) == _lcs(a, b)


def test_sequence_similarity(spark):
    seq = spark.createDataFrame([(1, 0, 1), (1, 1, 2), (1, 2, 3), (1, 3, 4), (2, 0, 2), (2, 1, 4), (2, 2, 3)], "id long, pos long, v long")
    pairs = spark.createDataFrame([(1, 2), (2, 3)], "left long, right long")
    got = {(r.left, r.right): r.lcs for r in matching.sequence_similarity(seq, pairs, "id", "pos", "v").collect()}
    assert got == {(1, 2): 2, (2, 3): 0}


def test_sequence_similarity_across_blocks(spark):
    # Small blocks split each sequence over several cells, so bits and carries
    # pass between cells; the answer must not depend on the block size.
    rnd = random.Random(5)
    rows, seqs = [], {}
    for sid in range(1, 7):
        n = rnd.randint(0, 12)
        pos = rnd.sample(range(100), n)
        vals = [rnd.choice([None, 1, 2, 3]) for _ in range(n)]
        rows += [(sid, p, v) for p, v in zip(pos, vals)]
        seqs[sid] = [v for p, v in sorted(zip(pos, vals)) if v is not None]
    seq = spark.createDataFrame(rows, "id long, pos long, v long")
    wanted_pairs = [(i, i + 1) for i in range(1, 7)] + [(2, 2), (9, 1)]
    pairs = spark.createDataFrame(wanted_pairs, "left long, right long")
    want = {(a, b): _lcs(seqs.get(a, []), seqs.get(b, [])) for a, b in wanted_pairs}
    for block in (1, 3):
        got = {(r.left, r.right): r.lcs for r in matching.sequence_similarity(seq, pairs, "id", "pos", "v", block=block).collect()}
        assert got == want, block


def test_lcs_block_chain_equals_whole():
    rnd = random.Random(11)
    for _ in range(100):
        a = [rnd.randint(0, 3) for _ in range(rnd.randint(1, 20))]
        b = [rnd.randint(0, 3) for _ in range(rnd.randint(1, 20))]
        cut = rnd.randint(1, len(a))
        low, carry, borrow = matching.lcs_block(a[:cut], b, None, 0, 0)
        high = matching.lcs_block(a[cut:], b, None, carry, borrow)[0] if cut < len(a) else 0
        zeros = cut - bin(low).count("1") + (len(a) - cut - bin(high).count("1"))
        assert zeros == matching.lcs_length(a, b)


def test_allocate_budget(spark):
    df = spark.createDataFrame([("b", 1, 20.0, 4), ("b", 2, 18.0, 6), ("b", 3, None, 1), ("b", 4, 5.0, 0)], "brand string, k long, value double, w int")
    got = {r.k: (r.taken_weight, r.taken_value) for r in allocation.allocate_budget(df, ["brand"], "k", "value", "w", 7).collect()}
    assert got == {1: (4.0, 20.0), 2: (3.0, 9.0)}


def test_admit_to_capacity(spark):
    df = spark.createDataFrame([("b", 1, 6), ("b", 2, 5), ("b", 3, 3), ("b", 4, 5), ("c", 1, 11)], "brand string, k long, w int")
    got = {(r.brand, r.k): (r.admitted, r.used) for r in allocation.admit_to_capacity(df, ["brand"], "k", "w", 10).collect()}
    assert got == {("b", 1): (True, 6), ("b", 2): (False, 6), ("b", 3): (True, 9), ("b", 4): (False, 9), ("c", 1): (False, 0)}


def test_cover_intervals_brute_force_across_components(spark):
    rnd = random.Random(8)
    spans = []
    for c in "ab":
        t = 0
        for _ in range(80):
            t += rnd.randint(0, 40)
            spans.append((c, t, t + rnd.randint(0, 30)))
    df = spark.createDataFrame(spans, "course string, start_s long, end_s long")
    got = sorted(tuple(r) for r in intervals.cover_intervals(df, ["course"], "start_s", "end_s", "at_s").collect())
    want = []
    for c in "ab":
        last = None
        for s, e in sorted(((s, e) for cc, s, e in spans if cc == c), key=lambda x: (x[1], x[0])):
            if last is None or s > last:
                last = e
                want.append((c, e))
    assert got == sorted(want)


def test_walks_cross_chunks(spark):
    rnd = random.Random(12)
    steps = {}
    for group in "ab":
        points = sorted(rnd.sample(range(500), 90))
        for i, p in enumerate(points):
            steps[group, p] = rnd.choice(points[i + 1 : i + 9]) if i < 80 else None
    df = spark.createDataFrame([(g, p, n) for (g, p), n in steps.items()], "g string, p long, n long")
    want = set()
    for group in "ab":
        at = min(p for g, p in steps if g == group)
        while at is not None:
            want.add((group, at))
            at = steps[group, at]
    for chunk in (7, 40, 1000):
        assert {tuple(r) for r in walk(df, ["g"], "p", "n", chunk).collect()} == want


def test_edit_distance_join_two_tables(spark):
    rnd = random.Random(12)
    left = sorted({"".join(rnd.choice("xyé") for _ in range(rnd.randint(0, 6))) for _ in range(60)} | {"kitten"})
    right = sorted({"".join(rnd.choice("xyé") for _ in range(rnd.randint(0, 6))) for _ in range(60)} | {"sitting", "kitten"})
    ldf = spark.createDataFrame([(w,) for w in left], "s string")
    rdf = spark.createDataFrame([(w,) for w in right], "s string")
    got = {(r.left, r.right, r.distance) for r in matching.edit_distance_join(ldf, rdf, "s", 2).collect()}
    want = {(a, b, _lev(a, b)) for a in left for b in right if _lev(a, b) <= 2}
    assert got == want


def _thin(vals, gap):
    pts = sorted(set(vals))
    if any(b - a > gap for a, b in zip(pts, pts[1:])):
        return -1
    stops, last, i = 0, pts[0], 0
    while last < pts[-1]:
        j = i
        while j + 1 < len(pts) and pts[j + 1] - last <= gap:
            j += 1
        if pts[j] == pts[-1]:
            break
        stops, last, i = stops + 1, pts[j], j
    return stops


def test_thin_by_max_gap_agrees_with_brute_force(spark):
    rnd = random.Random(21)
    groups = {g: sorted(rnd.sample(range(0, 400), rnd.randint(1, 120))) for g in range(12)}
    groups[12] = [0, 3, 4, 7, 10]
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "s long, v long")
    for gap in (4, 9, 25):
        want = {g: _thin(vs, gap) for g, vs in groups.items()}
        got = {r.s: r.stops for r in intervals.thin_by_max_gap(df, ["s"], "v", gap).collect()}
        assert got == want


def test_admit_to_capacity_buckets_agree_with_brute_force(spark):
    rnd = random.Random(30)
    rows = [(b, k, rnd.randint(1, 40)) for b in "xyz" for k in rnd.sample(range(5000), 300 if b == "x" else 40)]
    df = spark.createDataFrame(rows, "brand string, k long, w int")
    want = {}
    for b in "xyz":
        used = 0
        for _, k, w in sorted(r for r in rows if r[0] == b):
            ok = w <= 100 - used
            used += w if ok else 0
            want[(b, k)] = (ok, used)
    got = {(r.brand, r.k): (r.admitted, r.used) for r in allocation.admit_to_capacity(df, ["brand"], "k", "w", 100, width=97).collect()}
    assert got == want
    narrow = allocation.admit_to_capacity(df, ["brand"], "k", "w", 100, width=40, fan=3)  # five levels of buckets
    assert {(r.brand, r.k): (r.admitted, r.used) for r in narrow.collect()} == want


def test_closest_pair_survives_a_counter_rollover(spark):
    df = spark.createDataFrame([(1, 0, 4294967295), (1, 1, 3), (2, 0, 5), (2, 4, 8)], "g long, pos long, v long")
    got = {r.g: (r.dist_sq, r.distance) for r in matching.closest_pair(df, ["g"], "pos", "v").collect()}
    assert got[2] == (25, 5.0) and got[1][0] is None and abs(got[1][1] - 4294967292) < 1


def test_closest_pair_in_crowded_cells(spark):
    rnd = random.Random(12)
    # One far-off ring of neighbours in both orders, and a crowd whose closest pair is hidden from them.
    crowd = {(7 * rnd.randrange(-400, 400), 7 * rnd.randrange(-400, 400)) for _ in range(500)}
    rows = [(1, x, y) for x, y in crowd] + [(1, 7 * 500, 3), (1, 7 * 500 + 2, 4)] + [(2, 5, 5), (2, 5, 9), (2, 5, 5)]
    df = spark.createDataFrame(rows, "g long, x long, y long")
    assert {r.g: r.dist_sq for r in matching.closest_pair(df, ["g"], "x", "y", cell_points=4).collect()} == {1: 5, 2: 0}
    grid = spark.createDataFrame([(1, 100 * x + 10 * y, 100 * y - 10 * x) for x in range(-12, 12) for y in range(-12, 12)], "g long, x long, y long")
    assert matching.closest_pair(grid, ["g"], "x", "y", cell_points=4).first().dist_sq == 10100


def test_a_common_name_part_alone_makes_no_candidates(spark):
    rnd = random.Random(13)
    names = sorted({"maria." + "".join(rnd.choice("abcdefghijklmnop") for _ in range(12)) for _ in range(300)})
    near = [names[0][:-1] + "z", names[1] + "zz", names[2][1:], names[3][:12] + "z" + names[3][12:-1]]
    df = spark.createDataFrame([(n,) for n in names + near], "s string")
    candidates = matching._fuzzy_candidates(df, df, 2).where("s < r")
    assert candidates.count() < len(names) * len(names) / 20
    got = {(r.left, r.right, r.distance) for r in matching.edit_distance_pairs(df, "s", 2).collect()}
    assert got == {(*sorted(p), _lev(*p)) for p in itertools.combinations(names + near, 2) if _lev(*p) <= 2}
