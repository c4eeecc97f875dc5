"""Vector codes, vector clusters and URL filters against plain versions, over small tables made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm import embedding_duplicates
from lakeshore.llm.url_filter import judge_urls
from lakeshore.llm.vector_clusters import assign, cluster_vectors
from lakeshore.llm.vector_codes import compress_vectors, nearest_entries, with_group_total

SCHEMA = "vec_id long, embedding array<double>, code string, label int"


def grouped_vectors(rows: int, size: int, seed: int) -> list[tuple]:
    """Vectors around a few centres, with exact copies and coarse values, so that distances tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, size))
    vectors = np.round(centres[rng.integers(0, 7, rows)] + 0.4 * rng.normal(size=(rows, size)), 1)
    vectors[1::9] = vectors[0]
    return [(3 * i, v, "kept aside", None if i % 5 == 0 else i % 2) for i, v in enumerate(vectors.tolist())]


ODD_ROWS = [
    (1, None, "x", 1), (2, [], "x", 1), (4, [None] * 16, "x", 1), (5, [float("nan")] + [0.0] * 15, "x", 1), (7, [float("-inf")] + [0.0] * 15, "x", None)
]


def distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)


def plain_rounds(vectors: np.ndarray, centres: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centre after some rounds of k-means in whole numbers, and the centres."""
    for _ in range(rounds):
        nearest = distances(vectors, centres).argmin(axis=1)
        means = [[sum(column) // len(column) for column in zip(*vectors[nearest == c].tolist())] or list(old) for c, old in enumerate(centres)]
        centres = np.array(means)
    return distances(vectors, centres).argmin(axis=1), centres


def test_codes_match_plain_rounds(spark):
    rows = grouped_vectors(400, 16, 1)
    table = spark.createDataFrame([*rows, *[r for r in ODD_ROWS if r[1] != []]], SCHEMA).repartition(5)
    codes, books = compress_vectors(table, parts=4, entries=9, rounds=3, scale=64)
    whole = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    want, error = [""] * len(rows), np.zeros(len(rows), dtype=int)
    for p in range(4):
        part = whole[:, 4 * p : 4 * p + 4]
        nearest, centres = plain_rounds(part, part[:9], 3)
        assert (books[p] == centres).all()
        want = [w + f"{n:02x}" for w, n in zip(want, nearest)]
        error += distances(part, centres)[np.arange(len(part)), nearest]
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert {(r.vec_id, r.label, r.code, r.error) for r in codes.collect()} == {
        (r[0], r[3], w, e) for r, w, e in zip(rows, want, error.tolist())
    }


def test_stable_balls_keep_their_parts():
    rng = np.random.default_rng(3)
    parts, entries = rng.integers(-20, 20, (500, 3)), rng.integers(-20, 20, (12, 3))
    entries[5] = entries[2]  # of equal entries, the lower number counts
    every = np.ones(12, dtype=bool)
    first, _ = nearest_entries(parts, entries, np.full(500, 7), every)
    assert (first == distances(parts, entries).argmin(axis=1)).all() and 5 not in first
    for moved in ([0], [3, 4], []):
        later = entries.copy()
        later[moved] += 3
        now, least = nearest_entries(parts, later, first, np.isin(np.arange(12), moved))
        assert (now == distances(parts, later).argmin(axis=1)).all()
        assert (least == distances(parts, later).min(axis=1)).all()


def test_few_none_or_wrong_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert compress_vectors(empty)[0].collect() == [] and cluster_vectors(empty)[0].collect() == []
    few = spark.createDataFrame([(i, [float(i)] * 8, "x", 1) for i in (1, 2, 2)], SCHEMA)
    assert sorted((r.vec_id, r.error) for r in compress_vectors(few)[0].collect()) == [(1, 0), (2, 0), (2, 0)]
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(few, size=8)[0].collect()) == [(1, 0), (2, 0), (2, 0)]
    one = few.where("vec_id = 1")
    assert [r.cluster for r in cluster_vectors(one, size=8)[0].collect()] == [0]
    with pytest.raises(ValueError):
        compress_vectors(few, parts=3)
    with pytest.raises(Exception, match="components must be under"):
        compress_vectors(spark.createDataFrame([(1, [1e9] * 8, "x", 1)], SCHEMA))


def test_group_totals_keep_nulls_together(spark):
    rows = [(1, None, 5), (2, None, 6), (3, 1, 7), (3, 1, 7)]
    got = with_group_total(spark.createDataFrame(rows, "id int, label int, error long"), "label", "error", "total")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, None, 5, 11), (2, None, 6, 11), (3, 1, 7, 14), (3, 1, 7, 14)]


def test_clusters_match_plain_rounds(spark):
    rows = grouped_vectors(500, 16, 2)
    found, centroids = cluster_vectors(spark.createDataFrame([*rows, *ODD_ROWS], SCHEMA).repartition(4), clusters=11, rounds=4, scale=32, size=16)
    whole = np.floor(32 * np.array([r[1] for r in rows])).astype(int)
    drawn = sorted(range(len(rows)), key=lambda i: sha256(f"2:{rows[i][0]}".encode()).hexdigest())[:11]
    nearest, centres = plain_rounds(whole, whole[drawn], 4)
    assert (centroids == centres).all()
    least = distances(whole, centres).min(axis=1)
    assert {(r.vec_id, r.cluster, r.distance) for r in found.collect()} == set(zip([r[0] for r in rows], nearest.tolist(), least.tolist()))


def test_bounds_never_hide_a_nearer_centroid():
    rng = np.random.default_rng(5)
    vectors, centroids = rng.integers(-9, 9, (600, 4)), rng.integers(-9, 9, (15, 4))
    known, moves = None, np.zeros(15)
    for _ in range(8):
        known = assign(vectors, centroids, moves, known)
        assert (known["cluster"] == distances(vectors, centroids).argmin(axis=1)).all()
        before, centroids = centroids, centroids + (rng.random((15, 4)) < 0.1)
        moves = np.sqrt(((centroids - before) ** 2).sum(axis=1))


def test_url_rules_and_terms(spark):
    cases = {
        "https://Blog.Example.NET/en/7?x=1": ("blog.example.net", "/en/7", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://notexample.com/de/1#t": ("notexample.com", "/de/1", None, "allow"),
        "http://a.example.com/de/1": ("a.example.com", "/de/1", "example.com/de/", "block"),
        "http://xxx.org/fr/1": ("xxx.org", "/fr/1", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),  # the rule asks for a path that starts with /
        "http://free-porn.example.com/": ("free-porn.example.com", "/", None, "block"),
        "http://sussex.example.com/adults/news": ("sussex.example.com", "/adults/news", None, "allow"),
        "http://ads.example.com/ads/ads": ("ads.example.com", "/ads/ads", None, "allow"),
        "http://ads.example.com/Banner": ("ads.example.com", "/Banner", None, "block"),
        "http://a.example.com?next=http://porn": ("a.example.com", "", None, "allow"),
        "porn.example.com/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.example.com/" + "ab/" * 100_000 + "xxx": ("a.example.com", "/" + "ab/" * 100_000 + "xxx", None, "block"),
    }
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, rule string")
    got = judge_urls(pages.union(pages))
    assert got.columns == ["url", "host", "path", "rule", "verdict", "terms"]
    rows = got.collect()
    assert len(rows) == 2 * len(cases) and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in rows)
    assert judge_urls(pages.limit(0)).collect() == []


def test_sketches_keep_every_row_with_a_near_partner():
    rng = np.random.default_rng(3)
    sizes = [1, 2, 3, 16, 17, 40, 2]
    words = rng.integers(0, 256, (sum(sizes), embedding_duplicates.SKETCH_BITS // 8), dtype=np.uint8)
    words[[2, 8, 30, 60]] = words[[1, 7, 31, 41]] ^ np.eye(1, words.shape[1], dtype=np.uint8)  # one bit apart
    code = np.repeat(np.arange(len(sizes)), sizes)
    rows = pa.record_batch({"code": code, "low": 0 * code, "high": 0 * code, "sketch": [w.tobytes() for w in words]})
    apart = np.unpackbits(words[:, None] ^ words[None, :], axis=2).sum(axis=2)
    near = (code[:, None] == code[None, :]) & ~np.eye(len(code), dtype=bool)
    for most in (0, 1, 110, 120):
        assert (embedding_duplicates._has_near(rows, most) == (near & (apart <= most)).any(axis=1)).all()


def test_sketches_rarely_differ_more_than_allowed():
    rng = np.random.default_rng(4)
    x, z = rng.normal(size=(2, 20000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (x * z).sum(axis=1, keepdims=True) * x
    y = 0.9 * x + (1 - 0.9**2) ** 0.5 * z / np.linalg.norm(z, axis=1, keepdims=True)
    apart = np.unpackbits(embedding_duplicates.sketches(x) ^ embedding_duplicates.sketches(y), axis=1).sum(axis=1)
    assert apart.max() <= embedding_duplicates.most_differing_bits(0.9, 1e-6) < 80
    assert (apart > embedding_duplicates.most_differing_bits(0.9, 0.01)).mean() < 0.013
