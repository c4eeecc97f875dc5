"""Clusters of vectors around centroids, found exactly by a bounded k-means (Shallot).

Each vector remembers its nearest and its second-nearest centroid, an upper bound on
the distance to the first and a lower bound on that to all others.  When centroids
move, the bounds give way by as much; while they stay apart, or the first is within
half the way to its closest neighbour, the vector needs no search.  Otherwise the
search starts from the closer of the two remembered centroids and goes through its
neighbours from near to far.  A centroid that is to replace one of the best two must lie
in a ball around the start, and every better one found shrinks that ball.  Bounds only decide
what is compared; the comparisons themselves are between whole numbers.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.vector_rounds import VectorTable, is_whole, new_means, sums_by_group, unpacked, whole_numbers
from lakeshore.tables import read_table

#: Bounds are floating-point numbers; this much of them is given away for rounding.
SAFE = 1e-9

KNOWN = np.dtype([("nearest", "<i4"), ("second", "<i4"), ("upper", "<f8"), ("lower", "<f8"), ("distance", ">i8"), ("cluster", ">i4")])


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance between each vector and the centroid of the same row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def search(vectors: np.ndarray, centroids: np.ndarray, nearest: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each vector and their squared distances; of equally near ones, the lower number.

    ``nearest`` and ``second`` are two different centroids to start from.
    """
    gaps = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2))
    order = np.argsort(gaps, axis=1, kind="stable")
    best = np.stack([nearest, second]).astype(np.int64)
    least = np.stack([squared_distances(vectors, centroids[b]) for b in best])
    swap = (least[1] < least[0]) | ((least[1] == least[0]) & (best[1] < best[0]))
    best[:, swap], least[:, swap] = best[::-1, swap], least[::-1, swap]
    start, other, inner = best[0].copy(), best[1].copy(), np.sqrt(least[0])
    open_rows = np.arange(len(vectors))
    for place in range(len(centroids)):
        near = order[start[open_rows], place]
        # What lies beyond this ball is farther than the second-nearest found so far.
        ball = (inner[open_rows] + np.sqrt(least[1, open_rows])) * (1 + SAFE)
        inside = gaps[start[open_rows], near] <= ball
        open_rows, near = open_rows[inside], near[inside]
        if not len(open_rows):
            break
        fresh = (near != start[open_rows]) & (near != other[open_rows])
        rows, near = open_rows[fresh], near[fresh]
        distance = squared_distances(vectors[rows], centroids[near])
        for rank in (1, 0):
            better = (distance < least[rank, rows]) | ((distance == least[rank, rows]) & (near < best[rank, rows]))
            rows, near, distance = rows[better], near[better], distance[better]
            if rank == 0:
                best[1, rows], least[1, rows] = best[0, rows], least[0, rows]
            best[rank, rows], least[rank, rows] = near, distance
    return best[0], best[1], least[0], least[1]


def assign(vectors: np.ndarray, centroids: np.ndarray, moves: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """What is known of each vector once every centroid has moved by ``moves``."""
    if known is None:
        now = np.zeros(len(vectors), dtype=KNOWN)
        now["second"], now["upper"], now["lower"] = min(1, len(centroids) - 1), np.inf, 0
    else:
        now = known.copy()
        now["upper"] += moves[now["nearest"]]
        now["lower"] -= moves.max()
    if len(centroids) > 1:
        gaps = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2))
        np.fill_diagonal(gaps, np.inf)
        bound = np.maximum(now["lower"], gaps.min(axis=1)[now["nearest"]] / 2) * (1 - SAFE)
        doubtful = np.flatnonzero(now["upper"] * (1 + SAFE) >= bound)
        now["upper"][doubtful] = np.sqrt(squared_distances(vectors[doubtful], centroids[now["nearest"][doubtful]]))
        doubtful = doubtful[now["upper"][doubtful] * (1 + SAFE) >= bound[doubtful]]
        found = search(vectors[doubtful], centroids, now["nearest"][doubtful], now["second"][doubtful])
        now["nearest"][doubtful], now["second"][doubtful] = found[0], found[1]
        now["upper"][doubtful], now["lower"][doubtful] = np.sqrt(found[2]), np.sqrt(found[3])
    now["cluster"] = now["nearest"]
    now["distance"] = squared_distances(vectors, centroids[now["nearest"]])
    return now


def cluster_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    clusters: int = 40, rounds: int = 5, scale: int = 256, size: int = 64, seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """``df`` without its vectors, but with cluster and distance (squared), and the centroids.

    Components count as floor(``scale`` * x).  The first centroids are the vectors whose ids
    have the lowest SHA-256 together with ``seed``; with fewer vectors than ``clusters``,
    each of them is one.

    Vectors that are null, hold a null or non-finite component or don't have ``size``
    components are left out; an empty table gives an empty result.  Repeated rows count as
    often as they occur.  Columns named cluster or distance are replaced.
    """
    kept = df.where((F.size(vector_col) == size) & is_whole(vector_col)).drop("cluster", "distance")
    table = VectorTable(whole_numbers(kept, vector_col, scale))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"row.`{id_col}`").cast("string")), 256)
    first = table.rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = unpacked([r[0] for r in first]) if first else np.zeros((0, size), dtype=np.int64)

    def step(centroids: np.ndarray, moves: np.ndarray):
        def run(vectors: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
            now = assign(vectors, centroids, moves, known)
            return now, sums_by_group(vectors, now["nearest"], len(centroids))
        return run

    moves = np.zeros(len(centroids))
    for _ in range(rounds if first else 0):
        sums = table.advance(step(centroids, moves), KNOWN).reshape(len(centroids), -1)
        before, centroids = centroids, new_means(sums, centroids)
        moves = np.sqrt(squared_distances(centroids, before)) * (1 + SAFE)
    if first:
        table.advance(step(centroids, moves), KNOWN)

    def number(name: str) -> F.Column:
        field, start = KNOWN.fields[name]
        return F.conv(F.hex(F.substring("known", start + 1, field.itemsize)), 16, 10)

    result = table.rows.select("row.*", number("cluster").cast("int").alias("cluster"), number("distance").cast("long").alias("distance"))
    return result, centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of all embeddings, with the squared distances to their centroids, alone and summed."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found, centroids = cluster_vectors(vectors)
    sums = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, sums.get(c, 0), sum(sums.values()), digest) for c, digest in enumerate(digests)]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
