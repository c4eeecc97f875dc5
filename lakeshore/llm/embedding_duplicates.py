"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by random signs and fast Hadamard transforms; the nearest
corner of the cross-polytope, the largest coordinate and its sign, is the hash.
Several hashes make a bucket.  A vector goes to its own bucket and to the
nearest other one of each table, and the cosine of all that meet in a bucket is
computed, so no link is reported that isn't one.  Most vectors that meet are far apart:
their sketches, the signs of random projections, tell so before any vector is moved.  The more hashes a bucket has,
the rarer near vectors meet in it, so the number of tables follows from how often
a pair at the least cosine meets in one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, comb, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.components import connected_components
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage, ship_package

PROBES = 2
SKETCH_BITS = 256
SMALLEST = 64
"""Shorter vectors are padded to this length; in fewer dimensions random signs give too few different turns."""


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each column; the column length is a power of two."""
    size, step = len(x), 1
    while step < size:
        pairs = x.reshape(size // (2 * step), 2, step, -1)
        turned = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=turned[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=turned[:, 1])
        x, step = turned.reshape(size, -1), 2 * step
    return x / np.sqrt(size)


def padded_size(width: int) -> int:
    """The power of two that vectors of ``width`` numbers are padded to."""
    return max(SMALLEST, 1 << (width - 1).bit_length())


def nearest_corners(turns: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Corners of each vector, shape (vectors, hashes): the nearest ones, and the same with the least certain one swapped.

    ``turns`` has the turned vectors of each hash as columns.
    """
    corner, second, gap = [], [], []
    for y in turns:
        every = np.arange(y.shape[1])
        height = np.abs(y)
        best = height.argmax(axis=0)
        top = height[best, every]
        height[best, every] = -1
        other = height.argmax(axis=0)
        gap.append(top - height[other, every])
        corner.append(2 * best + (y[best, every] > 0))
        second.append(2 * other + (y[other, every] > 0))
    own = np.stack(corner, axis=1)
    probe, weakest, every = own.copy(), np.argmin(gap, axis=0), np.arange(len(own))
    probe[every, weakest] = np.stack(second, axis=1)[every, weakest]
    return own, probe


def meeting_share(size: int, hashes: int, cosine: float, pairs: int = 4096) -> float:
    """Share of vector pairs at ``cosine`` that meet in a table, from random pairs; two standard errors are taken off."""
    rng = np.random.default_rng(size)
    met, drawn, step = 0, 0, max(1, (1 << 19) // size)
    while drawn < pairs:
        x, z = rng.normal(size=(2, hashes, size, step))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        z -= (x * z).sum(axis=1, keepdims=True) * x
        z /= np.linalg.norm(z, axis=1, keepdims=True)
        left, right = nearest_corners(x), nearest_corners(cosine * x + max(0.0, 1 - cosine**2) ** 0.5 * z)
        met += int(np.any([(a == b).all(axis=1) for a in left for b in right], axis=0).sum())
        drawn += step
    share = met / drawn
    return share - 2 * (share * (1 - share) / drawn) ** 0.5


def table_plan(size: int, count: int, cosine: float, miss: float, hashes: int | None = None) -> tuple[int, int]:
    """Hashes of a bucket, and how many tables leave a pair at ``cosine`` apart with a probability of ``miss`` at most.

    The hashes follow ``count``, so that buckets stay small, unless they are
    given.  Where pairs would meet too rarely, buckets have fewer hashes; with
    none, all vectors share one bucket.
    """
    if hashes is None:
        hashes = max(1, ceil(log(max(count, 2)) / log(2 * size)))
    while hashes:
        share = meeting_share(size, hashes, cosine)
        if share >= 0.05:
            return hashes, ceil(log(miss) / log(1 - min(share, 0.999)))
        hashes -= 1
    return 0, 1


def sketches(unit: np.ndarray) -> np.ndarray:
    """For each unit vector, on which side of random planes it lies, packed into bytes."""
    rows, width = unit.shape
    size = padded_size(width)
    planes = np.random.default_rng([size, SKETCH_BITS]).normal(size=(size, SKETCH_BITS))
    return np.packbits(unit @ planes[:width] > 0, axis=1)


def most_differing_bits(cosine: float, miss: float) -> int:
    """How many bits the sketches of a pair at ``cosine`` differ in, but for a probability of ``miss`` at most."""
    apart = acos(max(-1.0, min(1.0, cosine))) / pi
    beyond, bits = 0.0, SKETCH_BITS
    while bits:
        beyond += comb(SKETCH_BITS, bits) * apart**bits * (1 - apart) ** (SKETCH_BITS - bits)
        if beyond > miss:
            break
        bits -= 1
    return bits


def bucket_codes(unit: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Buckets of each unit vector, shape (vectors, tables, 2): its own, and the nearest one that differs in one hash."""
    rows, width = unit.shape
    codes = np.empty((rows, tables, PROBES), dtype=np.int64)
    codes[:] = (np.arange(tables) * 4096 + width % 4096)[:, None]
    if not hashes:
        return codes
    size = padded_size(width)
    padded = np.zeros((size, rows))
    padded[:width] = unit.T
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, hashes, 3, size, 1))

    def turn(flips: np.ndarray) -> np.ndarray:
        y = padded
        for signs_of_step in flips:
            y = hadamard(y * signs_of_step)
        return y

    for t in range(tables):
        for p, corners in enumerate(nearest_corners(map(turn, signs[t]))):
            for h in range(hashes):
                codes[:, t, p] = codes[:, t, p] * (2 * size + 1) + corners[:, h]
    return codes


def near_duplicates(
    vectors: DataFrame,
    cosine: float = 0.9,
    miss: float = 1e-5,
    block: int = 512,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    hashes: int | None = None,
) -> DataFrame:
    """``id_col``, n_links (other vectors within ``cosine``), component_id and kept, for every row of ``vectors``.

    component_id is the smallest id that links lead to, kept marks the row of
    that id.  Cosines are computed in double precision; a pair counts once, in
    the first bucket where it meets.  Equal vectors are compared as one.  The
    number of ``hashes`` of a bucket follows the number of vectors, so buckets stay
    small, and there are as many tables as it takes for a pair at ``cosine`` to go
    unseen with a probability of ``miss`` at most; nearer pairs do so less often.
    Members of a large bucket are compared in blocks of ``block``, so no
    task holds a bucket and no pair leaves a task.  Vectors that are null, zero,
    or hold null or non-finite numbers, those without an id, and those of
    different lengths don't link.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    id_type = vectors.schema[id_col].dataType.simpleString()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x = np.array(vector or [], dtype=float)  # a null number becomes nan
                good = key is not None and len(x) and np.isfinite(x).all() and x.any()
                packed.append((x + 0.0).tobytes() if good else None)
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["id", "vector"])

    rows = cut_lineage(vectors.select(id_col, vector_col).mapInArrow(clean, f"id {id_type}, vector binary"))
    usable = rows.where("vector is not null")
    distinct = cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    bits = F.length(F.bin(F.octet_length("vector") / 8 - 1))
    counts: dict[int, int] = {}
    for row in distinct.groupBy(bits.alias("bits")).count().collect():
        size = padded_size(1 << row["bits"])
        counts[size] = counts.get(size, 0) + row["count"]
    plans = {size: table_plan(size, count, cosine, miss, hashes) for size, count in counts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["vector"].to_pylist()
            length = np.array([len(v) for v in packed])
            for size in np.unique(length):
                at = np.flatnonzero(length == size)
                x = np.frombuffer(b"".join(packed[i] for i in at), dtype=float).reshape(len(at), -1)
                its_hashes, tables = plans[padded_size(x.shape[1])]
                codes = bucket_codes(_unit(x), tables, its_hashes)
                part = batch.take(pa.array(at))
                more = [pa.array([row.tobytes() for row in rows]) for rows in (codes, sketches(_unit(x)))]
                yield pa.record_batch([*part.columns, *more], [*part.schema.names, "codes", "sketch"])

    placed = cut_lineage(distinct.mapInArrow(place, f"vector binary, first {id_type}, copies long, codes binary, sketch binary"))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.unique(np.frombuffer(c, dtype=np.int64)) for c in batch["codes"].to_pylist()]
            row = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
            yield pa.record_batch([batch["first"].take(pa.array(row)), pa.array(np.concatenate(codes))], ["first", "code"])

    members = cut_lineage(placed.select("first", "codes").mapInArrow(buckets, f"first {id_type}, code long"))
    sizes = members.groupBy("code").agg(F.count("*").alias("members")).where("members > 1")
    blocks = cut_lineage(sizes.select("code", F.ceil(F.col("members") / block).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    spread = members.join(blocks, "code").select("first", "code", "blocks", mine.alias("mine"))
    spread = spread.select("first", "code", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    together = ["code", "low", "high"]
    met = spread.select("first", "code", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine")
    most = most_differing_bits(cosine, miss / 10)

    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            yield rows.filter(pa.array(_has_near(rows, most))).drop_columns(["sketch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            yield pa.record_batch(_links(rows, cosine), ["first", "links", "leader"])

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.repartition(*together).sortWithinPartitions(*together, "mine")

    maybe = in_blocks(met.join(placed.select("first", "sketch"), "first"))
    near = cut_lineage(maybe.mapInArrow(sieve, met.schema))
    compared = in_blocks(near.join(placed.drop("sketch"), "first"))
    found = cut_lineage(compared.mapInArrow(compare, f"first {id_type}, links long, leader {id_type}"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    components = connected_components(found, "first", "leader").select(F.col("node").alias("first"), "component")
    known = distinct.join(links, "first", "left").join(components, "first", "left")
    known = cut_lineage(
        known.select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    out = rows.join(known, "vector", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _block_keys(rows: pa.RecordBatch) -> np.ndarray:
    return np.stack([rows[c].to_numpy() for c in ("code", "low", "high")], axis=1)


def _whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches, cut so that no pair of blocks is spread over two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        keys = _block_keys(rows)
        # The last blocks of a batch may go on in the next one.
        others = np.flatnonzero((keys != keys[-1:]).any(axis=1))
        last = int(others[-1]) + 1 if len(others) else 0
        if last:
            yield rows.slice(0, last)
        held = [rows.slice(last)]
    if held and held[0].num_rows:
        yield held[0]


def _has_near(rows: pa.RecordBatch, most: int, few: int = 16) -> np.ndarray:
    """True for rows whose sketch differs in ``most`` bits at most from another one of its pair of blocks."""
    words = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint64).reshape(rows.num_rows, -1)
    keys = _block_keys(rows)
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    sizes = np.diff(np.append(starts, len(keys)))
    group, near = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(keys), dtype=bool)
    # Small groups all at once: each row with the next one, the next but one, and so on.
    for step in range(1, int(sizes[sizes <= few].max(initial=1))):
        at = np.flatnonzero((group[step:] == group[:-step]) & (sizes[group[step:]] <= few))
        at = at[np.bitwise_count(words[at] ^ words[at + step]).sum(axis=1) <= most]
        near[at] = near[at + step] = True
    for start, size in zip(starts[sizes > few].tolist(), sizes[sizes > few].tolist()):
        block = words[start : start + size]
        apart = sum(np.bitwise_count(word[:, None] ^ word[None, :]).astype(np.int16) for word in block.T)
        np.fill_diagonal(apart, SKETCH_BITS + 1)
        near[start : start + size] = (apart <= most).any(axis=1)
    return near


def _links(rows: pa.RecordBatch, cosine: float) -> list[pa.Array]:
    """For each vector that links within a pair of blocks: its place, how many links, and the place of one vector of its component."""
    vectors = rows["vector"].to_pylist()
    width = max(map(len, vectors))
    x = _unit(np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), dtype=float).reshape(len(vectors), -1))
    packed = rows["codes"].to_pylist()
    longest = max(map(len, packed))
    # Vectors of other lengths may have fewer tables; the filling is above all codes, so it is never the lowest common bucket.
    codes = np.frombuffer(b"".join(c.ljust(longest, b"\x7f") for c in packed), dtype=np.int64).reshape(len(vectors), -1)
    copies, mine = rows["copies"].to_numpy(), rows["mine"].to_numpy()
    keys = _block_keys(rows)
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    found: list[np.ndarray] = [np.zeros((3, 0), dtype=np.int64)]
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(vectors)]):
        code, low, high = keys[start].tolist()
        middle = stop if low == high else start + int(np.searchsorted(mine[start:stop], high))
        left, right = slice(start, middle), slice(start, stop) if low == high else slice(middle, stop)
        near = x[left] @ x[right].T >= cosine
        if low == high:
            np.fill_diagonal(near, False)
        if near.any():
            found += _block_links(near, left, right, codes, code, copies)
    first, links, leader = np.concatenate(found, axis=1)
    return [rows["first"].take(pa.array(first)), pa.array(links), rows["first"].take(pa.array(leader))]


def _block_links(near: np.ndarray, left: slice, right: slice, codes: np.ndarray, code: int, copies: np.ndarray) -> list[np.ndarray]:
    """(place, links, leader's place) of the vectors of both sides of a matrix of near pairs."""
    a, b = codes[left], codes[right]
    for at in range(0, a.shape[1], PROBES):
        if not near.any():
            return []
        for p in range(at, at + PROBES):
            for q in range(at, at + PROBES):
                # The pair belongs to the lowest bucket that both are in.
                near &= ~((a[:, p, None] == b[None, :, q]) & (a[:, p, None] < code))
    up, down, beyond = np.arange(left.start, left.stop), np.arange(right.start, right.stop), len(codes)
    sides = [(up, near @ copies[right])] if left.start == right.start else [(up, near @ copies[right]), (down, copies[left] @ near)]
    places = [place for place, _ in sides]
    while True:
        new_up = np.minimum(up, np.where(near, down[None, :], beyond).min(axis=1, initial=beyond))
        new_down = np.minimum(down, np.where(near, new_up[:, None], beyond).min(axis=0, initial=beyond))
        if (new_up == up).all() and (new_down == down).all():
            break
        up, down = new_up, new_down
    return [np.stack([place, n, root])[:, n > 0] for place, (_, n), root in zip(places, sides, (up, down))]


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their near-duplicates at a cosine of 0.9 or more, whatever their labels."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
