"""Rounds over a table of vectors, each vector keeping what the round before found out about it.

The vectors are turned into integers once, so that distances and means are exact
and do not depend on how Spark deals the rows.  Every round reads the table that the
round before wrote, and writes the next one; a lost executor costs only its tasks of
one round.  The sums that new means need travel in a column of their own, one row for
each batch, so that adding them up does not read the vectors again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.workspace import new_folder, ship_package

ROWS_A_BATCH = 8192
#: Components are smaller than this, so that a squared distance of up to 128 of them fits 63 bits.
LARGEST = 1 << 27

#: Vectors (rows x components) and what is known of them -> what is known now, sums for new means.
Step = Callable[[np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray]]


def is_whole(vector: str) -> Column:
    """True for a vector that has no null or non-finite component, and isn't null itself."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong, F.lit(False))


def larger_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_A_BATCH) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows`` or more, whatever size Spark sends."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def whole_numbers(df: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``row``, a struct of all columns but the vector, and ``vector``: floor(scale * x) of each component, packed in 32 bits.

    A result of 2^27 or more in size ends the job with a ValueError, as distances would no longer be exact.
    """
    ship_package(df.sparkSession)
    others = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != vector_col])
    rows = df.select(others.alias("row"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(scale * batch.column(1).flatten().to_numpy())
            if len(whole) and np.abs(whole).max() >= LARGEST:
                raise ValueError(f"vector components must be under {LARGEST / scale:g} in size")
            numbers, ends = whole.astype("<i4").tobytes(), 4 * np.cumsum(batch.column(1).value_lengths().to_numpy())
            packed = [numbers[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["row", "vector"])

    schema = rows.select("row", F.lit(b"").alias("vector")).schema
    return rows.mapInArrow(pack, schema)


def unpacked(vectors: list[bytes]) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors), "<i4").reshape(len(vectors), -1).astype(np.int64)


class VectorTable:
    """The table that one round leaves to the next.  Only the newest is kept."""

    def __init__(self, vectors: DataFrame):
        self._spark: SparkSession = vectors.sparkSession
        self._path: str | None = None
        self._rows = vectors
        self._write(vectors.withColumn("known", F.lit(None).cast("binary")).withColumn("sums", F.lit(None).cast("array<long>")))

    def _write(self, rows: DataFrame) -> None:
        path, before = new_folder(self._spark, "vectors"), self._path
        rows.write.parquet(path)
        self._rows, self._path = self._spark.read.schema(rows.schema).parquet(path), path
        if before:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)

    @property
    def rows(self) -> DataFrame:
        """row, vector and known (packed, null before the first round) of every vector."""
        return self._rows.select("row", "vector", "known")

    def advance(self, step: Step, known_type: np.dtype) -> np.ndarray:
        """Apply ``step`` to all vectors, keep what it finds out, and return its sums over all of them."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in larger_batches(batches):
                before = batch.column(2).to_pylist()
                known = None if before[0] is None else np.frombuffer(b"".join(before), known_type)
                found, sums = step(unpacked(batch.column(1).to_pylist()), known)
                width, packed = found.nbytes // len(found), found.tobytes()
                kept = pa.array([packed[i : i + width] for i in range(0, len(packed), width)], pa.binary())
                once = pa.array([sums.ravel().tolist(), *[None] * (len(found) - 1)], pa.list_(pa.int64()))
                yield pa.record_batch([batch.column(0), batch.column(1), kept, once], ["row", "vector", "known", "sums"])

        self._write(self._rows.select("row", "vector", "known").mapInArrow(run, self._rows.schema))
        parts = self._rows.where("sums is not null").select(F.posexplode("sums").alias("place", "part"))
        totals = parts.groupBy("place").agg(F.sum("part")).collect()
        return np.array([total for _, total in sorted(map(tuple, totals))], dtype=np.int64)


def sums_by_group(vectors: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each group, the sum of each component and, last, the number of vectors."""
    order = np.argsort(group, kind="stable")
    counts = np.bincount(group, minlength=groups)
    filled = np.flatnonzero(counts)
    sums = np.zeros((groups, vectors.shape[1] + 1), dtype=np.int64)
    sums[filled, :-1] = np.add.reduceat(vectors[order], (np.cumsum(counts) - counts)[filled], axis=0)
    sums[:, -1] = counts
    return sums


def new_means(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Componentwise floor of the mean of each group; an empty group keeps the centre that it had."""
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), before)
