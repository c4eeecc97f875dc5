"""Short codes for vectors: product quantisation, with codebooks fitted by ball k-means.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in the codebook of its place.  The parts nearest to an entry form its ball.
When entries move, only entries within twice a ball's radius can take parts from it:
its neighbours.  Parts nearer to their entry than half the way to the closest
neighbour, the ball's stable core, keep it unseen.  Around the core lie rings, one
for each neighbour, and a part is compared with the neighbours of the rings that it
reaches, no others.  A ball in which neither the entry nor a neighbour moved keeps all
its parts.  All comparisons are between whole numbers, so the result is that of the
plain method.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.vector_rounds import VectorTable, is_whole, new_means, sums_by_group, unpacked, whole_numbers
from lakeshore.tables import read_table

SALTS = 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray, held: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part (the lower of equally near ones) and its squared distance.

    ``held`` is the entry that each part had before; ``moved`` tells which entries have
    changed since.  Any ``held`` gives the right result if all entries count as moved.
    """
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    least, entry = ((parts - entries[held]) ** 2).sum(axis=1), held.astype(np.int64)
    for ball in np.unique(held):
        members = np.flatnonzero(held == ball)
        reach = 4 * least[members]
        neighbours = [j for j in np.argsort(gaps[ball], kind="stable") if j != ball and gaps[ball, j] <= reach.max()]
        if not moved[ball] and not moved[neighbours].any():
            continue
        for j in neighbours:
            inside = reach >= gaps[ball, j]
            members, reach = members[inside], reach[inside]
            distance = ((parts[members] - entries[j]) ** 2).sum(axis=1)
            nearer = (distance < least[members]) | ((distance == least[members]) & (j < entry[members]))
            least[members[nearer]], entry[members[nearer]] = distance[nearer], j
    return entry, least


def compress_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``df`` without its vectors, but with code and error, and the codebooks (part, entry, component).

    Components count as floor(``scale`` * x), and a codebook has at most 256 ``entries``.  The codebooks start from the vectors of the
    smallest ids; with fewer vectors than ``entries``, they have as many entries as there
    are vectors.  code has two hexadecimal digits for each part; error is the squared
    distance between a vector and what its code stands for.

    Vectors that are null or hold a null or non-finite component are left out; an empty
    table gives an empty result.  Repeated rows count as often as they occur.  Columns
    named code or error are replaced.  All vectors must have one length, a multiple of
    ``parts``, else a ValueError is raised.
    """
    kept = df.where(is_whole(vector_col)).drop("code", "error")
    table = VectorTable(whole_numbers(kept, vector_col, scale))
    lengths = [r[0] for r in table.rows.select(F.length("vector")).distinct().limit(2).collect()]
    if len(lengths) > 1 or lengths and (lengths[0] // 4 % parts or not lengths[0]):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    first = table.rows.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = unpacked([r[0] for r in first]).reshape(len(first), parts, -1).swapaxes(0, 1) if first else np.zeros((parts, 0, 0), dtype=np.int64)
    moved = np.ones(books.shape[:2], dtype=bool)
    found = np.dtype([("entry", "u1", (parts,)), ("error", ">i8")])

    def step(books: np.ndarray, moved: np.ndarray):
        def run(vectors: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
            cut, now = vectors.reshape(len(vectors), parts, -1), np.zeros(len(vectors), dtype=found)
            sums = []
            for p in range(parts):
                held = np.zeros(len(vectors), dtype=np.int64) if known is None else known["entry"][:, p].astype(np.int64)
                entry, distance = nearest_entries(cut[:, p], books[p], held, moved[p])
                now["entry"][:, p] = entry
                now["error"] += distance
                sums.append(sums_by_group(cut[:, p], entry, len(books[p])))
            return now, np.array(sums)
        return run

    for _ in range(rounds if first else 0):
        sums = table.advance(step(books, moved), found).reshape(*books.shape[:2], -1)
        before, books = books, new_means(sums, books)
        moved = (books != before).any(axis=2)
    if first:
        table.advance(step(books, moved), found)
    code = F.lower(F.hex(F.substring("known", 1, parts)))
    error = F.conv(F.hex(F.substring("known", parts + 1, 8)), 16, 10)
    return table.rows.select("row.*", code.alias("code"), error.cast("long").alias("error")), books


def with_group_total(df: DataFrame, group_col: str, value_col: str, total_col: str) -> DataFrame:
    """``df`` with the sum of ``value_col`` over all rows that have the same ``group_col``; nulls form one group.

    The rows of a group are dealt over several keys, so a group that holds much of the
    table is joined by several tasks.
    """
    totals = df.groupBy(F.col(group_col).alias("_group")).agg(F.sum(value_col).alias(total_col))
    totals = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int")).alias("_rows")
    same = F.col(f"_rows.{group_col}").eqNullSafe(F.col("_group")) & (F.col("_rows._salt") == F.col("_totals._salt"))
    return dealt.join(totals.alias("_totals"), same).select("_rows.*", total_col).drop("_salt")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-part codes of all embeddings, with the error that they leave, alone and summed by label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, books = compress_vectors(vectors)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    whole = with_group_total(codes, "label", "error", "label_error")
    return whole.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
