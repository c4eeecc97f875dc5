"""Matching operators: fuzzy string joins, rank matching, nearest pairs, LCS.

None of them forms all pairs of a group.  Fuzzy pairs come from an equi join
on pairs of string segments (after Pass-Join), nearest pairs from an equi join on grid
cells, and rank matching from an equi join on ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.ordered import positions, previous_value
from lakeshore.workspace import cut_lineage, ship_package


def _segments(length: Column, parts: int) -> list[tuple[Column, Column]]:
    """(start, length) of the even segments of a string of ``length`` (1-based starts).

    The first ``parts - length % parts`` segments have ``length div parts``
    characters and the rest one more, as in Pass-Join.
    """
    base = F.floor(length / F.lit(parts)).cast("int")
    longer_from = F.lit(parts) - F.pmod(length, F.lit(parts))
    out = []
    start = F.lit(1)
    for i in range(parts):
        seg_len = F.when(F.lit(i) < longer_from, base).otherwise(base + 1)
        out.append((start, seg_len))
        start = start + seg_len
    return out


def _fuzzy_candidates(index: DataFrame, probe: DataFrame, k: int) -> DataFrame:
    """Candidate pairs (s from ``index``, r from ``probe``) that may be within ``k`` edits.

    Both inputs have one distinct string column ``s``.  An indexed string of
    at least ``k + 2`` characters is split into ``k + 2`` segments.  Each edit
    spoils at most one, so a probe within ``k`` edits holds two of them
    unchanged, and candidates come from an equi join on (length, which two,
    both texts).  A part that very many strings share, such as a common first
    name, so brings together only those that share a second part (a part of half
    the string or more can hold both).  The edits
    before, between and after the two segments shift what follows, by ``k``
    positions in all.  Pairs with an indexed string of at most ``k + 1``
    characters are found by joining shared deletion variants of strings of at
    most ``2k + 1`` characters.
    """
    parts = k + 2
    idx = index.withColumn("n", F.length("s"))
    prb = probe.withColumn("n", F.length("s"))
    chosen = list(enumerate(combinations(range(parts), 2)))
    segs = _segments(F.col("n"), parts)
    pieces = idx.where(F.col("n") >= parts).select(
        "s", F.col("n").alias("tn"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("two"), F.substring("s", *segs[i]).alias("one"), F.substring("s", *segs[j]).alias("other"))
            for c, (i, j) in chosen
        ])),
    )
    shifts = [shift for shift in product(range(-k, k + 1), repeat=3) if sum(map(abs, shift)) <= k]
    shifted = F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(a + b).alias("b"), F.lit(a + b + c).alias("longer")) for a, b, c in shifts
    ]))
    probes = prb.select(F.col("s").alias("r"), F.col("n").alias("rn"), shifted).withColumn("tn", F.col("rn") - F.col("longer"))
    tsegs = _segments(F.col("tn"), parts)
    probes = probes.where(F.col("tn") >= parts).select(
        "r", "rn", "tn",
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("two"), (tsegs[i][0] + F.col("a")).alias("at"), tsegs[i][1].alias("len"),
                (tsegs[j][0] + F.col("b")).alias("other_at"), tsegs[j][1].alias("other_len"),
            )
            for c, (i, j) in chosen
        ])),
    ).where((F.col("at") >= 1) & (F.col("other_at") >= F.col("at") + F.col("len")) & (F.col("other_at") + F.col("other_len") - 1 <= F.col("rn")))
    probes = probes.select(
        "r", "tn", "two", F.substring("r", F.col("at"), F.col("len")).alias("one"), F.substring("r", F.col("other_at"), F.col("other_len")).alias("other")
    )
    cand_long = probes.join(pieces, ["tn", "two", "one", "other"]).select("s", "r")

    def variants(df):
        return df.where(F.col("n") <= 2 * k + 1).select("s", "n", F.explode(_deletion_variants(F.col("s"), k)).alias("v")).distinct()

    a = variants(idx.where(F.col("n") < parts)).alias("a")
    b = variants(prb).alias("b")
    cand_short = a.join(b, "v").select(F.col("a.s").alias("s"), F.col("b.s").alias("r"))
    return cand_long.unionByName(cand_short).distinct()


def edit_distance_pairs(strings: DataFrame, col: str, k: int = 2) -> DataFrame:
    """Unordered pairs of distinct strings within ``k`` unit-cost edits.

    Characters are Unicode code points.  Candidates come from
    :func:`_fuzzy_candidates` and are verified with ``levenshtein(a, b, k)``.
    Returns ``left`` < ``right`` (binary order) and ``distance``.
    """
    s = strings.select(F.col(col).alias("s")).where(F.col("s").isNotNull()).distinct()
    cand = _fuzzy_candidates(s, s, k).where(F.col("s") != F.col("r"))
    cand = cand.select(F.least("s", "r").alias("left"), F.greatest("s", "r").alias("right")).distinct()
    d = F.levenshtein(F.col("left"), F.col("right"), k)
    return cand.withColumn("distance", d).where((F.col("distance") >= 1) & (F.col("distance") <= k))


def edit_distance_join(left: DataFrame, right: DataFrame, col: str, k: int = 2) -> DataFrame:
    """Fuzzy join: every (left value, right value) within ``k`` edits, with the distance.

    Works on the distinct values of ``col`` on each side; join the result back
    to either table on ``left`` or ``right`` to recover whole rows.
    """
    ls = left.select(F.col(col).alias("s")).where(F.col("s").isNotNull()).distinct()
    rs = right.select(F.col(col).alias("s")).where(F.col("s").isNotNull()).distinct()
    cand = _fuzzy_candidates(ls, rs, k).select(F.col("s").alias("left"), F.col("r").alias("right"))
    d = F.levenshtein(F.col("left"), F.col("right"), k)
    return cand.withColumn("distance", d).where((F.col("distance") >= 0) & (F.col("distance") <= k))


def _deletion_variants(s: Column, k: int) -> Column:
    """All strings obtained from ``s`` by deleting at most ``k`` characters."""
    out = F.array(s)
    for _ in range(k):
        out = F.array_distinct(F.flatten(F.transform(
            out,
            lambda x: F.array_union(
                F.array(x),
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))),
                    lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))),
                ),
            ),
        )))
    return out


def rank_match(df: DataFrame, by: Sequence[str], a: str, b: str, out_col: str = "best") -> DataFrame:
    """Pair ``a`` values with ``b`` values one-to-one to maximise the sum of products.

    Both lists are sorted independently and paired by rank (the rearrangement
    inequality).  One range sort ranks both, so a large group is not sorted in
    one task.  Floored at 0.  Groups with a null column are left out.
    """
    by = list(by)
    rows = df.where(reduce(and_, [F.col(c).isNotNull() for c in (*by, a, b)]))
    lists = F.inline(F.array(*[F.struct(F.lit(n).alias("_list"), F.col(c).alias("_v")) for n, c in enumerate((a, b))]))
    ranked = positions(rows.select(*by, lists), [*by, "_list"], ["_v"], "_rank")
    of = [F.max(F.when(F.col("_list") == n, F.col("_v"))) for n in (0, 1)]
    products = ranked.groupBy(*by, "_rank").agg((of[0] * of[1]).alias("_product"))
    return products.groupBy(*by).agg(F.greatest(F.sum("_product"), F.lit(0.0)).alias(out_col))


#: Points that a grid cell may hold before the grid is made finer.
CELL_POINTS = 64


def closest_pair(df: DataFrame, by: Sequence[str], x: str, y: str, cell_points: int = CELL_POINTS) -> DataFrame:
    """Smallest squared Euclidean distance between two different rows of each group.

    Integer coordinates.  An upper bound comes from neighbours in ``x`` order and in ``y``
    order; every pair at most that far apart lies in adjacent cells of a grid whose side is
    the bound, so candidates come from an equi join of each cell with its 3x3
    neighbourhood.  A cell with many points proves that two of them are much closer than
    its side, which gives a lower bound and a finer grid, until no cell holds more than
    ``cell_points`` (at least 4).  Groups with one row give nulls; dist_sq is also null where it
    exceeds 64 bits, distance is not.
    """
    by = list(by)
    pts = cut_lineage(df.groupBy(*by, F.col(x).cast("long").alias("_x"), F.col(y).cast("long").alias("_y")).agg(F.count("*").alias("_copies")))
    bounds = []
    for order_col in ("_x", "_y"):
        with_prev = previous_value(pts.withColumn("_xy", F.struct("_x", "_y")), by, order_col, "_xy", "_prev", width=4096)
        near = _squares(F.col("_x") - F.col("_prev._x"), F.col("_y") - F.col("_prev._y"))
        bounds.append(with_prev.where(F.col("_prev").isNotNull()).groupBy(*by).agg(F.min(near).alias(f"_b{order_col}")))
    bound = cut_lineage(bounds[0].join(bounds[1], by).select(*by, F.least("_b_x", "_b_y").alias("_bound")))
    while True:
        cells = _grid(pts, bound, by)
        full = cells.groupBy(*by, "_side", "_cx", "_cy").agg(F.count("*").alias("_n")).where(F.col("_n") > cell_points)
        # Of more than m * m points in a square, two share one of its m * m parts.
        parts = F.floor(F.sqrt(F.col("_n") - 1))
        closer = cut_lineage(full.groupBy(*by).agg(F.min(2 * F.pow(F.col("_side") / parts, F.lit(2))).alias("_closer")))
        if closer.isEmpty():
            break
        bound = cut_lineage(bound.join(closer, by, "left").select(*by, F.least("_bound", "_closer").alias("_bound")))
    shifts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probe = cells.select(
        *by, F.col("_x").alias("_px"), F.col("_y").alias("_py"),
        F.explode(shifts).alias("_s"), "_cx", "_cy",
    ).select(*by, "_px", "_py", (F.col("_cx") + F.col("_s.i")).alias("_cx"), (F.col("_cy") + F.col("_s.j")).alias("_cy"))
    pairs = probe.join(cells.drop("_side"), [*by, "_cx", "_cy"]).where(
        (F.col("_px") < F.col("_x")) | ((F.col("_px") == F.col("_x")) & (F.col("_py") < F.col("_y")))
    )
    ddx = F.col("_x") - F.col("_px")
    ddy = F.col("_y") - F.col("_py")
    exact = F.try_add(F.try_multiply(ddx, ddx), F.try_multiply(ddy, ddy))
    best = pairs.groupBy(*by).agg(F.min(exact).alias("_exact"), F.min(_squares(ddx, ddy)).alias("_near"))
    groups = pts.groupBy(*by).agg((F.max("_copies") > 1).alias("_same"))
    out = groups.join(best, by, "left").withColumn("dist_sq", F.when(F.col("_same"), F.lit(0)).otherwise(F.col("_exact")).cast("long"))
    return out.select(*by, "dist_sq", F.sqrt(F.coalesce(F.col("dist_sq").cast("double"), "_near")).alias("distance"))


def _grid(pts: DataFrame, bound: DataFrame, by: list[str]) -> DataFrame:
    """The points with the side and the numbers of their cell; no pair within the bound is more than one cell apart."""
    side = F.greatest(F.ceil(F.sqrt("_bound")).cast("long") + 1, F.lit(1))
    cell = [F.expr(f"{c} div _side - int({c} % _side < 0)").alias(name) for c, name in (("_x", "_cx"), ("_y", "_cy"))]
    return pts.join(bound.select(*by, side.alias("_side")), by).select(*by, "_x", "_y", "_side", *cell)


def _squares(dx: Column, dy: Column) -> Column:
    """Squared distance as a double, which large differences cannot overflow."""
    return dx.cast("double") * dx + dy.cast("double") * dy


def lcs_length(a: list, b: list) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``.

    Hyyrö's formulation: with ``M[c]`` the bit mask of positions of ``c`` in
    ``a``, each element of ``b`` updates ``V = (V + U) | (V - U)`` where
    ``U = V & M[c]``; the answer is the number of zero bits of ``V``.
    """
    n = len(a)
    if n == 0 or not b:
        return 0
    masks: dict = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | (1 << i)
    full = (1 << n) - 1
    v = full
    for c in b:
        m = masks.get(c)
        if m is None:
            continue
        u = v & m
        v = ((v + u) | (v - u)) & full
    return n - bin(v).count("1")


def lcs_block(a: list, b: list, v: int | None, add_in: int, borrow_in: int) -> tuple[int, int, int]:
    """One block of the bit-parallel LCS: bits of ``a`` against a chunk ``b``.

    The full-width update ``V = (V + U) | (V - U)`` splits into blocks of bits
    chained by the carry of the addition and the borrow of the subtraction.
    ``add_in`` / ``borrow_in`` hold, bit ``j`` for element ``j`` of ``b``, what
    the block of lower bits passed up; the same is returned for the block
    above, together with this block's new ``V`` (all ones when ``v`` is None).
    """
    w = len(a)
    full = (1 << w) - 1
    top = 1 << w
    masks: dict = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | (1 << i)
    if v is None:
        v = full
    add_out = bytearray(len(b))
    borrow_out = bytearray(len(b))
    for j, c in enumerate(b):
        u = v & masks.get(c, 0)
        s = v + u + ((add_in >> j) & 1)
        d = v - u - ((borrow_in >> j) & 1)
        if s >= top:
            add_out[j] = 1
        if d < 0:
            borrow_out[j] = 1
            d += top
        v = (s | d) & full
    return v, _pack_bits(add_out), _pack_bits(borrow_out)


def _pack_bits(flags: bytearray) -> int:
    return int.from_bytes(np.packbits(np.frombuffer(bytes(flags), dtype=np.uint8), bitorder="little").tobytes(), "little")


def _int_bytes(x: int) -> bytes:
    return x.to_bytes(max((x.bit_length() + 7) // 8, 1), "little")


_BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("v", T.BinaryType()),
        T.StructField("add_out", T.BinaryType()),
        T.StructField("borrow_out", T.BinaryType()),
        T.StructField("zeros", T.LongType()),
    ]
)


@F.pandas_udf(_BLOCK_SCHEMA)
def _lcs_block_udf(a: pd.Series, b: pd.Series, v: pd.Series, add_in: pd.Series, borrow_in: pd.Series) -> pd.DataFrame:
    rows = []
    for xa, xb, xv, xc, xd in zip(a, b, v, add_in, borrow_in):
        start = None if xv is None else int.from_bytes(xv, "little")
        carry = 0 if xc is None else int.from_bytes(xc, "little")
        borrow = 0 if xd is None else int.from_bytes(xd, "little")
        out, c_out, b_out = lcs_block(list(xa), list(xb), start, carry, borrow)
        rows.append((_int_bytes(out), _int_bytes(c_out), _int_bytes(b_out), len(xa) - bin(out).count("1")))
    return pd.DataFrame(rows, columns=["v", "add_out", "borrow_out", "zeros"])


def sequence_similarity(
    seq: DataFrame, pairs: DataFrame, id_col: str, order: str, value: str, block: int = 1 << 16
) -> DataFrame:
    """LCS length for candidate pairs of sequences (``left``, ``right`` ids).

    Each sequence (non-null values in ``order``) is cut into blocks of at most
    ``block`` values.  For a pair, the bit-parallel LCS over the left
    sequence's bits and the right sequence's elements becomes a grid of cells
    (left block ``p``, right block ``q``); cell ``(p, q)`` needs the bits of
    ``(p, q - 1)`` and the carries of ``(p - 1, q)``, so the cells of one
    anti-diagonal run in parallel as one Spark step.  No task holds more than
    two blocks, however long a sequence is; the number of steps grows with the
    longest pair's block count.  The answer is the zero bits of the left
    blocks after the last right block.
    """
    from lakeshore.workspace import cut_lineage, new_folder

    spark = seq.sparkSession
    ship_package(spark)
    rows = positions(seq.where(F.col(value).isNotNull()).select(id_col, order, value), [id_col], [order], "_i")
    blocks = cut_lineage(
        rows.groupBy(id_col, F.floor(F.col("_i") / F.lit(block)).alias("_blk"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"), F.col(value).cast("long").alias("v")))).alias("_s"))
        .select(id_col, "_blk", F.transform("_s", lambda s: s["v"]).alias("_vals"))
    )
    counts = blocks.groupBy(id_col).agg(F.count(F.lit(1)).alias("_nb"))
    grid = cut_lineage(
        pairs.select("left", "right")
        .join(counts.select(F.col(id_col).alias("left"), F.col("_nb").alias("_np")), "left")
        .join(counts.select(F.col(id_col).alias("right"), F.col("_nb").alias("_nq")), "right")
    )
    steps = grid.agg(F.max(F.col("_np") + F.col("_nq") - 1)).first()[0] or 0
    a_blocks = blocks.select(F.col(id_col).alias("left"), F.col("_blk").alias("_p"), F.col("_vals").alias("_a"))
    b_blocks = blocks.select(F.col(id_col).alias("right"), F.col("_blk").alias("_q"), F.col("_vals").alias("_b"))
    finished = new_folder(spark, "lcs-finished")
    state = None
    for d in range(steps):
        lo = F.greatest(F.lit(0), F.lit(d) - F.col("_nq") + 1)
        hi = F.least(F.col("_np") - 1, F.lit(d))
        cells = grid.where(lo <= hi).select(
            "left", "right", "_nq", F.explode(F.sequence(lo, hi)).alias("_p")
        ).withColumn("_q", F.lit(d) - F.col("_p"))
        cells = cells.join(a_blocks, ["left", "_p"]).join(b_blocks, ["right", "_q"])
        if state is None:
            v_in = F.lit(None).cast("binary")
            add_in = borrow_in = F.lit(None).cast("binary")
        else:
            bits = state.select("left", "right", "_p", F.col("v").alias("_v_in"))
            carries = state.select(
                "left", "right", (F.col("_p") + 1).alias("_p"),
                F.col("add_out").alias("_add_in"), F.col("borrow_out").alias("_borrow_in"),
            )
            cells = cells.join(bits, ["left", "right", "_p"], "left").join(carries, ["left", "right", "_p"], "left")
            v_in, add_in, borrow_in = F.col("_v_in"), F.col("_add_in"), F.col("_borrow_in")
        done = cells.select(
            "left", "right", "_p", "_q", "_nq", _lcs_block_udf("_a", "_b", v_in, add_in, borrow_in).alias("_o")
        ).select("left", "right", "_p", "_q", "_nq", "_o.*")
        state = cut_lineage(done)
        state.where(F.col("_q") == F.col("_nq") - 1).select("left", "right", "zeros").write.mode("append").parquet(finished)
    empty = spark.createDataFrame([], "left long, right long, zeros long")
    totals = (spark.read.schema(empty.schema).parquet(finished) if steps else empty).groupBy("left", "right").agg(
        F.sum("zeros").alias("_lcs")
    )
    return pairs.select("left", "right").join(totals, ["left", "right"], "left").select(
        "left", "right", F.coalesce(F.col("_lcs"), F.lit(0)).cast("long").alias("lcs")
    )
