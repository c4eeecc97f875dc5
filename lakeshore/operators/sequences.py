"""Operators over ordered series stored in long form ``(group…, order, value)``.

Nothing here collects a whole series into one task unless the result is the
series itself (the concatenations).  Running counts use bucketed windows
(:mod:`lakeshore.operators.ordered`), lookups are equi joins, and folds are
done in two levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.arith import array_gcd, array_lcm
from lakeshore.operators.ordered import ordered_concat, previous_value, running_sum

DEFAULT_WIDTH = 4096


def _nonnull(df: DataFrame, value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull())


def locate(seq: DataFrame, probes: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """First and last position of each probe's value in its series, -1 when absent.

    One aggregation per (series, value) and an equi join from the probes;
    ascending, descending and unordered series are handled alike.
    """
    by = list(by)
    where = _nonnull(seq, value).groupBy(*by, value).agg(
        F.min(order).alias("_first"), F.max(order).alias("_last")
    )
    out = probes.join(where, [*by, value], "left")
    return out.withColumn("first_pos", F.coalesce("_first", F.lit(-1)).cast("long")).withColumn(
        "last_pos", F.coalesce("_last", F.lit(-1)).cast("long")
    ).drop("_first", "_last")


def locate_first(seq: DataFrame, probes: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """First position of each probe's value in its series, -1 when absent."""
    return locate(seq, probes, by, order, value).drop("last_pos").withColumnRenamed("first_pos", "position")


def locate_range(seq: DataFrame, probes: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """First and last position of each probe's value in its series, (-1, -1) when absent."""
    return locate(seq, probes, by, order, value)


def dot_product(df: DataFrame, by: Sequence[str], a: str, b: str, out_col: str = "dot") -> DataFrame:
    """Sum of ``a * b`` over each group's rows (rows with a null skipped; null if all are)."""
    return df.groupBy(*by).agg(F.sum(F.col(a) * F.col(b)).alias(out_col))


def rotation_offset(seq: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """Position of the first minimum of each series (where a rising counter wrapped)."""
    first_min = F.min(F.struct(F.col(value).alias("v"), F.col(order).alias("o")))
    return _nonnull(seq, value).groupBy(*by).agg(first_min["o"].alias("offset"))


def drops(seq: DataFrame, by: Sequence[str], order: str, value: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Readings smaller than the nearest earlier non-null reading of their series."""
    prev = previous_value(_nonnull(seq, value), by, order, value, "prev_value", width)
    return prev.where(F.col(value) < F.col("prev_value"))


def inversion_count(
    seq: DataFrame, by: Sequence[str], order: str, value: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Pairs ``i < j`` with ``a[i] > a[j]`` per series; ties do not count.

    Values are dense-ranked; each rank is split into its bits.  For a bit b,
    rows that agree on the bits above b form a group, and each row whose bit b
    is 0 is inverted with every earlier row of its group whose bit b is 1.
    Each inverted pair is counted once, at the highest bit where the ranks
    differ.  The running count of earlier 1-bits is a bucketed running sum,
    so a long series is spread over many tasks: O(n log n) rows in all.
    """
    by = list(by)
    rows = _nonnull(seq, value).select(*by, order, value)
    ranks = rows.select(*by, value).distinct()
    ranks = _dense_rank(ranks, by, value)
    ranked = rows.join(ranks, [*by, value])
    bits = ranked.groupBy(*by).agg(F.max("_r").alias("_maxr")).select(
        *by, F.greatest(F.ceil(F.log2(F.col("_maxr") + 1)), F.lit(1)).cast("int").alias("_bits")
    )
    exploded = ranked.join(bits, by).select(
        *by, order, "_r", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)).alias("_b")
    ).select(
        *by, order, "_b",
        F.call_function("shiftright", F.col("_r"), F.col("_b") + 1).alias("_hi"),
        F.call_function("shiftright", F.col("_r"), F.col("_b")).bitwiseAND(F.lit(1)).alias("_bit"),
    )
    counted = running_sum(
        exploded, [*by, "_b", "_hi"], [order], "_bit", F.floor(F.col(order) / F.lit(width)), "_ones", inclusive=False
    )
    per = counted.groupBy(*by).agg(F.sum(F.when(F.col("_bit") == 0, F.col("_ones")).otherwise(0)).cast("long").alias("inversions"))
    groups = rows.select(*by).distinct()
    return groups.join(per, by, "left").withColumn("inversions", F.coalesce("inversions", F.lit(0)).cast("long"))


def _dense_rank(distinct_values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """0-based dense rank of each distinct value within its group, from positions."""
    from lakeshore.operators.ordered import positions

    return positions(distinct_values, list(by), [value], "_r")


def max_pair_product(seq: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Largest product of two different rows per series, floored at 0.

    The two largest and two smallest values are kept with ``row_number() <= 2``
    filters, which Spark runs as a group limit before the shuffle.
    """
    by = list(by)
    rows = _nonnull(seq, value).select(*by, F.col(value).cast("decimal(38,0)").alias("_v"))
    top = rows.withColumn("_k", F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_v").desc()))).where("_k <= 2")
    bot = rows.withColumn("_k", F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_v").asc()))).where("_k <= 2")
    agg_top = top.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_k") == 1, F.col("_v"))).alias("_t1"),
        F.max(F.when(F.col("_k") == 2, F.col("_v"))).alias("_t2"),
    )
    agg_bot = bot.groupBy(*by).agg(
        F.max(F.when(F.col("_k") == 1, F.col("_v"))).alias("_b1"),
        F.max(F.when(F.col("_k") == 2, F.col("_v"))).alias("_b2"),
    )
    both = agg_top.join(agg_bot, by)
    zero = F.lit(0).cast("decimal(38,0)")
    best = F.greatest(F.col("_t1") * F.col("_t2"), F.col("_b1") * F.col("_b2"), zero)
    return both.select(*by, F.when(F.col("_n") >= 2, best).otherwise(zero).cast("decimal(38,0)").alias("product"))


def _two_level_fold(seq: DataFrame, by: Sequence[str], order: str, v: Column, fold, width: int) -> DataFrame:
    by = list(by)
    part = seq.select(*by, F.floor(F.col(order) / F.lit(width)).alias("_bk"), v.alias("_v")).groupBy(*by, "_bk").agg(
        fold(F.collect_list("_v")).alias("_p")
    )
    # A null partial (an overflow) makes the whole fold null; collect_list would drop it.
    return part.groupBy(*by).agg(
        F.when(~F.bool_or(F.col("_p").isNull()), fold(F.collect_list("_p"))).alias("_res")
    )


def common_step(seq: DataFrame, by: Sequence[str], order: str, value: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """gcd of the absolute non-null values per series (gcd(0, n) = n)."""
    rows = _nonnull(seq, value)
    return _two_level_fold(rows, by, order, F.abs(F.col(value)), array_gcd, width).withColumnRenamed("_res", "step")


def common_period(seq: DataFrame, by: Sequence[str], order: str, value: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """lcm of the absolute non-null values per series; 0 if any is 0, null on overflow."""
    by = list(by)
    rows = _nonnull(seq, value)
    zeros = rows.groupBy(*by).agg(F.bool_or(F.col(value) == 0).alias("_zero"))
    folded = _two_level_fold(rows.where(F.col(value) != 0), by, order, F.abs(F.col(value)), array_lcm, width)
    out = zeros.join(folded, by, "left")
    return out.select(*by, F.when(F.col("_zero"), F.lit(0).cast("long")).otherwise(F.col("_res")).alias("period"))


def concat_in_order(seq: DataFrame, by: Sequence[str], order: str, value: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Each series' non-null values as decimal text, joined in order."""
    rows = _nonnull(seq, value).withColumn("_t", F.col(value).cast("string"))
    return ordered_concat(rows, by, order, "_t", "text", F.floor(F.col(order) / F.lit(width)))


# Decimal texts of longs have at most 19 digits; comparing a^∞ with b^∞ on
# their first len(a) + len(b) characters decides a+b versus b+a, so a key of
# 38 repeated characters orders values for the largest concatenation.
_KEY_LEN = 38


def largest_concat(seq: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The largest number formed by concatenating the non-negative values in some order.

    Each value gets a sort key (its text repeated to 38 characters); sorting
    keys descending is the same as ordering by ``a+b > b+a``.  Leading zeros
    are removed, all zeros give ``'0'``.
    """
    rows = _nonnull(seq, value).where(F.col(value) >= 0).withColumn("_t", F.col(value).cast("string"))
    keyed = rows.withColumn("_key", F.substring(F.repeat(F.col("_t"), _KEY_LEN), 1, _KEY_LEN))
    # Sort descending by key: order on the complement of each digit.
    desc_key = F.translate(F.col("_key"), "0123456789", "9876543210")
    keyed = keyed.withColumn("_desc", desc_key)
    out = ordered_concat(keyed, by, "_desc", "_t", "_digits", F.substring(F.col("_desc"), 1, 2))
    return out.select(*by, F.regexp_replace(F.col("_digits"), r"^0+(?=.)", "").alias("digits"))
