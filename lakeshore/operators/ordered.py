"""Order-dependent building blocks that stay parallel when one group is huge.

A plain ``Window.partitionBy(g).orderBy(o)`` sends a whole group to one task.
The helpers here split the order into buckets (or into range partitions),
work inside each piece, and add the totals of the earlier pieces, so a group
holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.workspace import cut_lineage, ship_package

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    joined = left.join(right, cond, "inner")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in cols])


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    pos_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group in the given order.

    Rows are range-partitioned on (group, order) and sorted inside each
    partition; a row's position is its index in the partition plus the number
    of rows of its group in earlier partitions.  No task ever holds more than
    one range partition, however large a group is.  Rows tied on every order
    column take adjacent positions in an unspecified order.
    """
    group_cols = list(group_cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [_c(c) for c in group_cols] + [_c(c) for c in order_cols]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    # The ids depend on which task reads which rows, so they are written once:
    # the counts and the rows must see the same ids even if a stage is planned
    # differently (adaptive coalescing) or rerun after a lost executor.
    tagged = cut_lineage(
        ranged.withColumn("_mid", mid).select(
            "*",
            F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
            F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_loc"),
        ).drop("_mid")
    )
    stats = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    out = _null_safe_join(tagged, stats, ["_pid", *group_cols])
    return out.withColumn(pos_col, F.col("_off") + F.col("_loc") - F.col("_first")).drop(
        "_pid", "_loc", "_off", "_first"
    )


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value: str | Column,
    bucket: str | Column,
    out_col: str,
    inclusive: bool = True,
    agg=F.sum,
) -> DataFrame:
    """Running sum (or another associative ``agg`` such as ``F.max``) of ``value``
    within each group in ``order_cols`` order.

    ``bucket`` must never decrease along the order (for example the first
    order column divided by a width).  The window runs inside each (group,
    bucket) and the totals of earlier buckets are added from a small table, so
    a group is split into as many tasks as it has buckets.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_bucket", _c(bucket)).withColumn("_val", _c(value))
    frame_end = Window.currentRow if inclusive else -1
    w_in = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*[_c(c) for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = d.withColumn("_local", agg("_val").over(w_in))
    totals = d.groupBy(*group_cols, "_bucket").agg(agg("_val").alias("_tot"))
    w_b = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", agg("_tot").over(w_b)).drop("_tot")
    out = _null_safe_join(local, totals, [*group_cols, "_bucket"])
    if agg is F.sum:
        combined = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        parts = [F.col("_off"), F.col("_local")]
        combined = F.when(parts[0].isNull(), parts[1]).when(parts[1].isNull(), parts[0]).otherwise(
            F.greatest(*parts) if agg is F.max else F.least(*parts)
        )
    return out.withColumn(out_col, combined).drop("_bucket", "_val", "_local", "_off")


def previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = 4096,
) -> DataFrame:
    """The ``value_col`` of the nearest earlier row of the group (by ``order_col``).

    Works inside buckets of ``width`` order values; the first row of a bucket
    takes the last value of the nearest earlier non-empty bucket.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)))
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    local = d.withColumn("_lag", F.lag(value_col).over(w_in)).withColumn(
        "_first", F.row_number().over(w_in) == 1
    )
    lasts = d.groupBy(*group_cols, "_bucket").agg(
        F.max_by(F.col(value_col), F.col(order_col)).alias("_last")
    )
    w_b = Window.partitionBy(*group_cols).orderBy("_bucket")
    lasts = lasts.withColumn("_carry", F.lag("_last").over(w_b)).drop("_last")
    out = _null_safe_join(local, lasts, [*group_cols, "_bucket"])
    return out.withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_bucket", "_lag", "_first", "_carry"
    )


def ordered_concat(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    text_col: str,
    out_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Concatenate ``text_col`` per group in ``order_col`` order.

    Pieces are first joined per (group, bucket) and then the bucket strings
    per group, so sorting is spread over many tasks; only the final string,
    which is the result itself, sits in one row.
    """
    group_cols = list(group_cols)
    bucket = bucket if bucket is not None else F.floor(F.col(order_col) / F.lit(4096))
    d = df.withColumn("_bucket", bucket)
    part = d.groupBy(*group_cols, "_bucket").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(text_col).alias("t")))),
                lambda s: s["t"],
            ),
            "",
        ).alias("_piece")
    )
    return part.groupBy(*group_cols).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_bucket").alias("o"), F.col("_piece").alias("t")))),
                lambda s: s["t"],
            ),
            "",
        ).alias(out_col)
    )


def grouped_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: T.StructType | str,
) -> DataFrame:
    """Run a sequential scan over each group in order.

    Groups are hash-partitioned on ``by`` and sorted inside each partition; the
    ``step`` function receives the partition's Arrow batches in that order and
    carries only constant-size state from row to row.  Groups run in parallel;
    one group is a single streaming pass, never held in memory whole.
    """
    ship_package(df.sparkSession)
    parts = df.repartition(*[F.col(c) for c in by]).sortWithinPartitions(*[_c(c) for c in [*by, *order]])
    return parts.mapInPandas(step, schema)
