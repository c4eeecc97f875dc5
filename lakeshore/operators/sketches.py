"""Bounded-memory summaries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.workspace import ship_package


def _misra_gries(col: str, k: int):
    """Per-partition Misra–Gries summary with at most ``k`` counters.

    Each Arrow batch is counted with pandas and merged into the running
    summary; when more than ``k`` counters remain, the (k+1)-th largest count
    is subtracted from all and non-positive ones are dropped.  Every item's
    count is under-estimated by at most n_partition / (k + 1).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf[col].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        # The partition's row count rides along as a row with a null value.
        yield pd.DataFrame({
            col: list(summary.index.astype(object)) + [None],
            "estimate": list(summary.values.astype("int64")) + [rows],
        })
    return run


def heavy_hitters(df: DataFrame, col: str, share: float, slack: float) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of the rows, with exact counts.

    One pass builds the summaries (with each partition's row count) and one
    recounts the candidates.  Each partition keeps a Misra–Gries summary of
    ``ceil(1/slack)`` counters;
    the summaries are summed per value (an under-estimate by at most
    ``slack * n``).  Values whose estimate reaches ``(share - slack) * n`` are
    candidates; there are at most ``1 / (share - slack)`` of them, so they
    are broadcast and counted exactly in a second pass.
    """
    from lakeshore.workspace import cut_lineage

    ship_package(df.sparkSession)
    k = int(1 / slack) + 1
    rows = df.select(col).where(F.col(col).isNotNull())
    schema = f"{col} {dict(rows.dtypes)[col]}, estimate long"
    summaries = cut_lineage(rows.mapInPandas(_misra_gries(col, k), schema))
    n = summaries.where(F.col(col).isNull()).agg(F.sum("estimate")).first()[0] or 0
    if n == 0:
        return df.sparkSession.createDataFrame([], schema.replace("estimate", "count"))
    estimates = summaries.where(F.col(col).isNotNull()).groupBy(col).agg(F.sum("estimate").alias("estimate"))
    candidates = estimates.where(F.col("estimate") >= F.lit((share - slack) * n)).select(col)
    exact = rows.join(F.broadcast(candidates), col, "left_semi").groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return exact.where(F.col("count") >= F.lit(share * n))
