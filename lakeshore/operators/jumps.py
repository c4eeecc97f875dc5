"""Following jumps along an order, as greedy rules make them.

A greedy rule often says: from this point, go on at that later one.  Which points it
visits is sequential, but the points can be cut into chunks in their order.  Each chunk
finds out, for every point at once, where a walk that enters there leaves the chunk.
The few points where walks leave are then joined until it is clear where the real walk
enters each chunk, and the chunks list what it visits, all at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.ordered import positions
from lakeshore.workspace import cut_lineage, ship_package


NOWHERE = -1


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """For each point of a chunk, the first point beyond the chunk that a walk from there visits."""
    rows = rows.sort_values("pos", ignore_index=True)
    first, onward = int(rows["pos"].iloc[0]), rows["onward"].tolist()
    for i in range(len(onward) - 1, -1, -1):
        if onward[i] != NOWHERE and onward[i] - first < len(onward):
            onward[i] = onward[onward[i] - first]
    return rows.assign(onward=np.array(onward, dtype=np.int64))


def _visited(rows: pd.DataFrame) -> pd.DataFrame:
    """The points of a chunk that the walks visit which enter it at some of them."""
    rows = rows.sort_values("pos", ignore_index=True)
    first, onward, entered = int(rows["pos"].iloc[0]), rows["onward"].tolist(), rows["entered"].to_numpy().copy()
    for i, to in enumerate(onward):
        if entered[i] and to != NOWHERE and to - first < len(onward):
            entered[to - first] = True
    return rows[entered]


def walk(points: DataFrame, by: Sequence[str], at: str, onward: str, chunk: int = 1 << 16) -> DataFrame:
    """The points (``by``, ``at``) that a walk from each group's first point visits.

    ``at`` is distinct within a group, whose columns hold no nulls; ``onward`` is a greater
    ``at`` of the group, or null where the walk ends.  A task sees ``chunk`` points at a
    time, be they of many groups or a part of one.
    """
    by, target = list(by), "_target"
    ship_package(points.sparkSession)
    placed = cut_lineage(positions(points.select(*by, at, F.col(onward).alias(target)), [], [*by, at], "pos"))
    targets = placed.select(*by, F.col(at).alias(target), F.col("pos").alias("onward"))
    jumps = placed.join(targets, [*by, target], "left").select("pos", F.coalesce("onward", F.lit(NOWHERE)).alias("onward"))
    jumps = cut_lineage(jumps.withColumn("chunk", F.floor(F.col("pos") / chunk)))
    entered = cut_lineage(placed.groupBy(*by).agg(F.min("pos").alias("pos")).select("pos"))
    if not jumps.where("chunk > 0").isEmpty():
        exits = cut_lineage(jumps.groupBy("chunk").applyInPandas(_exits, jumps.schema).where(F.col("onward") != NOWHERE).select("pos", "onward"))
        doors = entered.union(exits.select("onward")).distinct()
        exits = cut_lineage(exits.join(doors, "pos"))
        # After each round the jumps are twice as long, and all doors up to there are known.
        while not exits.isEmpty():
            entered = cut_lineage(entered.union(entered.join(exits, "pos").select("onward")).distinct())
            further = exits.select(F.col("pos").alias("onward"), F.col("onward").alias("then"))
            exits = cut_lineage(exits.join(further, "onward").select("pos", F.col("then").alias("onward")))
    marked = jumps.join(entered.withColumn("entered", F.lit(True)), "pos", "left").withColumn("entered", F.coalesce("entered", F.lit(False)))
    visited = marked.groupBy("chunk").applyInPandas(_visited, marked.schema).select("pos")
    return placed.join(visited, "pos").select(*by, at)
