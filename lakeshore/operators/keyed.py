"""Keyed record upkeep: lookups, updates, upserts and inserts on a record table.

Records need not have unique keys.  "First" and "latest" records are chosen
with ``min``/``max`` over a struct of sort keys, which Spark aggregates
partially on the map side, so a key repeated a billion times is reduced
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.ordered import positions


def nulls_first(c: str) -> list[Column]:
    """Sort-key parts that order ``c`` ascending with nulls first inside a struct."""
    return [F.col(c).isNotNull().alias(f"_{c}_set"), F.col(c).alias(f"_{c}_key")]


def first_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (each ascending, nulls first)."""
    sort_parts = [p for c in order for p in nulls_first(c)]
    best = F.min(F.struct(*sort_parts, *[F.col(c).alias(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def last_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (each ascending, nulls first)."""
    sort_parts = [p for c in order for p in nulls_first(c)]
    best = F.max(F.struct(*sort_parts, *[F.col(c).alias(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def find_by_key(records: DataFrame, probes: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """For each probe key, the first matching record, or a not-found row of nulls."""
    firsts = first_per_key(records, key, order, payload).withColumn("found", F.lit(True))
    out = probes.select(key).distinct().join(firsts, key, "left")
    return out.withColumn("found", F.coalesce("found", F.lit(False)))


def update_by_key(records: DataFrame, latest: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Replace ``fields`` of records whose key has a change; a null is a real change.

    ``latest`` must hold one row per key.  Other records pass unchanged and
    changes for unknown keys are ignored.
    """
    ch = latest.select(key, *[F.col(f).alias(f"_new_{f}") for f in fields]).withColumn("_hit", F.lit(True))
    joined = records.join(ch, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in records.columns:
        cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c))
    return joined.select(*cols, hit.alias("updated"))


def insert_rows(df: DataFrame, new: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Bag union; new rows carry a higher batch number so repeats sort after existing rows."""
    return df.withColumn(batch_col, F.lit(0)).unionByName(new.withColumn(batch_col, F.lit(1)), allowMissingColumns=True)


def sort_rows(df: DataFrame, keys: Sequence[str | Column], pos_col: str = "pos") -> DataFrame:
    """Ascending order with duplicates kept, plus a 0-based position column.

    Positions come from range partitions and their counts (see
    :func:`lakeshore.operators.ordered.positions`), not from a single-task window.
    """
    return positions(df, [], keys, pos_col)


def normalized_key(c: str) -> Column:
    """Key compared without case and surrounding blanks."""
    return F.lower(F.trim(F.col(c)))


def duplicate_keys(df: DataFrame, key: str, extra_distinct: Sequence[str] = ()) -> DataFrame:
    """Normalized keys held by two or more rows, with their raw variants."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("variants")]
    aggs += [F.countDistinct(c).alias(f"{c}s") for c in extra_distinct]
    return df.groupBy(normalized_key(key).alias("norm")).agg(*aggs).where("rows >= 2")


def majority(df: DataFrame, by: Sequence[str], value: str | Column) -> DataFrame:
    """Per group: whether one value fills strictly more than half the rows, and which.

    Counts per (group, value) are aggregated partially before the shuffle, so
    a group dominated by one key is reduced early.  Null values are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = df.where(v.isNotNull()).groupBy(*by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy(*by).agg(F.sum("_n").alias("_total"), F.max_by("_v", "_n").alias("_top"), F.max("_n").alias("_max"))
    has = (F.col("_max") * 2) > F.col("_total")
    return per.select(*by, has.alias("has_majority"), F.when(has, F.col("_top")).alias("value"))
