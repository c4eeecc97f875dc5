"""Capacity allocation: fractional fill by value density and first-fit admission."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.ordered import grouped_scan
from lakeshore.workspace import cut_lineage, ship_package


def eligible(df: DataFrame, by: Sequence[str], value: str, weight: str) -> DataFrame:
    cond = F.col(value).isNotNull() & F.col(weight).isNotNull() & (F.col(weight) > 0)
    for c in by:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def allocate_budget(
    df: DataFrame, by: Sequence[str], key: str, value: str, weight: str, capacity: float
) -> DataFrame:
    """Fractional knapsack per group: fill ``capacity`` by falling value per unit.

    Each row takes ``min(weight, max(0, capacity - weight taken before it))``
    and the matching share of its value.  With integer weights at least 1,
    only the first ``ceil(capacity)`` rows of a group can take anything; those
    are found with a ``row_number`` limit that Spark applies per task before
    the shuffle, and the running sum runs over them alone.  Other rows take 0.
    """
    by = list(by)
    rows = eligible(df, by, value, weight).withColumn("_ratio", F.col(value) / F.col(weight))
    order = [F.col("_ratio").desc(), F.col(key).asc()]
    w = Window.partitionBy(*by).orderBy(*order)
    integral = isinstance(df.schema[weight].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    if integral:
        head = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= int(-(-capacity // 1)))
    else:
        head = rows
    before = F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.least(F.col(weight).cast("double"), F.greatest(F.lit(0.0), F.lit(float(capacity)) - before))
    head = head.withColumn("taken_weight", taken).withColumn(
        "taken_value", F.col(value) * F.col("taken_weight") / F.col(weight)
    ).select(key, "taken_weight", "taken_value")
    out = rows.select(*by, key).join(head, key, "left")
    return out.select(
        *by, key,
        F.coalesce("taken_weight", F.lit(0.0)).alias("taken_weight"),
        F.coalesce("taken_value", F.lit(0.0)).alias("taken_value"),
    )


def _admit_step(by: list[str], key: str, weight: str, capacity):
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, used = None, 0
        for pdf in batches:
            keys = list(zip(*[pdf[c] for c in by]))
            ws = pdf[weight].to_numpy()
            admitted = []
            used_out = []
            for i in range(len(pdf)):
                if keys[i] != cur:
                    cur, used = keys[i], 0
                w = ws[i]
                ok = w <= capacity - used
                if ok:
                    used += w
                admitted.append(bool(ok))
                used_out.append(used)
            res = pdf[[*by, key]].copy()
            res["admitted"] = admitted
            res["used"] = pd.Series(used_out, dtype="int64", index=pdf.index)
            yield res
    return step


def admit_to_capacity(
    df: DataFrame, by: Sequence[str], key: str, weight: str, capacity: int, value: str | None = None,
    width: int = 4096, fan: int = 1024,
) -> DataFrame:
    """First fit in key order: admit a row when it still fits; skipped rows use nothing.

    The rule is order dependent, but with integer weights and capacity each
    row is a function on the states ``used = 0..capacity``, and functions
    compose.  Rows are bucketed by key: every bucket's composed function is
    computed in parallel (a vector of capacity + 1 states), the bucket
    functions are chained to give each bucket its entering state, and each
    bucket is then scanned from that state.  At most ``fan`` (at least 2)
    functions are chained at once, level by level, so a group holding most
    rows is spread over all its buckets and no task sees all of them.
    """
    by = list(by)
    rows = eligible(df, by, value or weight, weight).select(*by, key, weight)
    integral = isinstance(rows.schema[weight].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    fields = [rows.schema[c] for c in [*by, key]]
    out_schema = T.StructType(fields + [T.StructField("admitted", T.BooleanType()), T.StructField("used", T.LongType())])
    if not integral or int(capacity) != capacity:
        return grouped_scan(rows, by, [key], _admit_step(by, key, weight, capacity), out_schema)
    cap = int(capacity)
    ship_package(df.sparkSession)
    bucketed = rows.withColumn("_bk", F.floor(F.col(key) / F.lit(width)))
    key_fields = [rows.schema[c] for c in by] + [T.StructField("_bk", T.LongType())]
    fn_schema = T.StructType(key_fields + [T.StructField("_fn", T.ArrayType(T.LongType()))])
    fns = bucketed.groupBy(*by, "_bk").applyInPandas(_compose_bucket(key, weight, cap), fn_schema)
    enters = _entering_states(fns, by, fan)
    joined = bucketed.join(enters, [*by, "_bk"])
    return joined.groupBy(*by, "_bk").applyInPandas(_scan_bucket(by, key, weight, cap), out_schema)


def _compose_bucket(key: str, weight: str, cap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        pdf = pdf.sort_values(key)
        state = np.arange(cap + 1, dtype="int64")
        for w in pdf[weight].to_numpy():
            state = np.where(w <= cap - state, state + w, state)
        out = pdf.iloc[:1].drop(columns=[key, weight]).reset_index(drop=True)
        out["_fn"] = [state.tolist()]
        return out
    return run


def _entering_states(fns: DataFrame, by: list[str], fan: int) -> DataFrame:
    """The state (``_enter``) in which each bucket's function ``_fn`` is entered when those before it start from 0.

    Where a group has more than ``fan`` buckets, neighbouring functions are first combined
    into one; the state in which that one is entered is then passed on to its parts.
    """
    fns = cut_lineage(fns.withColumn("_up", F.floor(F.col("_bk") / F.lit(fan))))
    most = fns.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    keys = [fns.schema[c] for c in [*by, "_bk"]]
    if most > fan:
        combined = fns.groupBy(*by, "_up").applyInPandas(_combine_functions(by), T.StructType([*keys, fns.schema["_fn"]]))
        above = _entering_states(combined, by, fan).withColumnsRenamed({"_bk": "_up", "_enter": "_from"})
        parts = fns.join(above, [*by, "_up"])
    else:
        parts = fns.withColumns({"_up": F.lit(0), "_from": F.lit(0)})
    return parts.groupBy(*by, "_up").applyInPandas(_chain_functions(by), T.StructType([*keys, T.StructField("_enter", T.LongType())]))


def _combine_functions(by: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first, *others = pdf.sort_values("_bk")["_fn"]
        for fn in others:
            first = fn[first]
        out = pdf.iloc[:1][[*by, "_up"]].rename(columns={"_up": "_bk"}).reset_index(drop=True)
        out["_fn"] = [first]
        return out
    return run


def _chain_functions(by: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bk", ignore_index=True)
        state, entered = int(pdf["_from"].iloc[0]), []
        for fn in pdf["_fn"]:
            entered.append(state)
            state = int(fn[state])
        return pdf[[*by, "_bk"]].assign(_enter=entered)
    return run


def _scan_bucket(by: list[str], key: str, weight: str, cap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key).reset_index(drop=True)
        used = int(pdf["_enter"].iloc[0])
        admitted, used_out = [], []
        for w in pdf[weight].to_numpy():
            ok = w <= cap - used
            if ok:
                used += int(w)
            admitted.append(bool(ok))
            used_out.append(used)
        out = pdf[[*by, key]].copy()
        out["admitted"] = admitted
        out["used"] = pd.Series(used_out, dtype="int64")
        return out
    return run
