"""Binary-tree hierarchies stored as node rows ``(tree_id, node_id, parent_id, side, key)``.

Everything is derived from each node's *path* from the root ('L' and 'R'
steps), found by pointer doubling: every round each node jumps to its
pointer's pointer, so depth d needs about log2(d) rounds of equi joins, not
d.  With the path in hand:

* sorting by the path (L < R, node before children) gives pre-order; adding a
  marker between the two child ranges gives in-order, after both post-order;
* whatever adds up over a subtree (sizes, heights, key ranges) needs no path: each
  node gathers it from 1, 2, 4, 8, ... levels further down (``add_up``).

Sorting and ranking use range partitions, so one huge tree is still spread
over many tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.ordered import ordered_concat, positions
from lakeshore.workspace import cut_lineage, ship_package

TREE = "tree_id"
NODE = "node_id"


def malformed_trees(nodes: DataFrame) -> DataFrame:
    """Tree ids that break the shape rules (before reachability is checked)."""
    dup_ids = nodes.groupBy(TREE, NODE).count().where("count > 1").select(TREE)
    roots = nodes.groupBy(TREE).agg(F.count(F.when(F.col("parent_id").isNull(), 1)).alias("_r")).where("_r != 1").select(TREE)
    children = nodes.where(F.col("parent_id").isNotNull())
    bad_side = children.where(~F.coalesce(F.col("side").isin("left", "right"), F.lit(False))).select(TREE)
    parents = nodes.select(TREE, F.col(NODE).alias("parent_id")).distinct()
    orphans = children.join(parents, [TREE, "parent_id"], "left_anti").select(TREE)
    crowded = children.groupBy(TREE, "parent_id", "side").count().where("count > 1").select(TREE)
    return dup_ids.union(roots).union(bad_side).union(orphans).union(crowded).distinct()


def tree_paths(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Depth and root path of every node of every well-formed tree.

    A tree is well-formed when node ids are unique, there is exactly one root,
    every other node names an existing parent with side 'left' or 'right', no
    parent has two children on one side, and every node reaches the root.
    Returns the node columns plus ``depth`` (int) and ``path`` ('' for the root).
    """
    spark = nodes.sparkSession
    good = nodes.join(malformed_trees(nodes), TREE, "left_anti")
    good = cut_lineage(good.select(TREE, NODE, "parent_id", "side", "key"))
    roots = good.where(F.col("parent_id").isNull()).select(TREE, F.col(NODE).alias("_root"))
    letter = F.when(F.col("side") == "left", F.lit("L")).otherwise(F.lit("R"))
    state = good.join(roots, TREE).select(
        TREE, NODE,
        F.when(F.col("parent_id").isNull(), F.col(NODE)).otherwise(F.col("parent_id")).alias("_anc"),
        F.when(F.col("parent_id").isNull(), F.lit("")).otherwise(letter).alias("_seg"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_dist"),
        (F.col("parent_id").isNull() | (F.col("parent_id") == F.col("_root"))).alias("_done"),
    )
    state = cut_lineage(state)
    if max_rounds is None:
        biggest = good.groupBy(TREE).count().agg(F.max("count")).first()[0] or 1
        max_rounds = int(math.ceil(math.log2(biggest + 1))) + 2
    for _ in range(max_rounds):
        todo = state.where(~F.col("_done"))
        if todo.isEmpty():
            break
        look = state.select(
            TREE, F.col(NODE).alias("_anc"), F.col("_anc").alias("_a2"), F.col("_seg").alias("_s2"),
            F.col("_dist").alias("_d2"), F.col("_done").alias("_done2"),
        )
        jumped = todo.join(look, [TREE, "_anc"]).select(
            TREE, NODE, F.col("_a2").alias("_anc"), F.concat("_s2", "_seg").alias("_seg"),
            (F.col("_dist") + F.col("_d2")).alias("_dist"), F.col("_done2").alias("_done"),
        )
        state = cut_lineage(state.where("_done").unionByName(jumped))
    stuck = state.where(~F.col("_done")).select(TREE).distinct()
    resolved = state.join(stuck, TREE, "left_anti")
    return good.join(resolved.select(TREE, NODE, F.col("_dist").cast("int").alias("depth"), F.col("_seg").alias("path")), [TREE, NODE])


def _order_key(path) -> F.Column:
    return F.translate(path, "LR", "02")


def traversal_positions(paths: DataFrame) -> DataFrame:
    """0-based in-order, pre-order and post-order positions of each node in its tree.

    The three walks are three sort keys of one node (path, path + '1',
    path + '3' with L = '0' and R = '2'); they are ranked in a single
    range-partitioned pass grouped by (tree, walk).
    """
    k = _order_key(F.col("path"))
    base = paths.select(TREE, NODE, "key", "depth", "path", k.alias("_k"))
    walks = base.select(
        TREE, NODE,
        F.inline(F.array(
            F.struct(F.lit(0).alias("_walk"), F.col("_k").alias("_wk")),
            F.struct(F.lit(1).alias("_walk"), F.concat("_k", F.lit("1")).alias("_wk")),
            F.struct(F.lit(2).alias("_walk"), F.concat("_k", F.lit("3")).alias("_wk")),
        )),
    )
    ranked = positions(walks, [TREE, "_walk"], ["_wk", NODE], "_p")
    per_node = ranked.groupBy(TREE, NODE).agg(
        F.max(F.when(F.col("_walk") == 1, F.col("_p"))).alias("in_pos"),
        F.max(F.when(F.col("_walk") == 0, F.col("_p"))).alias("pre_pos"),
        F.max(F.when(F.col("_walk") == 2, F.col("_p"))).alias("post_pos"),
    )
    return base.drop("_k").join(per_node, [TREE, NODE])


def add_up(nodes: DataFrame, totals: dict[str, Callable[[str], F.Column]]) -> DataFrame:
    """For each node, the columns of ``totals`` over its whole subtree, and its height.

    ``nodes`` has (tree, node, parent_id) and one column for each total, with the
    function that joins two parts of it.  Each round adds what the nodes 1, 2, 4, 8, ...
    levels further down have gathered, so a tree of depth d takes about log2(d) rounds.
    Trees in which some node never reaches a root are left out.
    """
    state = cut_lineage(nodes.select(TREE, NODE, F.col("parent_id").alias("_up"), F.lit(1).alias("height"), *totals))
    biggest = state.groupBy(TREE).count().agg(F.max("count")).first()[0] or 1
    for turn in range(int(biggest).bit_length()):
        below = state.where("_up is not null")
        if below.isEmpty():
            break
        gathered = below.groupBy(TREE, F.col("_up").alias(NODE)).agg(
            (F.max("height") + (1 << turn)).alias("_height"), *[join(c).alias(f"_{c}") for c, join in totals.items()]
        )
        further = state.select(TREE, F.col(NODE).alias("_up"), F.col("_up").alias("_next"))
        both = state.join(gathered, [TREE, NODE], "left").join(further, [TREE, "_up"], "left")
        # A column without a part from below stays as it is.
        joined = [F.when(F.col("_height").isNull(), F.col(c)).otherwise(_pair(join, c)).alias(c) for c, join in totals.items()]
        state = cut_lineage(both.select(TREE, NODE, F.col("_next").alias("_up"), F.coalesce("_height", "height").alias("height"), *joined))
    return state.join(state.where("_up is not null").select(TREE).distinct(), TREE, "left_anti").drop("_up")


def _pair(join: Callable[[str], F.Column], column: str) -> F.Column:
    """The join of a column with its part from below."""
    parts = F.col(column), F.col(f"_{column}")
    return {F.sum: parts[0] + parts[1], F.min: F.least(*parts), F.max: F.greatest(*parts)}[join]


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Size, height, min_key and max_key of the subtree of every node of every well-formed tree."""
    good = nodes.join(malformed_trees(nodes), TREE, "left_anti").withColumns(
        {"size": F.lit(1).cast("long"), "min_key": F.col("key"), "max_key": F.col("key")}
    )
    return add_up(good, {"size": F.sum, "min_key": F.min, "max_key": F.max})


def subtree_order(nodes: DataFrame) -> DataFrame:
    """min_key and max_key of every subtree, and whether it is a strict search tree.

    A node is in order if all keys to its left are smaller and all to its right larger;
    a subtree is if all its nodes are.
    """
    whole = cut_lineage(nodes.select(TREE, NODE, "parent_id", "side", "key").join(subtree_totals(nodes), [TREE, NODE]))
    children = whole.where("parent_id is not null").groupBy(TREE, F.col("parent_id").alias(NODE)).agg(
        F.max(F.when(F.col("side") == "left", F.col("max_key"))).alias("_left"), F.min(F.when(F.col("side") == "right", F.col("min_key"))).alias("_right")
    )
    wrong = (F.col("_left") >= F.col("key")) | (F.col("_right") <= F.col("key"))
    judged = whole.join(children, [TREE, NODE], "left").withColumn("wrong", F.when(wrong, 1).otherwise(0))
    found = add_up(judged, {"wrong": F.max}).select(TREE, NODE, (F.col("wrong") == 0).alias("ordered"))
    return whole.drop("parent_id", "side", "key").join(found, [TREE, NODE])


def subtree_summary(paths: DataFrame) -> DataFrame:
    """``tree_paths`` with size, height, min_key, max_key and ordered of every subtree."""
    return paths.join(subtree_order(paths), [TREE, NODE])


def tree_sizes(nodes: DataFrame) -> DataFrame:
    """Height (nodes on the longest root path) and node count of each well-formed tree."""
    roots = nodes.where("parent_id is null").select(TREE, NODE)
    return subtree_totals(nodes).join(roots, [TREE, NODE]).select(TREE, "height", F.col("size").alias("nodes"))


def nest_trees(paths: DataFrame) -> DataFrame:
    """One compact JSON document per tree: a leaf is its key, any other node
    ``[left,key,right]`` with null for a missing child.

    Each node emits an opening, a middle and a closing token whose sort keys
    place them around its children's tokens (path letters 1/3, token marks
    0/2/4); concatenating tokens in key order writes the document.
    """
    kids = paths.where(F.length("path") > 0).select(
        TREE, F.substring("path", F.lit(1), F.length("path") - 1).alias("path"), F.substring("path", -1, 1).alias("_last")
    ).groupBy(TREE, "path").agg(
        F.bool_or(F.col("_last") == "L").alias("_has_l"), F.bool_or(F.col("_last") == "R").alias("_has_r")
    )
    n = paths.select(TREE, "path", "key").join(kids, [TREE, "path"], "left")
    has_l = F.coalesce("_has_l", F.lit(False))
    has_r = F.coalesce("_has_r", F.lit(False))
    leaf = ~has_l & ~has_r
    k = F.translate(F.col("path"), "LR", "13")
    key_text = F.col("key").cast("string")
    mid = F.when(leaf, key_text).otherwise(
        F.concat(F.when(has_l, F.lit("")).otherwise(F.lit("null")), F.lit(","), key_text, F.lit(","), F.when(has_r, F.lit("")).otherwise(F.lit("null")))
    )
    tokens = n.select(
        TREE,
        F.inline(F.array(
            F.struct(F.concat(k, F.lit("0")).alias("_tk"), F.when(leaf, F.lit("")).otherwise(F.lit("[")).alias("_tok")),
            F.struct(F.concat(k, F.lit("2")).alias("_tk"), mid.alias("_tok")),
            F.struct(F.concat(k, F.lit("4")).alias("_tk"), F.when(leaf, F.lit("")).otherwise(F.lit("]")).alias("_tok")),
        )),
    )
    return ordered_concat(tokens, [TREE], "_tk", "_tok", "doc", F.substring("_tk", 1, 4))


_NODE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()), T.StructField("depth", T.IntegerType()), T.StructField("key", T.LongType()),
]))

_I64 = (-(1 << 63), (1 << 63) - 1)


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and _I64[0] <= x <= _I64[1]


_TREE_TOKEN = re.compile(r"[ \t\n\r]*(null|-?(?:0|[1-9][0-9]*)(?![0-9.eE])|[\[\],])")


def parse_tree_doc(text: str):
    """Node rows (path, depth, key) of one nested ``[left, key, right]`` document.

    A bare integer is a leaf and null is no child; a top-level null is an
    empty tree.  Returns None when the text is not such a document.  Open nodes
    are kept in a list, so a document may be of any depth.
    """
    rows = []
    parts = []  # for each open node, which of its three parts is being read
    path = ""  # of the innermost open node
    value_next = True
    at, end = 0, len(text.rstrip(" \t\n\r"))
    while at < end:
        found = _TREE_TOKEN.match(text, at)
        if not found:
            return None
        at, token = found.end(), found[1]
        part = parts[-1] if parts else None
        if value_next != (token not in ("]", ",")):
            return None
        if token == ",":
            if part is None or part == 2:
                return None
            parts[-1] += 1
            value_next = True
        elif token == "]":
            if part != 2:
                return None
            parts.pop()
            path = path[:-1]
        elif part == 1:
            key = int(token) if token not in ("null", "[") and len(token) <= 20 else None
            if not _is_int(key):
                return None
            rows.append((path, len(path), key))
            value_next = False
        else:
            place = path + {None: "", 0: "L", 2: "R"}[part]
            if token == "[":
                parts.append(0)
                path = place
                continue
            if token != "null":
                if len(token) > 20 or not _is_int(int(token)):
                    return None
                rows.append((place, len(place), int(token)))
            value_next = False
    return None if parts or value_next else rows


@F.pandas_udf(_NODE_SCHEMA)
def _parse_docs(docs: pd.Series) -> pd.Series:
    out = []
    for d in docs:
        rows = None if d is None else parse_tree_doc(d)
        out.append(None if rows is None else [{"path": p, "depth": dep, "key": k} for p, dep, k in rows])
    return pd.Series(out)


def flatten_trees(docs: DataFrame, id_col: str, doc_col: str) -> DataFrame:
    """Nested tree documents → one row per node (path, depth, key); invalid docs give none.

    Each document is parsed independently inside an Arrow UDF; documents are
    single rows, so the work is spread over tasks like any row-wise function.
    """
    ship_package(docs.sparkSession)
    parsed = docs.select(F.col(id_col), _parse_docs(F.col(doc_col)).alias("_nodes"))
    return parsed.select(id_col, F.inline("_nodes"))


def doc_summary(flat: DataFrame, id_col: str) -> DataFrame:
    """Per document: node count, height, key range and whether it is a strict search tree."""
    from pyspark.sql import Window

    w = Window.partitionBy(id_col).orderBy(F.concat(_order_key(F.col("path")), F.lit("1")))
    seq = flat.withColumn("_prev", F.lag("key").over(w))
    return seq.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("nodes"),
        (F.max("depth") + 1).cast("int").alias("height"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        (~F.bool_or(F.col("_prev").isNotNull() & (F.col("_prev") >= F.col("key")))).alias("ordered"),
    )
