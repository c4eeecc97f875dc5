"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.workspace import cut_lineage


def connected_components(links: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    Each round joins every node to the neighbour of lowest hash and draws the
    links anew between the joined groups, which leaves a fixed share of them on
    average, so chains of any length take few rounds.  A very busy node costs one
    row per task in the grouping, and its joins can be split.  Null ends and
    links of a node to itself only make the other end, or the node, known.
    """

    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))

    ends = links.select(F.col(from_col).alias("a"), F.col(to_col).alias("b"))
    ends = cut_lineage(ends.select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")).where("a is not null").distinct())
    groups = cut_lineage(ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()).withColumn("root", F.col("node"))
    open_links = ends.where("a != b")
    while not open_links.isEmpty():
        both = open_links.select("a", "b").union(open_links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(ranked("b")).alias("best"))
        joined = cut_lineage(nearest.select(F.col("a").alias("old"), F.least(ranked("a"), "best")["id"].alias("new")))
        groups = groups.join(joined, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
        first = open_links.join(joined, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        both_ends = first.join(joined, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        open_links = cut_lineage(both_ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = cut_lineage(groups)
    smallest = cut_lineage(groups.groupBy("root").agg(F.min("node").alias("component")))
    return groups.join(smallest, "root").select("node", "component")
