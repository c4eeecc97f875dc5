"""Jobs over tree hierarchies: node rows (``tree_nodes``) and nested documents (``tree_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import hierarchy as h
from lakeshore.tables import read_table


def _paths(spark, root) -> DataFrame:
    return h.tree_paths(read_table(spark, root, "tree_nodes"))


def tree_node_depths(spark: SparkSession, root: str) -> DataFrame:
    """Depth and root path of every node of every well-formed tree."""
    return _paths(spark, root).select("node_id", "tree_id", "depth", "path")


def tree_heights(spark: SparkSession, root: str) -> DataFrame:
    """Height and node count of every well-formed tree."""
    return h.tree_sizes(read_table(spark, root, "tree_nodes")).select("tree_id", "height", "nodes")


def tree_traversal_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each node's 0-based position in the in-order, pre-order and post-order walks."""
    return h.traversal_positions(_paths(spark, root)).select("node_id", "tree_id", "key", "in_pos", "pre_pos", "post_pos")


def subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    """For every node, the size and height of its subtree."""
    return h.subtree_totals(read_table(spark, root, "tree_nodes")).select("node_id", "tree_id", "size", "height")


def validate_tree_order(spark: SparkSession, root: str) -> DataFrame:
    """Per subtree: smallest and largest key and whether it is a strict search tree."""
    return h.subtree_order(read_table(spark, root, "tree_nodes")).select("node_id", "tree_id", "min_key", "max_key", "ordered")


def nest_tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node rows back into one nested JSON document per well-formed tree."""
    return h.nest_trees(_paths(spark, root)).select("tree_id", "doc")


def flatten_tree_docs(spark: SparkSession, root: str) -> DataFrame:
    """Nested tree documents into one row per node, identified by its root path."""
    flat = h.flatten_trees(read_table(spark, root, "tree_docs"), "tree_id", "doc")
    return flat.select("tree_id", "path", "depth", "key")


def tree_doc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, height, key range and search-tree check of every valid tree document."""
    flat = h.flatten_trees(read_table(spark, root, "tree_docs"), "tree_id", "doc")
    return h.doc_summary(flat, "tree_id").select("tree_id", "nodes", "height", "min_key", "max_key", "ordered")


# DuckDB SQL stating the expected results: recursive walks from the root over well-formed trees.
_WELL_FORMED = """
WITH RECURSIVE bad AS (
  SELECT tree_id FROM tree_nodes GROUP BY tree_id, node_id HAVING count(*) > 1
  UNION SELECT tree_id FROM tree_nodes GROUP BY tree_id HAVING count(*) FILTER (WHERE parent_id IS NULL) <> 1
  UNION SELECT tree_id FROM tree_nodes WHERE parent_id IS NOT NULL AND (side IS NULL OR side NOT IN ('left', 'right'))
  UNION SELECT c.tree_id FROM tree_nodes c WHERE c.parent_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM tree_nodes p WHERE p.tree_id = c.tree_id AND p.node_id = c.parent_id)
  UNION SELECT tree_id FROM tree_nodes WHERE parent_id IS NOT NULL GROUP BY tree_id, parent_id, side HAVING count(*) > 1
),
g AS (SELECT * FROM tree_nodes WHERE tree_id NOT IN (SELECT tree_id FROM bad)),
walk AS (
  SELECT tree_id, node_id, key, 0 AS depth, '' AS path FROM g WHERE parent_id IS NULL
  UNION ALL
  SELECT c.tree_id, c.node_id, c.key, w.depth + 1, w.path || CASE WHEN c.side = 'left' THEN 'L' ELSE 'R' END
  FROM walk w JOIN g c ON c.tree_id = w.tree_id AND c.parent_id = w.node_id
),
ok AS (SELECT w.* FROM walk w WHERE w.tree_id IN (
  SELECT g.tree_id FROM g GROUP BY g.tree_id HAVING count(*) = (SELECT count(*) FROM walk x WHERE x.tree_id = g.tree_id)))
"""

TREE_NODE_DEPTHS_SQL = _WELL_FORMED + "SELECT node_id, tree_id, depth::INTEGER AS depth, path FROM ok"

TREE_HEIGHTS_SQL = _WELL_FORMED + "SELECT tree_id, (max(depth) + 1)::INTEGER AS height, count(*) AS nodes FROM ok GROUP BY 1"

TREE_TRAVERSAL_POSITIONS_SQL = _WELL_FORMED + """
SELECT node_id, tree_id, key,
       (row_number() OVER (PARTITION BY tree_id ORDER BY translate(path, 'LR', '02') || '1') - 1) AS in_pos,
       (row_number() OVER (PARTITION BY tree_id ORDER BY translate(path, 'LR', '02')) - 1) AS pre_pos,
       (row_number() OVER (PARTITION BY tree_id ORDER BY translate(path, 'LR', '02') || '3') - 1) AS post_pos
FROM ok
"""

SUBTREE_SIZES_SQL = _WELL_FORMED + """
SELECT a.node_id, a.tree_id, count(*) AS size, (max(d.depth) - a.depth + 1)::INTEGER AS height
FROM ok a JOIN ok d ON d.tree_id = a.tree_id AND starts_with(d.path, a.path)
GROUP BY a.node_id, a.tree_id, a.depth
"""

VALIDATE_TREE_ORDER_SQL = _WELL_FORMED + """,
sub AS (
  SELECT a.node_id, a.tree_id, d.key, d.path AS dpath, a.path AS apath
  FROM ok a JOIN ok d ON d.tree_id = a.tree_id AND starts_with(d.path, a.path)
),
viol AS (
  SELECT DISTINCT s.node_id, s.tree_id FROM sub s
  JOIN ok u ON u.tree_id = s.tree_id AND starts_with(u.path, s.apath)
  JOIN ok x ON x.tree_id = s.tree_id AND starts_with(x.path, u.path) AND length(x.path) > length(u.path)
  WHERE s.dpath = u.path AND (
        (substr(x.path, length(u.path) + 1, 1) = 'L' AND x.key >= u.key)
     OR (substr(x.path, length(u.path) + 1, 1) = 'R' AND x.key <= u.key))
)
SELECT s.node_id, s.tree_id, min(s.key) AS min_key, max(s.key) AS max_key,
       NOT EXISTS (SELECT 1 FROM viol v WHERE v.node_id = s.node_id AND v.tree_id = s.tree_id) AS ordered
FROM sub s GROUP BY s.node_id, s.tree_id
"""
