import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import hierarchy as h
from lakeshore.operators import keyed

# A small tree in which the key 30 occurs twice.
DOC = "[[null,12,[20,25,null]],30,[30,50,null]]"


def _nodes_from_doc(spark, docs):
    """Node rows (tree_id, node_id, parent_id, side, key) built from nested documents."""
    flat = h.flatten_trees(spark.createDataFrame(docs, "tree_id long, doc string"), "tree_id", "doc").collect()
    ids = {(r.tree_id, r.path): i for i, r in enumerate(flat)}
    rows = []
    for r in flat:
        parent = ids.get((r.tree_id, r.path[:-1])) if r.path else None
        side = None if not r.path else ("left" if r.path[-1] == "L" else "right")
        rows.append((r.tree_id, ids[(r.tree_id, r.path)], parent, side, r.key))
    return spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, side string, key long")


def _walk(pos, col):
    return [r.key for r in sorted(pos, key=lambda r: r[col])]


def test_fixture_tree_walks_and_summary(spark):
    nodes = _nodes_from_doc(spark, [(1, DOC), (2, "[null,5,[0,7,null]]")])
    paths = h.tree_paths(nodes)
    pos = [r for r in h.traversal_positions(paths).collect() if r.tree_id == 1]
    assert _walk(pos, "in_pos") == [12, 20, 25, 30, 30, 50]
    assert _walk(pos, "pre_pos") == [30, 12, 25, 20, 50, 30]
    assert _walk(pos, "post_pos") == [20, 25, 12, 30, 50, 30]
    sizes = {r.tree_id: (r.height, r.nodes) for r in h.tree_sizes(paths).collect()}
    assert sizes[1] == (4, 6)
    summary = {(r.tree_id, r.depth): r for r in h.subtree_summary(paths).collect()}
    root1, root2 = summary[(1, 0)], summary[(2, 0)]
    assert (root1.size, root1.height, root1.min_key, root1.max_key, root1.ordered) == (6, 4, 12, 50, False)
    assert (root2.size, root2.min_key, root2.max_key, root2.ordered) == (3, 0, 7, False)


def test_subtree_order_flags(spark):
    nodes = _nodes_from_doc(spark, [(1, "[[1,2,3],4,[5,6,[null,7,7]]]")])
    s = {r.path: r.ordered for r in h.subtree_summary(h.tree_paths(nodes)).join(h.tree_paths(nodes).select("node_id", "path"), "node_id").collect()}
    assert s[""] is False and s["L"] is True and s["R"] is False and s["RR"] is False and s["RRR"] is True


def test_malformed_trees_are_left_out(spark):
    rows = [
        (1, 1, None, None, 5), (1, 2, 1, "left", 3),                     # good
        (2, 1, None, None, 5), (2, 2, None, None, 6),                     # two roots
        (3, 1, None, None, 5), (3, 2, 3, "left", 1), (3, 3, 2, "right", 2),  # cycle cut off from the root
        (4, 1, None, None, 5), (4, 2, 1, "left", 1), (4, 3, 1, "left", 2),   # two left children
        (5, 1, None, None, 5), (5, 2, 1, "left", 1), (5, 2, 1, "right", 1),  # node listed twice
        (6, 1, None, None, 5), (6, 2, 9, "left", 1),                      # missing parent
        (7, 1, None, None, 5), (7, 2, 1, "middle", 1),                    # bad side
    ]
    nodes = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, side string, key long")
    got = sorted((r.tree_id, r.node_id, r.depth, r.path) for r in h.tree_paths(nodes).collect())
    assert got == [(1, 1, 0, ""), (1, 2, 1, "L")]


def test_deep_chain_needs_few_rounds(spark):
    n = 120
    rows = [(1, i, i - 1 if i else None, "right" if i else None, i) for i in range(n)]
    nodes = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, side string, key long")
    paths = {r.node_id: (r.depth, r.path) for r in h.tree_paths(nodes).collect()}
    assert paths[n - 1] == (n - 1, "R" * (n - 1))
    summary = {r.node_id: (r.size, r.height, r.ordered) for r in h.subtree_summary(h.tree_paths(nodes)).collect()}
    assert summary[0] == (n, n, True) and summary[n - 1] == (1, 1, True)


def test_nest_then_flatten_round_trip(spark):
    docs = [(1, DOC), (2, "[null,5,[0,7,null]]"), (3, "42")]
    nodes = _nodes_from_doc(spark, docs)
    nested = {r.tree_id: r.doc for r in h.nest_trees(h.tree_paths(nodes)).collect()}
    assert nested == {1: DOC, 2: "[null,5,[0,7,null]]", 3: "42"}


def test_parse_tree_doc():
    assert h.parse_tree_doc("null") == []
    assert h.parse_tree_doc("[1,2") is None
    assert h.parse_tree_doc("[1,2.5,3]") is None
    assert h.parse_tree_doc("[true,2,3]") is None
    assert sorted(h.parse_tree_doc("[1,2,null]")) == [("", 0, 2), ("L", 1, 1)]


def test_doc_summary(spark):
    docs = spark.createDataFrame([(1, "[null,5,[0,7,null]]"), (2, "[[1,2,3],4,5]"), (3, "[1,2"), (4, "null")], "tree_id long, doc string")
    flat = h.flatten_trees(docs, "tree_id", "doc")
    got = {r.tree_id: tuple(r)[1:] for r in h.doc_summary(flat, "tree_id").collect()}
    assert got == {1: (3, 3, 0, 7, False), 2: (5, 3, 1, 5, True)}


# Made-up account records for the keyed operators.
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def users(spark):
    rows = [("ana", "Ana", "ana@x.test", T0), ("bo", "Bo", None, T0), ("bo", "Bo2", "b@x.test", T0 + dt.timedelta(1)), ("cy", "Cy", "c@x.test", T0)]
    return spark.createDataFrame(rows, "username string, name string, email string, created_at timestamp")


def test_find_and_update(spark, users):
    probes = spark.createDataFrame([("bo",), ("zed",)], "username string")
    got = {r.username: (r.found, r.name) for r in keyed.find_by_key(users, probes, "username", ["created_at", "email", "name"], ["name", "email"]).collect()}
    assert got == {"bo": (True, "Bo"), "zed": (False, None)}
    latest = spark.createDataFrame([("bo", "Bob", None), ("zed", "Z", "z@x.test")], "username string, name string, email string")
    upd = keyed.update_by_key(users, latest, "username", ["name", "email"]).collect()
    assert sorted((r.username, r.name, r.email, r.updated) for r in upd) == [
        ("ana", "Ana", "ana@x.test", False), ("bo", "Bob", None, True), ("bo", "Bob", None, True), ("cy", "Cy", "c@x.test", False)
    ]


def test_sort_rows_positions(spark, users):
    got = [(r.pos, r.username) for r in keyed.sort_rows(users, ["username", "created_at"]).orderBy("pos").collect()]
    assert got == [(0, "ana"), (1, "bo"), (2, "bo"), (3, "cy")]


def test_duplicate_keys(spark):
    df = spark.createDataFrame([("Ann",), ("ann ",), ("ANN",), ("bob",)], "username string")
    got = [(r.norm, r.rows, r.variants) for r in keyed.duplicate_keys(df, "username").collect()]
    assert got == [("ann", 3, 3)]


def test_majority(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, None)], "g long, v string")
    got = {r.g: (r.has_majority, r.value) for r in keyed.majority(df, ["g"], "v").collect()}
    assert got == {1: (True, "a"), 2: (False, None)}


def _summaries(tree):
    """(size, height, keys in order) of every subtree, the whole one last."""
    if tree is None:
        return []
    left, key, right = tree if isinstance(tree, list) else (None, tree, None)
    below = [_summaries(left), _summaries(right)]
    ends = [part[-1] if part else (0, 0, []) for part in below]
    whole = (1 + ends[0][0] + ends[1][0], 1 + max(ends[0][1], ends[1][1]), [*ends[0][2], key, *ends[1][2]])
    return [*below[0], *below[1], whole]


def test_subtree_summary_matches_a_plain_walk(spark):
    docs = [DOC, "[null,5,[0,7,null]]", "[[1,2,3],4,[5,6,[null,7,7]]]", "9"]
    nodes = _nodes_from_doc(spark, list(enumerate(docs)))
    paths = h.tree_paths(nodes)
    got = sorted(tuple(r) for r in h.subtree_summary(paths).select("tree_id", "size", "height", "min_key", "max_key", "ordered").collect())
    want = sorted(
        (i, size, height, min(keys), max(keys), all(a < b for a, b in zip(keys, keys[1:])))
        for i, doc in enumerate(docs) for size, height, keys in _summaries(json.loads(doc))
    )
    assert got == want and len(got) == 6 + 3 + 8 + 1


def test_deep_tree_doc_keeps_every_node():
    depth = 12_000
    rows = h.parse_tree_doc("[" * depth + "null" + ",1,null]" * depth)
    assert len(rows) == depth and max(r[1] for r in rows) == depth - 1


def test_tree_docs_of_other_shapes_are_invalid():
    for text in ("", " ", "[]", "[1,2]", "[1,2,3,4]", "[1,null,2]", "[1,[1,2,3],2]", "1 2", "01", "1e3", "[1,2,3]]", "9223372036854775808", "[1 2,3]", ",", "nullnull"):
        assert h.parse_tree_doc(text) is None
    assert h.parse_tree_doc(" [ null , -3 , null ]\n") == [("", 0, -3)]
