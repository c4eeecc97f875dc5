"""Documents whose sets of word shingles are nearly the same, found by a grouped prefix join.

Shingles are put in one order for the whole corpus, rare ones first.  Two sets
that are similar enough must then share a shingle in the first few of each, the
prefix.  Documents with the same prefix and size form a group; groups that share
a prefix shingle are filtered by size and position, and only then expanded to
their members.  Bit sketches of the whole sets rule out most pairs of members, and the
whole texts of the others are compared.

A shingle that many groups share first compares each of them with one leader.
What that has linked already needs no further comparison, so a large family of
copies costs one comparison a member and not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.workers import prepare_workers
from lakeshore.operators.components import connected_components
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage

COUNTER_BITS = 20
LONG_WORD = 64  # bytes; longer words are hashed one by one
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.array([not bytes([b]).isspace() for b in range(256)])
_FIRST_LETTERS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text; words are what ASCII white space leaves."""
    text = b" " + text + b" " * 8  # eight letters can be read from anywhere
    inside = _IN_WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes, left = lengths.astype(np.uint64), np.flatnonzero(lengths <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        letters = eights[starts[left] + at] & _FIRST_LETTERS[np.minimum(lengths[left] - at, 8)]
        hashes[left] = _mixed(hashes[left] ^ letters)
        left = left[lengths[left] > at + 8]
        if not len(left):
            break
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = text[starts[i] : starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return hashes


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on all bits of ``x``; different numbers stay different."""
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * _FACTOR
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; fewer words make one run, no words none.

    A to Z are lower-cased.
    """
    hashes = word_hashes((text or "").encode("utf-8", "replace").lower())
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : k + len(runs)]) * _FACTOR
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for every shingle or so: whether an odd number of shingles falls on it."""
    width = 1 << max(6, len(shingles).bit_length())
    places = (shingles & np.uint64(width - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=width) & 1).tobytes()


def may_be_similar(left: bytes, right: bytes, sizes: int, percent: int) -> bool:
    """Whether sets with these sketches and this sum of sizes can be similar enough.

    Each shingle that only one set has changes one bit, so the sets differ in at
    least as many shingles as their sketches do in bits.  A wider sketch folds
    onto a narrower one.
    """
    narrow = min(len(left), len(right))
    x, y = (np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, narrow), axis=0) for s in (left, right))
    return int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= (100 - percent) * sizes


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """In how many documents the shingles of each of 2^20 hash buckets occur; every task sends one array, summed in levels."""
    wide = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(wide, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                texts = batch.column(0).slice(start, 500).to_pylist()
                total += np.bincount(_counter(np.concatenate([shingle_set(t, size) for t in texts])), minlength=wide)
        yield pa.record_batch([pa.array([total.astype("<u4").tobytes()])], ["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(wide, dtype="<u4")
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_py(), "<u4")
        yield pa.record_batch([pa.array([total.tobytes()])], ["counts"])

    counts = cut_lineage(docs.mapInArrow(count, "counts binary"))
    while (rows := counts.count()) > 16:
        counts = cut_lineage(counts.repartition(-(-rows // 16)).mapInArrow(add, "counts binary"))
    return sum((np.frombuffer(r[0], "<u4") for r in counts.collect()), np.zeros(wide, dtype="<u4"))


def similar_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", count_links: bool = False
) -> DataFrame:
    """``id_col``, n_shingles and component_id of every row of ``docs``, and n_links if ``count_links``.

    Two documents link when their sets of ``size``-word shingles have at least
    ``percent`` hundredths of their union in common; component_id is the
    smallest id that links lead to; n_links is the number of other rows linked directly.  Null and blank texts have no shingles and
    link with nothing, as do rows without an id.  Texts under one id count as
    linked.  Repeated rows are returned as often as they occur, and other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    counts = spark.sparkContext.broadcast(_shingle_counts(texts.select("text"), size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, starts, sketches = [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), size)
                n = len(found)
                # Rare buckets first; within a bucket by hash.
                ordered = counts.value[_counter(found)].astype(np.uint64) << np.uint64(32) | (found & np.uint64(0xFFFFFFFF))
                length = n - -(-percent * n // 100) + 1 if n else 0
                first = np.sort(np.partition(ordered, length - 1)[:length]) if n else ordered
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                sizes.append(n)
                starts.append(first.astype(np.int64))
                sketches.append(parity_sketch(found))
            columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(starts, pa.list_(pa.int64()))]
            yield pa.record_batch([*columns, pa.array(sketches, pa.binary())], ["id", "content", "n", "prefix", "sketch"])

    rows = cut_lineage(texts.mapInArrow(prefixes, f"id {id_type}, content binary, n long, prefix array<long>, sketch binary"))
    distinct = rows.where("content is not null and id is not null").groupBy("content")
    classes = cut_lineage(
        distinct.agg(F.min("id").alias("doc"), F.first("n").alias("n"), F.first("prefix").alias("prefix")).withColumn(
            "group", F.xxhash64("n", "prefix")
        )
    )
    groups = classes.groupBy("group").agg(F.min("doc").alias("head"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    # Each prefix becomes many rows, so its groups are first dealt evenly over the tasks.
    groups = cut_lineage(groups.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    heads = cut_lineage(classes.select("group", "doc").join(groups.select("group", "head"), "group").select("head", "doc"))
    tokens = groups.select("head", "n", F.posexplode("prefix").alias("at", "token"))
    leaders = tokens.groupBy("token").agg(F.count("*").alias("groups"), F.min(F.struct("at", "head", "n")).alias("leader"))
    leaders = cut_lineage(leaders.where("groups > 1").drop("groups"))
    shared = cut_lineage(tokens.join(leaders, "token"))

    def may_link(n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
        """Whether sets of these sizes whose first common shingle has these places can be similar enough."""
        least = F.ceil(percent * (n + other_n) / (100 + percent) - 1e-9)
        return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (F.least(n - at, other_n - other_at) >= least)

    def pairs(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct()

    def linked(candidates: DataFrame) -> DataFrame:
        return cut_lineage(_similar_pairs(texts, _close_sketches(rows, candidates, percent), size, percent))

    by_leader = may_link(F.col("n"), F.col("at"), F.col("leader.n"), F.col("leader.at"))
    first_pairs = cut_lineage(
        pairs(shared.where(by_leader).select("head", F.col("leader.head").alias("other")), "head", "other")
        .union(pairs(heads, "doc", "head"))
        .distinct()
    )
    first_links = linked(first_pairs)

    found = connected_components(first_links, "a", "b")
    members = cut_lineage(
        heads.join(found, F.col("doc") == F.col("node"), "left").select(
            F.col("head").alias("group"), "doc", F.coalesce("component", "doc").alias("component")
        )
    )
    whole = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = cut_lineage(shared.select("token", F.col("head").alias("group"), "n", "at").join(whole, "group"))
    x, y = placed.alias("x"), placed.alias("y")
    apart = (F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high"))
    meets = (F.col("x.token") == F.col("y.token")) & (F.col("x.group") < F.col("y.group")) & apart
    meets &= may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"))
    group_pairs = x.join(y, meets).select(F.col("x.group").alias("group"), F.col("y.group").alias("other")).distinct()
    inside = whole.where("low != high").select("group", F.col("group").alias("other"))
    others = members.select(F.col("group").alias("other"), F.col("doc").alias("other_doc"), F.col("component").alias("other_component"))
    expanded = group_pairs.union(inside).join(members, "group").join(others, "other").where("component != other_component")
    second_pairs = cut_lineage(pairs(expanded, "doc", "other_doc").join(first_pairs, ["a", "b"], "left_anti"))
    links = first_links.union(linked(second_pairs))

    components = connected_components(links, "a", "b")
    known = classes.select("content", "doc").join(components, F.col("doc") == F.col("node"), "left")
    known = known.select("content", "doc", F.coalesce("component", "doc").alias("component"))
    columns = [F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")]
    if count_links:
        copies = rows.where("id is not null").groupBy("content").agg(F.count("*").alias("copies"), F.first("n").alias("n"))
        known = cut_lineage(known.join(copies, "content"))
        links = _links_within(texts, known, size, percent)
        known = known.join(links, "doc", "left").withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        columns.append(F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"))
        known = known.drop("n", "copies", "links")
    return rows.select("id", "n", "content").join(cut_lineage(known.drop("doc")), "content", "left").select(columns)


def _links_within(texts: DataFrame, classes: DataFrame, size: int, percent: int, shingles: int = 1 << 19) -> DataFrame:
    """(doc, links): for each class of equal texts that links with others, the number of rows that it links with.

    Links never leave a component, so only the classes of one component are compared.
    They are dealt over blocks of about ``shingles`` shingles and at most about 500
    classes, and every task compares two blocks, however large the component is.
    """
    whole = classes.groupBy("component").agg(
        F.count("*").alias("classes"), F.ceil(F.greatest(F.sum("n") / shingles, F.count("*") / 500)).cast("int").alias("blocks")
    )
    whole = cut_lineage(whole.where("classes > 1"))
    mine = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int").alias("mine")
    members = cut_lineage(classes.join(whole, "component").select("component", "doc", "copies", "blocks", mine))
    known = _likely(texts, members.select(F.col("doc").alias("id")), "id").join(members, F.col("id") == F.col("doc"))
    # An id that several rows share stands for its class by one text; all texts under an id count as linked anyway.
    known = cut_lineage(known.groupBy("component", "doc", "copies", "blocks", "mine").agg(F.min("text").alias("text")))
    dealt = known.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "doc", "copies", "text")

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        sets = [shingle_set(text.as_py(), size) for text in rows["text"]]
        near, copies = similar_sets(sets, percent), rows["copies"].to_numpy()
        if low != high:  # within a block, another task compares
            near &= rows["mine"].to_numpy()[:, None] != rows["mine"].to_numpy()[None]
        return pa.table({"doc": rows["doc"], "links": near @ copies})

    id_type = classes.schema["doc"].dataType.simpleString()
    found = dealt.groupBy("component", "low", "high").applyInArrow(compare, f"doc {id_type}, links long")
    return found.groupBy("doc").agg(F.sum("links").alias("links"))


def similar_sets(sets: list[np.ndarray], percent: int, width: int = 1 << 13) -> np.ndarray:
    """Which of some shingle sets are similar enough to which others, as a square matrix."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What only one set has is in no intersection.
    shared = counts > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += (part @ part.T).astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(near, False)
    return near


def _likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose key is not in ``wanted``, by a table of at most 2^20 hash buckets.

    A join that follows then shuffles few rows; the table's size is bounded, so it goes to every executor.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(1 << 20)).cast("int").alias("bucket")
    return rows.select("*", bucket).join(F.broadcast(wanted.select(bucket).distinct()), "bucket", "left_semi").drop("bucket")


def _close_sketches(rows: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (a, b) that their sketches do not rule out; few texts then need comparing."""
    known = rows.where("content is not null").select("id", "n", "sketch")
    both = candidates.join(known.select(F.col("id").alias("a"), F.col("n").alias("m"), F.col("sketch").alias("left")), "a")
    both = both.join(known.select(F.col("id").alias("b"), "n", F.col("sketch").alias("right")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("left", "right", "sizes"))
            near = [may_be_similar(*pair, percent) for pair in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    id_type = candidates.schema["a"].dataType.simpleString()
    near = both.select("a", "b", "left", "right", (F.col("m") + F.col("n")).alias("sizes")).mapInArrow(compare, f"a {id_type}, b {id_type}")
    return cut_lineage(near.distinct())


def _similar_pairs(texts: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) whose texts are similar enough."""
    needed = cut_lineage(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    known = cut_lineage(_likely(texts, needed, "id").join(needed, "id", "left_semi"))
    both = candidates.join(known.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
    both = both.join(known.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(64)(shingle_set)  # a leader is compared many times
        for batch in batches:
            near = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = shingles(left.as_py(), size), shingles(right.as_py(), size)
                common = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    id_type = candidates.schema["a"].dataType.simpleString()
    return both.select("a", "b", "left", "right").mapInArrow(compare, f"a {id_type}, b {id_type}")


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90, count_links=True)
