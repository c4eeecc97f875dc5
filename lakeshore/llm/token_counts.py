"""Token counts of documents, kept in a cache so that a text is encoded once only.

The cache is a Parquet table of (tokenizer digest, content digest, tokens).  A
run looks up the digest of every text, encodes one copy of each text that is
missing, appends those counts, and reads all counts from the cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import broadcast_tokenizer, encoder_for, tokenizer_path
from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table
from lakeshore.workspace import new_folder

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def content_digest(text: F.Column) -> F.Column:
    """SHA-256 of the normalised text: null counts as empty, and nothing else may change, as it would change tokens."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def token_counts(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes (UTF-8) and n_tokens of every row of ``docs``, in one row each.

    ``tokenizer`` is a file of the ``tokenizers`` library, ``cache`` the folder of
    the cache table, which is created if need be.  Another tokenizer file, or
    another version of it, has another digest, so its counts never mix.  A null
    text counts as empty: 0 bytes and 0 tokens.  Repeated rows are returned as
    often as they occur; other columns of ``docs`` are ignored.  Runs that
    share a cache must not overlap in time, or a text may be appended twice.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    specification, version = broadcast_tokenizer(spark, tokenizer)
    texts = docs.select(
        F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), content_digest(F.col(text_col)).alias("content")
    )
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return table.where(F.col("tokenizer") == version).select("content", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(specification.value)
        for batch in batches:
            counts = [len(encoder.encode(text)) // 4 for text in batch["_text"].to_pylist()]
            yield pa.record_batch([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    # One copy of a text leaves each task, however often the text occurs.
    distinct = texts.groupBy("content").agg(F.first("_text").alias("_text"))
    misses = distinct.join(stored(), "content", "left_anti")
    counted = misses.mapInArrow(count, "content binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    sizes = texts.select(id_col, "content", F.octet_length("_text").cast("long").alias("n_bytes"))
    return sizes.join(stored(), "content", "left").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counts = token_counts(docs, tokenizer_path("byte_bpe_50k.json"), new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
