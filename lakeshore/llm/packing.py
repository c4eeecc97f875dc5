"""Packing documents into training sequences by concatenating and cutting.

The token ids of all documents form one long line, cut every ``length`` tokens.
The first pass encodes each partition and notes how many tokens come before a
document in its partition; the totals of the partitions, summed in order, give
each partition's place in the line; the second pass cuts every document at the
sequence boundaries.  Only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import broadcast_tokenizer, encoder_for, tokenizer_path
from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage


def part_offsets(parts: DataFrame, part_col: str, size_col: str) -> dict[int, int]:
    """Sum of ``size_col`` over all lower parts, for each part: one number for each partition that wrote rows."""
    totals = sorted((r[0], r[1]) for r in parts.groupBy(part_col).agg(F.sum(size_col)).collect())
    return dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_kept: int = 1_400_000,
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    One row per piece: ``id_col``; start, the tokens of its document before it;
    length; ids, as little-endian unsigned 32-bit integers; doc_tokens; and
    sequence_id and offset, its place.  Every document ends with ``end_id``, so
    an empty or null text is one token long.  Repeated rows are packed as often
    as they occur, null ids are kept, and other columns are ignored.

    Each worker keeps the ids of up to ``words_kept`` words; fewer take less
    memory and more time, and give the same result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    specification, _ = broadcast_tokenizer(spark, tokenizer)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = encoder_for(specification.value, words_kept), TaskContext.get().partitionId(), 0
        width = "<u2" if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            before = done + np.cumsum(sizes) - sizes
            done += int(sizes.sum())
            stored = pa.array([np.frombuffer(x, "<u4").astype(width).tobytes() for x in ids], pa.binary())
            parts = pa.array(np.full(len(ids), part, dtype=np.int32))
            yield pa.record_batch(
                [batch.column(0), parts, pa.array(before), pa.array(sizes), stored], [id_col, "part", "before", "size", "stored"]
            )

    encoded = cut_lineage(
        docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, part int, before long, size long, stored binary")
    )
    offsets = part_offsets(encoded, "part", "size")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column(1).to_numpy()
            base = np.array([offsets[p] for p in parts.tolist()], dtype=np.int64)
            first, sizes = base + batch.column(2).to_numpy(), batch.column(3).to_numpy()
            pieces = (first + sizes - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(first)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // length + nth
            begin = np.maximum(sequence * length, first[row])
            stop = np.minimum((sequence + 1) * length, first[row] + sizes[row])
            start = begin - first[row]
            stored = batch.column(4).to_pylist()
            width = [len(x) // n for x, n in zip(stored, sizes.tolist())]
            ids = [
                np.frombuffer(stored[r], f"<u{width[r]}", n, s * width[r]).astype("<u4").tobytes()
                for r, s, n in zip(row.tolist(), start.tolist(), (stop - begin).tolist())
            ]
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(row)), pa.array(start), pa.array(stop - begin), pa.array(ids, pa.binary()),
                    pa.array(sizes[row]), pa.array(sequence), pa.array(begin - sequence * length),
                ],
                [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return encoded.mapInArrow(
        cut,
        f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
