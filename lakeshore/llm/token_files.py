"""Token ids of a corpus as compressed shards that can be read from any place.

A file set is a Parquet table with one row per shard.  A shard holds the ids of
some documents in ascending id order, compressed by a grammar of frequent pairs
(see ``grammar``):

- part, shard: place of the shard; shards in this order hold all documents in order
- start, n_tokens: ids before the shard in its part, and in it
- doc_ids: the documents' keys; doc_tokens, doc_symbols: their ids and symbols
- alphabet: the different ids of the shard, 32 bits each; the first symbols stand for them
- rules, rule_tokens: two symbols for each following symbol, and how many ids it stands for
- symbols: the documents.  Symbols take 16 bits, or 32 where 16 are too few (``width`` bytes)
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import grammar
from lakeshore.llm.packing import part_offsets
from lakeshore.llm.tokens import broadcast_tokenizer, encoder_for, tokenizer_path
from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table
from lakeshore.workspace import new_folder

SHARD_FIELDS = (
    "part int, shard int, start long, n_tokens long, doc_tokens array<long>, doc_symbols array<long>, "
    "symbols binary, width int, alphabet binary, rules binary, rule_tokens binary"
)
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to a new folder ``path`` in ascending ``id_col`` order.

    A shard is closed once it holds ``shard_tokens`` ids; a longer document has
    one to itself.  A null text is empty.  Null keys come first, and rows that
    repeat a key stay, next to each other in no set order.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    specification, _ = broadcast_tokenizer(spark, tokenizer)
    end = pack("<I", end_id)
    key_type = docs.schema[id_col].dataType.simpleString()
    names = [f.split()[0] for f in SHARD_FIELDS.split(", ")]
    types = [_ARROW[f.split()[1]] for f in SHARD_FIELDS.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(specification.value), TaskContext.get().partitionId()
        keys, texts, size, start, shard = [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            row = {"part": part, "shard": shard, "start": start, "n_tokens": size // 4} | compressed_shard(texts, end_id)
            doc_ids = pa.array([keys], pa.list_(key_arrow))
            return pa.record_batch([doc_ids, *(pa.array([row[n]], t) for n, t in zip(names, types))], ["doc_ids", *names])

        for batch in batches:
            key_arrow = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(encoder.encode(text.as_py()) + end)
                keys.append(key)
                size += len(texts[-1])
                if size >= 4 * shard_tokens:
                    yield closed()
                    keys, texts, start, size, shard = [], [], start + size // 4, 0, shard + 1
        if texts:
            yield closed()

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(write, f"doc_ids array<{key_type}>, {SHARD_FIELDS}").write.parquet(path)


def compressed_shard(texts: list[bytes], end_id: int) -> dict:
    """The grammar, symbols and document lengths of packed ids that each end with ``end_id``."""
    found = grammar.compress(np.frombuffer(b"".join(texts), "<u4"), keep=end_id)
    width = 2 if found.first + len(found.rules) <= 1 << 16 else 4
    lengths = grammar.expansion_lengths(found.rules, found.first)
    spelled = np.concatenate([np.ones(found.first, dtype=np.int64), lengths])[found.symbols]
    # A document may hold the end id itself, so its last symbol is found by position.
    sizes = np.array([len(t) // 4 for t in texts], dtype=np.int64)
    ends = np.searchsorted(np.cumsum(spelled), np.cumsum(sizes)) + 1
    return {
        "doc_tokens": sizes,
        "doc_symbols": np.diff(ends, prepend=0),
        "symbols": found.symbols.astype(f"<u{width}").tobytes(),
        "width": width,
        "alphabet": found.alphabet.astype("<u4").tobytes(),
        "rules": found.rules.astype(f"<u{width}").tobytes(),
        "rule_tokens": lengths.astype("<u4").tobytes(),
    }


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, start (ids of all documents before it), n_tokens and ids (packed 32-bit) of every document written."""
    prepare_workers(spark)
    shards = spark.read.parquet(path)
    offsets = part_offsets(shards, "part", "n_tokens")
    key_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    columns = ["doc_ids", "part", "start", "doc_tokens", "symbols", "width", "alphabet", "rules", "rule_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                keys = row.column(0).flatten()
                shard = {name: row.column(name).to_pylist()[0] for name in columns[1:]}
                ids = _spelled(shard, np.frombuffer(shard["symbols"], f"<u{shard['width']}"))
                sizes = np.array(shard["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(sizes)
                packed = [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                starts = offsets[shard["part"]] + shard["start"] + ends - sizes
                yield pa.record_batch(
                    [keys, pa.array(starts), pa.array(sizes), pa.array(packed, pa.binary())], [id_col, "start", "n_tokens", "ids"]
                )

    return shards.select(columns).mapInArrow(read, f"`{id_col}` {key_type}, start long, n_tokens long, ids binary")


def _spelled(shard: dict, symbols: np.ndarray) -> np.ndarray:
    """The ids that some symbols of a shard stand for."""
    rules = np.frombuffer(shard["rules"], f"<u{shard['width']}").reshape(-1, 2)
    return grammar.expand(symbols, np.frombuffer(shard["alphabet"], "<u4"), rules, np.frombuffer(shard["rule_tokens"], "<u4")).astype("<u4")


def read_token_range(shard: dict, document: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a shard's n-th document, expanding only the symbols that hold them."""
    width, first = shard["width"], len(shard["alphabet"]) // 4
    lengths = np.concatenate([np.ones(first, dtype=np.int64), np.frombuffer(shard["rule_tokens"], "<u4")])
    before = sum(shard["doc_symbols"][:document])
    symbols = np.frombuffer(shard["symbols"], f"<u{width}", shard["doc_symbols"][document], before * width)
    stop = min(start + count, shard["doc_tokens"][document])
    ends = np.cumsum(lengths[symbols])
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    return _spelled(shard, symbols[low:high])[start - skipped : max(start, stop) - skipped]


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as token files, and read back each document's place, length and checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
