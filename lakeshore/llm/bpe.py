"""Byte-level BPE encoding and decoding from a tokenizer file's merges.

A word is held as contiguous arrays: the id of each part and the rank of the
merge with its right neighbour.  The lowest rank is looked up by a scan, the
boundary between its two parts is deleted, and the ranks beside it are renewed.
Scanning suits short words; long ones find the lowest rank in a heap instead.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.kept import kept
from lakeshore.llm.tokens import BYTE_LETTERS, ENDINGS, SPACE, broadcast_tokenizer, tokenizer_path
from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table

NEVER = 1 << 40
_CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
#: The split pattern of the byte-level vocabulary files.
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
).findall


class BytePairCodec(dict):
    """Encodes and decodes with the vocabulary, merges and special tokens of a byte-level BPE file.

    The dictionary keeps the packed ids of chunks (white space and what follows
    it); at ``limit`` chunks it starts afresh.
    """

    def __init__(self, specification: str, limit: int = 600_000, scan_up_to: int = 64):
        super().__init__()
        parsed = json.loads(specification)
        letter_bytes = {chr(letter): bytes([b]) for b, letter in BYTE_LETTERS.items()}
        vocabulary = parsed["model"]["vocab"]
        self._single = [vocabulary[chr(BYTE_LETTERS[b])] for b in range(256)]
        self._merges: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(parsed["model"]["merges"]):
            self._merges[vocabulary[left] << 32 | vocabulary[right]] = (rank, vocabulary[left + right])
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._bytes = {i: b"".join(letter_bytes[c] for c in token) for token, i in vocabulary.items()}
        self._bytes |= {i: token.encode() for token, i in self._special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split if self._special else None
        self._limit, self._scan_up_to = limit, scan_up_to

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word of the split pattern."""
        ids = [self._single[b] for b in word]
        if len(ids) > self._scan_up_to:
            return self._merge_long(ids)
        known, never = self._merges.get, (NEVER, -1)
        pairs = [known(a << 32 | b, never) for a, b in zip(ids, ids[1:])]
        while pairs:
            best = min(pairs)
            if best is never:
                break
            at = pairs.index(best)
            ids[at : at + 2] = [best[1]]
            del pairs[at]
            if at:
                pairs[at - 1] = known(ids[at - 1] << 32 | best[1], never)
            if at < len(pairs):
                pairs[at] = known(best[1] << 32 | ids[at + 1], never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges with a heap of ranks and linked parts, in n log n steps."""
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                left, right = ids[at], ids[after[at]]
                if (found := self._merges.get(left << 32 | right)) is not None:
                    heapq.heappush(heap, (found[0], at, found[1], left, right))

        for i in range(len(ids)):
            offer(i)
        while heap:
            _, at, merged, left, right = heapq.heappop(heap)
            gone = after[at]
            if ids[at] != left or gone < 0 or ids[gone] != right:
                continue  # one of the two parts has changed meanwhile
            ids[at], ids[gone], after[at] = merged, -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(ENDINGS)
        if stem != chunk and stem[-1:].isalpha():
            ids = self[stem] + self[chunk[len(stem) :]]  # letters and punctuation are always apart
        else:
            parts = [i for word in _WORDS(chunk) for i in self.merge(word.encode())]
            ids = pack(f"<{len(parts)}I", *parts)
        if len(chunk) <= 64:
            if len(self) >= self._limit:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers (null: none)."""
        out = []
        for piece in self._cut(text or "") if self._cut else [text or ""]:
            special = self._special.get(piece)
            out += map(self.__getitem__, _CHUNKS(piece)) if special is None else [pack("<I", special)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def codec_for(specification: str) -> BytePairCodec:
    """The codec of this worker process; kept between tasks."""
    return kept(("pairs", hash(specification)), lambda: BytePairCodec(specification))


def encode_column(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (little-endian unsigned 32-bit token ids) of every row; a null text has no ids.

    Special strings inside a text become their special tokens.  Every row gives
    one row, repeated ones too; other columns are ignored.
    """
    return _mapped(docs, tokenizer, id_col, text_col, "ids binary", lambda codec, text: (codec.encode(text),))


def decode_column(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and ``text`` of every row of packed ids; null ids give an empty text."""
    return _mapped(encoded, tokenizer, id_col, ids_col, "text string", lambda codec, ids: (codec.decode(ids or b""),))


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and keep only the token count and SHA-256 of the ids and of the decoded text."""

    def digests(codec: BytePairCodec, text: str | None) -> tuple[int, str, str]:
        ids = codec.encode(text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()

    return _mapped(docs, tokenizer, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _mapped(df: DataFrame, tokenizer: str, id_col: str, value_col: str, result: str, apply) -> DataFrame:
    spark = df.sparkSession
    prepare_workers(spark)
    specification, _ = broadcast_tokenizer(spark, tokenizer)
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in result.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(specification.value)
        for batch in batches:
            rows = [apply(codec, value.as_py()) for value in batch.column(1)]
            columns = list(zip(*rows)) or [[]] * len(fields)
            arrays = [pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)]
            yield pa.record_batch([batch.column(0), *arrays], [id_col, *(name for name, _ in fields)])

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, value_col).mapInArrow(run, f"`{id_col}` {id_type}, {result}")


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests to compare with another encoder's."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
