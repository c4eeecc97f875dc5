"""Encoding texts with a tokenizer file, one distinct word at a time.

A corpus repeats its words far more often than it invents them, so the ids of
each word are kept and a text is encoded by joining the ids of its words.  The
ids are those the ``tokenizers`` library gives for the whole text: a text is cut
only where the tokenizer itself always cuts, at the start of white space.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from struct import pack
from unicodedata import is_normalized

from pyspark.sql import SparkSession

from lakeshore.llm.kept import kept

#: White space as tokenizer patterns understand it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SPACED_WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
#: str.split() also cuts at these, the tokenizers do not.
_SEPARATORS = re.compile("[\\x1c-\\x1f]").search


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """The printable letter that byte-level tokenizers write for each byte: itself, or the next one from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
SPACE_LETTER = chr(BYTE_LETTERS[32])


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


#: Punctuation after a word; special tokens end with the > that is left out.
ENDINGS = "!\"#$%&'()*+,-./:;<=?@[\\]^_`{|}~"


class Words(dict):
    """Ids of each word, as little-endian unsigned 32-bit integers; filled on first use."""

    def __init__(self, encode, encode_letters, folds_case: bool, limit: int, longest: int = 64):
        super().__init__()
        self._encode, self._encode_letters, self._folds_case = encode, encode_letters, folds_case
        self._limit, self._longest = limit, longest

    def __missing__(self, word: str) -> bytes:
        if len(word) > self._longest:
            return self._encode(word)
        stem = word.rstrip(ENDINGS)
        if stem != word and stem[-1:].isalpha() and stem[-1].lower()[-1].isalpha():
            # Letters and punctuation never share a token; the dot that a lower-cased \u0130 ends with is no letter.
            ids = self[stem] + self[word[len(stem) :]]
        elif self._folds_case and word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif word.isalpha() or word[0] == " " and word[1:].isalpha():
            ids = self._encode_letters(word)
        else:
            ids = self._encode(word)
        if len(self) >= self._limit:
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes whole texts as the ``tokenizers`` library does, without begin or end tokens.

    ``limit`` bounds the words kept at a time; beyond it the memory starts afresh.
    A tokenizer whose cuts are not known here encodes each text in one piece.
    """

    def __init__(self, specification: str, limit: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(specification)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._cuts = _cuts(json.loads(specification))
        self._words = Words(self._whole, self._letters, self._cuts == "dropped", limit)
        self._merge = self._tokenizer.model.tokenize

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters, with at most one space before it: it goes to the merges in one piece."""
        if word.isascii():
            word = word.replace(" ", SPACE_LETTER)
        else:
            if self._cuts == "dropped":
                if not is_normalized("NFC", word) or "\u03a3" in word or not (word := word.lower()).isalpha():
                    return self._whole(word)
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return _packed([token.id for token in self._merge(word)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers (null: none)."""
        if not text:
            return b""
        if self._cuts == "dropped" and not _SEPARATORS(text):
            return b"".join(map(self._words.__getitem__, text.split()))
        if self._cuts == "kept":
            return b"".join(map(self._words.__getitem__, _SPACED_WORDS(text)))
        return self._whole(text)


def _cuts(specification: dict) -> str | None:
    """How a tokenizer treats white space: ``dropped``, ``kept`` before the next word, or None if unknown."""
    plain = all(
        not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) and not re.search(r"\s", t["content"])
        for t in specification["added_tokens"]
    )
    before, steps = specification["pre_tokenizer"] or {}, specification["normalizer"]
    if not plain or specification["post_processor"]:
        return None
    if steps is None and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]:
        return "kept"
    parts = before.get("pretokenizers", [])
    kinds = [s["type"] for s in (steps or {}).get("normalizers", [])]
    if kinds == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in parts] == ["Split", "ByteLevel"]:
        if parts[0]["behavior"] == "Removed" and parts[0]["invert"] and not parts[1]["add_prefix_space"]:
            return "dropped"
    return None


def encoder_for(specification: str, limit: int = 1_400_000) -> WordEncoder:
    """The encoder of this worker process for a tokenizer, with the ids of up to ``limit`` words; kept between tasks."""
    return kept(("words", hash(specification), limit), lambda: WordEncoder(specification, limit))


def broadcast_tokenizer(spark: SparkSession, path: str):
    """Send a tokenizer file (a few MB, whatever the corpus) to the executors; returns it and its digest."""
    with open(path, encoding="utf-8") as f:
        specification = f.read()
    return spark.sparkContext.broadcast(specification), hashlib.sha256(specification.encode()).hexdigest()
