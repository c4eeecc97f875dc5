"""Operators on texts against brute-force versions, the tokenizers library and exact round trips; all texts are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshore.llm import bpe, grammar, packing, quality_rules, similar_documents, token_counts, token_files
from lakeshore.llm.tokens import WordEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, n_tokens string, ids string"
ODD_TEXTS = [
    None, "", "   ", "one", "a\x1cb \x85 c\xa0d", "It's DONE, isn't it?!! ... 12.5%", "<|endoftext|>x <|endoftext|>, y",
    "É́cole ΟΔΟΣ İx 日本語 ﬁn", "word " * 3000, "z" * 4000, "tab\t\tand\r\n\nlines \n", "EVDEKİ. EVDEKİ! x\u0307. İ", "same text twice", "same text twice",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(ODD_TEXTS)], SCHEMA)


def library_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS], tokenizer


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_whole_texts(name):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), limit=5)
    expected, _ = library_ids(name)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in ODD_TEXTS] == expected


def test_pairs_merge_as_the_library_does_and_decode_again(docs):
    expected, tokenizer = library_ids("byte_bpe_50k.json")
    rows = bpe.round_trip_digests(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = expected[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_come_from_the_cache_on_a_second_run(spark, docs, tmp_path):
    expected, _ = library_ids("byte_bpe_50k.json")
    cache, tokenizer = str(tmp_path / "cache"), tokenizer_path("byte_bpe_50k.json")
    for _ in range(2):
        rows = token_counts.token_counts(docs, tokenizer, cache).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: len(ids) for i, ids in enumerate(expected)}
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD_TEXTS})
    assert token_counts.token_counts(docs.limit(0), tokenizer, cache).count() == 0


def test_token_files_hold_every_id_in_order(spark, docs, tmp_path):
    expected, _ = library_ids("word_bpe_49k.json")
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2, shard_tokens=50)
    start = 0
    for row, ids in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), expected):
        whole = [*ids, 2]
        assert (row.start, row.n_tokens) == (start, len(whole))
        assert np.frombuffer(row.ids, "<u4").tolist() == whole
        start += len(whole)
    for shard in (r.asDict() for r in spark.read.parquet(path).collect()):
        for n, doc in enumerate(shard["doc_ids"]):
            whole = [*expected[doc], 2]
            for begin in {0, len(whole) // 2, len(whole) - 1}:
                assert token_files.read_token_range(shard, n, begin, 3).tolist() == whole[begin : begin + 3]


def test_grammar_restores_any_sequence():
    rng = np.random.default_rng(3)
    for ids in ([], [7], [5] * 1000, rng.integers(0, 6, 5000), rng.integers(0, 70_000, 300)):
        ids = np.array(ids, dtype=np.uint32)
        found = grammar.compress(ids, keep=2, least=2)
        lengths = grammar.expansion_lengths(found.rules, found.first)
        assert (grammar.expand(found.symbols, found.alphabet, found.rules, lengths) == ids).all() and len(found.symbols) <= len(ids)
        assert 2 not in found.alphabet[found.rules[found.rules < found.first]]


def test_grammar_leaves_no_frequent_pair():
    ids = np.random.default_rng(4).integers(0, 40, 20_000).astype(np.uint32)
    symbols = grammar.compress(ids, keep=2).symbols.tolist()
    pairs = Counter(zip(symbols, symbols[1:]))
    assert len(symbols) < len(ids) / 1.5 and max(pairs.values()) < 20


def test_packing_cuts_without_gaps(docs):
    expected, _ = library_ids("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, length=64).collect()
    found = {i: [] for i in range(len(ODD_TEXTS))}
    for piece in sorted(pieces, key=lambda p: p.start):
        assert piece.start == len(found[piece.doc_id]) and piece.doc_tokens == len(expected[piece.doc_id]) + 1
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert found == {i: [*ids, 1] for i, ids in enumerate(expected)}
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0


def test_text_measures_match_a_plain_count(spark):
    draw = random.Random(5)
    texts = [*ODD_TEXTS, "a b c d e a b c d e", "a a a a a a a", "x\nx\n\ny\nx"]
    texts += [" ".join(draw.choices(["ab", "c#", "d|", "\n", "é"], k=draw.randint(1, 60))) for _ in range(40)]

    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    rows = quality_rules.apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in rows if r.base_failed)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, size, percent):
    draw = random.Random(11)
    base = [[draw.choice("abcdefghijklmnop") + str(draw.randint(0, 60)) for _ in range(70)] for _ in range(6)]
    texts = [None, "", " \n", "Two words", "two WORDS", "other words"]
    for words in base:
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(words)
            for at in draw.sample(range(len(copy)), changes):
                copy[at] = f"new{draw.randint(0, 999)}"
            texts.append(" ".join(copy))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    near = [[i != j and bool(x and y) and 100 * len(x & y) >= percent * len(x | y) for j, y in enumerate(sets)] for i, x in enumerate(sets)]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min([component[i], *(component[j] for j, linked in enumerate(row) if linked)]) for i, row in enumerate(near)]
    rows = similar_documents.similar_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=size, percent=percent, count_links=True
    ).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == {
        i: (len(s), component[i], sum(near[i])) for i, s in enumerate(sets)
    }
    assert len(set(component)) < len(texts)


def test_large_components_are_compared_in_blocks(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join([*words[i : i + 60], *draw.choices(words, k=i % 3)]) for i in range(20)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    classes = spark.createDataFrame([(1, i, 2, 60) for i in range(20)], "component long, doc long, copies long, n long")
    found = {r.doc: r.links for r in similar_documents._links_within(docs, classes, 3, 80, shingles=200).collect()}
    near = similar_documents.similar_sets([similar_documents.shingle_set(t, 3) for t in texts[:20]], 80, width=7)
    assert found == dict(enumerate((2 * near.sum(axis=1)).tolist())) and near.any() and not near.all()


def test_sketches_rule_out_no_similar_sets():
    draw = np.random.default_rng(5)
    for size in (1, 2, 31, 64, 700):
        first = draw.integers(0, 2**63, size, dtype=np.uint64)
        for added in range(0, size // 3 + 1, max(1, size // 20)):
            second = np.concatenate([first, draw.integers(0, 2**63, added, dtype=np.uint64)])
            if 100 * size >= 80 * (size + added):
                sketches = [similar_documents.parity_sketch(s) for s in (first, second)]
                assert similar_documents.may_be_similar(*sketches, 2 * size + added, 80)
    others = [similar_documents.parity_sketch(draw.integers(0, 2**63, 300, dtype=np.uint64)) for _ in range(2)]
    assert not similar_documents.may_be_similar(*others, 600, 80)
