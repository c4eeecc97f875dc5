"""Vectors against brute force, and classifiers by their accuracy on held-out texts; all texts and vectors are made up."""

import random

import numpy as np
import pytest

from lakeshore.llm import embedding_duplicates, language_id, line_quality, toxicity

SYLLABLES = {"north": ["ka", "rit", "so", "nel", "um"], "south": ["zhe", "wop", "aq", "jii", "lox"]}


def words(draw, language, count):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(count))


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.2)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicates(frame, block=8).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    component = np.arange(len(unit))
    for _ in unit:
        component = np.array([component[row].min() for row in near])
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(unit))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(unit))] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(unit), len(rows)))


@pytest.mark.parametrize("hashes", [3, 4])
def test_near_vectors_meet_whatever_the_hashes(spark, hashes):
    rng = np.random.default_rng(5)
    left, turn = rng.normal(size=(2, 500, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    turn -= (left * turn).sum(axis=1, keepdims=True) * left
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    right = 0.901 * left + (1 - 0.901**2) ** 0.5 * turn
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([left, right]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embedding_duplicates.near_duplicates(frame, hashes=hashes).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (1, i % 500) for i in range(1000)}


def test_rare_meetings_take_fewer_hashes():
    assert embedding_duplicates.table_plan(64, 10**5, 0.9, 1e-5)[0] == 3
    assert embedding_duplicates.table_plan(64, 10**5, 0.1, 1e-5) == (0, 1)


def test_languages_of_unseen_texts(spark):
    draw = random.Random(1)
    known = [(i, words(draw, lang, 80), lang) for i, lang in enumerate(["north", "south"] * 40)]
    model = language_id.fit_languages(docs := spark.createDataFrame(known, "doc_id long, text string, lang string"), docs)
    texts = [words(draw, lang, 30) for lang in ("north", "south") * 5] + [None, "", "12 ½ ² ① Ⅷ !!", "bcdfg hjkmp qrtvx " * 9]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang_pred int")
    found = {r.doc_id: r for r in language_id.identify_languages(frame, model).collect()}
    assert [found[i].lang_pred for i in range(13)] == ["north", "south"] * 5 + ["und"] * 3
    assert [found[i].lang_accepted for i in range(14)] == [True] * 10 + [False] * 4
    with pytest.raises(ValueError):
        language_id.fit_languages(docs.limit(0), docs.limit(0))


def test_letter_chances_match_the_kneser_ney_formula():
    counts = {"ab": 3, "abb": 1, "ba": 2}
    model = language_id.LetterModel.fit(counts, order=3, discount=0.75)
    marked = {f"\x01\x01{w}\x02": n for w, n in counts.items()}

    def runs(n):
        """How often each run of n characters occurs, or after how many characters if it isn't the longest."""
        if n == 3:
            found = [(w[i - 2 : i + 1], c) for w, c in marked.items() for i in range(2, len(w))]
        else:
            found = [(run, 1) for run in {w[i - n : i + 1] for w in marked for i in range(2, len(w))}]
            found = [(run[1:], c) for run, c in found]
        return {run: sum(c for r, c in found if r == run) for run, _ in found}

    def chance(run):
        amounts = runs(len(run))
        same = {r: c for r, c in amounts.items() if r[:-1] == run[:-1]}
        shorter = chance(run[1:]) if len(run) > 1 else 1 / (len(amounts) + 1)
        if not same:
            return shorter
        rest = 0.75 * len(same) / sum(same.values())
        return max(same.get(run, 0) - 0.75, 0) / sum(same.values()) + min(rest, 1) * shorter

    for word in ("ab", "abb", "bab", "aab"):
        codes, _, places = language_id._spelled([word], 3)
        text = f"\x01\x01{word}\x02"
        want = [np.log(chance(text[i - 2 : i + 1])) for i in range(2, len(text))]
        assert np.allclose(model.log_chances(codes, places), want), word


def test_each_different_run_of_letters_is_looked_up_once(monkeypatch):
    models = [language_id.LetterModel.fit(counts, order=3) for counts in ({"abab": 3, "ba": 1}, {"bab": 2, "cab": 2})]
    model = language_id.LanguageModel(["one", "two"], models, *[np.zeros(2)] * 3)
    texts = ["ababab", "abab", "cab", "zab", "ab" * 20, "é"]
    alone = np.concatenate([model.of_words([word]) for word in texts])
    whole = [[m.log_chances(codes, places).sum() for m in models] for codes, _, places in (language_id._spelled([word], 3) for word in texts)]
    looked_up, log_chances = [], language_id.LetterModel.log_chances

    def counted(self, codes, places):
        looked_up.append(len(places))
        return log_chances(self, codes, places)

    monkeypatch.setattr(language_id.LetterModel, "log_chances", counted)
    together = model.of_words(texts)
    assert (together == alone).all() and np.allclose(together, whole)
    marked = [f"\x01\x01{word}\x02" for word in texts]
    assert looked_up == [len({word[i - 2 : i + 1] for word in marked for i in range(2, len(word))})] * 2


def test_toxic_words_are_learnt(spark):
    draw = random.Random(4)
    texts = [(i, words(draw, "north", 60) + (f" grumblo{draw.choice('abc')}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 300"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in found]) > 0.95
    none = toxicity.fit_toxicity(docs, docs.limit(0))
    assert all(0 <= r.score < 0.01 for r in toxicity.score_toxicity(docs.limit(3), none).collect())


def test_weights_minimise_the_penalised_loss():
    rng = np.random.default_rng(7)
    texts = [np.sort(rng.choice(60, rng.integers(0, 20), replace=False)).astype("<i4") for _ in range(80)]
    label = np.array([float(3 in t or rng.random() < 0.2) for t in texts])
    table = toxicity.GramTable(np.concatenate(texts), np.array([len(t) for t in texts]), block=50)
    dense = np.zeros((80, 1 << toxicity.BITS))
    for row, t in zip(dense, texts):
        row[t] = 1
    assert np.allclose(table.by_text(np.arange(1 << toxicity.BITS)), [t.sum() for t in texts])
    assert np.allclose(table.part(20, 50).by_gram(label[20:50]), label[20:50] @ dense[20:50])
    w, b = toxicity.logistic_regression(table.by_text, table.by_gram, 1 << toxicity.BITS, label, penalty=0.1, precision=1e-8)
    error = 1 / (1 + np.exp(-(dense @ w + b))) - label
    assert np.allclose(error @ dense / 80 + 0.1 * w, 0, atol=1e-7) and abs(error.sum()) < 1e-5


def test_a_wide_toxic_vocabulary_is_learnt(spark):
    draw = random.Random(8)
    marks = ["".join(draw.choices("bcdfghjklmnpqrstvwxyz", k=8)) for _ in range(150)]
    texts = [(i, " ".join([words(draw, "north", 40), *(draw.sample(marks, 3) if i % 2 else [])]), i % 2) for i in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 900"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 900"), model).collect()
    assert np.mean([r.score >= 0.5 for r in found if r.toxic]) > 0.97
    assert np.mean([r.score < 0.5 for r in found if not r.toxic]) > 0.97


def test_bad_lines_lower_the_quality(spark):
    draw = random.Random(6)

    def text(good):
        lines = [words(draw, "north", 12) + "." for _ in range(5)]
        return "\n".join(lines if good else [lines[0], *(f"{x} ### | " * 9 for x in "abcd")])

    docs = spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(200)], "doc_id long, text string, quality int")
    model = line_quality.fit_line_model(docs, docs.where("doc_id < 150"))
    found = {r.doc_id: r.score for r in line_quality.score_quality(docs.where("doc_id >= 150"), model).collect()}
    assert np.mean([(score >= 0.3) == i % 2 for i, score in found.items()]) > 0.95
    assert all(0 <= s <= 1 for s in model.score([None, "", "\n\n", "x" * 10_000]))
