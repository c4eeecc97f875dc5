"""Language identification with a character language model for each language.

A model is an interpolated Kneser-Ney n-gram model over the letters of words,
learnt from a sample of texts.  Its n-grams are 64-bit hashes in sorted arrays,
beside their log probabilities.  A text gets the language whose model has the
lowest cross-entropy per letter, and is rejected if even that is higher than
texts of that language ever reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.sampling import is_held_out, labelled_texts
from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table

UNKNOWN = "und"
_word_runs = re.compile(r"[^\W\d_]+").findall
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str) -> list[str]:
    """The words of a text: its runs of letters.  Signs such as a half or a raised two are no letters."""
    runs = _word_runs(text)
    if runs and not "".join(runs).isalpha():
        return "".join(c if c.isalpha() else " " for c in text).split()
    return runs


def _spelled(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character codes of all words in one line, the word of each predicted character, and the characters' places.

    Each word has ``order - 1`` start marks (1) before it and an end mark (2) after it.
    """
    pad = "\x01" * (order - 1)
    codes = np.frombuffer("".join([f"{pad}{w}\x02" for w in words]).encode("utf-32-le", "replace"), dtype="<u4")
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    ends = np.cumsum(lengths + order - 1)
    word = np.repeat(np.arange(len(words)), lengths)
    within = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return codes.astype(np.uint64), word, np.repeat(ends - lengths, lengths) + within


def _grams(codes: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` characters that end at each place."""
    hashed = np.full(len(places), length, dtype=np.uint64)
    for back in range(length - 1, -1, -1):
        hashed = (hashed ^ codes[places - back]) * _FACTOR
        hashed ^= hashed >> np.uint64(29)
    return hashed


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LetterModel:
    """For each n-gram length: sorted hashes with log probabilities, and sorted contexts with their back-off weights."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float

    @staticmethod
    def fit(counts: dict[str, int], order: int, discount: float = 0.75) -> LetterModel:
        """Interpolated Kneser-Ney estimates from the counts of words."""
        words = sorted(counts)
        codes, word, places = _spelled(words, order)
        weight = np.array([counts[w] for w in words], dtype=float)[word]
        levels = []
        for n in range(order, 0, -1):
            keys, first, of = np.unique(_grams(codes, places, n), return_index=True, return_inverse=True)
            if n == order:
                amount = np.bincount(of, weight)
            else:  # how many different characters come before it
                longer = levels[-1]
                amount = np.bincount(np.searchsorted(keys, _grams(codes, longer["place"], n)), minlength=len(keys)).astype(float)
            levels.append({"n": n, "keys": keys, "place": places[first], "amount": amount})
        grams, contexts = [], []
        lower_keys = lower_chance = None
        for level in reversed(levels):
            n, amount, at = level["n"], level["amount"], level["place"]
            before = _grams(codes, at - 1, n - 1) if n > 1 else np.zeros(len(at), dtype=np.uint64)
            seen, of = np.unique(before, return_inverse=True)
            total, kinds = np.bincount(of, amount), np.bincount(of)
            shorter = 1 / (len(at) + 1) if n == 1 else lower_chance[np.searchsorted(lower_keys, _grams(codes, at, n - 1))]
            rest = np.minimum(discount * kinds / total, 1)
            chance = np.maximum(amount - discount, 0) / total[of] + rest[of] * shorter
            grams.append((level["keys"], np.log(chance)))
            contexts.append((seen, np.log(rest)))
            lower_keys, lower_chance = level["keys"], chance
        floor = float(contexts[0][1][0] - np.log(len(grams[0][0]) + 1))
        return LetterModel(grams[::-1], contexts[::-1], floor)

    def log_chances(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log probability of the character at each place after those before it."""
        order = len(self.grams)
        total, left = np.zeros(len(places)), np.arange(len(places))
        for n, (keys, chance), (seen, rest) in zip(range(order, 0, -1), self.grams, self.contexts):
            at, found = _lookup(keys, _grams(codes, places[left], n))
            total[left[found]] += chance[at[found]]
            left = left[~found]
            if not len(left):
                return total
            if n > 1:
                at, found = _lookup(seen, _grams(codes, places[left] - 1, n - 1))
                total[left[found]] += rest[at[found]]
        total[left] += self.floor
        return total


@dataclass
class LanguageModel:
    """The letter models, and for each language the usual cross-entropy, its tolerance and its spread over letters."""

    languages: list[str]
    models: list[LetterModel]
    usual: np.ndarray
    tolerance: np.ndarray
    spread: np.ndarray

    def of_words(self, words: list[str]) -> np.ndarray:
        """Sum of the log probabilities of each word by each language.

        A character's probability depends on the longest n-gram that ends with it, and words
        share most of these, so each model looks up only one place of each different n-gram.
        """
        order = len(self.models[0].grams)
        codes, word, places = _spelled(words, order)
        different, which = np.unique(_grams(codes, places, order), return_inverse=True)
        one_place = np.empty(len(different), dtype=np.int64)
        one_place[which] = places
        return np.stack([np.bincount(word, m.log_chances(codes, one_place)[which], minlength=len(words)) for m in self.models], axis=1)


class LanguageScorer:
    """Scores texts; keeps the scores of words, and starts afresh beyond ``limit`` words."""

    def __init__(self, model: LanguageModel, limit: int = 250_000):
        self._model, self._limit = model, limit
        self._place: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)))

    def entropies(self, words: list[list[str]], counts: list[list[int]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each text by each language, and its letters (word ends included).

        A text is its words, each as often as it occurs or with its count.
        """
        if len(self._place) > self._limit:
            self._place, self._scores = {}, self._scores[:0]
        new = list(dict.fromkeys(w for ws in words for w in ws if w not in self._place))
        if new:
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._scores = np.vstack([self._scores, self._model.of_words(new)])
        place = self._place.__getitem__
        sums, letters = np.zeros((len(words), self._scores.shape[1])), np.zeros(len(words))
        for i, ws in enumerate(words):
            if ws and counts:
                sums[i] = counts[i] @ self._scores[list(map(place, ws))]
                letters[i] = sum(n * (len(w) + 1) for w, n in zip(ws, counts[i]))
            elif ws:
                sums[i] = self._scores[list(map(place, ws))].sum(axis=0)
                letters[i] = sum(map(len, ws)) + len(ws)
        return -sums / np.maximum(letters, 1)[:, None], letters

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence (0 to 1) and whether it is accepted, for each text."""
        model = self._model
        words = [letter_runs((t or "").lower()) for t in texts]
        if not model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.array([bool(ws) for ws in words], dtype=bool)
        entropy, letters = self.entropies(words)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        # Letters of a text depend on each other, so their evidence counts as that of their square root.
        odds = np.exp(-(entropy - lowest[:, None]) * np.sqrt(letters)[:, None])
        limit = model.usual[best] + model.tolerance[best] + 4 * model.spread[best] / np.sqrt(np.maximum(letters, 1))
        languages = [model.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
        return languages, np.where(letters > 0, 1 / odds.sum(axis=1), 0.0), (letters > 0) & (lowest <= limit)


def fit_languages(
    docs: DataFrame, labels: DataFrame, rows_per_language: int = 400, order: int = 5, lang_col: str = "lang", required: bool = True
) -> LanguageModel:
    """Learn the languages of ``labels`` (doc_id, ``lang_col``) from about ``rows_per_language`` whole texts of each.

    Half of them make the models; the other half set how high the cross-entropy
    of a language may be.  The texts stay with the workers, which count their words.

    Raises ValueError if no text has a language.  If none is ``required``, the model
    then knows no language: it calls every text ``und``, and accepts those with letters.
    """
    rows, _ = labelled_texts(docs, labels, lang_col, rows_per_language)
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(letter_runs(text.lower())) for text in batch.column(1).to_pylist()]
            words, counts = [sorted(f) for f in found], [[f[w] for w in sorted(f)] for f in found]
            columns = [batch.column(0), pa.array(words, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["label", "words", "counts"])

    by_language: dict[str, list[tuple[list[str], list[int]]]] = {}
    for language, words, counts in sorted(map(tuple, rows.mapInArrow(count, "label string, words array<string>, counts array<long>").collect())):
        if words:
            by_language.setdefault(language, []).append((words, counts))
    blank = np.zeros(0)
    if not by_language and required:
        raise ValueError("no text with a known language to learn from")
    if not by_language:
        return LanguageModel([], [], blank, blank, blank)
    models = []
    for texts in by_language.values():
        totals: Counter[str] = Counter()
        for words, counts in texts[::2]:
            totals.update(dict(zip(words, counts)))
        models.append(LetterModel.fit(totals, order))
    model = LanguageModel(list(by_language), models, blank, blank, blank)
    scorer, limits = LanguageScorer(model), []
    for i, texts in enumerate(by_language.values()):
        entropy, letters = scorer.entropies(*map(list, zip(*(texts[1::2] or texts))))
        own = entropy[:, i]
        usual = float(np.average(own, weights=letters))
        spread = float(np.sqrt(np.average((own - usual) ** 2 * letters)))
        limits.append((usual, max(0.5 * usual, 2 * float(np.quantile(own, 0.99) - usual)), spread))
    model.usual, model.tolerance, model.spread = map(np.array, zip(*limits))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", prefix: str = "lang") -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_accepted as its last columns; columns of those names are replaced.

    Another ``prefix`` gives them other names.

    A text that is null or has no letters gets the language ``und``, score 0,
    and is not accepted.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sent = spark.sparkContext.broadcast(model)
    names = [f"{prefix}_{name}" for name in ("pred", "score", "accepted")]
    kept = docs.drop(*names)
    place = kept.columns.index(text_col)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(sent.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                languages, score, accepted = scorer.classify(part.column(place).to_pylist())
                found = [pa.array(languages, pa.string()), pa.array(score), pa.array(accepted)]
                yield pa.record_batch([*part.columns, *found], [*part.schema.names, *names])

    extra = [F.lit(value).alias(name) for name, value in zip(names, ("", 0.0, True))]
    return kept.mapInArrow(identify, kept.select("*", *extra).schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the known languages of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs, docs.select("doc_id", "lang").where(~is_held_out()), required=False)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")
