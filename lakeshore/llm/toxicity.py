"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of the character n-grams of its words.  Every n-gram of the
labelled sample counts, for toxic texts or for others, by its naive Bayes
log-count ratio, how much more usual it is in one than in the other; rare ones
count less, as chance may have dealt them.  A logistic regression over these
scaled features weighs them, and texts that a fit has not seen set its scale.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.sampling import is_held_out, labelled_texts
from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table

BITS = 20


def word_grams(word: str, shortest: int = 4, longest: int = 6) -> set[int]:
    """Hashes of the character n-grams of a word, its start and end included."""
    letters = f" {word} "
    return {
        crc32(letters[i : i + n].encode("utf-8", "replace")) >> (32 - BITS)
        for n in range(shortest, longest + 1)
        for i in range(len(letters) - n + 1)
    }


@dataclass
class ToxicityModel:
    """The weight of every n-gram, by hash (0 for those not seen), and the intercept."""

    weights: np.ndarray
    intercept: float


class ToxicityScorer(dict):
    """Scores texts; keeps the packed n-grams of each word, and starts afresh at ``limit`` words."""

    def __init__(self, model: ToxicityModel, limit: int = 250_000):
        super().__init__()
        self._model, self._limit = model, limit
        self._place = np.zeros(1 << BITS, dtype=np.int32)

    def __missing__(self, word: str) -> bytes:
        grams = array("i", word_grams(word)).tobytes()
        if len(self) >= self._limit:
            self.clear()
        if len(word) <= 64:
            self[word] = grams
        return grams

    def score(self, text: str | None) -> float:
        words = dict.fromkeys((text or "").lower().split())
        grams = np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=np.int32)
        # An n-gram of several words counts once, at the place that was noted for it.
        places = np.arange(len(grams), dtype=np.int32)
        self._place[grams] = places
        once = grams[self._place[grams] == places]
        total = self._model.intercept + float(self._model.weights[once].sum(dtype=float))
        return 1 / (1 + exp(-max(-700.0, min(700.0, total))))


class GramTable:
    """The n-grams of some texts in one line, 32 bits each.  Work goes through them in blocks, to take little memory."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, block: int = 1 << 20):
        self._ids, self._sizes, self._block = ids, sizes, block

    @classmethod
    def of(cls, packed: list[bytes]) -> GramTable:
        return cls(np.frombuffer(b"".join(packed), "<i4"), np.array([len(p) // 4 for p in packed], dtype=np.int64))

    def part(self, first: int, last: int) -> GramTable:
        """The table of some of the texts, without copying them."""
        before = int(self._sizes[:first].sum())
        sizes = self._sizes[first:last]
        return GramTable(self._ids[before : before + int(sizes.sum())], sizes, self._block)

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        ends = np.cumsum(self._sizes)
        first = before = 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, before + self._block, "right")))
            yield slice(first, last), self._ids[before : ends[last - 1]], self._sizes[first:last]
            first, before = last, int(ends[last - 1])

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum of the weights of its n-grams."""
        sums = np.zeros(len(self._sizes))
        for texts, ids, sizes in self._blocks():
            sums[texts] = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[ids], minlength=len(sizes))
        return sums

    def by_gram(self, values: np.ndarray) -> np.ndarray:
        """For each n-gram, the sum of the values of its texts."""
        sums = np.zeros(1 << BITS)
        for texts, ids, sizes in self._blocks():
            sums += np.bincount(ids, np.repeat(values[texts], sizes), minlength=1 << BITS)
        return sums


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows_per_label: int = 2000
) -> ToxicityModel:
    """Fit on a sample of about ``rows_per_label`` texts of each label, 1 for toxic and 0 for others.

    The intercept is set for the shares of the two labels in all of ``labels``.
    With only one label, or none, the model gives every text the share of toxic
    rows (0 if there are no labels).
    """
    prepare_workers(docs.sparkSession)
    rows, counts = labelled_texts(docs, labels.where(F.col(label_col).isin(0, 1)), label_col, rows_per_label)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set().union(*map(word_grams, set(t.lower().split()))) for t in batch["text"].to_pylist()]
            packed = [np.array(sorted(f), dtype="<i4").tobytes() for f in found]
            yield pa.record_batch([batch["label"].cast(pa.int32()), pa.array(packed, pa.binary())], ["label", "grams"])

    toxic, other = counts.get(1, 0), counts.get(0, 0)
    sample = rows.mapInArrow(grams, "label int, grams binary").toArrow() if toxic and other else None
    label = sample["label"].to_numpy() if sample else np.zeros(0)
    if len(set(label.tolist())) < 2:
        share = min(max(toxic / max(toxic + other, 1), 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), log(share / (1 - share)))

    # Every other text of each label comes first, so that the halves are parts of one table.
    nth = np.where(label == 1, np.cumsum(label == 1), np.cumsum(label == 0))
    order = np.argsort(nth % 2, kind="stable")
    packed = sample["grams"].to_pylist()
    del sample
    table, label = GramTable.of([packed[i] for i in order]), label[order].astype(float)
    del packed
    weights, intercept = calibrated_weights(table, label, int((nth % 2 == 0).sum()))
    intercept += log((toxic / other) / (label.mean() / (1 - label.mean())))
    return ToxicityModel(weights.astype(np.float32), intercept)


def calibrated_weights(table: GramTable, label: np.ndarray, half: int) -> tuple[np.ndarray, float]:
    """Weights of all n-grams and the intercept, on the scale that suits unseen texts.

    A fit parts its own texts too well.  So the first ``half`` of the texts is scored by a
    fit on the others, and the others by a fit on it, and a regression on these scores sets
    scale and intercept.
    """
    weights, intercept = weigh_grams(table, label)
    halves = (0, half), (half, len(label))
    if any(len(set(label[a:b].tolist())) < 2 for a, b in halves):
        return weights, intercept
    score = np.zeros(len(label))
    for (a, b), (c, d) in (halves, halves[::-1]):
        learnt, start = weigh_grams(table.part(a, b), label[a:b])
        score[c:d] = table.part(c, d).by_text(learnt) + start
    slope, shift = logistic_regression(lambda w: score * w[0], lambda e: np.array([score @ e]), 1, label)
    return weights * slope[0], intercept * float(slope[0]) + shift


def weigh_grams(table: GramTable, label: np.ndarray) -> tuple[np.ndarray, float]:
    """The weight of every n-gram, by hash, and the intercept."""
    toxic_rows, other_rows = int(label.sum()), int((1 - label).sum())
    toxic, other = table.by_gram(label), table.by_gram(1 - label)
    share = (toxic + other) / len(label)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / other_rows + 1 / toxic_rows))
    certain = ((toxic / toxic_rows - other / other_rows) / spread) ** 2
    ratio = np.log((toxic + 0.5) / (toxic_rows + 1)) - np.log((other + 0.5) / (other_rows + 1))
    scale = ratio * certain / (certain + 9)  # 0 for n-grams that no text has
    weights, intercept = logistic_regression(
        lambda w: table.by_text(scale * w), lambda e: scale * table.by_gram(e), len(scale), label
    )
    return weights * scale, intercept


def logistic_regression(
    margins_of: Callable[[np.ndarray], np.ndarray],
    slopes_of: Callable[[np.ndarray], np.ndarray],
    features: int,
    label: np.ndarray,
    penalty: float = 1e-3,
    precision: float = 1e-2,
) -> tuple[np.ndarray, float]:
    """Weights of the features and the intercept.

    ``margins_of`` multiplies the table of texts and features by weights,
    ``slopes_of`` multiplies its transpose by one number for each text.

    Newton's method; each step is solved by conjugate gradients and halved until
    the loss falls.  It ends when the slope is down to ``precision`` of the first.
    """

    def margins(w: np.ndarray) -> np.ndarray:
        return margins_of(w[:-1]) + w[-1]

    def slopes(error: np.ndarray, w: np.ndarray) -> np.ndarray:
        return np.append(slopes_of(error) + penalty * w[:-1], error.sum())

    def loss(margin: np.ndarray, w: np.ndarray) -> float:
        return float((np.logaddexp(0, margin) - label * margin).mean() + penalty / 2 * (w[:-1] @ w[:-1]))

    w, margin, first = np.zeros(features + 1), np.zeros(len(label)), None
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        slope = slopes((chance - label) / len(label), w)
        steepness = float(np.linalg.norm(slope))
        first = steepness if first is None else first
        if steepness <= precision * first:
            break
        curve = np.maximum(chance * (1 - chance), 1e-9) / len(label)
        step, rest = np.zeros(features + 1), -slope
        way, left = rest, float(rest @ rest)
        for _ in range(30):
            bent = slopes(curve * margins(way), way)
            part = left / float(way @ bent)
            step, rest = step + part * way, rest - part * bent
            before, left = left, float(rest @ rest)
            if left <= 0.01 * steepness**2:
                break
            way = rest + left / before * way
        now, moved, size = loss(margin, w), margins(step), 1.0
        while size > 1e-6 and loss(margin + size * moved, w + size * step) > now:
            size /= 2
        w, margin = w + size * step, margin + size * moved
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of every text as its last column; a null text is scored as an empty one.

    A column of ``docs`` that already has that name is replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sent = spark.sparkContext.broadcast(model)
    kept = docs.drop(score_col)
    place = kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(sent.value)
        for batch in batches:
            scores = [scorer.score(text.as_py()) for text in batch.column(place)]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score_col])

    return kept.mapInArrow(score, kept.select("*", F.lit(0.0).alias(score_col)).schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
