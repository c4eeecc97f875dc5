"""Quality of documents from their lines, each judged beside its neighbours.

A linear-chain conditional random field labels every line good or bad: its
features are measures of the line, of the line before and of the line after.
The chance of each line to be good, by the forward and backward sums, weighted
by its length, gives the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.sampling import is_held_out, labelled_texts
from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table

LETTER, UPPER, DIGIT, BLANK, STOP, BAR, SYMBOL = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL, dtype=np.int64)
    for kind, members in ((DIGIT, b"0123456789"), (BLANK, b" \t\r\n\v\f"), (STOP, b".,;:'\"-()?"), (BAR, b"|<>{}[]\\/")):
        kinds[list(members)] = kind
    kinds[97:123] = kinds[128:] = LETTER
    kinds[65:91] = UPPER
    return kinds


KINDS = _byte_kinds()
MEASURES = 12


def line_measures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each line that is not blank, one row per line, and the lengths of the lines; a text without any has one empty line."""
    lines = [line for line in (text or "").split("\n") if line and not line.isspace()] or [""]
    raw = np.frombuffer("\n".join(lines).encode("utf-8", "replace"), dtype=np.uint8)
    line_of = np.cumsum(raw == 10)
    counts = np.bincount(line_of * 7 + KINDS[raw], minlength=7 * len(lines)).reshape(-1, 7)[: len(lines)].astype(float)
    size = np.maximum(counts.sum(axis=1), 1)
    seen: set[str] = set()
    words = np.zeros((len(lines), 4))
    for i, line in enumerate(lines):
        parts = line.split()
        distinct = len(set(parts))
        repeats = sum(map(str.__eq__, parts, parts[1:])) if distinct < len(parts) else 0
        words[i] = len(parts), distinct, repeats, line in seen
        seen.add(line)
    n = np.maximum(words[:, 0], 1)
    letters = np.maximum(counts[:, LETTER] + counts[:, UPPER], 1)
    measures = np.stack(
        [
            counts[:, UPPER] / letters,
            counts[:, DIGIT] / size,
            counts[:, STOP] / size,
            np.minimum(counts[:, BAR] / n, 1),
            np.minimum(counts[:, SYMBOL] / n, 3) / 3,
            counts[:, BLANK] / size,
            1 - words[:, 1] / n,
            words[:, 2] / n,
            words[:, 3],
            np.log1p(n) / 5,
            np.minimum(letters / n, 20) / 20,
            np.ones(len(lines)),
        ],
        axis=1,
    )
    return measures, size


def with_neighbours(measures: np.ndarray) -> np.ndarray:
    """The measures of each line, the line before it and the line after it; zeros beyond the ends."""
    none = np.zeros((1, measures.shape[1]))
    return np.hstack([measures, np.vstack([none, measures[:-1]]), np.vstack([measures[1:], none])])


def chain_marginals(scores: np.ndarray, starts: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the expected number of each (label, next label) over all documents.

    ``scores`` are log odds of good against bad for the lines of several
    documents, ``starts`` the first line of each and the total at the end,
    ``change`` the scores of label pairs.  All documents advance together, line by line.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = starts[:-1][order], lengths[order]
    weight = np.exp(change)
    odds = np.exp(np.clip(np.stack([np.zeros(len(scores)), scores], axis=1), -30, 30))
    ahead, back = np.ones_like(odds), np.ones_like(odds)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for t, n in enumerate(active):
        at = begins[:n] + t
        step = odds[at] if t == 0 else odds[at] * (ahead[at - 1] @ weight)
        ahead[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = begins[: active[t + 1]] + t
        step = (odds[at + 1] * back[at + 1]) @ weight.T
        back[at] = step / step.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    inner = np.ones(len(scores), dtype=bool)
    inner[starts[1:] - 1] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at][:, :, None] * weight * (odds[at + 1] * back[at + 1])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1], pairs.sum(axis=0)


@dataclass
class LineModel:
    """Weights of the line features, scores of label pairs, and the calibration of the documents' quality."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def raw(self, features: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Share of each document that is good, by length."""
        good, _ = chain_marginals(features @ self.weights, starts, self.change)
        return np.add.reduceat(good * sizes, starts[:-1]) / np.add.reduceat(sizes, starts[:-1])

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        measured = [line_measures(t) for t in texts]
        starts = np.cumsum([0, *(len(s) for _, s in measured)])
        features = np.vstack([with_neighbours(m) for m, _ in measured])
        share = self.raw(features, np.concatenate([s for _, s in measured]), starts)
        return 1 / (1 + np.exp(-(self.slope * share + self.intercept)))


def _descend(gradient, size: int, steps: int, rate: float = 0.1) -> np.ndarray:
    """Minimise with Adam steps from zero."""
    x, momentum, speed = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(x)
        momentum, speed = 0.9 * momentum + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        x = x - rate * (momentum / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return x


def fit_line_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows_per_label: int = 1500, penalty: float = 1e-3
) -> LineModel:
    """Fit on a sample of about ``rows_per_label`` documents of each label, 1 for good and 0 for bad.

    Only documents are labelled.  Their lines start with the label of their
    document; then a line of a bad document counts as good if it looks like the
    lines of good ones.  With only one label, or none, every text gets the share
    of good rows (1 if there are none).
    """
    prepare_workers(docs.sparkSession)
    rows, counts = labelled_texts(docs, labels.where(F.col(label_col).isin(0, 1)), label_col, rows_per_label)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_measures(t) for t in batch["text"].to_pylist()]
            columns = [[a.astype("<f4").tobytes() for a in part] for part in zip(*found)] or [[], []]
            yield pa.record_batch(
                [batch["label"].cast(pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["label", "measures", "sizes"]
            )

    sample = rows.mapInArrow(measure, "label int, measures binary, sizes binary").toArrow()
    label = sample["label"].to_numpy()
    width = 3 * MEASURES
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if len(set(label.tolist())) < 2:
        share = (good + 1e-9) / (good + bad + 1e-9)
        return LineModel(np.zeros(width), np.zeros((2, 2)), 0.0, float(np.log(share + 1e-9) - np.log(1 - share + 1e-9)))
    sizes = [np.frombuffer(s, "<f4").astype(float) for s in sample["sizes"].to_pylist()]
    measures = [np.frombuffer(m, "<f4").astype(float).reshape(-1, MEASURES) for m in sample["measures"].to_pylist()]
    starts = np.cumsum([0, *map(len, sizes)])
    features, size = np.vstack([with_neighbours(m) for m in measures]), np.concatenate(sizes)
    document = np.repeat(label, np.diff(starts)).astype(float)

    def alone(w: np.ndarray) -> np.ndarray:
        return features.T @ (1 / (1 + np.exp(-np.clip(features @ w, -30, 30))) - target) / len(target) + penalty * w

    target = document
    looks_good = features @ _descend(alone, width, 150) > 0
    target = np.where(document == 1, 1.0, looks_good)
    inner = np.ones(len(target), dtype=bool)
    inner[starts[1:] - 1] = False
    at = np.flatnonzero(inner)
    observed = np.bincount((2 * target[at] + target[at + 1]).astype(int), minlength=4)

    def chained(w: np.ndarray) -> np.ndarray:
        marginal, pairs = chain_marginals(features @ w[:width], starts, w[width:].reshape(2, 2))
        slope = np.append(features.T @ (marginal - target), pairs.ravel() - observed) / len(target)
        return slope + penalty * w

    fitted = _descend(chained, width + 4, 150)
    model = LineModel(fitted[:width], fitted[width:].reshape(2, 2))
    share = model.raw(features, size, starts)
    usual = np.where(label == 1, good / (label == 1).sum(), bad / (label == 0).sum()) / (good + bad)

    def calibrated(w: np.ndarray) -> np.ndarray:
        error = (1 / (1 + np.exp(-np.clip(w[0] * share + w[1], -30, 30))) - label) * usual
        return np.array([error @ share, error.sum()]) + 1e-5 * w

    model.slope, model.intercept = map(float, _descend(calibrated, 2, 600, 0.2))
    return model


def score_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score (0 to 1, higher is better) of every row; a null text is scored as an empty one.

    Other columns are ignored, and repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sent = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                scores = sent.value.score(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), pa.array(scores)], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_line_model(docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
