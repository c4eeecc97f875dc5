"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> F.Column:
    """True for one document in ``folds``: those kept out of training, by a checksum of the id (a null id: kept out)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(True))


def bounded_labels(labels: DataFrame, id_col: str, label_col: str, rows_per_label: int) -> tuple[DataFrame, dict]:
    """About ``rows_per_label`` ids of each label, or all where there are fewer, and how many rows each label has in all.

    Whether an id belongs to the sample depends on its hash only, so a repeated
    run takes the same ones.  Null ids and labels are left out.
    """
    known = labels.select(F.col(id_col), F.col(label_col)).where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for label, count in sorted(counts.items()):
        share = F.when(F.col(label_col) == F.lit(label), min(1.0, rows_per_label / count)).otherwise(share)
    return known.where(place < share), counts


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, dict]:
    """(label, text) of a bounded sample of the labelled documents, and the number of rows of each label.

    The sampled ids are few, whatever the corpus, so they go to every executor
    and no text is shuffled.
    """
    sample, counts = bounded_labels(labels.select(id_col, label_col).dropDuplicates([id_col]), id_col, label_col, rows_per_label)
    chosen = F.broadcast(sample.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label")))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(chosen, "_id")
    return rows.select("label", "text"), counts
