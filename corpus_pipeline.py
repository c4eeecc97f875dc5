"""From raw documents to training sequences, in four stages.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it
kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.language_id import fit_languages, identify_languages
from lakeshore.llm.packing import pack_documents
from lakeshore.llm.similar_documents import similar_documents
from lakeshore.llm.tokens import tokenizer_path
from lakeshore.llm.toxicity import fit_toxicity, score_toxicity
from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage


def _unused(docs: DataFrame, name: str) -> str:
    """A name like ``name`` that no column of ``docs`` starts with."""
    while any(column.lower().startswith(name) for column in docs.columns):
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the table names; texts like none of them go, as do texts without letters.

    If the table names no language, all texts with letters stay.  Each row is judged
    alone, whether its id is null or repeated.
    """
    model = fit_languages(docs, docs.select("doc_id", "lang"), required=False)
    prefix = _unused(docs, "language")
    return identify_languages(docs, model, prefix=prefix).where(f"{prefix}_accepted").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not likely to be toxic, learnt from the ``labels`` table; without labels all stay.

    Each row is judged alone, whether its id is null or repeated.
    """
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    score = _unused(docs, "toxicity")
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares four fifths of its five-word shingles.

    Rows are judged, not ids.  Rows with equal texts form a group even if their ids are
    null or the same, and one of them stays; other texts under their ids are not
    touched.  Null and blank texts are in no group.  ``docs`` must give its rows in the same
    order whenever it is read, as a table of files does.
    """
    row = _unused(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    grouped = cut_lineage(similar_documents(numbered, size=5, percent=80, id_col=row).select(F.col(row).alias("key"), "component_id"))
    several = cut_lineage(grouped.where("key != component_id").select("component_id").distinct())
    members = grouped.join(several, "component_id").join(numbered.select(F.col(row).alias("key"), "doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = members.groupBy("component_id").agg(F.min_by("key", order).alias("kept"))
    dropped = cut_lineage(members.join(kept, "component_id").where("key != kept").select("key"))
    return numbered.join(dropped, F.col(row) == F.col("key"), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of 2048; the workers still hold memory from the stages before."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, words_kept=500_000)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
