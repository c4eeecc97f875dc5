"""Quality rules over whole texts, in the order that rejects most for the least work.

All measures are Spark expressions.  Rules run as a cascade: a document that
fails one is not tested by those after it.  The order comes from a sample, on
which each rule's running time and rejections are measured.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.tables import read_table
from lakeshore.workspace import cut_lineage

BLANK = r"\x20\x09-\x0D"
WORD = f"[^{BLANK}]+"


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words of an array lie in a run of ``window`` words that occurs twice or more in it, the first time included.

    Runs are compared by 64-bit hashes.
    """

    def positions_covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(repeats(s), covered))

    def repeats(s: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))

        again = F.filter(s, lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))) | same(x, i + 1))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        fresh = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n)

    def runs_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))
        none = F.lit(0).cast("long")
        return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), none).otherwise(positions_covered(r)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, F.lit(0).cast("long")).otherwise(_let(hashed, runs_of))


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; all 0 for null and empty texts."""

    def measures(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
        return _let(
            F.regexp_extract_all(t, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.length(t) - F.length(F.regexp_replace(t, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_words(words).alias("n_repeat_words"),
            ),
        )

    return _let(F.coalesce(text, F.lit("")), measures)


@dataclass
class Rule:
    """A named test; a document for which ``fails`` is true is rejected, null counts as passed."""

    name: str
    fails: Column


def usual_rules(text: str = "text") -> list[Rule]:
    """Rules for running text; they read the columns of ``text_measures`` and the text itself."""

    def size_of(kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))

    return [
        Rule("many_symbols", F.col("n_symbols") > 0.3 * F.col("n_words")),
        Rule("odd_word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        Rule("repeated_lines", (F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n")))),
        Rule("mostly_capitals", size_of(r"\p{Lu}") > 0.5 * F.col("word_chars")),
        Rule("few_letters", size_of(r"\p{L}") < 0.5 * F.col("word_chars")),
        Rule("stuttering", F.regexp_count(text, F.lit(r"(?<![^\s])(\S+)\s\1(?![^\s])")) > 0.1 * F.col("n_words")),
    ]


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on ``sample``, most first; rules that are level keep their order.

    The order changes how fast the cascade is, never which documents pass.
    """

    def run(fails: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(fails)).first()[0]
        return time.perf_counter() - began, rejected

    run(F.lit(False))
    idle, _ = run(F.lit(False))
    gain = {}
    for rule in rules:
        seconds, rejected = run(rule.fails)
        gain[rule.name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule that a document fails, or null; later rules are then not evaluated."""
    found = F.when(F.coalesce(rules[0].fails, F.lit(False)), rules[0].name)
    for rule in rules[1:]:
        found = found.when(F.coalesce(rule.fails, F.lit(False)), rule.name)
    return found


def apply_rules(
    docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 1000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, the text measures, base_failed and kept of every row.

    base_failed is true for texts under 10 words and for those with over a
    fifth of their words in repeated runs; the cascade of ``rules`` judges the
    rest.  About ``sample_rows`` rows set its order.  A null text counts as empty.
    Repeated rows stay, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = texts.select("*", text_measures(F.col("text")).alias("m")).select("_id", "text", "m.*")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    share = min(1.0, sample_rows / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64("_id", F.lit("rules")), F.lit(1 << 30)) < share * (1 << 30)
    sample = cut_lineage(texts.where(chosen)).select("*", text_measures(F.col("text")).alias("m")).select("text", "m.*")
    ordered = order_rules(cut_lineage(sample.where(~base_failed)), rules or usual_rules())
    return measured.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        F.when(base_failed, False).otherwise(first_failure(ordered).isNull()).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
