"""Deciding by a page's URL alone whether to keep it.

Rules name a host and the start of a path; the longest that fits a URL decides.  All
other URLs are searched for the terms of a vocabulary, all terms in one pass by an
Aho-Corasick automaton.  A term counts only as a whole word, with no letter or digit
next to it.  One strict term is enough to block a URL; soft terms are harmless alone
and block it only together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeshore.llm.workers import prepare_workers
from lakeshore.tables import read_table

#: Words that hardly ever stand in the URL of a page worth keeping.
STRICT_TERMS = (
    "camgirl", "camgirls", "escorts", "hentai", "milf", "porn", "porno", "pornstar", "sexcam", "sextube", "xxx",
    "casino-bonus", "cheap-pills", "free-viagra", "keygen", "warez",
)
#: Words that harmless pages use too, though seldom several of them.
SOFT_TERMS = (
    "adult", "adults", "erotic", "escort", "hot", "nude", "sex", "sexy", "x",
    "ad", "ads", "adserver", "affiliate", "banner", "click", "popup", "sponsored", "track", "tracker", "tracking",
    "bet", "betting", "bonus", "casino", "jackpot", "poker", "slots",
    "cheap", "cialis", "pills", "viagra", "crack", "cracked", "serial", "torrent",
)
#: Rules (host and path) and their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


class UrlJudge:
    """Looks up rules and counts terms."""

    def __init__(self, rules: Mapping[str, str], strict: Iterable[str], soft: Iterable[str], soft_limit: int):
        from ahocorasick import Automaton

        self._rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule in sorted(rules, key=len, reverse=True):
            host, slash, path = rule.partition("/")
            self._rules.setdefault(host.lower(), []).append((slash + path, rule, rules[rule]))
        self._terms = Automaton()
        # A strict term weighs as much as it takes to block a URL.
        for weight, terms in ((1, soft), (soft_limit, strict)):
            for term in terms:
                self._terms.add_word(term.lower(), (term.lower(), weight))
        self._terms.make_automaton()
        self._limit = soft_limit

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule for the host or a domain above it whose path starts this one, and its verdict."""
        labels, best = host.split("."), (None, None)
        for i in range(len(labels)):
            for start, rule, verdict in self._rules.get(".".join(labels[i:]), ()):
                if path.startswith(start):
                    if best[0] is None or len(rule) > len(best[0]):
                        best = (rule, verdict)
                    break
        return best

    def terms(self, text: str) -> dict[str, int]:
        """The distinct terms that stand in a text as whole words, and their weights."""
        text = text.lower()
        found = {}
        for last, (term, weight) in self._terms.iter(text) if len(self._terms) else ():
            first = last + 1 - len(term)
            if not text[max(0, first - 1) : first].isalnum() and not text[last + 1 : last + 2].isalnum():
                found[term] = weight
        return found

    def judge(self, host: str, path: str) -> tuple[str | None, str, list[str]]:
        """Rule, verdict and the terms found; a URL with a rule is not searched for terms."""
        rule, verdict = self.rule(host, path)
        if rule is not None:
            return rule, verdict, []
        found = self.terms(host + path)
        return None, "block" if sum(found.values()) >= self._limit else "allow", sorted(found)


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = 2,
    url_col: str = "url",
) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and terms as last columns; columns of those names are replaced.

    The host is what stands after the first ``://``, in lower case, port included; the
    path follows it, without query and fragment.  Both are empty if the URL is null or has no
    ``://``; such a URL is allowed.  A rule such as ``example.com/de/`` also holds for all
    subdomains; the longest one wins.  Without a rule, one ``strict`` term or ``soft_limit``
    distinct ``soft`` ones in host and path block the URL.  Rules and terms go to
    every worker, so they have to fit its memory; pages are neither shuffled nor gathered.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    lists = spark.sparkContext.broadcast((dict(rules), tuple(strict), tuple(soft)))
    names = ["host", "path", "rule", "verdict", "terms"]
    after = F.regexp_extract(F.coalesce(f"`{url_col}`", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    page = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in names])
    split = pages.select(page.alias("page"), host.alias("host"), path.alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(*lists.value, soft_limit)
        for batch in batches:
            found = [judge.judge(*url) for url in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            rule, verdict, terms = zip(*found) if found else ((), (), ())
            columns = [pa.array(rule, pa.string()), pa.array(verdict, pa.string()), pa.array(terms, pa.list_(pa.string()))]
            yield pa.record_batch([*batch.columns, *columns], ["page", *names])

    schema = StructType([*split.schema.fields]).add("rule", "string").add("verdict", "string").add("terms", ArrayType(StringType()))
    judged = split.mapInArrow(run, schema)
    return judged.select("page.*", *names)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to fetch or keep, judged by their URLs."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "terms")
