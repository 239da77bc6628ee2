"""Filtering pages by their URL: host and path rules, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms in one pass over the URL.  A
term counts where no letter or digit touches it.  One strict term rejects a page,
and so do two different soft ones, which are harmless by themselves.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

STRICT_TERMS = (
    "adult", "casino", "escort", "hentai", "jackpot", "nude", "poker", "porn", "roulette",
    "sex", "slots", "spam", "viagra", "xxx",
)
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cam", "cheap", "click", "dating", "deal", "deals", "farm",
    "free", "hot", "loan", "pills", "popup", "prize", "promo", "track", "tracker", "win",
)
SOFT_HITS = 2


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts so."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_and_path(url: str | None) -> tuple[str, str]:
    """What follows ``://`` up to ``/``, ``?``, ``#`` (A-Z lower-cased), and the path after it.

    Both are empty for null and for a URL without ``://``.
    """
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


class UrlJudge:
    """Judges URLs by rules, and by terms where no rule fits."""

    def __init__(self, rules: tuple[Rule, ...], strict: tuple[str, ...], soft: tuple[str, ...]):
        self._by_host: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
            self._by_host.setdefault(rule.host, []).append(rule)
        self._terms = ahocorasick.Automaton()
        weights = dict.fromkeys(soft, 1) | dict.fromkeys(strict, SOFT_HITS)
        for term, weight in weights.items():
            self._terms.add_word(term, (term, weight))
        self._terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits."""
        fitting, suffix = [], host
        while suffix:
            fitting += [r for r in self._by_host.get(suffix, ()) if path.startswith(r.path)][:1]
            suffix = suffix.partition(".")[2]
        return max(fitting, key=lambda r: len(r.host + r.path), default=None)

    def weight(self, url: str) -> int:
        """The summed weight of the different terms in the URL."""
        text, found = url.lower(), {}
        for last, (term, weight) in self._terms.iter(text) if len(self._terms) else ():
            first = last - len(term) + 1
            if not text[max(0, first - 1) : first].isalnum() and not text[last + 1 : last + 2].isalnum():
                found[term] = weight
        return sum(found.values())


@functools.lru_cache(maxsize=4)
def _judge(*vocabulary: tuple) -> UrlJudge:
    return UrlJudge(*vocabulary)


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
) -> DataFrame:
    """``page_id`` with ``host``, ``path``, the ``rule`` that fits, ``term_weight`` and ``verdict``.

    The verdict is that of the longest fitting rule; without one, the terms
    decide.  A null URL has no terms and is allowed.  Every row gives a row.
    """
    schema = pages.select("page_id").schema
    for name in ("host", "path", "rule"):
        schema = schema.add(name, "string")
    schema = schema.add("term_weight", "long").add("verdict", "string")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(rules, strict, soft)
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = host_and_path(url)
                rule, weight = judge.rule(host, path), judge.weight(url or "")
                verdict = rule.verdict if rule else "block" if weight >= SOFT_HITS else "allow"
                rows.append((host, path, rule and rule.host + rule.path, weight, verdict))
            types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string())
            columns = zip(*rows) if rows else [()] * len(types)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *arrays], names=schema.names)

    return pages.select("page_id", "url").mapInArrow(judged, schema)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "term_weight")
