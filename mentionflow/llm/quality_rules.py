"""Rules that reject poor documents, the most profitable ones first.

Every rule costs time and rejects some share of the documents.  Both are
estimated on a small sample; the rules then run in the order of rejections per
cost, and a document that one rule rejects is not put to the next.  The order
decides only how long the work takes, never which documents are kept.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import run_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SAMPLE_ROWS = 500

#: SQL conditions under which a document is rejected, by name.  They may use
#: ``text`` and the statistics of :func:`with_statistics`.
RULES = {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines > 3 and 3 * n_dup_lines > n_lines",
    "long_words": "word_chars > 25 * n_words",
    "shouting": r"2 * regexp_count(text, '\\p{Lu}') > word_chars",
    "exclamations": "4 * (length(text) - length(replace(text, '!', ''))) > word_chars",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the word, symbol and repetition counts that rules use.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier
    one; ``n_repeat_words``, words in runs of eight that the text has twice or
    more (runs are compared by 64-bit hash).  Null and empty texts have zeros.
    Columns of ``docs`` so named are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    size, runs, places = F.size("words"), F.col("runs"), F.col("places")
    starts = F.sequence(F.lit(0), size - REPEAT_WORDS)
    # Words are read one by one: slice() would go through the whole text for each run.
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get("hashed", i + k) for k in range(REPEAT_WORDS))))
    by_hash = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def repeated(place: Column, i: Column) -> Column:
        before, after = F.get(places, i - 1)["run"], F.get(places, i + 1)["run"]
        return (place["run"] == before) | (place["run"] == after)

    def covered(state: Column, at: Column) -> Column:
        new = F.least(F.lit(REPEAT_WORDS), at - state["at"])
        return F.struct((state["total"] + new).alias("total"), at.alias("at"))

    nothing = F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_WORDS).alias("at"))
    at = F.sort_array(F.transform(F.filter(places, repeated), lambda place: place["at"]))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": size,
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(at, nothing, covered, lambda x: x["total"]), F.lit(0)),
    }
    found = F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    return (
        docs.select(
            F.struct(*(c for c in docs.columns if c not in names)).alias("row"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
        .withColumn("lines", lines)
        .withColumn("hashed", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("runs", F.when(size >= REPEAT_WORDS, hashes))
        # Few texts repeat a run; only those are sorted.
        .withColumn("places", F.when(F.size(F.array_distinct(runs)) < F.size(runs), by_hash))
        # A filter on a count must not move below this step: it would take the whole
        # computation with it, once for every use of a column.  It can't pass inline().
        .select("row.*", F.inline(F.array(found)))
    )


def most_profitable_first(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """The names of ``rules`` by rejections per second on ``sample``, a small stored table."""

    def seconds_and_hits(condition: Column) -> tuple[float, int]:
        runs = []
        for _ in range(3):
            began = time.perf_counter()
            hits = sample.agg(F.count_if(condition)).first()[0]
            runs.append(time.perf_counter() - began)
        return min(runs), hits

    idle, _ = seconds_and_hits(F.length("text") < 0)
    profit = {}
    for name, rule in rules.items():
        seconds, hits = seconds_and_hits(F.expr(rule))
        profit[name] = hits / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -profit[name])


def judged(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with the statistics, ``base_failed`` and ``kept``.

    ``base_failed``: the text has under 20 words, or over 30 % of them are in
    repeated runs.  ``kept``: it passes that test and every one of ``rules``.
    A rule whose condition is null doesn't reject.
    """
    rules = RULES if rules is None else rules
    counted = with_statistics(docs.drop("base_failed", "kept"))
    path = run_dir(docs.sparkSession, "rule-sample")
    with_statistics(docs.limit(SAMPLE_ROWS)).write.parquet(path)
    order = most_profitable_first(docs.sparkSession.read.parquet(path), rules)
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    cascade = F.when(F.col("base_failed"), False)
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), False)
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated).withColumn(
        "kept", cascade.otherwise(True)
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )
