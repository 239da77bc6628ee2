"""Finding benchmark text in a corpus with a distributed positional index.

The index is a Parquet table of postings: where a term stands in which document,
and which words surround it there.  It holds the terms that the searched phrases
need: of every phrase the one that is rarest in the corpus.  A search takes that
term's postings, shifts them by the term's offset in the phrase, and intersects
them with the places of the other terms, which the stored neighbours tell without
a further join.  Everything runs as DataFrame operations.

Phrases are searched in blocks of bounded size, so the side that is sent to every
task never grows beyond one block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.config import run_dir

#: What stands between words once A-Z are lower-cased.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Terms or phrases sent to every task at once, some 100 bytes each.
BLOCK_ROWS = 100_000
#: The term that closes every document; its place is the number of words.
END = ""


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, lower))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), WORD_BREAK), "")


def phrases_of(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``window`` words of each item, or all words of a shorter one."""
    words = items.select("item_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), window).alias("phrase"))
        .distinct()
    )


def _blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """``table`` in parts that are small enough to send to every task."""
    count = max(1, -(-table.count() // BLOCK_ROWS))
    return [table.where(F.pmod(F.xxhash64(key), F.lit(count)) == i) for i in range(count)]


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """A row for each place of the given terms, with the words of the document."""
    words = docs.select("doc_id", F.array_append(words_of(F.col("text")), END).alias("words"))
    placed = words.select("doc_id", "words", F.posexplode("words").alias("at", "term"))
    found = [placed.join(F.broadcast(part), "term") for part in _blocks(terms, "term")]
    return reduce(DataFrame.unionByName, found)


def with_rarest_term(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with the ``term`` that is rarest in ``docs`` and its ``offset``."""
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    counts = _places(docs, terms).groupBy("term").count()
    placed = phrases.select("*", F.posexplode("phrase").alias("offset", "term"))
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")
    return (
        placed.join(counts, "term", "left")
        .groupBy("item_id", "phrase")
        .agg(F.min(rarity).alias("rarest"))
        .select("item_id", "phrase", "rarest.term", "rarest.offset")
    )


def write_postings(docs: DataFrame, terms: DataFrame, folder: str, reach: int) -> DataFrame:
    """Index where ``terms`` stand in ``docs``, each with ``reach`` words either side.

    ``near`` holds those words and ``place`` the term's own place among them.
    The end of each document has a posting too.
    """
    terms = terms.select("term").distinct().union(docs.sparkSession.range(1).select(F.lit(END)))
    first = F.greatest(F.col("at") - reach, F.lit(0))
    near = F.slice("words", first + 1, F.col("at") - first + 1 + reach)
    _places(docs, terms).select(
        "doc_id", "term", "at",
        F.when(F.col("term") != END, near).alias("near"),
        (F.col("at") - first).alias("place"),
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _candidates(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    parts = _blocks(phrases, "phrase")
    return reduce(DataFrame.unionByName, [postings.join(F.broadcast(p), "term") for p in parts])


def phrase_matches(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where the phrases stand word for word: ``doc_id``, ``item_id``, ``start``, ``end``."""
    first, size = F.col("place") - F.col("offset"), F.size("phrase")
    there = F.slice("near", F.greatest(first, F.lit(0)) + 1, size)
    start = F.col("at") - F.col("offset")
    return (
        _candidates(postings, phrases)
        .where((first >= 0) & (there == F.col("phrase")))
        .select("doc_id", "item_id", start.alias("start"), (start + size).alias("end"))
    )


def proximity_matches(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Places ``at`` which have all words of a phrase around them, in any order.

    The distance is the ``reach`` that the postings were written with.
    """
    return (
        _candidates(postings, phrases)
        .where(F.size(F.array_except("phrase", "near")) == 0)
        .select("doc_id", "item_id", "at")
    )


def contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, count_near: bool = False
) -> DataFrame:
    """For each ``doc_id`` how much of the document is text of ``items``.

    ``n_words``; ``n_hit``, the words inside an occurrence of a run of ``window``
    item words (or of a whole shorter item); ``item_ids``, the items found, as
    sorted strings; ``contaminated``, whether there is any.  Null and empty texts
    have no words; without items nothing is hit.  Rows that share a doc_id are
    judged as one document.

    With ``count_near`` there is also ``n_near_items``: the items of which all words
    of such a run stand close together, in any order.  They don't contaminate.
    """
    folder = run_dir(docs.sparkSession, "positional-index")
    with_rarest_term(docs, phrases_of(items, window)).write.parquet(f"{folder}/phrases")
    phrases = docs.sparkSession.read.parquet(f"{folder}/phrases")
    postings = write_postings(docs, phrases, f"{folder}/postings", reach=window - 1)
    ends = postings.where(F.col("term") == END).select("doc_id", F.col("at").alias("n_words"))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("end") - F.greatest("start", F.coalesce("before", F.lit(0)))
    found = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    matches, near_items = phrase_matches(postings, phrases).unionByName(ends, allowMissingColumns=True), []
    if count_near:
        near = proximity_matches(postings, phrases).select("doc_id", F.col("item_id").alias("near_id")).distinct()
        matches = matches.unionByName(near, allowMissingColumns=True)
        near_items = [F.size(F.collect_set("near_id")).cast("long").alias("n_near_items")]
    return (
        matches
        .withColumn("before", before)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.coalesce(F.sum(F.greatest(new, F.lit(0))), F.lit(0)).alias("n_hit"),
            found.alias("item_ids"),
            *near_items,
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` less the rows that contain text of ``items`` (see :func:`contamination`).

    Each row is judged by its own text, also if it has no id or shares it with others.
    """
    row = F.xxhash64("doc_id", "text")
    found = contamination(docs.select(row.alias("doc_id"), "text"), items)
    hit = found.where("contaminated").select(F.col("doc_id").alias("hit"))
    return docs.join(hit, row == F.col("hit"), "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark item, and the items' digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), count_near=True)
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        items.alias("items_sha256"), "contaminated", "n_near_items",
    )
