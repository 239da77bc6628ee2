"""Fingerprints whose likeness estimates how much text two documents share.

A document is a set of words weighted by how often they occur.  Consistent weighted
sampling draws one of them for each place of the fingerprint, from gamma-distributed
numbers that depend on the word alone.  Two documents draw the same word at the same
height with the probability of their generalised Jaccard similarity: the smaller
weights of all words, summed, over the larger ones.  So the share of equal places
estimates it, with a standard error of at most 1 / (2 * sqrt(PLACES)).

All work is done by column expressions.  Null texts count as empty.  Texts without
words have an empty fingerprint, like only to another empty one.  Rows with equal
``doc_id`` and text are one document.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.config import run_dir

PLACES = 64
#: Words of which the draws are sent to every task: 600 bytes each.  All fit into 16 MB, beyond
#: which Spark doubles the memory for them, on its driver as well.
COMMON_WORDS = 20_000
#: Text in one task.  Its words, with those of the edited texts, then fit into memory.
PARTITION_CHARACTERS = 4_000_000
MOST_PARTITIONS = 100_000
#: What tells documents apart: the id and a hash of the text.
KEY = ["id", "mark"]
#: Stands for a missing id; the lowest number there is.
NO_ID = -(1 << 63)
#: What is sent of a word's draws for each place.  The shift is quickly drawn again.
SENT = ("step", "height")
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column, skipped: int) -> Column:
    """A number between 0 and 1 from 25 of the bits."""
    return (F.shiftrightunsigned(bits, skipped).bitwiseAND((1 << 25) - 1) + 0.5) / float(1 << 25)


def _draws(word: Column, place: Column) -> dict[str, Column]:
    """What a word draws for a place: a gamma-distributed step, a shift, and the height for weight 1.

    The height is a logarithm and comes from a second gamma-distributed number.
    """
    first, second = (F.xxhash64(word, 2 * place + i) for i in (0, 1))
    step = -F.ln(_uniform(first, 0) * _uniform(first, 25))
    shift = F.shiftrightunsigned(first, 50) / float(1 << 14)
    height = F.ln(-F.ln(_uniform(second, 0) * _uniform(second, 25))) - step * (1 - shift)
    return {name: number.cast("float") for name, number in {"step": step, "shift": shift, "height": height}.items()}


def _height(drawn: dict[str, Column], weight: Column) -> Column:
    """The height at which a word of that weight (a logarithm) is drawn; the lowest word wins.

    It falls in steps, so that nearly equal weights mostly have equal heights.
    """
    fallen = drawn["step"] * F.floor(weight / drawn["step"] + drawn["shift"])
    return F.when(weight == 0, drawn["height"]).otherwise(drawn["height"] - fallen)


def _words(texts: DataFrame, *key: str) -> DataFrame:
    """``key`` and ``word``, a number for each word of ``text``."""
    words = texts.select(*key, F.explode(F.split("text", WORD_BREAK)).alias("word")).where("word != ''")
    return words.select(*key, F.xxhash64("word").alias("word"))


def common_words(texts: DataFrame, folder: str) -> DataFrame:
    """The most frequent words with all that they draw, so that it isn't computed for each text again."""
    counted = _words(texts).groupBy("word").count()
    # At most ten times as many words can be that frequent, so few are left to put in order.
    least = counted.agg(F.sum("count") / (10 * COMMON_WORDS)).scalar()
    counted = counted.where(F.col("count") >= least).orderBy(F.desc("count")).limit(COMMON_WORDS)
    counted.select("word").write.parquet(folder)
    drawn = F.transform(
        F.sequence(F.lit(0), F.lit(PLACES - 1)),
        lambda place: F.struct(*(_draws(F.col("word"), place)[name].alias(name) for name in SENT)),
    )
    common = texts.sparkSession.read.parquet(folder).withColumn("drawn", drawn)
    return common.select("word", *(f"drawn.{name}" for name in SENT))


def fingerprints(texts: DataFrame, common: DataFrame, *key: str) -> DataFrame:
    """``key`` and ``places``, the fingerprint, of each ``text`` that has a word.

    ``common`` is the result of :func:`common_words` for any texts.  It makes
    this faster and doesn't change the fingerprints.  Texts are not moved if they are
    already distributed by a part of the key.
    """
    weighted = _words(texts, *key).groupBy(*key, "word").agg(F.ln(F.count("*")).alias("weight"))
    weighted = weighted.join(F.broadcast(common), "word", "left")

    def height(place: int) -> Column:
        drawn = _draws(F.col("word"), F.lit(place))
        known = drawn | {name: F.get(name, F.lit(place)) for name in SENT}
        anew = _height(drawn, F.col("weight"))
        return F.when(F.col("height").isNotNull(), _height(known, F.col("weight"))).otherwise(anew)

    lowest = (F.hash(F.min(height(place))) for place in range(PLACES))
    return weighted.groupBy(*key).agg(F.array(*(F.pmod(low, F.lit(1 << 16)) for low in lowest)).alias("places"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal places, from 0 to 1."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same))
    return F.when(one == other, 1.0).otherwise(equal / PLACES)


def as_text(places: Column) -> Column:
    """A fingerprint as hexadecimal digits, four for each place."""
    return F.concat_ws("", F.transform(places, lambda place: F.lpad(F.lower(F.hex(place)), 4, "0")))


def followers(keys: DataFrame, folder: str) -> DataFrame:
    """``keys`` with ``next``, the ``KEY`` that follows in descending order; the first follows the last.

    Keys are dealt out by ranges.  Each range is ordered by itself, and its last key
    is followed by the first one of the next range.  The result is stored below ``folder``,
    so that plans that use it several times stay small and share their shuffles.
    """
    order = [F.desc(name) for name in KEY]
    ranges = keys.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/ranges")
    ranges = keys.sparkSession.read.parquet(f"{folder}/ranges")
    heads = ranges.groupBy("range").agg(F.max(F.struct(*KEY)).alias("head"))
    # One row for each range.
    after = F.lead("head").over(Window.orderBy("range"))
    heads = heads.select("range", F.coalesce(after, F.max("head").over(Window.partitionBy())).alias("head"))
    following = F.lead(F.struct(*KEY)).over(Window.partitionBy("range").orderBy(*order))
    followed = ranges.withColumn("next", following).join(heads, "range")
    followed.withColumn("next", F.coalesce("next", "head")).drop("range", "head").write.parquet(f"{folder}/next")
    return keys.sparkSession.read.parquet(f"{folder}/next")


def edited_texts(docs: DataFrame, links: DataFrame, parts: int) -> DataFrame:
    """``docs`` without copies, with ``n_chars`` and ``edited``, in ``parts`` partitions by the key.

    ``links`` is the result of :func:`followers`.  Where this is used twice, texts are sent once.
    """
    # Copies are numbered, not aggregated: Spark doesn't share the shuffles above an aggregate of texts.
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    texts = docs.repartition(parts, *KEY).withColumn("copy", copy).where("copy = 1").drop("copy")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    owners = links.select(F.struct(*KEY).alias("owner"), "n_chars", "next.*")
    begun = owners.join(texts, KEY).select(
        "owner.*", "n_chars", F.substring("text", F.lit(1), half).alias("beginning")
    )
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), "beginning")
    return texts.join(begun, KEY).withColumn("edited", edited)


#: A plan with all places takes half a megabyte of text.
PLANNED_ONCE = {"spark.sql.adaptive.enabled": "false", "spark.sql.maxPlanStringLength": "8k"}


@contextlib.contextmanager
def _planned_once(spark: SparkSession):
    """Keeps Spark's driver from planning all places again, and describing them in full, after each stage."""
    before = {name: spark.conf.get(name) for name in PLANNED_ONCE}
    try:
        for name, value in PLANNED_ONCE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    In an edited text, the second half is replaced by as much of the next document's
    beginning, in the order of descending ids.  Documents without an id come last.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "fingerprints")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    links = followers(docs.select(*KEY, F.length("text").alias("n_chars")).distinct(), f"{folder}/order")
    # All that follows stays distributed by the key; only the beginnings are sent to another document.
    size = links.agg(F.sum("n_chars")).first()[0] or 0
    parts = min(size // PARTITION_CHARACTERS + 1, MOST_PARTITIONS)
    both = edited_texts(docs, links, parts)
    versions = F.array(
        *(F.struct(F.lit(name == "edited").alias("is_edited"), F.col(name).alias("text")) for name in ("text", "edited"))
    )
    found = fingerprints(both.select(*KEY, F.inline(versions)), common_words(docs, f"{folder}/common"), *KEY, "is_edited")
    places = {
        name: F.any_value(F.when(F.col("is_edited") == is_edited, F.col("places")), ignoreNulls=True).alias(name)
        for name, is_edited in (("places", False), ("edited_places", True))
    }
    found = found.groupBy(*KEY).agg(*places.values())
    digests = both.select(*KEY, "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    filled = {name: F.coalesce(name, F.array().cast("array<int>")) for name in places}
    with _planned_once(spark):
        found = digests.join(found, KEY, "left").join(links.select(*KEY, "next"), KEY)
        found.withColumns(filled).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    following = found.select(F.struct(*KEY).alias("next"), F.col("places").alias("next_places"))
    return found.join(following, "next").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        as_text(F.col("places")).alias("fingerprint"),
        as_text(F.col("edited_places")).alias("edited_fingerprint"),
        likeness(F.col("places"), F.col("edited_places")).alias("near_edited"),
        likeness(F.col("places"), F.col("next_places")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and neighbours."""
    return edited_likeness(spark.read.parquet(f"{folder}/documents.parquet"))
