"""Mention and sentiment series per ticker and calendar period.

The series is the heart of every view: per ticker and period, ``frequency``
counts cashtag occurrences and ``sentiment`` sums, once per occurrence, the
lexicon score of the post that carries it.

Plan shape: the scan computes event time, the cashtag array and the score in
one narrow stage; posts without cashtags or without a time are dropped before
any shuffle; copies of a post (equal in every column) are removed as exact
duplicates of the narrowed row (id, ts, tickers, score), a hash aggregation
whose shuffle moves only those columns; the exploded mentions are then aggregated with
partial (map-side) aggregation, so a hot ticker is pre-summed in every task
before its single row per task crosses the network.  Several grains are
computed in the same aggregate by expanding each mention into one key per grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import Lexicon, mentions
from mentionflow.functions.timegrain import bucket_start, check_grain, post_time

SERIES_COLUMNS = ["ticker", "bucket_start", "frequency", "sentiment"]


def scored_posts(tweets: DataFrame, lexicon: Lexicon, *extra: str) -> DataFrame:
    """Distinct timed posts that mention a ticker: id, ts, tickers, score, extra.

    With an inlined lexicon the score is computed in the scan and the text
    never crosses the network; a lexicon too large to inline is joined after
    copies are dropped.
    """
    projected = tweets.select(
        "id",
        post_time(F.col("created_at")).alias("ts"),
        mentions(F.col("text")).alias("tickers"),
        *([lexicon.score(F.col("text")).alias("score")] if lexicon.inline else ["text"]),
        *extra,
    ).where(F.col("ts").isNotNull() & (F.size("tickers") > 0))
    posts = projected.distinct()
    if lexicon.inline:
        return posts
    return lexicon.scored(posts, ["id"]).drop("text")


def mention_rows(tweets: DataFrame, lexicon: Lexicon, *extra: str) -> DataFrame:
    """One row per cashtag occurrence of a distinct timed post: id, ts, ticker, score."""
    posts = scored_posts(tweets, lexicon, *extra)
    return posts.select("id", "ts", F.explode("tickers").alias("ticker"), "score", *extra)


def series_from_mentions(rows: DataFrame, grain: str) -> DataFrame:
    """Series at one grain from mention rows (ts, ticker, score)."""
    return (
        rows.groupBy("ticker", bucket_start(F.col("ts"), grain).alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum("score").cast("bigint").alias("sentiment"),
        )
        .select(*SERIES_COLUMNS)
    )


def series_at_grains(rows: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Series at several grains in one aggregate, with a ``grain`` column."""
    keys = F.array(
        *[
            F.struct(F.lit(check_grain(g)).alias("grain"), bucket_start(F.col("ts"), g).alias("bucket_start"))
            for g in grains
        ]
    )
    return (
        rows.select(F.inline(keys), "ticker", "score")
        .groupBy("grain", "ticker", "bucket_start")
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum("score").cast("bigint").alias("sentiment"),
        )
        .select("grain", *SERIES_COLUMNS)
    )


def ticker_series(tweets: DataFrame, lexicon: Lexicon, grain: str = "hour") -> DataFrame:
    """Series of the posts table at one grain."""
    return series_from_mentions(mention_rows(tweets, lexicon), grain)


def mention_frequency(tweets: DataFrame, grain: str = "hour") -> DataFrame:
    """Cashtag occurrences per ticker and period; periods without mentions have no row."""
    posts = tweets.select(
        "id",
        post_time(F.col("created_at")).alias("ts"),
        mentions(F.col("text")).alias("tickers"),
    ).where(F.col("ts").isNotNull() & (F.size("tickers") > 0))
    rows = posts.distinct().select("ts", F.explode("tickers").alias("ticker"))
    return rows.groupBy(
        "ticker", bucket_start(F.col("ts"), grain).alias("bucket_start")
    ).agg(F.count(F.lit(1)).alias("frequency"))


def ticker_sentiment(tweets: DataFrame, lexicon: Lexicon, grain: str = "hour") -> DataFrame:
    """Per ticker and period, the sum over mentions of the mentioning post's score."""
    return ticker_series(tweets, lexicon, grain).select("ticker", "bucket_start", "sentiment")


def text_sentiment(tweets: DataFrame, lexicon: Lexicon, grain: str = "hour") -> DataFrame:
    """Per period and exact text: summed post scores and number of posts.

    The score is computed in the scan, so the shuffle key is (period, text) and
    only the score and a count travel with it.
    """
    posts = tweets.select(
        "id",
        post_time(F.col("created_at")).alias("ts"),
        "text",
    ).where(F.col("ts").isNotNull() & F.col("text").isNotNull())
    posts = lexicon.scored(posts.distinct(), ["id"])
    return posts.groupBy(
        bucket_start(F.col("ts"), grain).alias("bucket_start"), "text"
    ).agg(
        F.sum("score").cast("bigint").alias("sentiment"),
        F.count(F.lit(1)).alias("posts"),
    )


def ticker_totals(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All-time frequency and sentiment per ticker over timed posts."""
    rows = mention_rows(tweets, lexicon)
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("score").cast("bigint").alias("sentiment"),
    )
