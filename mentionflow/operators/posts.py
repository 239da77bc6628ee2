"""Per-post operators: event time, calendar keys, cashtags, tokens and scores.

Each operator computes its per-post values in the scan stage and shrinks the
row before dropping copies.  Copies of a post are equal in every column, so
they are dropped as exact duplicates of the narrowed row: a hash aggregation
(no sort) whose shuffle carries only the derived columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import Lexicon, ascii_space_tokens, mentions, word_tokens
from mentionflow.functions.timegrain import (
    bucket_start,
    calendar_parts,
    iso_week,
    iso_week_year,
    post_time,
)

BUCKET_GRAINS = ("second", "minute", "hour", "day", "month", "year")


def event_times(tweets: DataFrame) -> DataFrame:
    """id and UTC event time of every distinct post (null when unparsable)."""
    return tweets.select("id", post_time(F.col("created_at")).alias("ts")).distinct()


def calendar_keys(tweets: DataFrame, grains=BUCKET_GRAINS) -> DataFrame:
    """One row per timed post and grain: bucket start and integer calendar parts."""
    timed = event_times(tweets).where(F.col("ts").isNotNull())
    keys = []
    for grain in grains:
        start = bucket_start(F.col("ts"), grain)
        parts = calendar_parts(start, grain)
        keys.append(
            F.struct(
                F.lit(grain).alias("grain"),
                start.alias("bucket_start"),
                *[col.alias(name) for name, col in parts.items()],
            )
        )
    return timed.select("id", F.inline(F.array(*keys)))


def iso_week_keys(tweets: DataFrame) -> DataFrame:
    """Monday start, ISO week-year and ISO week of every timed post."""
    timed = event_times(tweets).where(F.col("ts").isNotNull())
    return timed.select(
        "id",
        bucket_start(F.col("ts"), "week").alias("week_start"),
        iso_week_year(F.col("ts")).alias("year"),
        iso_week(F.col("ts")).alias("week"),
    )


def cashtag_occurrences(tweets: DataFrame) -> DataFrame:
    """Every cashtag occurrence: id, 0-based position among the post's cashtags, ticker."""
    tagged = tweets.select("id", mentions(F.col("text")).alias("tickers")).where(
        F.size("tickers") > 0
    )
    return tagged.distinct().select(
        "id", F.posexplode("tickers").alias("position", "ticker")
    ).withColumn("position", F.col("position").cast("int"))


def post_tokens(tweets: DataFrame) -> DataFrame:
    """The scorer's tokens of every post: id, 0-based position, token."""
    tokens = tweets.select("id", word_tokens(F.col("text")).alias("tokens")).where(
        F.size("tokens") > 0
    )
    return tokens.distinct().select(
        "id", F.posexplode("tokens").alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def post_scores(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Lexicon score of every distinct post; null or empty text scores 0."""
    if lexicon.inline:
        return tweets.select("id", lexicon.score(F.col("text")).alias("score")).distinct()
    return lexicon.scored(tweets.select("id", "text").distinct(), ["id"]).select("id", "score")


def polarity_hits(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Hits of the ASCII, space-split, case-sensitive tokenizer: id, position, word, polarity.

    Positions count every space-split token, empty ones included.  The hit list
    is built per row with array functions, so only posts with hits are shuffled.
    """
    if lexicon.inline:
        toks = ascii_space_tokens(F.col("text"))
        indexed = F.transform(toks, lambda t, i: F.struct(i.alias("position"), t.alias("word")))
        hits = F.filter(indexed, lambda s: lexicon.weight_of(s["word"]).isNotNull())
        per_post = tweets.select("id", hits.alias("hits")).where(F.size("hits") > 0)
        rows = per_post.distinct().select("id", F.inline("hits"))
        rows = rows.withColumn("weight", lexicon.weight_of(F.col("word")))
    else:
        rows = lexicon.polarity_hits(tweets.select("id", "text").distinct(), ["id"])
    weight = F.col("weight")
    return rows.select(
        "id",
        F.col("position").cast("int"),
        "word",
        F.when(weight > 0, F.lit("positive")).when(weight < 0, F.lit("negative")).alias("polarity"),
    ).where(F.col("polarity").isNotNull())


def author_influence(tweets: DataFrame) -> DataFrame:
    """followers / friends when friends > 10, else 1.0; plus the author's description."""
    followers = F.col("user.followers_count")
    friends = F.col("user.friends_count")
    ratio = F.when(
        (friends > 10) & followers.isNotNull(), followers.cast("double") / friends.cast("double")
    ).otherwise(F.lit(1.0))
    return tweets.select(
        "id", ratio.alias("influence"), F.col("user.description").alias("description")
    ).distinct()


def geo_language_posts(tweets: DataFrame, langs=("en",)) -> DataFrame:
    """Posts in the given languages with a [longitude, latitude] point on the globe.

    The point must have exactly two non-null values, longitude within
    [-180, 180] and latitude within [-90, 90].  Returns id and the text unchanged.
    """
    point = F.col("coordinates.coordinates")
    lon, lat = F.get(point, 0), F.get(point, 1)
    keep = (
        F.col("lang").isin(*langs)
        & F.col("text").isNotNull()
        & (F.size(point) == 2)
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
    )
    return tweets.where(keep).select("id", F.col("text").alias("value")).distinct()


def newest_posts(tweets: DataFrame, n: int = 10) -> DataFrame:
    """The n posts with the latest event time (ties: greater id), with author and time text.

    Only (id, ts) are shuffled to drop copies; the top n are then joined
    back to fetch author and text for those few rows.
    """
    times = event_times(tweets).where(F.col("ts").isNotNull())
    top = times.orderBy(F.desc("ts"), F.desc("id")).limit(n)
    details = tweets.select("id", F.col("user.screen_name").alias("user"), "text")
    chosen = details.join(F.broadcast(top), "id").distinct()
    return chosen.select(
        "id", "user", "text", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("time")
    )
