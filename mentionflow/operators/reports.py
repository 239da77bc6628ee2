"""Reports that bring posts, tagged messages and prices together by ticker.

Each source is summed up by itself first, so that few and narrow rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import Lexicon, mentions, sign_of
from mentionflow.functions.timegrain import EASTERN, PACIFIC, bucket_start, post_time
from mentionflow.operators.prices import daily_bars
from mentionflow.operators.series import mention_rows, scored_posts


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation, or null for fewer than two rows and where one column is constant."""
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    spread = F.nullif(F.stddev_pop(a) * F.stddev_pop(b), F.lit(0.0))
    return F.when(varied, F.covar_pop(a, b) / spread)


def mention_price_correlation(minute_mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """For every ticker, how the mentions of a minute go with its close and its volume.

    ``bars`` has one bar for each ticker and time.  A bar without mentions in its
    minute counts with 0; mentions in minutes without a bar are left out.
    """
    counts = minute_mentions.select("ticker", F.col("bucket_start").alias("minute"), F.col("frequency").alias("mentions"))
    placed = bars.select("ticker", F.date_trunc("minute", "ts").alias("minute"), "close", "volume")
    pairs = placed.join(counts, ["ticker", "minute"], "left").withColumn(
        "mentions", F.coalesce("mentions", F.lit(0)).cast("double")
    )
    return pairs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("mentions").cast("bigint").alias("mentions"),
        _correlation("close", "mentions").alias("price_corr"),
        _correlation("volume", "mentions").alias("volume_corr"),
    )


def ticker_day_report(
    tweets: DataFrame, lexicon: Lexicon, messages: DataFrame, bars: DataFrame, zone: str = EASTERN
) -> DataFrame:
    """Chatter, tagged messages and prices of every ticker and calendar day of ``zone``.

    ``messages`` are distinct messages and ``bars`` corrected bars.  A day with only one of the
    sources has 0 counts for the others, and null prices without bars.
    """

    def day(ts: str) -> Column:
        return F.to_date(F.from_utc_timestamp(ts, zone)).alias("day")

    posts = mention_rows(tweets.withColumn("author", F.col("user.id")), lexicon, "author")
    # One row for each author, so that counting them needs no sets.
    chatter = posts.groupBy("ticker", day("ts"), "author").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("score").alias("sentiment")
    )
    tag = F.col("sentiment")
    tagged = messages.where(F.col("ts").isNotNull()).groupBy(F.col("symbol").alias("ticker"), day("ts")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(tag == "Bullish").alias("bullish"),
        F.count_if(tag == "Bearish").alias("bearish"),
    )
    prices = daily_bars(bars, zone).select("ticker", "day", "open", "close", "volume")
    rows = chatter.unionByName(tagged, True).unionByName(prices, True)
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
        for name in ("mentions", "sentiment", "messages", "bullish", "bearish")
    ]
    return rows.groupBy("ticker", "day").agg(
        *counts, F.count("author").alias("authors"), *(F.max(name).alias(name) for name in ("open", "close", "volume"))
    ).select("ticker", "day", "mentions", "sentiment", "authors", "messages", "bullish", "bearish", "open", "close", "volume")


def lexicon_against_tags(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How often the sign of the lexicon's score goes with each tag that authors gave their messages."""
    tagged = messages.where(F.col("sentiment").isNotNull()).select("message_id", F.col("sentiment").alias("tag"), "body")
    signs = lexicon.scored(tagged, ["message_id"], text="body").select("tag", sign_of(F.col("score")).alias("sign"))
    counts = signs.groupBy("tag", "sign").agg(F.count(F.lit(1)).alias("messages"))
    # At most three rows for each tag.
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(Window.partitionBy("tag")))


def words_against_tags(messages: DataFrame, words: Column, lexicon: DataFrame) -> DataFrame:
    """How far each of the ``words`` of messages leans towards one tag: the logarithm of smoothed odds.

    A word counts once a message.  ``lexicon`` is the table of words whose weights are shown beside.
    """
    tagged = messages.where(F.col("sentiment").isin("Bullish", "Bearish"))
    tagged = tagged.select((F.col("sentiment") == "Bullish").alias("up"), F.array_distinct(words).alias("words"))
    # A null stands for the message itself, so one pass counts messages and words.
    entries = F.array_append(F.coalesce("words", F.array().cast("array<string>")), F.lit(None).cast("string"))
    counts = tagged.select("up", F.explode(entries).alias("word")).groupBy("word").agg(
        F.count_if("up").alias("bullish"), F.count_if(~F.col("up")).alias("bearish")
    )
    totals = counts.where(F.col("word").isNull())
    up, down = (totals.select(name).scalar() for name in ("bullish", "bearish"))
    odds = (F.col("bullish") + 1) * (down + 2) / ((F.col("bearish") + 1) * (up + 2))
    known = lexicon.select("word", F.col("weight").cast("int").alias("lexicon_weight"))
    return counts.where(F.col("word").isNotNull()).withColumn("weight", F.ln(odds)).join(known, "word", "left")


def mention_surges(hourly: DataFrame, hours: int = 168) -> DataFrame:
    """Each hour's mentions against the ticker's mean over the ``hours`` before it.

    Hours without mentions count as 0.  Rows that lack a whole past, reckoned from the
    earliest hour of all tickers, are left out but count in the past of later ones.
    """
    at = F.floor(F.unix_seconds("bucket_start") / 3600)
    past = Window.partitionBy("ticker").orderBy("hour").rangeBetween(-hours, -1)
    expected = F.coalesce(F.sum("frequency").over(past), F.lit(0)) / hours
    first = hourly.agg(F.min(at)).scalar()
    rows = hourly.withColumn("hour", at).withColumn("expected", expected)
    return rows.where(F.col("hour") >= first + hours).select(
        "ticker", "bucket_start", "frequency", "expected",
        F.when(F.col("expected") > 0, F.col("frequency") / F.col("expected")).alias("surge"),
    )


def ticker_pairs(tweets: DataFrame) -> DataFrame:
    """Per ISO week, the pairs of tickers that posts name together, and the share of posts that name both.

    The share is of the posts that name at least one of the two.  A ticker counts once a post.
    """
    posts = tweets.select(
        "id",
        bucket_start(post_time(F.col("created_at")), "week").alias("bucket_start"),
        F.array_sort(F.array_distinct(mentions(F.col("text")))).alias("tickers"),
    ).where(F.col("bucket_start").isNotNull() & (F.size("tickers") > 0)).distinct()
    single = posts.select("bucket_start", F.explode("tickers").alias("ticker")).groupBy("bucket_start", "ticker").count()
    first = posts.where(F.size("tickers") > 1).select("bucket_start", "tickers", F.posexplode("tickers").alias("at", "ticker_a"))
    others = F.slice("tickers", F.col("at") + 2, F.size("tickers"))
    pairs = first.select("bucket_start", "ticker_a", F.explode(others).alias("ticker_b"))
    pairs = pairs.groupBy("bucket_start", "ticker_a", "ticker_b").agg(F.count(F.lit(1)).alias("posts"))
    for side in ("a", "b"):
        named = single.select("bucket_start", F.col("ticker").alias(f"ticker_{side}"), F.col("count").alias(side))
        pairs = pairs.join(named, ["bucket_start", f"ticker_{side}"])
    overlap = F.col("posts") / (F.col("a") + F.col("b") - F.col("posts"))
    return pairs.select("bucket_start", "ticker_a", "ticker_b", "posts", overlap.alias("overlap"))


def sector_board(daily: DataFrame, sectors: DataFrame) -> DataFrame:
    """The daily series summed up by sector, with each sector's leading ticker and its share of the day.

    ``sectors`` has one row for each ticker.  Others belong to ``Unlisted``.
    """
    placed = daily.join(sectors, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit("Unlisted")))
    # Most mentions first, then the ticker that is least in byte order.
    leading = F.min(F.struct((-F.col("frequency")).alias("n"), "ticker"))
    board = placed.groupBy("bucket_start", "sector").agg(
        F.sum("frequency").alias("mentions"),
        F.sum("sentiment").alias("sentiment"),
        F.count(F.lit(1)).alias("tickers"),
        leading.alias("top"),
    )
    share = F.col("mentions") / F.sum("mentions").over(Window.partitionBy("bucket_start"))
    return board.select(
        "bucket_start", "sector", "mentions", "sentiment", "tickers", F.col("top.ticker").alias("top_ticker"),
        share.alias("share"),
    )


def _next_bars(calls: DataFrame, bars: DataFrame, hours: int) -> DataFrame:
    """``calls`` with ``entry``, the ticker's first bar at or after ``ts``, if there is one within ``hours``.

    Bars and calls are ordered by ticker and day.  Behind a day's last bar, the first one of
    the next day with bars counts, which is looked up among one row for each ticker and day.
    """
    bar, day = F.struct("ts", "open"), F.to_date("ts").alias("day")
    firsts = bars.groupBy("ticker", day).agg(F.min(bar).alias("later"))
    before = F.sequence(F.date_sub("day", -(-hours // 24)), F.date_sub("day", 1))
    firsts = firsts.select("ticker", F.explode(before).alias("day"), "later").groupBy("ticker", "day").agg(
        F.min("later").alias("later")
    )
    rows = calls.select("*", day).unionByName(bars.select("ticker", "ts", day, bar.alias("bar")), True)
    latest_first = Window.partitionBy("ticker", "day").orderBy(F.desc("ts"), F.asc_nulls_last("bar"))
    same_day = F.last("bar", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("entry", same_day).where(F.col("bar").isNull()).join(firsts, ["ticker", "day"], "left")
    found = found.withColumn("entry", F.coalesce("entry", "later")).drop("bar", "later", "day")
    return found.where(F.col("entry.ts") <= F.col("ts") + F.make_dt_interval(hours=F.lit(hours)))


def author_track_record(tweets: DataFrame, lexicon: Lexicon, bars: DataFrame, hours: int = 96) -> DataFrame:
    """How often prices followed each author's posts, and the mean gain of following them.

    A call is a post with a mood and a ticker in it.  It is entered at the open of the next bar
    within ``hours``, and left at the day's last close.  Calls on falling prices gain from a fall.
    """
    bars = bars.where("open > 0 and close > 0")
    posts = scored_posts(tweets.withColumn("author_id", F.col("user.id")), lexicon, "author_id")
    calls = posts.where("score != 0 and author_id is not null").select(
        "author_id", "ts", "score", F.explode(F.array_distinct("tickers")).alias("ticker")
    )

    def day(ts: str) -> Column:
        return F.to_date(F.from_utc_timestamp(ts, PACIFIC)).alias("day")

    exits = bars.groupBy("ticker", day("ts")).agg(F.max_by("close", "ts").alias("exit"))
    entered = _next_bars(calls, bars, hours).select("author_id", "score", "ticker", day("entry.ts"), "entry.open")
    gain = F.signum("score") * (F.col("exit") / F.col("open") - 1)
    return entered.join(exits, ["ticker", "day"]).withColumn("gain", gain).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("gain") > 0).alias("hits"), F.mean("gain").alias("mean_gain")
    )
