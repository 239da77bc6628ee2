"""Reports over several sources: chatter against prices, tags and its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure, run_dir
from mentionflow.functions.text import word_tokens
from mentionflow.operators import prices, reports, serving
from mentionflow.operators.series import mention_frequency, ticker_series
from mentionflow.plans.feed_jobs import DISTINCT_MESSAGES_SQL, WATCHLIST_ENTRIES_CTE
from mentionflow.plans.price_jobs import BARS_CTE, corrected_bars
from mentionflow.plans.quote_jobs import newest_statements
from mentionflow.plans.series_jobs import load_lexicon, posts_and_lexicon
from mentionflow.plans.sql_common import HOURLY_SERIES_BASE, POSTS_CTE, SERIES_BASE, series_cte
from mentionflow.plans.trade_jobs import trade_minute_bars
from mentionflow.plans.view_jobs import read_series_views, ticker_series_into
from mentionflow.sources import views
from mentionflow.sources.messages import flatten_messages
from mentionflow.sources.tables import read_table
from mentionflow.sources.universe import ticker_sectors


def hour_trending_clock_change(spark: SparkSession, folder: str) -> DataFrame:
    """The hour board for every US/Eastern hour a user can pick, served from the stored hourly view."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    root = run_dir(spark, "hour-boards")
    ticker_series_into(spark, tweets, lexicon, root, grains=("hour",))
    return serving.labelled_hour_boards(read_series_views(spark, root))


# Labels are made from the calendar here, not from the hours that have mentions.
LABELLED_HOUR_BOARDS_SQL = HOURLY_SERIES_BASE + """,
clock AS (
  SELECT wall, CASE WHEN timezone('America/New_York', wall) = timezone('America/New_York', wall - INTERVAL 1 HOUR)
                      + INTERVAL 2 HOUR AND extract(hour FROM wall) = 1 AND extract(month FROM wall) = 11
                    THEN timezone('UTC', timezone('America/New_York', wall)) - INTERVAL 1 HOUR
                    ELSE timezone('UTC', timezone('America/New_York', wall)) END AS hour
  FROM (SELECT unnest(generate_series((SELECT min(bucket_start) FROM series) - INTERVAL 1 DAY,
                                      (SELECT max(bucket_start) FROM series), INTERVAL 1 HOUR)) AS wall)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket_start ORDER BY frequency DESC, ticker) AS INTEGER) AS rank FROM series
)
SELECT strftime(wall, '%Y_%m_%d_%H') AS label, ticker, bucket_start, frequency,
       CASE WHEN sentiment > 0 THEN 'green' WHEN sentiment < 0 THEN 'red' ELSE 'blue' END AS color, rank
FROM ranked JOIN clock ON clock.hour = bucket_start WHERE rank <= 10"""


def mention_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How each ticker's minute mentions go with its price and its traded volume."""
    configure(spark)
    counts = mention_frequency(read_table(spark, folder, "tweets"), "minute")
    return reports.mention_price_correlation(counts, corrected_bars(read_table(spark, folder, "bar_lines")))


MENTION_PRICE_CORRELATION_SQL = SERIES_BASE.replace("WITH ", "WITH " + BARS_CTE + ",", 1) + """,
counts AS (SELECT ticker, date_trunc('minute', ts) AS minute, count(*) AS n FROM mentions GROUP BY 1, 2),
pairs AS (
  SELECT b.ticker, b.close, b.volume, coalesce(c.n, 0) AS n
  FROM latest_bars b LEFT JOIN counts c ON c.ticker = b.ticker AND c.minute = date_trunc('minute', b.ts)
)
SELECT ticker, count(*) AS minutes, CAST(sum(n) AS BIGINT) AS mentions,
       CASE WHEN count(DISTINCT close) > 1 AND count(DISTINCT n) > 1 THEN corr(close, n) END AS price_corr,
       CASE WHEN count(DISTINCT volume) > 1 AND count(DISTINCT n) > 1 THEN corr(volume, n) END AS volume_corr
FROM pairs GROUP BY ticker"""


def ticker_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """What was said about each ticker on each Eastern day, by how many authors, and how its price went."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    messages = flatten_messages(read_table(spark, folder, "message_pages"))
    return reports.ticker_day_report(tweets, lexicon, messages, corrected_bars(read_table(spark, folder, "bar_lines")))


TICKER_DAY_REPORT_SQL = SERIES_BASE.replace("WITH ", "WITH " + BARS_CTE + ",", 1) + f""",
flat AS ({DISTINCT_MESSAGES_SQL}),
m AS (
  SELECT ticker, CAST(timezone('America/New_York', timezone('UTC', mentions.ts)) AS DATE) AS day, count(*) AS mentions,
         sum(score) AS sentiment, count(DISTINCT usr.id) AS authors
  FROM mentions JOIN posts ON posts.id = mentions.id GROUP BY 1, 2
),
t AS (
  SELECT symbol AS ticker, CAST(timezone('America/New_York', ts) AS DATE) AS day, count(*) AS messages,
         count(*) FILTER (sentiment = 'Bullish') AS bullish, count(*) FILTER (sentiment = 'Bearish') AS bearish
  FROM flat WHERE ts IS NOT NULL GROUP BY 1, 2
),
b AS (
  SELECT ticker, CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS day, arg_min(open, ts) AS open,
         arg_max(close, ts) AS close, sum(volume) AS volume
  FROM latest_bars GROUP BY 1, 2
)
SELECT ticker, day, CAST(coalesce(mentions, 0) AS BIGINT) AS mentions, CAST(coalesce(sentiment, 0) AS BIGINT) AS sentiment,
       coalesce(authors, 0) AS authors, coalesce(messages, 0) AS messages, coalesce(bullish, 0) AS bullish,
       coalesce(bearish, 0) AS bearish, open, close, volume
FROM m FULL JOIN t USING (ticker, day) FULL JOIN b USING (ticker, day)"""


def lexicon_vs_tags(spark: SparkSession, folder: str) -> DataFrame:
    """How the lexicon's verdict on messages agrees with the tags that their authors set."""
    configure(spark)
    messages = flatten_messages(read_table(spark, folder, "message_pages"))
    return reports.lexicon_against_tags(messages, load_lexicon(spark, folder))


def lexicon_from_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Which words lean bullish or bearish, learned from the tags that authors set."""
    configure(spark)
    messages = flatten_messages(read_table(spark, folder, "message_pages"))
    return reports.words_against_tags(messages, word_tokens(F.col("body")), read_table(spark, folder, "sentiment_words"))


WORDS_AGAINST_TAGS_SQL = f"""
WITH flat AS ({DISTINCT_MESSAGES_SQL}),
tagged AS (SELECT * FROM flat WHERE sentiment IN ('Bullish', 'Bearish')),
words AS (SELECT DISTINCT message_id, sentiment, unnest(string_split_regex(lower(body), '[^a-z_]+')) AS word FROM tagged),
counts AS (
  SELECT word, count(*) FILTER (sentiment = 'Bullish') AS bullish, count(*) FILTER (sentiment = 'Bearish') AS bearish
  FROM words WHERE word <> '' GROUP BY word
),
total AS (
  SELECT count(*) FILTER (sentiment = 'Bullish') AS b, count(*) FILTER (sentiment = 'Bearish') AS r FROM tagged
)
SELECT c.word, bullish, bearish, ln((bullish + 1) * (r + 2) / ((bearish + 1) * (b + 2))) AS weight, w.weight AS lexicon_weight
FROM counts c CROSS JOIN total LEFT JOIN sentiment_words w ON w.word = c.word"""


def mention_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's hourly mentions against its own past week."""
    configure(spark)
    return reports.mention_surges(mention_frequency(read_table(spark, folder, "tweets"), "hour"))


MENTION_SURGES_SQL = HOURLY_SERIES_BASE + """
SELECT s.ticker, s.bucket_start, any_value(s.frequency) AS frequency, coalesce(sum(p.frequency), 0) / 168 AS expected,
       any_value(s.frequency) / nullif(coalesce(sum(p.frequency), 0) / 168, 0) AS surge
FROM series s LEFT JOIN series p ON p.ticker = s.ticker AND p.bucket_start < s.bucket_start
                                AND p.bucket_start >= s.bucket_start - INTERVAL 168 HOUR
WHERE s.bucket_start >= (SELECT min(bucket_start) FROM series) + INTERVAL 168 HOUR
GROUP BY 1, 2"""


def ticker_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which tickers posts name together each week, and how closely they go together."""
    configure(spark)
    return reports.ticker_pairs(read_table(spark, folder, "tweets"))


TICKER_PAIRS_SQL = rf"""WITH {POSTS_CTE},
named AS (
  SELECT DISTINCT id, date_trunc('week', ts) AS bucket_start, unnest(regexp_extract_all(text, '\$([A-Z]+)', 1)) AS ticker
  FROM posts WHERE ts IS NOT NULL
),
single AS (SELECT bucket_start, ticker, count(*) AS n FROM named GROUP BY 1, 2),
pairs AS (
  SELECT a.bucket_start, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS posts
  FROM named a JOIN named b ON a.id = b.id AND a.ticker < b.ticker GROUP BY 1, 2, 3
)
SELECT p.*, posts / (a.n + b.n - posts) AS overlap FROM pairs p
JOIN single a ON a.bucket_start = p.bucket_start AND a.ticker = ticker_a
JOIN single b ON b.bucket_start = p.bucket_start AND b.ticker = ticker_b"""


def sector_board(spark: SparkSession, folder: str) -> DataFrame:
    """How much each industry sector is talked about each day, in what mood, and which ticker leads it."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    sectors = ticker_sectors(read_table(spark, folder, "watchlists"))
    return reports.sector_board(ticker_series(tweets, lexicon, "day"), sectors)


SECTOR_BOARD_SQL = SERIES_BASE + "," + series_cte("day") + "," + WATCHLIST_ENTRIES_CTE + """,
sectors AS (
  SELECT regexp_extract(ticker, '^[A-Z]*', 0) AS ticker, min(sector) AS sector FROM wl_entries WHERE sector <> '' GROUP BY 1
),
placed AS (SELECT s.*, coalesce(sector, 'Unlisted') AS sector FROM series s LEFT JOIN sectors USING (ticker))
SELECT bucket_start, sector, CAST(sum(frequency) AS BIGINT) AS mentions, CAST(sum(sentiment) AS BIGINT) AS sentiment,
       count(*) AS tickers, first(ticker ORDER BY frequency DESC, ticker) AS top_ticker,
       sum(frequency) / sum(sum(frequency)) OVER (PARTITION BY bucket_start) AS share
FROM placed GROUP BY 1, 2"""


def author_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Whose bullish or bearish posts the price followed, and what following them would have gained."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    return reports.author_track_record(tweets, lexicon, corrected_bars(read_table(spark, folder, "bar_lines")))


AUTHOR_TRACK_RECORD_SQL = SERIES_BASE.replace("WITH ", "WITH " + BARS_CTE + ",", 1) + """,
calls AS (
  SELECT DISTINCT m.id, m.ts, m.ticker, m.score, usr.id AS author_id FROM mentions m JOIN posts p ON p.id = m.id
  WHERE score <> 0 AND usr.id IS NOT NULL
),
bars AS (
  SELECT *, CAST(timezone('America/Los_Angeles', timezone('UTC', ts)) AS DATE) AS day FROM latest_bars WHERE open > 0 AND close > 0
),
exits AS (SELECT ticker, day, arg_max(close, ts) AS exit FROM bars GROUP BY 1, 2),
gains AS (
  SELECT author_id, sign(score) * (exit / open - 1) AS gain
  FROM calls c ASOF JOIN bars b ON c.ticker = b.ticker AND c.ts <= b.ts JOIN exits e ON e.ticker = b.ticker AND e.day = b.day
  WHERE b.ts <= c.ts + INTERVAL 96 HOUR
)
SELECT author_id, count(*) AS calls, count(*) FILTER (gain > 0) AS hits, avg(gain) AS mean_gain FROM gains GROUP BY 1"""

CONSOLIDATED_SCHEMA = views.BARS_SCHEMA + ", source STRING, sources INT, close_spread DOUBLE"


def consolidated_bars_into(
    spark: SparkSession, bar_lines: DataFrame, quote_lines: DataFrame, trades: DataFrame, root: str
) -> None:
    """Store one minute history out of archived bars, quote responses and trade bars, in that order of trust."""

    def minutes(bars: DataFrame) -> DataFrame:
        return prices.last_bar_per_period(bars, ["minute"])

    sources = {"archive": minutes(corrected_bars(bar_lines)), "quotes": minutes(newest_statements(quote_lines)), "trades": trades}
    rows = prices.consolidated_bars(sources).withColumn("period", views.period_of(F.col("bucket_start"), "minute"))
    views.upsert_view(spark, rows, root, "consolidated_bars", views.BARS_KEY)


def consolidated_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One minute price history per ticker out of all price feeds, showing where they disagree."""
    configure(spark)
    root = run_dir(spark, "consolidated-bars")
    bars, quotes = (read_table(spark, folder, name) for name in ("bar_lines", "quote_lines"))
    consolidated_bars_into(spark, bars, quotes, trade_minute_bars(spark, folder), root)
    return views.read_view(spark, root, "consolidated_bars", CONSOLIDATED_SCHEMA).drop("period")
