"""Dashboard questions answered as Spark jobs over the posts and bars tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure
from mentionflow.operators import serving, series
from mentionflow.plans.price_jobs import BARS_CTE, corrected_bars
from mentionflow.plans.series_jobs import load_lexicon
from mentionflow.plans.sql_common import HOURLY_SERIES_BASE, MINUTE_SERIES_BASE, SERIES_BASE
from mentionflow.sources.tables import read_table

DEFAULT_HOUR = "2025_12_01_10"


def _minute_series(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    tweets = read_table(spark, folder, "tweets")
    return series.ticker_series(tweets, load_lexicon(spark, folder), "minute")


def serve_hour_trending(spark: SparkSession, folder: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Top ten tickers of one US/Eastern clock hour ('YYYY_MM_DD_HH'), with colour."""
    configure(spark)
    tweets = read_table(spark, folder, "tweets")
    hourly = series.ticker_series(tweets, load_lexicon(spark, folder), "hour")
    return serving.hour_board(hourly, hour)


HOUR_BOARD_SQL = HOURLY_SERIES_BASE + """
SELECT ticker, frequency,
       CASE WHEN sentiment > 0 THEN 'green' WHEN sentiment < 0 THEN 'red' ELSE 'blue' END AS color,
       CAST(row_number() OVER (ORDER BY frequency DESC, ticker) AS INTEGER) AS rank
FROM series
WHERE bucket_start = timezone('UTC', timezone('America/New_York', TIMESTAMP '2025-12-01 10:00:00'))
ORDER BY frequency DESC, ticker LIMIT 10"""


def serve_ticker_timeline(spark: SparkSession, folder: str, ticker: str | None = None) -> DataFrame:
    """One ticker's minute mentions and sentiment signs (default: the most-mentioned ticker)."""
    minutes = _minute_series(spark, folder)
    if ticker is None:
        totals = minutes.groupBy("ticker").agg(F.sum("frequency").alias("frequency"))
        chosen = serving.leading_ticker(totals, "frequency")
        return serving.ticker_timeline(minutes, chosen)
    return serving.ticker_timeline(minutes, ticker)


TIMELINE_SQL = MINUTE_SERIES_BASE + """,
chosen AS (SELECT ticker FROM series GROUP BY ticker ORDER BY sum(frequency) DESC, ticker LIMIT 1)
SELECT CAST(epoch_ms(bucket_start) AS BIGINT) AS epoch_ms, frequency, CAST(sign(sentiment) AS INTEGER) AS sign
FROM series WHERE ticker = (SELECT ticker FROM chosen)"""


def serve_trailing_range(spark: SparkSession, folder: str, span: str = "1 day") -> DataFrame:
    """Each ticker's minute series over its trailing span."""
    return serving.trailing_range(_minute_series(spark, folder), span)


TRAILING_DAY_SQL = MINUTE_SERIES_BASE + """
SELECT s.ticker, s.bucket_start, s.frequency, s.sentiment
FROM series s JOIN (SELECT ticker, max(bucket_start) AS latest FROM series GROUP BY ticker) l ON l.ticker = s.ticker
WHERE s.bucket_start >= l.latest - INTERVAL 1 DAY"""


def serve_regrouped_series(spark: SparkSession, folder: str, unit: str = "hour", n: int = 4) -> DataFrame:
    """The minute series regrouped into n-unit chart buckets."""
    return serving.regroup_series(_minute_series(spark, folder), unit, n)


REGROUPED_FOUR_HOURS_SQL = MINUTE_SERIES_BASE + """
SELECT ticker, timezone('UTC', to_timestamp(CAST(floor(epoch(bucket_start) / 14400) * 14400 AS BIGINT))) AS bucket_start,
       CAST(sum(frequency) AS BIGINT) AS frequency, CAST(sum(sign(sentiment)) AS BIGINT) AS sign_sum
FROM series GROUP BY 1, 2"""


def serve_price_vs_mentions(spark: SparkSession, folder: str, ticker: str | None = None) -> DataFrame:
    """One ticker's minute bars next to its minute mention counts (default: most bars)."""
    configure(spark)
    bars = corrected_bars(read_table(spark, folder, "bar_lines"))
    counts = series.mention_frequency(read_table(spark, folder, "tweets"), "minute")
    chosen = ticker
    if chosen is None:
        chosen = serving.leading_ticker(bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars")), "bars")
    return serving.price_vs_mentions(bars, counts, chosen)


PRICE_VS_MENTIONS_SQL = SERIES_BASE.replace("WITH ", "WITH " + BARS_CTE + ",", 1) + """,
chosen AS (SELECT ticker FROM latest_bars GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1),
b AS (SELECT ts AS minute, open, high, low, close FROM latest_bars WHERE ticker = (SELECT ticker FROM chosen)),
m AS (SELECT date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS frequency FROM mentions
      WHERE ticker = (SELECT ticker FROM chosen) GROUP BY 1)
SELECT CAST(epoch_ms(coalesce(b.minute, m.minute)) AS BIGINT) AS epoch_ms, b.open, b.high, b.low, b.close,
       coalesce(m.frequency, 0) AS frequency
FROM b FULL OUTER JOIN m ON b.minute = m.minute"""
