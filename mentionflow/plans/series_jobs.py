"""Batch jobs over the posts table: series, sentiment and leaderboards.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; the ``*_SQL`` constants restate each result for DuckDB and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure
from mentionflow.functions.text import Lexicon, sign_of
from mentionflow.operators import ranking, series
from mentionflow.plans.sql_common import HOURLY_SERIES_BASE, POSTS_CTE, SERIES_BASE
from mentionflow.sources.tables import read_table


def load_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, folder, "sentiment_words"))


def posts_and_lexicon(spark: SparkSession, folder: str) -> tuple[DataFrame, Lexicon]:
    configure(spark)
    return read_table(spark, folder, "tweets"), load_lexicon(spark, folder)


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and sentiment per ticker and UTC hour."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    return series.ticker_series(tweets, lexicon, "hour")


HOURLY_SERIES_SQL = HOURLY_SERIES_BASE + "\nSELECT * FROM series"


def mention_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Cashtag occurrences per ticker per UTC hour."""
    configure(spark)
    return series.mention_frequency(read_table(spark, folder, "tweets"), "hour")


MENTION_FREQUENCY_SQL = HOURLY_SERIES_BASE + "\nSELECT ticker, bucket_start, frequency FROM series"


def text_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Summed lexicon score and post count per UTC hour and exact text."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    return series.text_sentiment(tweets, lexicon, "hour")


TEXT_SENTIMENT_SQL = SERIES_BASE + """
SELECT date_trunc('hour', p.ts) AS bucket_start, p.text,
       CAST(sum(s.score) AS BIGINT) AS sentiment, CAST(count(*) AS BIGINT) AS posts
FROM posts p JOIN scores s ON s.id = p.id
WHERE p.ts IS NOT NULL AND p.text IS NOT NULL
GROUP BY 1, 2"""


def ticker_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and UTC hour, each mention adding its whole post's score."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    return series.ticker_sentiment(tweets, lexicon, "hour")


TICKER_SENTIMENT_SQL = HOURLY_SERIES_BASE + "\nSELECT ticker, bucket_start, sentiment FROM series"


def top_k_per_period(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-mentioned tickers of every UTC hour, with sentiment and rank."""
    hourly = hourly_series(spark, folder)
    return ranking.top_k_per_period(hourly, k).select(
        "ticker", "bucket_start", "frequency", "sentiment", F.col("rank").cast("int")
    )


HOURLY_TOP_TEN_SQL = HOURLY_SERIES_BASE + """
SELECT * FROM (
  SELECT ticker, bucket_start, frequency, sentiment,
         CAST(row_number() OVER (PARTITION BY bucket_start ORDER BY frequency DESC, ticker) AS INTEGER) AS rank
  FROM series)
WHERE rank <= 10"""


def rank_tickers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top k tickers by all-time mentions, numbered from 0."""
    tweets, lexicon = posts_and_lexicon(spark, folder)
    return ranking.rank_tickers(series.ticker_totals(tweets, lexicon), k)


TOP_FIVE_TICKERS_SQL = SERIES_BASE + """
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, ticker) - 1 AS INTEGER) AS id,
       ticker, frequency, sentiment
FROM (SELECT ticker, CAST(count(*) AS BIGINT) AS frequency, CAST(sum(score) AS BIGINT) AS sentiment
      FROM mentions GROUP BY ticker)
ORDER BY frequency DESC, ticker LIMIT 5"""


def classify_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly series row with its sentiment sign and display colour."""
    hourly = hourly_series(spark, folder)
    return ranking.with_colour(hourly).select(
        "ticker", "bucket_start", "sentiment", sign_of(F.col("sentiment")).alias("sign"), "color"
    )


HOURLY_SENTIMENT_COLOUR_SQL = HOURLY_SERIES_BASE + """
SELECT ticker, bucket_start, sentiment, CAST(sign(sentiment) AS INTEGER) AS sign,
       CASE WHEN sentiment > 0 THEN 'green' WHEN sentiment < 0 THEN 'red' ELSE 'blue' END AS color
FROM series"""


__all__ = [
    "POSTS_CTE",
    "classify_sentiment",
    "hourly_series",
    "load_lexicon",
    "mention_frequency",
    "rank_tickers",
    "text_sentiment",
    "ticker_sentiment",
    "top_k_per_period",
]
