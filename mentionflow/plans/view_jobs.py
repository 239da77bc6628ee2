"""Batch jobs that write, merge, export and read back the serving views.

The registered forms take (spark, folder) and store their views in a fresh
folder under the session's shared folder; the ``*_into`` forms take the views
root explicitly for scheduled use.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure, run_dir
from mentionflow.functions.text import Lexicon
from mentionflow.functions.timegrain import post_time
from mentionflow.operators import ranking, series
from mentionflow.plans.series_jobs import load_lexicon
from mentionflow.plans.sql_common import SERIES_BASE, grain_series_select, series_cte
from mentionflow.sources import views
from mentionflow.sources.tables import read_table

SERIES_GRAINS = ("second", "minute", "hour", "day", "week", "month", "year")
BOARD_GRAINS = ("minute", "hour", "day", "week", "month", "year")

HOURLY_VIEW = "ticker_series_hour"

log = logging.getLogger("mentionflow")


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, Lexicon]:
    configure(spark)
    return read_table(spark, folder, "tweets"), load_lexicon(spark, folder)


def _utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def with_period(rows: DataFrame, grain: str = "hour") -> DataFrame:
    return rows.withColumn("period", views.period_of(F.col("bucket_start"), grain))


# --- batch series job ----------------------------------------------------


def ticker_series_into(spark: SparkSession, tweets: DataFrame, lexicon: Lexicon, root: str,
                       grains=SERIES_GRAINS) -> dict:
    """Write the series at every grain into ``<root>/ticker_series/grain=<g>``.

    Returns counts of posts dropped for an unparsable created_at.  A rerun
    upserts: rows with an equal (grain, ticker, bucket_start) are replaced.
    """
    rows = series.series_at_grains(series.mention_rows(tweets, lexicon), grains)
    rows = rows.withColumn("period", views.period_by_grain(F.col("bucket_start"), F.col("grain")))
    views.upsert_view(spark, rows, root, "ticker_series", ["grain", *views.SERIES_KEY],
                      partitions=("grain", "period"))
    untimed = (
        tweets.select("id", "created_at")
        .distinct()
        .where(post_time(F.col("created_at")).isNull())
        .count()
    )
    return {"untimed_posts": untimed}


def read_series_views(spark: SparkSession, root: str) -> DataFrame:
    stored = views.read_view(spark, root, "ticker_series", views.SERIES_SCHEMA,
                             partitions=("grain", "period"))
    return stored.select("grain", *series.SERIES_COLUMNS)


def ticker_series_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch series job: every grain, one stored view per grain, read back."""
    tweets, lexicon = _inputs(spark, folder)
    root = run_dir(spark, "series-views")
    counts = ticker_series_into(spark, tweets, lexicon, root)
    log.info("series views written under %s; posts without a parsable time: %d", root, counts["untimed_posts"])
    return read_series_views(spark, root)


SERIES_AT_ALL_GRAINS_SQL = SERIES_BASE + "\n" + grain_series_select(list(SERIES_GRAINS))


# --- batch trending job --------------------------------------------------


def trending_boards_into(spark: SparkSession, tweets: DataFrame, lexicon: Lexicon, root: str,
                         grains=BOARD_GRAINS) -> None:
    """Rank every ticker of every period and overwrite the rewritten periods.

    Each board is partitioned by grain and period; a rerun replaces whole
    periods, so no stale rows survive in them.
    """
    rows = series.series_at_grains(series.mention_rows(tweets, lexicon), grains)
    ranked = ranking.rank_within_periods(rows, ["grain", "bucket_start"])
    ranked = ranked.withColumn("rank", F.col("rank").cast("int")).withColumn(
        "period", views.period_by_grain(F.col("bucket_start"), F.col("grain"))
    )
    views.write_view(ranked, root, "trending_board", partitions=("grain", "period"))


def trending_board_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch trending job: all tickers of all periods ranked, per grain."""
    tweets, lexicon = _inputs(spark, folder)
    root = run_dir(spark, "trending-views")
    trending_boards_into(spark, tweets, lexicon, root)
    stored = views.read_view(spark, root, "trending_board", views.BOARD_SCHEMA,
                             partitions=("grain", "period"))
    return stored.select("grain", "ticker", "bucket_start", "frequency", "sentiment", "rank")


TRENDING_BOARDS_SQL = SERIES_BASE + """
SELECT grain, ticker, bucket_start, frequency, sentiment,
       CAST(row_number() OVER (PARTITION BY grain, bucket_start ORDER BY frequency DESC, ticker) AS INTEGER) AS rank
FROM (""" + grain_series_select(list(BOARD_GRAINS)) + ")"


# --- keyed upsert, layer merge, export, read, summary ----------------------

UPSERT_CUTOFF = "2025-12-01 00:00:00"


def upsert_series_view(spark: SparkSession, folder: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Upsert the hourly series of posts received before ``cutoff``, then of all
    posts, then replay the second run; return the stored view."""
    tweets, lexicon = _inputs(spark, folder)
    root = run_dir(spark, "upsert-views")
    early = tweets.where(F.col("received_at") < F.lit(_utc(cutoff)))
    runs = [early, tweets, tweets]
    for batch in runs:
        hourly = with_period(series.ticker_series(batch, lexicon, "hour"))
        views.upsert_view(spark, hourly, root, HOURLY_VIEW, views.SERIES_KEY)
    return views.read_view(spark, root, HOURLY_VIEW, views.SERIES_SCHEMA).select(*series.SERIES_COLUMNS)


HOURLY_SERIES_SQL = SERIES_BASE + "," + series_cte("hour") + "\nSELECT * FROM series"

MERGE_CUTOFF = "2025-12-15 00:00:00"


def merge_layers(spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Batch layer owns hours before ``cutoff``; the speed layer owns the rest.

    The batch layer is the series of posts received before the cutoff, so late
    posts for earlier hours that arrive after it are absent.
    """
    tweets, lexicon = _inputs(spark, folder)
    limit = F.lit(_utc(cutoff))
    batch = series.ticker_series(tweets.where(F.col("received_at") < limit), lexicon, "hour")
    speed = series.ticker_series(tweets, lexicon, "hour")
    return merge_series_layers(batch, speed, _utc(cutoff))


def merge_series_layers(batch: DataFrame, speed: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Batch rows before a bucket-aligned cutoff, speed rows from it on."""
    limit = F.lit(cutoff)
    return batch.where(F.col("bucket_start") < limit).unionByName(
        speed.where(F.col("bucket_start") >= limit)
    )


MERGED_LAYERS_SQL = (
    SERIES_BASE + ","
    + series_cte("hour", "batch_layer", "received_at < TIMESTAMPTZ '2025-12-15 00:00:00+00'") + ","
    + series_cte("hour", "speed_layer")
    + """
SELECT * FROM batch_layer WHERE bucket_start < TIMESTAMP '2025-12-15 00:00:00'
UNION ALL
SELECT * FROM speed_layer WHERE bucket_start >= TIMESTAMP '2025-12-15 00:00:00'"""
)


def _stored_hourly(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    tweets, lexicon = _inputs(spark, folder)
    root = run_dir(spark, "hourly-view")
    hourly = with_period(series.ticker_series(tweets, lexicon, "hour"))
    views.upsert_view(spark, hourly, root, HOURLY_VIEW, views.SERIES_KEY)
    return root, views.read_view(spark, root, HOURLY_VIEW, views.SERIES_SCHEMA)


def export_view_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the hourly view to CSV with a header and load it back with its schema."""
    root, stored = _stored_hourly(spark, folder)
    path = f"{root}/export/{HOURLY_VIEW}_csv"
    views.export_csv(spark, stored.select(*series.SERIES_COLUMNS), path)
    return views.import_csv(spark, path, views.SERIES_SCHEMA)


def read_view(spark: SparkSession, folder: str) -> DataFrame:
    """Store the hourly series as a view and scan it back by name."""
    _, stored = _stored_hourly(spark, folder)
    return stored.select(*series.SERIES_COLUMNS)


def summarize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Health check of the stored hourly view: count, first row by key, frequency sum."""
    _, stored = _stored_hourly(spark, folder)
    return views.summarize(stored, views.SERIES_KEY, "frequency")


SERIES_SUMMARY_SQL = SERIES_BASE + "," + series_cte("hour") + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM series) AS row_count,
       f.ticker AS first_ticker, f.bucket_start AS first_bucket_start, f.frequency AS first_frequency,
       (SELECT CAST(sum(frequency) AS BIGINT) FROM series) AS frequency_sum
FROM (SELECT 1) AS one
LEFT JOIN (SELECT * FROM series ORDER BY CAST(ticker AS BLOB), bucket_start LIMIT 1) f ON TRUE"""
