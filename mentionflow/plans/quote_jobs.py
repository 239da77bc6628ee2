"""Batch jobs over raw intraday quote responses: decoding, de-duplication,
publishing and period bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure, run_dir
from mentionflow.functions.timegrain import PACIFIC, utc_to_wall_clock
from mentionflow.operators import prices
from mentionflow.plans.price_jobs import period_bars_into, read_price_views
from mentionflow.sources import quotes, topics
from mentionflow.sources.tables import read_table

BARS_TOPIC = "bars"
ARCHIVED_BARS = (
    "archive_file STRING, line STRING, fetched_at TIMESTAMP, fetch_id STRING, ticker STRING, "
    "ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "quote_lines")


def decode_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every response decoded to a timed bar, rejects with a reason."""
    return quotes.decode_intraday(_lines(spark, folder))


def distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct data lines of each response with their number of copies."""
    return quotes.repeated_lines(_lines(spark, folder))


def newest_statements(lines: DataFrame) -> DataFrame:
    """Per (ticker, minute) the bar of the latest fetch (ties: greater fetch id)."""
    return prices.latest_statements(quotes.accepted_bars(lines), ["fetched_at", "fetch_id"])


def intraday_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded minute bars, newest statement kept, rolled up to US/Eastern days."""
    return prices.daily_bars(newest_statements(_lines(spark, folder)), "America/New_York")


def bar_messages(bars: DataFrame, ingest: F.Column, zone: str = PACIFIC) -> DataFrame:
    """Bars as the CSV messages of the bars topic: ingest,ticker,time,open,high,low,close,volume.

    Values keep the text they had in the response.
    """
    value = F.concat_ws(
        ",",
        ingest,
        F.col("ticker"),
        utc_to_wall_clock(F.col("ts"), zone),
        *[F.col(f"{n}_text") for n in quotes.VALUE_NAMES],
    )
    return bars.withColumn("value", value)


def publish_intraday_bars_into(lines: DataFrame, root: str, at: dt.datetime | None = None,
                               servers: str | None = None) -> dict:
    """Decode, drop repeated lines within a response, publish to the bars topic.

    The topic is one of the Kafka ``servers`` if given, else a folder under ``root``.

    Returns the number of data lines that failed the shape check.
    """
    decoded = quotes.decode_quotes(lines)
    bad_shape = decoded.where(F.col("reject_reason") == "bad_shape").count()
    accepted = quotes.first_occurrences(decoded.where(F.col("reject_reason").isNull()))
    messages = bar_messages(accepted, topics.publish_time_text(at)).select(
        "fetch_id", "ticker", "ts", *quotes.VALUE_NAMES, "value"
    )
    topics.publish(messages, BARS_TOPIC, root, servers)
    return {"bad_shape_lines": bad_shape}


def publish_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The quote producer: decoded, de-duplicated bars published as CSV with an ingest time."""
    lines = _lines(spark, folder)
    root = run_dir(spark, "quote-producer")
    publish_intraday_bars_into(lines, root)
    schema = (
        "fetch_id STRING, ticker STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, volume DOUBLE, value STRING"
    )
    return topics.read_topic(spark, root, BARS_TOPIC, schema)


def quote_bars_batch(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: decode responses, publish bars stamped with their fetch time,
    archive the topic as bar lines, and build the per-grain latest-bar views.

    The archive keeps each bar's instant and fetch beside its line: the line's wall
    clock can't tell the two hours apart when clocks go back.
    """
    lines = _lines(spark, folder)
    root = run_dir(spark, "quote-bars")
    messages = bar_messages(quotes.accepted_bars(lines), topics.epoch_seconds_text(F.col("fetched_at")))
    archived = messages.select(
        F.concat(F.lit("quotes/"), F.date_format("fetched_at", "yyyy-MM-dd")).alias("archive_file"),
        F.col("value").alias("line"),
        "fetched_at", "fetch_id", "ticker", "ts", *quotes.VALUE_NAMES,
    )
    topics.publish(archived, BARS_TOPIC, root)
    archive = topics.read_topic(spark, root, BARS_TOPIC, ARCHIVED_BARS)
    period_bars_into(spark, prices.latest_statements(archive, ["fetched_at", "fetch_id"]), root)
    return read_price_views(spark, root)


QUOTES_CTE = r"""
quote_marked AS (
  SELECT fetch_id, ticker, fetched_at, line_no, line, string_split(line, ',') AS f,
         string_split(line, ',')[1] AS first,
         CASE WHEN regexp_full_match(string_split(line, ',')[1], 'a\d+')
              THEN CAST(substr(string_split(line, ',')[1], 2) AS BIGINT) END AS anchor,
         CASE WHEN starts_with(line, 'COLUMNS=') THEN string_split(substr(line, 9), ',') END AS cols
  FROM quote_lines
),
quote_scoped AS (
  SELECT *,
    last_value(anchor IGNORE NULLS) OVER (PARTITION BY fetch_id ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS base,
    coalesce(last_value(cols IGNORE NULLS) OVER (PARTITION BY fetch_id ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), ['DATE','CLOSE','HIGH','LOW','OPEN','VOLUME']) AS c
  FROM quote_marked
),
quote_values AS (
  SELECT fetch_id, ticker, fetched_at, line_no, line, f, c,
    CASE WHEN anchor IS NOT NULL THEN anchor ELSE base + CAST(first AS BIGINT) * 60 END AS secs,
    f[list_position(c, 'OPEN')] AS open_t, f[list_position(c, 'HIGH')] AS high_t,
    f[list_position(c, 'LOW')] AS low_t, f[list_position(c, 'CLOSE')] AS close_t,
    f[list_position(c, 'VOLUME')] AS volume_t
  FROM quote_scoped
  WHERE regexp_full_match(first, 'a\d+') OR regexp_full_match(first, '\d+')
),
decoded AS (
  SELECT *, make_timestamp(secs * 1000000) AS ts,
    CASE WHEN len(f) <> len(c) THEN 'bad_shape'
         WHEN secs IS NULL THEN 'no_anchor'
         WHEN NOT (regexp_full_match(coalesce(open_t, ''), '[+-]?(\d+(\.\d*)?|\.\d+)')
               AND regexp_full_match(coalesce(high_t, ''), '[+-]?(\d+(\.\d*)?|\.\d+)')
               AND regexp_full_match(coalesce(low_t, ''), '[+-]?(\d+(\.\d*)?|\.\d+)')
               AND regexp_full_match(coalesce(close_t, ''), '[+-]?(\d+(\.\d*)?|\.\d+)')
               AND regexp_full_match(coalesce(volume_t, ''), '[+-]?(\d+(\.\d*)?|\.\d+)')) THEN 'bad_number'
    END AS reject_reason
  FROM quote_values
),
accepted AS (
  SELECT fetch_id, line, line_no, ticker, fetched_at, ts,
    CAST(open_t AS DOUBLE) AS open, CAST(high_t AS DOUBLE) AS high, CAST(low_t AS DOUBLE) AS low,
    CAST(close_t AS DOUBLE) AS close, CAST(volume_t AS DOUBLE) AS volume
  FROM decoded WHERE reject_reason IS NULL
),
newest AS (
  SELECT ticker, ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts
      ORDER BY fetched_at DESC, fetch_id DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) AS rn
    FROM accepted) WHERE rn = 1
)"""

DECODED_QUOTES_SQL = f"""WITH {QUOTES_CTE}
SELECT fetch_id, line_no, ticker, ts,
  CASE WHEN reject_reason IS NULL THEN CAST(open_t AS DOUBLE) END AS open,
  CASE WHEN reject_reason IS NULL THEN CAST(high_t AS DOUBLE) END AS high,
  CASE WHEN reject_reason IS NULL THEN CAST(low_t AS DOUBLE) END AS low,
  CASE WHEN reject_reason IS NULL THEN CAST(close_t AS DOUBLE) END AS close,
  CASE WHEN reject_reason IS NULL THEN CAST(volume_t AS DOUBLE) END AS volume,
  reject_reason
FROM decoded"""

REPEATED_QUOTE_LINES_SQL = r"""
SELECT fetch_id, line, CAST(count(*) AS BIGINT) AS copies FROM quote_lines
WHERE regexp_full_match(string_split(line, ',')[1], 'a\d+') OR regexp_full_match(string_split(line, ',')[1], '\d+')
GROUP BY 1, 2"""

EASTERN_DAILY_BARS_SQL = f"""WITH {QUOTES_CTE}
SELECT ticker, CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS day,
  arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
  sum(volume) AS volume, CAST(count(*) AS BIGINT) AS bars
FROM newest GROUP BY 1, 2"""

_LOCAL = "timezone('America/Los_Angeles', timezone('UTC', ts))"

QUOTE_PERIOD_BARS_SQL = f"WITH {QUOTES_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grain, ticker, timezone('UTC', timezone('America/Los_Angeles', date_trunc('{g}', {_LOCAL}))) AS bucket_start, "
    "arg_max(open, ts) AS open, arg_max(high, ts) AS high, arg_max(low, ts) AS low, "
    "arg_max(close, ts) AS close, arg_max(volume, ts) AS volume FROM newest GROUP BY 2, 3"
    for g in prices.PERIOD_GRAINS
)
