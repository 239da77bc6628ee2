"""Batch jobs over trade dumps: parsing, dump-to-dump deltas and publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure, run_dir
from mentionflow.operators import prices
from mentionflow.sources import topics, trades
from mentionflow.sources.tables import read_table
from mentionflow.sources.views import path_exists, remove_own_folder

TRADES_TOPIC = "trades"
PUBLISHED_SCHEMA = (
    "dump_id STRING, ticker STRING, line STRING, trade_time STRING, price DOUBLE, quantity BIGINT, "
    "board STRING, source STRING, buyer STRING, seller STRING, initiator STRING, value STRING"
)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "trade_lines")


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trades with normalised time; bad lines kept with a reason."""
    return trades.read_trades(_lines(spark, folder))


def trade_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bars with volume-weighted price, each session's trades counted once."""
    good = trades.read_trades(_lines(spark, folder)).where(F.col("reject_reason").isNull())
    return prices.trade_minute_bars(good)


def snapshot_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of each dump that the ticker's previous dump lacked."""
    return trades.new_lines(_lines(spark, folder))


def publish_trade_deltas_into(spark: SparkSession, lines: DataFrame, root: str,
                              at: dt.datetime | None = None, servers: str | None = None) -> None:
    """Publish the new, well-formed trades of every dump; remember each ticker's latest dump.

    The last dump of each ticker is kept under ``<root>/last_dumps`` and acts
    as the previous dump of that ticker's first dump in the next run.
    """
    state_path, staged = f"{root}/last_dumps", f"{root}/last_dumps_next"
    if path_exists(spark, f"{staged}/_SUCCESS"):  # the last run ended while replacing its memory
        spark.read.parquet(staged).write.mode("overwrite").parquet(state_path)
    cols = ["dump_id", "ticker", "fetched_at", "line_no", "line"]
    current = lines.select(*cols)
    if path_exists(spark, state_path):
        remembered = spark.read.parquet(state_path).select(*cols)
        combined = current.unionByName(remembered)
    else:
        remembered, combined = None, current
    fresh = trades.new_lines(combined)
    if remembered is not None:
        fresh = fresh.join(remembered.select("dump_id").distinct(), "dump_id", "left_anti")
    parsed = trades.parse_trades(current).where(F.col("reject_reason").isNull()).drop("line_no", "fetched_at")
    good = parsed.distinct().join(fresh, ["dump_id", "ticker", "line"], "left_semi")
    value = F.concat_ws(
        ",",
        topics.publish_time_text(at),
        F.col("ticker"),
        F.col("trade_time"),
        F.col("price_text"),
        F.col("quantity_text"),
        *[F.coalesce(F.col(n), F.lit("")) for n in trades.TEXT_FIELDS],
    )
    published = good.select(
        "dump_id", "ticker", "line", "trade_time", "price", "quantity", *trades.TEXT_FIELDS,
        value.alias("value"),
    )
    topics.publish(published, TRADES_TOPIC, root, servers)
    combined.join(trades.last_dumps(combined), "dump_id", "left_semi").write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(state_path)
    remove_own_folder(spark, staged)  # only now: until then it is the one whole copy


def publish_trade_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """The trade producer: each dump's new well-formed trades, published with a publish time."""
    lines = _lines(spark, folder)
    root = run_dir(spark, "trade-producer")
    publish_trade_deltas_into(spark, lines, root)
    return topics.read_topic(spark, root, TRADES_TOPIC, PUBLISHED_SCHEMA)


TRADES_CTE = r"""
trade_content AS (
  SELECT * FROM trade_lines
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' AND string_split(line, ',')[1] <> 'time'
),
trade_parsed AS (
  SELECT dump_id, line_no, ticker, fetched_at, line, f,
    CASE WHEN regexp_full_match(f[1], '\d{8}T\d{6}') THEN try_strptime(f[1], '%Y%m%dT%H%M%S') END AS t,
    CASE WHEN regexp_full_match(f[2], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[2] AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(f[3], '[+-]?\d+') THEN TRY_CAST(f[3] AS BIGINT) END AS quantity
  FROM (SELECT *, string_split(line, ',') AS f FROM trade_content)
),
trade_read AS (
  SELECT *, CASE WHEN len(f) <> 8 THEN 'bad_shape' WHEN t IS NULL THEN 'bad_time'
                 WHEN price IS NULL OR quantity IS NULL THEN 'bad_number' END AS reject_reason
  FROM trade_parsed
),
dumps AS (
  SELECT DISTINCT dump_id, ticker, fetched_at FROM trade_lines
),
prev AS (
  SELECT dump_id, lag(dump_id) OVER (PARTITION BY ticker ORDER BY fetched_at, dump_id) AS prev_dump_id FROM dumps
),
distinct_lines AS (SELECT DISTINCT dump_id, ticker, line FROM trade_content),
fresh AS (
  SELECT d.dump_id, d.ticker, d.line FROM distinct_lines d JOIN prev p ON p.dump_id = d.dump_id
  WHERE NOT EXISTS (SELECT 1 FROM distinct_lines o WHERE o.dump_id = p.prev_dump_id AND o.line = d.line)
)"""

READ_TRADES_SQL = f"""WITH {TRADES_CTE}
SELECT dump_id, line_no, ticker, timezone('UTC', fetched_at) AS fetched_at,
  CASE WHEN reject_reason IS NULL THEN strftime(t, '%Y-%m-%d %H:%M:%S') END AS trade_time,
  CASE WHEN reject_reason IS NULL THEN price END AS price,
  CASE WHEN reject_reason IS NULL THEN quantity END AS quantity,
  CASE WHEN reject_reason IS NULL THEN nullif(f[4], '') END AS board,
  CASE WHEN reject_reason IS NULL THEN nullif(f[5], '') END AS source,
  CASE WHEN reject_reason IS NULL THEN nullif(f[6], '') END AS buyer,
  CASE WHEN reject_reason IS NULL THEN nullif(f[7], '') END AS seller,
  CASE WHEN reject_reason IS NULL THEN nullif(f[8], '') END AS initiator,
  reject_reason
FROM trade_read"""

NEW_DUMP_LINES_SQL = f"WITH {TRADES_CTE}\nSELECT dump_id, ticker, line FROM fresh"

TRADE_MINUTE_BARS_SQL = f"""WITH {TRADES_CTE},
good AS (SELECT *, CAST(t AS DATE) AS date FROM trade_read WHERE reject_reason IS NULL),
chosen AS (
  SELECT * FROM good QUALIFY dense_rank() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, dump_id DESC) = 1
)
SELECT ticker, timezone('UTC', timezone('America/New_York', date_trunc('minute', t))) AS bucket_start,
       first(price ORDER BY t, line_no) AS open, max(price) AS high, min(price) AS low, last(price ORDER BY t, line_no) AS close,
       CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trades, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM chosen GROUP BY 1, 2"""
