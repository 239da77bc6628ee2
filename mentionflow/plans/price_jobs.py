"""Batch jobs over archived bar lines: validation, corrections and period bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure, run_dir
from mentionflow.operators import prices
from mentionflow.sources import bars as bar_source
from mentionflow.sources import views
from mentionflow.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "bar_lines")


def check_record_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Field count and shape status of every archived bar line."""
    return bar_source.record_shapes(_lines(spark, folder))


def check_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each bar line's time field is a real 'yyyy-MM-dd H:m:s' wall-clock time."""
    return bar_source.time_checks(_lines(spark, folder))


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed minute bars with ingest time as version, bad lines kept with a reason."""
    return bar_source.read_bars(_lines(spark, folder))


def convert_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid bar's Pacific wall-clock time as a UTC instant and as Eastern wall clock."""
    return bar_source.zone_views(_lines(spark, folder))


def corrected_bars(lines: DataFrame) -> DataFrame:
    """Valid minute bars with corrections applied: the latest ingest time wins."""
    return prices.latest_statements(bar_source.valid_bars(lines), ["ingest_time"])


def rollup_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """True OHLCV bars per ticker for every calendar grain, in US/Pacific periods."""
    return prices.rollup_ohlcv(corrected_bars(_lines(spark, folder)))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The lines that are no bars, with the first reason that applies."""
    rejects = parsed.where(F.col("reject_reason").isNotNull())
    return rejects.select("archive_file", "line_no", "line", "reject_reason")


def price_bar_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The archived lines that the batch price job sets aside."""
    return rejected_lines(bar_source.parse_bars(_lines(spark, folder)))


def price_bars_into(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """The batch price job: write rejects and one latest-bar view per grain."""
    parsed = bar_source.parse_bars(lines)
    rejected_lines(parsed).write.mode("overwrite").parquet(f"{root}/bar_rejects")
    good = parsed.where(F.col("reject_reason").isNull())
    period_bars_into(spark, prices.latest_statements(good, ["ingest_time"]), root)


def period_bars_into(spark: SparkSession, latest: DataFrame, root: str) -> None:
    """Store, for every grain and period, the latest of the corrected minute bars."""
    periods = prices.last_bar_per_period(latest).withColumn(
        "period", views.period_by_grain(F.col("bucket_start"), F.col("grain"))
    )
    views.upsert_view(spark, periods, root, "price_bars", ["grain", *views.BARS_KEY],
                      partitions=("grain", "period"))


def read_price_views(spark: SparkSession, root: str) -> DataFrame:
    stored = views.read_view(spark, root, "price_bars", views.BARS_SCHEMA, partitions=("grain", "period"))
    return stored.select("grain", "ticker", "bucket_start", *prices.PRICE_NAMES)


def price_bars_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, corrected minute bars re-keyed to every period, holding its latest bar."""
    lines = _lines(spark, folder)
    root = run_dir(spark, "price-views")
    price_bars_into(spark, lines, root)
    return read_price_views(spark, root)


# DuckDB restatement of bar parsing (Pacific wall clock to UTC).
BARS_CTE = r"""
bar_fields AS (
  SELECT archive_file, line_no, line,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM bar_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
bar_values AS (
  SELECT archive_file, line_no, line, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[1] AS DOUBLE) END AS ingest_time,
    f[2] AS ticker,
    CASE WHEN regexp_full_match(f[3], '\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN timezone('UTC', timezone('America/Los_Angeles', try_strptime(f[3], '%Y-%m-%d %H:%M:%S'))) END AS ts,
    CASE WHEN regexp_full_match(f[4], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[4] AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(f[5], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[5] AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(f[6], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[6] AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(f[7], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[7] AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(f[8], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[8] AS DOUBLE) END AS volume
  FROM bar_fields
),
bars_read AS (
  SELECT *, CASE WHEN n <> 8 THEN 'bad_shape' WHEN ts IS NULL THEN 'bad_time'
                 WHEN ingest_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
                      OR close IS NULL OR volume IS NULL THEN 'bad_number' END AS reject_reason
  FROM bar_values
),
latest_bars AS (
  SELECT ticker, ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts
             ORDER BY ingest_time DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) AS rn
    FROM bars_read WHERE reject_reason IS NULL)
  WHERE rn = 1
)"""

READ_BARS_SQL = f"""WITH {BARS_CTE}
SELECT archive_file, line_no,
  CASE WHEN reject_reason IS NULL THEN ingest_time END AS ingest_time,
  CASE WHEN reject_reason IS NULL THEN ticker END AS ticker,
  CASE WHEN reject_reason IS NULL THEN ts END AS ts,
  CASE WHEN reject_reason IS NULL THEN open END AS open,
  CASE WHEN reject_reason IS NULL THEN high END AS high,
  CASE WHEN reject_reason IS NULL THEN low END AS low,
  CASE WHEN reject_reason IS NULL THEN close END AS close,
  CASE WHEN reject_reason IS NULL THEN volume END AS volume,
  reject_reason
FROM bars_read"""

RECORD_SHAPE_SQL = r"""
SELECT archive_file, line_no,
  CAST(CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 0 ELSE len(string_split(line, ',')) END AS INTEGER) AS field_count,
  CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
       WHEN len(string_split(line, ',')) <> 8 THEN 'bad_shape' ELSE 'ok' END AS status
FROM bar_lines"""

TIME_CHECK_SQL = r"""
SELECT archive_file, line_no, t AS time_text,
  coalesce(regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}:\d{1,2}')
           AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS valid
FROM (SELECT archive_file, line_no, regexp_replace(string_split(line, ',')[3], '^\s+|\s+$', '', 'g') AS t
      FROM bar_lines WHERE len(string_split(line, ',')) >= 3)"""

ZONE_VIEW_SQL = f"""WITH {BARS_CTE}
SELECT archive_file, line_no, ts,
       strftime(timezone('America/New_York', timezone('UTC', ts)), '%Y-%m-%d %H:%M:%S') AS eastern
FROM bars_read WHERE reject_reason IS NULL"""


def _period_bucket_sql(unit: str) -> str:
    local = "timezone('America/Los_Angeles', timezone('UTC', ts))"
    return f"timezone('UTC', timezone('America/Los_Angeles', date_trunc('{unit}', {local})))"


def _grain_union_sql(body: str) -> str:
    return "\nUNION ALL\n".join(
        body.format(grain=g, bucket=_period_bucket_sql(g)) for g in prices.PERIOD_GRAINS
    )


OHLCV_SQL = f"WITH {BARS_CTE}\n" + _grain_union_sql(
    "SELECT '{grain}' AS grain, ticker, {bucket} AS bucket_start, arg_min(open, ts) AS open, "
    "max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume, "
    "CAST(count(*) AS BIGINT) AS bars FROM latest_bars GROUP BY 2, 3"
)

LATEST_BAR_PER_PERIOD_SQL = f"WITH {BARS_CTE}\n" + _grain_union_sql(
    "SELECT '{grain}' AS grain, ticker, {bucket} AS bucket_start, arg_max(open, ts) AS open, "
    "arg_max(high, ts) AS high, arg_max(low, ts) AS low, arg_max(close, ts) AS close, "
    "arg_max(volume, ts) AS volume FROM latest_bars GROUP BY 2, 3"
)
