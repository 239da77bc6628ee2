"""Archived minute price bars: headerless CSV lines read by position.

A line is ``ingest_time,ticker,time,open,high,low,close,volume`` with the time
as US/Pacific wall clock.  Lines are read as text so a bad line becomes a
reject with a reason instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.fields import decimal_or_null, field, split_fields, trimmed
from mentionflow.functions.timegrain import (
    BAR_TIME_FORMAT,
    BAR_TIME_SHAPE,
    EASTERN,
    PACIFIC,
    bar_time,
    utc_to_wall_clock,
)

BAR_FIELDS = 8
PRICE_NAMES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = [
    "archive_file",
    "line_no",
    "ingest_time",
    "ticker",
    "ts",
    *PRICE_NAMES,
    "reject_reason",
]


def record_shapes(lines: DataFrame) -> DataFrame:
    """Field count and shape status of every line: ``blank``, ``bad_shape`` or ``ok``."""
    blank = trimmed(F.col("line")) == F.lit("")
    count = F.when(blank, F.lit(0)).otherwise(F.size(split_fields(F.col("line"))))
    status = (
        F.when(blank, F.lit("blank"))
        .when(count != BAR_FIELDS, F.lit("bad_shape"))
        .otherwise(F.lit("ok"))
    )
    return lines.select("archive_file", "line_no", count.cast("int").alias("field_count"), status.alias("status"))


def time_checks(lines: DataFrame) -> DataFrame:
    """Validity of the time field (field 2, trimmed) of lines with at least 3 fields."""
    fields = split_fields(F.col("line"))
    text = trimmed(field(fields, 2))
    valid = text.rlike(BAR_TIME_SHAPE) & F.try_to_timestamp(text, F.lit(BAR_TIME_FORMAT)).isNotNull()
    return lines.where(F.size(fields) >= 3).select(
        "archive_file", "line_no", text.alias("time_text"), F.coalesce(valid, F.lit(False)).alias("valid")
    )


def parse_bars(lines: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Typed bars of every non-blank line, with ``reject_reason`` for bad ones.

    Reasons, first that applies: ``bad_shape`` (not 8 fields), ``bad_time``,
    ``bad_number`` (ingest time, a price or the volume is not a finite
    decimal); rejects keep only their position and reason.  Keeps ``line``.
    """
    fields = F.transform(split_fields(F.col("line")), lambda f: trimmed(f))
    parsed = lines.where(trimmed(F.col("line")) != F.lit("")).select(
        "archive_file",
        "line_no",
        "line",
        F.size(fields).alias("_n"),
        decimal_or_null(field(fields, 0)).alias("_ingest"),
        field(fields, 1).alias("_ticker"),
        bar_time(field(fields, 2), zone).alias("_ts"),
        *[decimal_or_null(field(fields, 3 + i)).alias(f"_{name}") for i, name in enumerate(PRICE_NAMES)],
    )
    numbers_ok = F.col("_ingest").isNotNull()
    for name in PRICE_NAMES:
        numbers_ok = numbers_ok & F.col(f"_{name}").isNotNull()
    reason = (
        F.when(F.col("_n") != BAR_FIELDS, F.lit("bad_shape"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    good = reason.isNull()
    return parsed.select(
        "archive_file",
        "line_no",
        "line",
        F.when(good, F.col("_ingest")).alias("ingest_time"),
        F.when(good, F.col("_ticker")).alias("ticker"),
        F.when(good, F.col("_ts")).alias("ts"),
        *[F.when(good, F.col(f"_{name}")).alias(name) for name in PRICE_NAMES],
        reason.alias("reject_reason"),
    )


def bar_files(spark, path: str) -> DataFrame:
    """Archived bar CSV files as (archive_file, line_no, line) rows.

    Each file is read whole and split into numbered lines, so line numbers
    are exact; archive files are rolled at a bounded size, which bounds each
    task's file.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("archive_file"), "value"
    )
    lines = files.select(
        "archive_file",
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)).alias("line_no", "line"),
    )
    return lines.withColumn("line_no", F.col("line_no").cast("int"))


def read_bars(lines: DataFrame, zone: str = PACIFIC) -> DataFrame:
    return parse_bars(lines, zone).select(*BAR_COLUMNS)


def valid_bars(lines: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Good bars only: line, ingest_time, ticker, ts and the five values."""
    return parse_bars(lines, zone).where(F.col("reject_reason").isNull()).drop("reject_reason")


def zone_views(lines: DataFrame, zone: str = PACIFIC, display: str = EASTERN) -> DataFrame:
    """Instant of every valid bar and its wall clock in ``display``."""
    bars = valid_bars(lines, zone)
    return bars.select("archive_file", "line_no", "ts", utc_to_wall_clock(F.col("ts"), display).alias("eastern"))
