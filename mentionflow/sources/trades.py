"""Trade dumps: every download holds the session's trades so far as CSV lines.

Successive dumps of a ticker repeat earlier trades, so the producer publishes
only the lines the previous dump of the same ticker lacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.fields import DECIMAL_SHAPE, empty_as_null, field, split_fields, trimmed, try_long

TRADE_FIELDS = 8
TEXT_FIELDS = ["board", "source", "buyer", "seller", "initiator"]
TRADE_TIME_SHAPE = r"^\d{8}T\d{6}$"
TRADE_COLUMNS = [
    "dump_id", "line_no", "ticker", "fetched_at", "trade_time", "price", "quantity",
    *TEXT_FIELDS, "reject_reason",
]


def content_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor the header (first field ``time``)."""
    first = field(split_fields(F.col("line")), 0)
    return lines.where((trimmed(F.col("line")) != F.lit("")) & (first != F.lit("time")))


def parse_trades(lines: DataFrame) -> DataFrame:
    """Typed trades with a normalised time; bad lines kept with ``reject_reason``.

    Fields are split at commas and not trimmed.  Reasons: ``bad_shape`` (not 8
    fields), ``bad_time`` (not a real yyyyMMdd'T'HHmmss time), ``bad_number``.
    """
    fields = split_fields(F.col("line"))
    time_text = field(fields, 0)
    parsed_time = F.when(
        time_text.rlike(TRADE_TIME_SHAPE), F.try_to_timestamp(time_text, F.lit("yyyyMMdd'T'HHmmss"))
    )
    price_text, quantity_text = field(fields, 1), field(fields, 2)
    price = F.when(price_text.rlike(DECIMAL_SHAPE), price_text.cast("double"))
    quantity = try_long(quantity_text)
    reason = (
        F.when(F.size(fields) != TRADE_FIELDS, F.lit("bad_shape"))
        .when(parsed_time.isNull(), F.lit("bad_time"))
        .when(price.isNull() | quantity.isNull(), F.lit("bad_number"))
    )
    good = reason.isNull()
    return content_lines(lines).select(
        "dump_id",
        "line_no",
        "ticker",
        "fetched_at",
        "line",
        F.when(good, F.date_format(parsed_time, "yyyy-MM-dd HH:mm:ss")).alias("trade_time"),
        F.when(good, price).alias("price"),
        F.when(good, quantity).alias("quantity"),
        *[F.when(good, empty_as_null(field(fields, 3 + i))).alias(n) for i, n in enumerate(TEXT_FIELDS)],
        F.when(good, price_text).alias("price_text"),
        F.when(good, quantity_text).alias("quantity_text"),
        reason.alias("reject_reason"),
    )


def read_trades(lines: DataFrame) -> DataFrame:
    return parse_trades(lines).select(*TRADE_COLUMNS)


def previous_dumps(lines: DataFrame) -> DataFrame:
    """Each dump with the dump just before it for the same ticker (null for the first).

    Windows are bounded by time, not by how many dumps a busy ticker has:
    dumps are ordered within (ticker, UTC day), and the first dump of a day
    takes the last dump of the ticker's previous day with dumps, found over one
    row per (ticker, day).
    """
    dumps = lines.select("ticker", "dump_id", "fetched_at").distinct().withColumn(
        "day", F.to_date("fetched_at")
    )
    within_day = Window.partitionBy("ticker", "day").orderBy("fetched_at", "dump_id")
    dumps = dumps.withColumn("_prev_same_day", F.lag("dump_id").over(within_day))
    days = dumps.groupBy("ticker", "day").agg(F.max(F.struct("fetched_at", "dump_id")).alias("_last"))
    by_day = Window.partitionBy("ticker").orderBy("day")
    days = days.select("ticker", "day", F.lag(F.col("_last.dump_id")).over(by_day).alias("_prev_day_last"))
    return dumps.join(days, ["ticker", "day"]).select(
        "ticker",
        "dump_id",
        "fetched_at",
        F.coalesce("_prev_same_day", "_prev_day_last").alias("prev_dump_id"),
    )


def last_dumps(lines: DataFrame) -> DataFrame:
    """The latest dump of each ticker (one ``dump_id`` per ticker)."""
    dumps = lines.select("ticker", "dump_id", "fetched_at").distinct()
    latest = dumps.groupBy("ticker").agg(F.max(F.struct("fetched_at", "dump_id")).alias("_m"))
    return latest.select(F.col("_m.dump_id").alias("dump_id"))


def new_lines(lines: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Content lines of each dump that the previous dump did not contain.

    By default identical lines collapse to one.  With ``keep_repeats`` a line
    repeated n times in a dump and m times in the previous one yields n - m
    rows (multiset difference), so repeated identical trades survive.
    """
    content = content_lines(lines).select("dump_id", "ticker", "line")
    prev = previous_dumps(lines).select("dump_id", "prev_dump_id")
    if not keep_repeats:
        distinct = content.distinct()
        with_prev = distinct.join(prev, "dump_id")
        earlier = distinct.select(F.col("dump_id").alias("prev_dump_id"), "line")
        return with_prev.join(earlier, ["prev_dump_id", "line"], "left_anti").select("dump_id", "ticker", "line")
    counts = content.groupBy("dump_id", "ticker", "line").agg(F.count(F.lit(1)).alias("n"))
    earlier = counts.select(F.col("dump_id").alias("prev_dump_id"), "line", F.col("n").alias("m"))
    diff = counts.join(prev, "dump_id").join(earlier, ["prev_dump_id", "line"], "left").select(
        "dump_id", "ticker", "line", (F.col("n") - F.coalesce(F.col("m"), F.lit(0))).alias("extra")
    ).where(F.col("extra") > 0)
    return diff.select(
        "dump_id", "ticker", "line", F.explode(F.array_repeat(F.lit(1), F.col("extra").cast("int"))).alias("_")
    ).drop("_")
