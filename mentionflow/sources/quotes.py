"""Raw intraday quote responses, one row per response line.

A response starts with header lines (``COLUMNS=DATE,CLOSE,...`` names the
field order), then data lines whose first field is either ``a<epoch>`` (an
anchor: the UTC instant of a session's first bar) or an integer n (n bar
periods after the latest earlier anchor).  Line order matters, so each
response is processed within one window partition ordered by line number; a
response is one HTTP body, so the partition is bounded by the response size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.fields import decimal_or_null, split_fields

DEFAULT_COLUMNS = ["DATE", "CLOSE", "HIGH", "LOW", "OPEN", "VOLUME"]
VALUE_NAMES = ["open", "high", "low", "close", "volume"]
DECODED_COLUMNS = ["fetch_id", "line_no", "ticker", "ts", *VALUE_NAMES, "reject_reason"]

ANCHOR_SHAPE = r"^a\d+$"
OFFSET_SHAPE = r"^\d+$"


def is_data_line(line) -> F.Column:
    first = F.get(split_fields(line), 0)
    return first.rlike(ANCHOR_SHAPE) | first.rlike(OFFSET_SHAPE)


def decode_quotes(lines: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Decode every data line into a timed bar, with ``reject_reason`` for bad ones.

    Reasons, first that applies: ``bad_shape`` (field count differs from the
    COLUMNS header), ``no_anchor`` (an offset before any anchor), ``bad_number``.
    A rejected anchor line still anchors later lines; rejects keep ``ts`` when it
    is known.  Keeps ``fetched_at`` and the value texts (``*_text``) for
    producers that republish the line.
    """
    fields = split_fields(F.col("line"))
    first = F.get(fields, 0)
    columns = F.when(
        F.col("line").startswith("COLUMNS="),
        F.split(F.substr(F.col("line"), F.lit(9)), ","),
    )
    anchor = F.when(first.rlike(ANCHOR_SHAPE), F.substr(first, F.lit(2)).try_cast("bigint"))
    marked = lines.select(
        "fetch_id",
        "ticker",
        "fetched_at",
        "line_no",
        "line",
        fields.alias("_f"),
        first.alias("_first"),
        anchor.alias("_anchor"),
        columns.alias("_cols"),
    )
    so_far = Window.partitionBy("fetch_id").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = marked.select(
        "*",
        F.last("_anchor", ignorenulls=True).over(so_far).alias("_base"),
        F.last("_cols", ignorenulls=True).over(so_far).alias("_seen_cols"),
    )
    data = marked.where(F.col("_first").rlike(ANCHOR_SHAPE) | F.col("_first").rlike(OFFSET_SHAPE))
    cols = F.coalesce(F.col("_seen_cols"), F.array(*[F.lit(c) for c in DEFAULT_COLUMNS]))
    ts_seconds = F.when(F.col("_anchor").isNotNull(), F.col("_anchor")).otherwise(
        F.col("_base") + F.col("_first").try_cast("bigint") * F.lit(period_seconds)
    )
    texts = {
        name: F.get(F.col("_f"), F.array_position(cols, name.upper()).cast("int") - 1)
        for name in VALUE_NAMES
    }
    values = {name: decimal_or_null(text) for name, text in texts.items()}
    numbers_ok = None
    for col in values.values():
        numbers_ok = col.isNotNull() if numbers_ok is None else numbers_ok & col.isNotNull()
    reason = (
        F.when(F.size("_f") != F.size(cols), F.lit("bad_shape"))
        .when(ts_seconds.isNull(), F.lit("no_anchor"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    good = reason.isNull()
    return data.select(
        "fetch_id",
        "line_no",
        "ticker",
        "fetched_at",
        "line",
        F.timestamp_seconds(ts_seconds).alias("ts"),
        *[F.when(good, values[n]).alias(n) for n in VALUE_NAMES],
        *[F.when(good, texts[n]).alias(f"{n}_text") for n in VALUE_NAMES],
        reason.alias("reject_reason"),
    )


def decode_intraday(lines: DataFrame, period_seconds: int = 60) -> DataFrame:
    return decode_quotes(lines, period_seconds).select(*DECODED_COLUMNS)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Each distinct data line of each response with how often it occurs there."""
    return (
        lines.where(is_data_line(F.col("line")))
        .groupBy("fetch_id", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def first_occurrences(decoded: DataFrame) -> DataFrame:
    """Keep the first occurrence (lowest line number) of each line text in a response."""
    first = Window.partitionBy("fetch_id", "line").orderBy("line_no")
    return decoded.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def accepted_bars(lines: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Every well-formed bar.  Lines of equal text can be bars of different sessions."""
    return decode_quotes(lines, period_seconds).where(F.col("reject_reason").isNull())
