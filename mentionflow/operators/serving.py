"""Dashboard reads over the stored views, as DataFrame functions.

Parameters are applied as column predicates (never spliced into query text).
Defaults that depend on the data, such as "the most-mentioned ticker", are
computed as one-row DataFrames and semi-joined, so nothing is collected to
the driver to pick them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import color_of, sign_of
from mentionflow.functions.timegrain import EASTERN
from mentionflow.operators.ranking import rank_within_periods

# Trailing spans offered by the dashboard, in seconds; ``all`` keeps every row.
TRAILING_SPANS = {
    "30 minutes": 30 * 60,
    "1 hour": 3600,
    "1 day": 86400,
    "3 days": 3 * 86400,
    "7 days": 7 * 86400,
    "15 days": 15 * 86400,
    "30 days": 30 * 86400,
    "all": None,
}

# Chart regrouping choices: unit -> allowed multiples.
REGROUP_CHOICES = {
    "minute": (1, 2, 5, 10, 15, 30),
    "hour": (1, 2, 3, 4, 6, 8, 12),
    "day": (1,),
    "week": (1,),
    "month": (1, 2, 3, 4, 6),
}


def hour_start_utc(label: str, zone: str = EASTERN) -> Column:
    """UTC instant of a 'YYYY_MM_DD_HH' wall-clock hour in ``zone``.

    An ambiguous hour takes the earlier instant; a missing hour shifts forward.
    """
    local = F.to_timestamp(F.lit(label), "yyyy_MM_dd_HH")
    return F.to_utc_timestamp(local, zone)


def hour_board(hourly: DataFrame, label: str, k: int = 10, zone: str = EASTERN) -> DataFrame:
    """The k most-mentioned tickers of one wall-clock hour, with colour and rank."""
    one_hour = hourly.where(F.col("bucket_start") == hour_start_utc(label, zone))
    ranked = rank_within_periods(one_hour, ["bucket_start"]).where(F.col("rank") <= k)
    return ranked.select("ticker", "frequency", color_of(F.col("sentiment")).alias("color"),
                         F.col("rank").cast("int"))


def hour_labels(hour: Column, zone: str = EASTERN) -> Column:
    """The 'YYYY_MM_DD_HH' labels of ``zone`` that stand for a UTC hour: mostly one.

    Of an hour that clocks repeat, only the first has a label.  A label that clocks skip
    stands for the hour after the jump, as does that hour's own.
    """
    local = F.from_utc_timestamp(hour, zone)
    shown = F.filter(
        F.array(local, local - F.make_dt_interval(hours=F.lit(1))), lambda label: F.to_utc_timestamp(label, zone) == hour
    )
    return F.transform(shown, lambda label: F.date_format(label, "yyyy_MM_dd_HH"))


def labelled_hour_boards(hourly: DataFrame, k: int = 10, zone: str = EASTERN) -> DataFrame:
    """The board of :func:`hour_board` for every label whose hour has mentions."""
    ranked = rank_within_periods(hourly, ["bucket_start"]).where(F.col("rank") <= k)
    return ranked.select(
        F.explode(hour_labels(F.col("bucket_start"), zone)).alias("label"), "ticker", "bucket_start", "frequency",
        color_of(F.col("sentiment")).alias("color"), F.col("rank").cast("int"),
    )


def leading_ticker(totals: DataFrame, measure: str) -> DataFrame:
    """One-row DataFrame with the ticker of the greatest ``measure`` (ties: least ticker)."""
    return totals.orderBy(F.desc(measure), F.asc("ticker")).limit(1).select("ticker")


def choose_ticker(rows: DataFrame, ticker: str | DataFrame) -> DataFrame:
    if isinstance(ticker, str):
        return rows.where(F.col("ticker") == F.lit(ticker))
    return rows.join(ticker.select("ticker"), "ticker", "left_semi")


def ticker_timeline(minute_series: DataFrame, ticker: str | DataFrame) -> DataFrame:
    """One ticker's minute counts and sentiment signs, keyed by epoch milliseconds."""
    rows = choose_ticker(minute_series, ticker)
    return rows.select(
        F.unix_millis("bucket_start").alias("epoch_ms"),
        "frequency",
        sign_of(F.col("sentiment")).alias("sign"),
    )


def trailing_range(minute_series: DataFrame, span: str = "1 day") -> DataFrame:
    """Rows within ``span`` of their ticker's latest minute, bound included.

    The per-ticker latest minute is a grouped max (one row per ticker) joined
    back; adaptive execution broadcasts it, so a hot ticker is never gathered
    into one task.
    """
    if span not in TRAILING_SPANS:
        raise ValueError(f"unknown span {span!r}; expected one of {list(TRAILING_SPANS)}")
    seconds = TRAILING_SPANS[span]
    if seconds is None:
        return minute_series
    latest = minute_series.groupBy("ticker").agg(F.max("bucket_start").alias("_latest"))
    joined = minute_series.join(latest, "ticker")
    bound = F.col("_latest") - F.make_dt_interval(secs=F.lit(seconds))
    return joined.where(F.col("bucket_start") >= bound).drop("_latest")


def regroup_bucket(ts: Column, unit: str, n: int) -> Column:
    """Chart bucket of ``ts``: epoch-aligned minutes, hours and days, Monday weeks,
    and months counted from January."""
    if unit not in REGROUP_CHOICES or n not in REGROUP_CHOICES[unit]:
        raise ValueError(f"unsupported regrouping {n} {unit}")
    if unit in ("minute", "hour", "day"):
        width = n * {"minute": 60, "hour": 3600, "day": 86400}[unit]
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width)
    if unit == "week":
        return F.date_trunc("week", ts)
    index = F.year(ts) * 12 + F.month(ts) - 1
    start = F.floor(index / n) * n
    return F.make_timestamp(
        F.floor(start / 12).cast("int"), (start % 12 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def regroup_series(minute_series: DataFrame, unit: str = "hour", n: int = 4) -> DataFrame:
    """Coarser chart buckets: summed frequency and summed minute sentiment signs."""
    return minute_series.groupBy(
        "ticker", regroup_bucket(F.col("bucket_start"), unit, n).alias("bucket_start")
    ).agg(
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.sum(sign_of(F.col("sentiment"))).cast("bigint").alias("sign_sum"),
    )


def price_vs_mentions(minute_bars: DataFrame, minute_mentions: DataFrame, ticker: str | DataFrame) -> DataFrame:
    """One ticker's minute bars and minute mention counts on one UTC axis.

    Of several bars within a minute the latest counts.  A full outer join on the minute: prices stay null where there is no bar,
    frequency is 0 where there is no mention.
    """
    bars = choose_ticker(minute_bars, ticker).groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(
        *(F.max_by(name, "ts").alias(name) for name in ("open", "high", "low", "close"))
    )
    counts = choose_ticker(minute_mentions, ticker).select(F.col("bucket_start").alias("minute"), "frequency")
    joined = bars.join(counts, "minute", "full_outer")
    return joined.select(
        F.unix_millis("minute").alias("epoch_ms"),
        "open", "high", "low", "close",
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
    )


def live_board(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Tickers of the newest snapshot (ids 0..k-1) with frequency and colour.

    The newest stamp is a one-row aggregate semi-joined back; no snapshots
    gives no rows.
    """
    newest = snapshots.agg(F.max("timestamp").alias("timestamp")).where(F.col("timestamp").isNotNull())
    latest = snapshots.join(F.broadcast(newest), "timestamp", "left_semi").where(F.col("id") < k)
    return latest.select("ticker", "frequency", color_of(F.col("sentiment")).alias("color"))
