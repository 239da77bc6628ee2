"""Price bars: corrections, per-period latest bars and OHLCV roll-ups.

All aggregates here are decomposable (min/max, min_by/max_by on time, sums,
counts), so each task pre-aggregates its rows before the shuffle and a hot
ticker costs one row per task and period.  Corrections keep a struct maximum
so that equal versions break ties on the values, the same on every run.  Several grains share one aggregate by expanding
each bar into one key per grain.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.timegrain import EASTERN, PACIFIC, bucket_start_in_zone, check_grain

PRICE_NAMES = ["open", "high", "low", "close", "volume"]
PERIOD_GRAINS = ("minute", "hour", "day", "week", "month", "year")


def latest_statements(bars: DataFrame, version: Sequence[str]) -> DataFrame:
    """One bar per (ticker, ts): the one with the greatest ``version`` columns.

    Identical restatements collapse; remaining ties are broken by the values
    themselves so the choice never depends on partitioning.
    """
    best = F.max(F.struct(*[F.col(v) for v in version], *[F.col(p) for p in PRICE_NAMES]))
    return bars.groupBy("ticker", "ts").agg(best.alias("_b")).select(
        "ticker", "ts", *[F.col(f"_b.{p}").alias(p) for p in PRICE_NAMES]
    )


def _grain_keys(grains: Sequence[str], zone: str):
    return F.array(
        *[
            F.struct(
                F.lit(check_grain(g)).alias("grain"),
                bucket_start_in_zone(F.col("ts"), g, zone).alias("bucket_start"),
            )
            for g in grains
        ]
    )


def last_bar_per_period(bars: DataFrame, grains: Sequence[str] = PERIOD_GRAINS, zone: str = PACIFIC) -> DataFrame:
    """Per grain, ticker and period, the values of the period's latest bar.

    Bar times are unique per ticker once corrections are applied, so taking
    each value at the greatest time picks one bar; ``max_by`` keeps fixed-width
    buffers and the aggregation stays a hash aggregation.
    """
    keyed = bars.select(F.inline(_grain_keys(grains, zone)), "ticker", "ts", *PRICE_NAMES)
    return keyed.groupBy("grain", "ticker", "bucket_start").agg(
        *[F.max_by(p, "ts").alias(p) for p in PRICE_NAMES]
    )


def _ohlcv() -> list:
    """Open of the earliest bar, high, low, close of the latest bar, volume, count.

    Bar times are unique per ticker after corrections, so ``min_by``/``max_by``
    on time pick single bars and keep the aggregation a hash aggregation.
    """
    return [
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ]


def rollup_ohlcv(bars: DataFrame, grains: Sequence[str] = PERIOD_GRAINS, zone: str = PACIFIC) -> DataFrame:
    """True period bars: first open, highest high, lowest low, last close, summed volume."""
    keyed = bars.select(F.inline(_grain_keys(grains, zone)), "ticker", "ts", *PRICE_NAMES)
    return keyed.groupBy("grain", "ticker", "bucket_start").agg(*_ohlcv())


def daily_bars(bars: DataFrame, zone: str) -> DataFrame:
    """Per ticker and calendar day of ``zone``: OHLCV, the day as a date, bar count."""
    day = F.to_date(F.from_utc_timestamp(F.col("ts"), zone))
    return bars.groupBy("ticker", day.alias("day")).agg(*_ohlcv())


def trade_minute_bars(trades: DataFrame, zone: str = EASTERN) -> DataFrame:
    """Minute bars with volume-weighted price from good trades; ``trade_time`` is wall clock of ``zone``.

    Dumps repeat a session's earlier trades, so of each ticker and date the latest dump
    with a trade counts.  Equal trades within a dump are separate ones.  Every dump is
    summed up to minutes before the latest is chosen.
    """
    wall = F.to_timestamp("trade_time")
    # Time and line number in one long, so that the aggregation needs no sort.
    order = F.unix_seconds(wall) * (1 << 31) + F.col("line_no")
    timed = trades.select(
        "ticker", "dump_id", "fetched_at", "price", "quantity", order.alias("at"), F.date_trunc("minute", wall).alias("minute")
    )
    bars = timed.groupBy("ticker", F.to_date("minute").alias("date"), "minute", "fetched_at", "dump_id").agg(
        F.min_by("price", "at").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "at").alias("close"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("price") * F.col("quantity")).alias("value"),
    )
    latest = bars.groupBy("ticker", "date").agg(F.max(F.struct("fetched_at", "dump_id")).alias("latest"))
    latest = latest.select("ticker", "date", "latest.*")
    return bars.join(latest, ["ticker", "date", "fetched_at", "dump_id"]).select(
        "ticker",
        F.to_utc_timestamp("minute", zone).alias("bucket_start"),
        "open", "high", "low", "close", "volume", "trades",
        F.when(F.col("volume") != 0, F.col("value") / F.col("volume")).alias("vwap"),
    )


def consolidated_bars(sources: dict[str, DataFrame]) -> DataFrame:
    """One bar for each ticker and minute that a source has, all of it from the first that does.

    ``sources`` maps names to minute bars, the most trusted first.  ``close_spread`` shows how
    far their closes lie apart.
    """
    ranked = [
        bars.select("ticker", "bucket_start", *(F.col(n).cast("double").alias(n) for n in PRICE_NAMES),
                    F.lit(rank).alias("rank"), F.lit(name).alias("source"))
        for rank, (name, bars) in enumerate(sources.items())
    ]
    return functools.reduce(DataFrame.unionByName, ranked).groupBy("ticker", "bucket_start").agg(
        *(F.min_by(name, "rank").alias(name) for name in PRICE_NAMES),
        F.element_at(F.array(*map(F.lit, sources)), F.min("rank") + 1).alias("source"),
        F.count(F.lit(1)).cast("int").alias("sources"),
        (F.max("close") - F.min("close")).alias("close_spread"),
    )
