"""Leaderboards: ranking tickers within a period and overall.

Ties in frequency are broken by ticker ascending, so every ranking is total and
reruns give the same order.  Per-period rankings use a window partitioned by
period; the rows per period are bounded by the number of tickers, and Spark
inserts a per-partition group limit before the shuffle when only the top k are
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import color_of


def rank_within_periods(series: DataFrame, period_cols: list[str]) -> DataFrame:
    """Add ``rank`` (1-based) within each period by frequency desc, ticker asc."""
    order = Window.partitionBy(*period_cols).orderBy(F.desc("frequency"), F.asc("ticker"))
    return series.withColumn("rank", F.row_number().over(order))


def top_k_per_period(series: DataFrame, k: int = 10, period_cols: list[str] | None = None) -> DataFrame:
    """The k most-mentioned tickers of every period with their rank."""
    ranked = rank_within_periods(series, period_cols or ["bucket_start"])
    return ranked.where(F.col("rank") <= k)


def rank_tickers(totals: DataFrame, k: int = 5) -> DataFrame:
    """Top k tickers by frequency, numbered from 0 (``id``).

    The global order is a top-k (TakeOrderedAndProject): each task keeps its own
    k best rows and only those reach the final merge.
    """
    top = totals.orderBy(F.desc("frequency"), F.asc("ticker")).limit(k)
    # The numbering window has no partition key, but it only ever sees the k rows.
    numbered = Window.orderBy(F.desc("frequency"), F.asc("ticker"))
    return top.select(
        (F.row_number().over(numbered) - 1).cast("int").alias("id"),
        "ticker",
        "frequency",
        "sentiment",
    )


def with_colour(series: DataFrame, value: str = "sentiment") -> DataFrame:
    return series.withColumn("color", color_of(F.col(value)))
