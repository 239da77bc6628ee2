"""Keeping rows whose text mentions a watched ticker.

The cashtags of each row are exploded and semi-joined with the watchlist.
A watchlist is a small dimension (hundreds of tickers); Spark broadcasts it
when its measured size is under the broadcast threshold, and adaptive
execution falls back to a shuffled join (splitting a hot ticker) otherwise.
Copies of a row are dropped after the semi-join, with one shuffle on ``key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import mentions


def keep_watched(rows: DataFrame, watched: DataFrame, key: str = "id", text: str = "text") -> DataFrame:
    """Rows of ``rows`` with at least one cashtag in ``watched.ticker``; one row per ``key``."""
    exploded = rows.select("*", F.explode(mentions(F.col(text))).alias("_ticker"))
    hits = exploded.join(
        watched.select(F.col("ticker").alias("_ticker")), "_ticker", "left_semi"
    )
    return hits.drop("_ticker").distinct()
