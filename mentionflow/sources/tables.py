"""Loading the input tables a job reads.

Each table is a Parquet dataset ``<folder>/<name>.parquet``.  Jobs select the
columns they need right after the scan so Parquet reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tweets",
    "feed_lines",
    "bar_lines",
    "quote_lines",
    "trade_lines",
    "message_pages",
    "watchlists",
    "sentiment_words",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
