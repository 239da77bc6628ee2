"""Publishing rows to a topic and reading a topic back.

A topic is either a Kafka topic (when bootstrap servers are given and the
Kafka connector is on the classpath) or a Parquet folder, which stands in for
the broker in batch pipelines and tests.  Published rows always carry a string
``value``; folder topics keep the other columns alongside for inspection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(df: DataFrame, topic: str, root: str | None = None, servers: str | None = None) -> None:
    """Append ``df`` (with a ``value`` column) to ``topic``."""
    if servers:
        (
            df.select(F.col("value").cast("string"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    if root is None:
        raise ValueError("a topic folder root or Kafka servers are required")
    df.write.mode("append").parquet(topic_path(root, topic))


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topics/{topic}"


def read_topic(spark: SparkSession, root: str, topic: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(topic_path(root, topic))


def epoch_seconds_text(ts: Column) -> Column:
    """Epoch seconds with a six-digit fraction, as text."""
    return F.format_string("%.6f", F.unix_micros(ts) / F.lit(1_000_000.0))


def publish_time_text(at: dt.datetime | None = None) -> Column:
    """The publish time of one run as an epoch-seconds literal."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return F.lit(f"{at.timestamp():.6f}")
