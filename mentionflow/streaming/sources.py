"""Streaming inputs: post and raw-message streams, and arrival de-duplication.

Streams are read with explicit schemas.  A file landing folder works with any
trigger; a Kafka topic works where the Kafka connector is on the classpath.
Copies are dropped however late they come, which takes state for every key seen.
A job can ask for a bound on that instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.sources.posts import POST_SCHEMA, parse_post_documents

MESSAGE_SCHEMA = (
    "topic STRING, topic_partition INT, msg_offset BIGINT, received_at TIMESTAMP, value STRING"
)

# What identifies a message.  Landed files without a partition column read null there.
MESSAGE_KEY = ["topic", "topic_partition", "msg_offset"]


def file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over files landing under ``path``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def post_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    return file_stream(spark, path, POST_SCHEMA, fmt, max_files_per_trigger)


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, MESSAGE_SCHEMA, "parquet", max_files_per_trigger)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """Raw messages of a Kafka topic with the columns of ``MESSAGE_SCHEMA``."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_post_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Posts from a Kafka topic of post JSON documents (see :func:`posts_of`)."""
    return posts_of(kafka_message_stream(spark, servers, topic))


def posts_of(messages: DataFrame) -> DataFrame:
    """The posts among raw messages: ``id``, ``created_at``, ``text``, ``lang``, ``received_at``.

    A post without an id is identified by its place in the topic.  Messages that
    are no posts are left out here; ``start_post_parsing`` stores them with the reason.
    """
    posts = parse_post_documents(partitioned(messages)).where(F.col("reject_reason").isNull())
    place = F.xxhash64(*MESSAGE_KEY)
    return posts.select(F.coalesce("id", place).alias("id"), "created_at", "text", "lang", "received_at")


def partitioned(messages: DataFrame) -> DataFrame:
    """``messages`` with a ``topic_partition``: 0 where the source has no such column."""
    if "topic_partition" in messages.columns:
        return messages
    return messages.withColumn("topic_partition", F.lit(0))


def distinct_arrivals(stream: DataFrame, keys: list[str], within: str | None = None) -> DataFrame:
    """The first row of every key; no other row is lost, however far it lags behind.

    With ``within``, a key is forgotten that long after it was seen, and a later copy
    counts again.  The time is that at which the stream sees a row.
    """
    if within is None:
        return stream.dropDuplicates(keys)
    seen = stream.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", within)
    return seen.dropDuplicatesWithinWatermark(keys).drop("seen_at")


def preview(stream: DataFrame, name: str, to_console: bool = False, mode: str = "update"):
    """Show a stream's results while it runs: the console, or an in-memory
    table queryable as ``name``.  For small results only."""
    writer = stream.writeStream.outputMode(mode)
    if to_console:
        return writer.format("console").option("truncate", False).start()
    return writer.format("memory").queryName(name).start()


def trigger_kwargs(every: str | None, available_now: bool = False) -> dict:
    """``DataStreamWriter.trigger`` arguments: a processing-time period, or drain and stop."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": every or "15 seconds"}
