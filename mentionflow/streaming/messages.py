"""Raw topic messages as a stream: typed posts, and the time-slotted archive.

Both drop copies of a message, which topic, partition and offset identify.
The parsed-post stream uses the file sink, which commits each micro-batch
exactly once through its own log.  The archive writes each micro-batch under
its batch id with a dynamic partition overwrite, so a batch replayed after a
failure replaces its own files instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions.timegrain import time_slot
from mentionflow.sources.posts import PARSED_POST_COLUMNS, POST_TOPIC, parse_post_documents
from mentionflow.streaming.sources import MESSAGE_KEY, distinct_arrivals, partitioned, trigger_kwargs

ROLL_BYTES = 1 << 20
PARSED_SCHEMA = (
    "msg_offset BIGINT, id BIGINT, created_at STRING, ts TIMESTAMP, text STRING, lang STRING, "
    "screen_name STRING, followers_count BIGINT, friends_count BIGINT, description STRING, "
    "longitude DOUBLE, latitude DOUBLE, reject_reason STRING"
)


def start_post_parsing(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    every: str = "15 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Parse the post topic as messages arrive; bad messages become rejects with a reason."""
    distinct = distinct_arrivals(partitioned(messages).where(F.col("topic") == POST_TOPIC), MESSAGE_KEY)
    parsed = parse_post_documents(distinct).select(*PARSED_POST_COLUMNS)
    return (
        parsed.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )


def read_parsed_posts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PARSED_SCHEMA).parquet(out)


def archive_batch(root: str, slot_minutes: int = 15, roll_bytes: int = ROLL_BYTES):
    """A ``foreachBatch`` function writing messages under topic/slot/chunk folders.

    Within a batch, the messages of each (topic, slot) are dealt out to as many
    chunks as their bytes fill, so files stay near ``roll_bytes`` and a busy slot
    is written by many tasks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            slot = time_slot(F.col("received_at"), slot_minutes).alias("slot")
            slotted = partitioned(batch).select(*MESSAGE_KEY, "value", slot)
            chunks = F.greatest(F.ceil(F.sum(F.octet_length("value")) / roll_bytes), F.lit(1))
            group = F.struct("topic", "slot").alias("group")  # equal for nulls too
            sizes = slotted.groupBy(group).agg(chunks.alias("chunks"))
            dealt = F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.col("chunks"))
            chunk = F.format_string("%08d-%06d", F.lit(batch_id), dealt)
            sized = slotted.select("*", group).join(sizes, "group")
            rows = sized.withColumn("chunk", chunk).drop("group", "chunks")
            (
                rows.repartition("topic", "slot", "chunk")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("topic", "slot", "chunk")
                .parquet(root)
            )
        finally:
            batch.unpersist()

    return write


def start_archive(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    slot_minutes: int = 15,
    roll_bytes: int = ROLL_BYTES,
    every: str = "120 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Copy raw topic messages into time-slotted archive folders, restartable without loss."""
    distinct = distinct_arrivals(partitioned(messages), MESSAGE_KEY)
    return (
        distinct.writeStream.foreachBatch(archive_batch(root, slot_minutes, roll_bytes))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    schema = "msg_offset BIGINT, value STRING, topic STRING, slot STRING, chunk STRING"
    stored = spark.read.schema(schema).parquet(root)
    return stored.select("topic", "slot", "msg_offset", "value")
