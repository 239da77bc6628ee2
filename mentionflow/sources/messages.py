"""Pages of a per-symbol message service, as landed responses.

A page is ``response.status`` plus an array of message JSON strings (newest
first).  Successive pages of a symbol repeat messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = (
    "id BIGINT, body STRING, created_at STRING, user STRUCT<id: BIGINT, username: STRING>, "
    "entities STRUCT<sentiment: STRUCT<basic: STRING>>"
)


def successful_pages(pages: DataFrame) -> DataFrame:
    """Pages answered with status 200 that carry a message array."""
    return pages.where((F.col("response.status") == 200) & F.col("messages").isNotNull())


def page_messages(pages: DataFrame) -> DataFrame:
    """Every message of every successful page, as it came: page_id, symbol, position, message."""
    return successful_pages(pages).select(
        "page_id", "symbol", F.posexplode("messages").alias("position", "message")
    ).withColumn("position", F.col("position").cast("int"))


def flatten_messages(pages: DataFrame) -> DataFrame:
    """One row per distinct message id with its fields, least symbol and page count."""
    msgs = page_messages(pages).select(
        "page_id", "symbol", F.from_json("message", MESSAGE_SCHEMA).alias("m")
    ).where(F.col("m.id").isNotNull())
    fields = F.struct(
        F.col("m.body").alias("body"),
        F.try_to_timestamp(F.col("m.created_at"), F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("ts"),
        F.col("m.user.id").alias("user_id"),
        F.col("m.user.username").alias("username"),
        F.col("m.entities.sentiment.basic").alias("sentiment"),
    )
    per_page = msgs.select(F.col("m.id").alias("message_id"), "page_id", "symbol", fields.alias("f"))
    return per_page.groupBy("message_id").agg(
        F.min("symbol").alias("symbol"),
        F.min("f").alias("f"),
        F.count_distinct("page_id").alias("pages"),
    ).select(
        "message_id", "symbol", "f.body", "f.ts", "f.user_id", "f.username", "f.sentiment",
        F.col("pages").cast("bigint"),
    )
