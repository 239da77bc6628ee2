"""Posts: the parsed feed table and raw JSON post messages.

Parsed posts (``tweets``) may be delivered more than once; copies are equal in
every column, so a post is identified by ``id``.  Jobs project the columns they
need first and only then drop exact duplicates of that narrow row, so the
de-duplicating shuffle moves a few columns instead of whole posts and stays a
hash aggregation whatever their types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.timegrain import post_time

# Explicit schema of a parsed post, used when posts are read from files or a
# stream rather than from a typed table.
POST_SCHEMA = (
    "id BIGINT, created_at STRING, text STRING, lang STRING, "
    "coordinates STRUCT<coordinates: ARRAY<DOUBLE>>, "
    "user STRUCT<id: BIGINT, screen_name: STRING, followers_count: BIGINT, "
    "friends_count: BIGINT, description: STRING>, "
    "received_at TIMESTAMP"
)

# Fields read from a raw post document (one JSON object per message).  The
# top-level created_at is the post's time; user.created_at is the account's.
POST_DOCUMENT_SCHEMA = (
    "id BIGINT, created_at STRING, text STRING, lang STRING, "
    "coordinates STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>, "
    "user STRUCT<screen_name: STRING, followers_count: BIGINT, "
    "friends_count: BIGINT, description: STRING>"
)

POST_TOPIC = "posts_json"
TEXT_TOPIC = "posts_text"

PARSED_POST_COLUMNS = [
    "msg_offset",
    "id",
    "created_at",
    "ts",
    "text",
    "lang",
    "screen_name",
    "followers_count",
    "friends_count",
    "description",
    "longitude",
    "latitude",
    "reject_reason",
]


def distinct_messages(feed: DataFrame, topic: str | None = POST_TOPIC) -> DataFrame:
    """Messages of one topic, each (topic, msg_offset) once."""
    if topic is not None:
        feed = feed.where(F.col("topic") == topic)
    return feed.select("topic", "msg_offset", "received_at", "value").distinct()


def _variant_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _computed_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """``frame`` with more columns that are computed once a row, however often they are used."""
    return frame.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def parse_post_documents(messages: DataFrame, value: str = "value") -> DataFrame:
    """Parse raw post documents with an explicit schema; bad ones become rejects.

    Adds ``reject_reason``: ``malformed_json`` (not exactly one JSON object), ``no_text``
    (no string ``text``), ``bad_created_at`` (top-level created_at missing or
    unparsable), else null.  Also adds ``has_text`` for callers that only need
    the text check.
    """
    # The value's own hash follows it in an array.  Any other text after the first
    # document, even one with brackets of its own, keeps the hash from being the next element.
    mark = F.xxhash64(value)
    documents = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(","), mark.cast("string"), F.lit("]")))
    doc = F.when(F.try_variant_get("_documents", "$[1]", "bigint") == mark, F.try_variant_get("_documents", "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(F.col("_doc")).startswith("OBJECT"), F.lit(False))

    def is_text(path: str) -> Column:
        return F.col("_is_object") & F.coalesce(_variant_type(F.col("_doc"), path) == "STRING", F.lit(False))

    # Filters on the result are not moved before a generator, so nothing is parsed again for them.
    parsed = _computed_once(messages, _documents=documents)
    parsed = _computed_once(parsed, _doc=doc).withColumn("_is_object", is_object)
    parsed = _computed_once(
        parsed,
        _f=F.when(F.col("_is_object"), F.try_variant_get(F.col("_doc"), "$", POST_DOCUMENT_SCHEMA)),
        has_text=is_text("$.text"),
        _created_is_text=is_text("$.created_at"),
    ).withColumn("_ts", post_time(F.col("_f.created_at")))
    reason = (
        F.when(~F.col("_is_object"), F.lit("malformed_json"))
        .when(~F.col("has_text"), F.lit("no_text"))
        .when(~F.col("_created_is_text") | F.col("_ts").isNull(), F.lit("bad_created_at"))
    )
    good = reason.isNull()
    coords = F.col("_f.coordinates.coordinates")
    return parsed.select(
        *[c for c in messages.columns if c != value],
        F.col(value),
        F.col("has_text"),
        F.when(F.col("has_text"), F.col("_f.text")).alias("doc_text"),
        F.when(F.col("_is_object"), F.col("_f.id")).alias("doc_id"),
        F.when(F.col("_created_is_text"), F.col("_f.created_at")).alias("doc_created_at"),
        F.when(good, F.col("_f.id")).alias("id"),
        F.when(good, F.col("_f.created_at")).alias("created_at"),
        F.when(good, F.col("_ts")).alias("ts"),
        F.when(good, F.col("_f.text")).alias("text"),
        F.when(good, F.col("_f.lang")).alias("lang"),
        F.when(good, F.col("_f.user.screen_name")).alias("screen_name"),
        F.when(good, F.col("_f.user.followers_count")).alias("followers_count"),
        F.when(good, F.col("_f.user.friends_count")).alias("friends_count"),
        F.when(good, F.col("_f.user.description")).alias("description"),
        F.when(good, F.get(coords, 0)).alias("longitude"),
        F.when(good, F.get(coords, 1)).alias("latitude"),
        reason.alias("reject_reason"),
    )


def read_post_files(spark, path: str) -> DataFrame:
    """Typed posts from JSON-lines files (one document per line), rejects kept.

    Each line is read as text and parsed with the explicit document schema, so
    a broken line becomes a reject instead of failing the scan.  Files have no
    message offsets, so ``msg_offset`` is null and rows carry the file name.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.lit(None).cast("bigint").alias("msg_offset"), "value"
    )
    return parse_post_documents(lines).select("file", *PARSED_POST_COLUMNS)


def read_posts(feed: DataFrame) -> DataFrame:
    """Typed posts from the raw post topic, one row per message, rejects kept with a reason."""
    return parse_post_documents(distinct_messages(feed)).select(*PARSED_POST_COLUMNS)


def keep_text_posts(feed: DataFrame) -> DataFrame:
    """Messages of the post topic whose document has a string ``text`` (empty counts)."""
    parsed = parse_post_documents(distinct_messages(feed))
    return parsed.where(F.col("has_text")).select(
        "msg_offset", F.col("doc_id").alias("id"), F.col("doc_text").alias("text")
    )
