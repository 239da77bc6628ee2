"""Batch jobs over raw feed messages, message pages and watchlists:
parsing, filtering by watchlist, producers and archive slots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import configure, run_dir
from mentionflow.functions.text import mentions
from mentionflow.functions.timegrain import time_slot
from mentionflow.operators import posts as post_ops
from mentionflow.operators import series
from mentionflow.operators.watchlist import keep_watched
from mentionflow.plans.series_jobs import load_lexicon
from mentionflow.plans.sql_common import POSTS_CTE
from mentionflow.sources import messages, posts, topics, universe
from mentionflow.sources.tables import read_table

TEXT_TOPIC = "posts_text"
TRACKED_TOPIC = "tracked_posts"
MESSAGES_TOPIC = "messages"

log = logging.getLogger("mentionflow")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


# --- raw post messages ----------------------------------------------------


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts from raw post messages, bad messages kept with a reason."""
    return posts.read_posts(_table(spark, folder, "feed_lines"))


def keep_text_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post messages whose document carries a string text."""
    return posts.keep_text_posts(_table(spark, folder, "feed_lines"))


def feed_series(feed: DataFrame, lexicon, grain: str = "hour") -> tuple[DataFrame, DataFrame]:
    """Series from raw post messages, and the rejected messages.

    A post id carried by several messages counts once; documents without an
    id count per message.
    """
    parsed = posts.parse_post_documents(posts.distinct_messages(feed))
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("msg_offset", "reject_reason")
    good = parsed.where(F.col("reject_reason").isNull())
    keyed = good.select(
        F.coalesce(F.col("id"), -F.col("msg_offset") - 1).alias("post_key"),
        "ts",
        "text",
        mentions(F.col("text")).alias("tickers"),
    ).where(F.size("tickers") > 0)
    scored = lexicon.scored(keyed.dropDuplicates(["post_key"]), ["post_key"])
    rows = scored.select("ts", F.explode("tickers").alias("ticker"), "score")
    return series.series_from_mentions(rows, grain), rejects


def feed_lines_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ticker series built straight from raw post messages."""
    feed = _table(spark, folder, "feed_lines")
    hourly, rejects = feed_series(feed, load_lexicon(spark, folder))
    counts = {r["reject_reason"]: r["n"] for r in rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("rejected post messages by reason: %s", counts)
    return hourly


def feed_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages of all post topics are no usable posts, by reason."""
    feed = posts.distinct_messages(_table(spark, folder, "feed_lines")).select("value")
    topic = _table(spark, folder, "topic_messages").select("topic_partition", "msg_offset", "value").distinct()
    parsed = posts.parse_post_documents(feed.unionByName(topic.select("value")))
    return (
        parsed.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def assign_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Archive slots of every distinct message for 15-minute, 30-minute and daily rolls."""
    feed = _table(spark, folder, "feed_lines").select("topic", "msg_offset", "received_at").distinct()
    return feed.select(
        "topic",
        "msg_offset",
        time_slot(F.col("received_at"), 15).alias("slot_15"),
        time_slot(F.col("received_at"), 30).alias("slot_30"),
        time_slot(F.col("received_at"), 0).alias("slot_day"),
    )


# --- watchlists -----------------------------------------------------------


def load_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every list entry in both layouts: ticker, cashtag, name, sector."""
    return universe.load_universe(_table(spark, folder, "watchlists"))


def union_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tickers over all lists with the number of lists holding each."""
    return universe.union_watchlists(_table(spark, folder, "watchlists"))


def filter_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that mention at least one watchlist ticker."""
    tweets = _table(spark, folder, "tweets")
    watched = universe.watchlist_tickers(_table(spark, folder, "watchlists"))
    return keep_watched(tweets.select("id", "text"), watched).select("id", "text")


def _published(rows: DataFrame, topic: str, schema: str, servers: str | None) -> DataFrame:
    """Publish ``rows`` to Kafka ``servers``, or else to a folder topic, and return what was published."""
    spark = rows.sparkSession
    if servers:
        topics.publish(rows, topic, servers=servers)
        return rows
    root = run_dir(spark, topic)
    topics.publish(rows, topic, root)
    return topics.read_topic(spark, root, topic, schema)


def publish_watchlist_posts(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """The post producer: documents with text that mention a watchlist ticker, published as JSON."""
    feed = _table(spark, folder, "feed_lines")
    watched = universe.watchlist_tickers(_table(spark, folder, "watchlists"))
    parsed = posts.parse_post_documents(posts.distinct_messages(feed)).where(F.col("has_text"))
    docs = parsed.select("msg_offset", F.col("doc_id").alias("id"), F.col("doc_text").alias("text"), "value")
    kept = keep_watched(docs, watched, key="msg_offset")
    return _published(kept, TRACKED_TOPIC, "msg_offset BIGINT, id BIGINT, text STRING, value STRING", servers)


def publish_text_posts(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """The text-only producer: English posts with a point on the globe, as bare text."""
    tweets = _table(spark, folder, "tweets")
    kept = post_ops.geo_language_posts(tweets, ("en",))
    return _published(kept, TEXT_TOPIC, "id BIGINT, value STRING", servers)


# --- message pages --------------------------------------------------------


def flatten_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct message of the successful pages, with its fields."""
    return messages.flatten_messages(_table(spark, folder, "message_pages"))


def publish_message_pages(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """The message poller: every message of every successful page, published as it came."""
    rows = messages.page_messages(_table(spark, folder, "message_pages")).withColumn(
        "value", F.col("message")
    )
    schema = "page_id BIGINT, symbol STRING, position INT, message STRING"
    return _published(rows, MESSAGES_TOPIC, schema, servers)


# --- DuckDB restatements --------------------------------------------------

FEED_DOCS_CTE = r"""
feed_docs AS (
  SELECT msg_offset, value,
    CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT DISTINCT ON (topic, msg_offset) * FROM feed_lines WHERE topic = 'posts_json')
),
feed_typed AS (
  SELECT msg_offset, value, is_object,
    CASE WHEN is_object THEN coalesce(json_type(value, '$.text') = 'VARCHAR', false) ELSE false END AS has_text,
    CASE WHEN is_object THEN coalesce(json_type(value, '$.created_at') = 'VARCHAR', false) ELSE false END AS created_is_text,
    CASE WHEN is_object THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS doc_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.text') END AS doc_text,
    CASE WHEN is_object THEN json_extract_string(value, '$.created_at') END AS doc_created_at
  FROM feed_docs
),
feed_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(doc_created_at, '(?i)^(mon|tue|wed|thu|fri|sat|sun) ')
         THEN timezone('UTC', try_strptime(substr(doc_created_at, 5), '%b %d %H:%M:%S %z %Y')) END AS ts
  FROM feed_typed
),
feed_read AS (
  SELECT *, CASE WHEN NOT is_object THEN 'malformed_json' WHEN NOT has_text THEN 'no_text'
                 WHEN NOT created_is_text OR ts IS NULL THEN 'bad_created_at' END AS reject_reason
  FROM feed_parsed
)"""

KEEP_TEXT_POSTS_SQL = f"WITH {FEED_DOCS_CTE}\nSELECT msg_offset, doc_id AS id, doc_text AS text FROM feed_read WHERE has_text"

READ_POSTS_SQL = f"""WITH {FEED_DOCS_CTE}
SELECT msg_offset,
  CASE WHEN reject_reason IS NULL THEN doc_id END AS id,
  CASE WHEN reject_reason IS NULL THEN doc_created_at END AS created_at,
  CASE WHEN reject_reason IS NULL THEN ts END AS ts,
  CASE WHEN reject_reason IS NULL THEN doc_text END AS text,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(value, '$.lang') END AS lang,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(value, '$.user.screen_name') END AS screen_name,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(json_extract(value, '$.user.followers_count') AS BIGINT) END AS followers_count,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(json_extract(value, '$.user.friends_count') AS BIGINT) END AS friends_count,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(value, '$.user.description') END AS description,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(json_extract(value, '$.coordinates.coordinates[0]') AS DOUBLE) END AS longitude,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(json_extract(value, '$.coordinates.coordinates[1]') AS DOUBLE) END AS latitude,
  reject_reason
FROM feed_read"""

FEED_HOURLY_SERIES_SQL = rf"""WITH {FEED_DOCS_CTE},
good AS (SELECT DISTINCT ON (coalesce(doc_id, -msg_offset - 1)) * FROM feed_read WHERE reject_reason IS NULL),
toks AS (SELECT msg_offset, unnest(string_split_regex(lower(doc_text), '[^a-z_]+')) AS tok FROM good),
sc AS (SELECT g.msg_offset, CAST(coalesce(sum(w.weight), 0) AS BIGINT) AS score
       FROM good g LEFT JOIN toks t ON t.msg_offset = g.msg_offset LEFT JOIN sentiment_words w ON w.word = t.tok
       GROUP BY g.msg_offset),
m AS (SELECT g.ts, unnest(regexp_extract_all(g.doc_text, '\$([A-Z]+)', 1)) AS ticker, sc.score
      FROM good g JOIN sc ON sc.msg_offset = g.msg_offset)
SELECT ticker, date_trunc('hour', ts) AS bucket_start, CAST(count(*) AS BIGINT) AS frequency,
       CAST(sum(score) AS BIGINT) AS sentiment
FROM m GROUP BY 1, 2"""

TIME_SLOTS_SQL = r"""
SELECT topic, msg_offset,
  strftime(date_trunc('hour', r) + to_minutes(CAST(floor(minute(r) / 15) * 15 AS BIGINT)), '%Y%m%d%H%M%S') AS slot_15,
  strftime(date_trunc('hour', r) + to_minutes(CAST(floor(minute(r) / 30) * 30 AS BIGINT)), '%Y%m%d%H%M%S') AS slot_30,
  strftime(r, '%Y-%m-%d') AS slot_day
FROM (SELECT DISTINCT ON (topic, msg_offset) topic, msg_offset, timezone('UTC', received_at) AS r FROM feed_lines)"""

WATCHLIST_ENTRIES_CTE = r"""
wl_lines AS (
  SELECT list_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM watchlists
),
wl_layouts AS (
  SELECT list_name, max(text) AS layout FROM wl_lines
  WHERE text IN ('Ticker,Code,Name', 'Symbol,Name,Sector') GROUP BY list_name
),
wl_fields AS (
  SELECT l.list_name, l.line_no, y.layout,
    list_transform(regexp_extract_all(l.text || ',', '("([^"]*)"|[^,]*),', 1),
                   lambda x: regexp_replace(regexp_replace(x, '^"|"$', '', 'g'), '^\s+|\s+$', '', 'g')) AS f
  FROM wl_lines l LEFT JOIN wl_layouts y ON y.list_name = l.list_name
  WHERE l.text <> '' AND l.text NOT IN ('Ticker,Code,Name', 'Symbol,Name,Sector')
),
wl_entries AS (
  SELECT list_name, line_no,
    CASE WHEN layout IS NULL THEN f[2] ELSE f[1] END AS ticker,
    CASE WHEN layout = 'Ticker,Code,Name' THEN f[3] WHEN layout = 'Symbol,Name,Sector' THEN f[2] ELSE f[3] END AS name,
    CASE WHEN layout = 'Symbol,Name,Sector' THEN f[3] END AS sector
  FROM wl_fields
),
watched AS (
  SELECT DISTINCT regexp_extract(ticker, '^[A-Z]*', 0) AS ticker FROM wl_entries
  WHERE regexp_extract(ticker, '^[A-Z]*', 0) <> ''
)"""

UNIVERSE_SQL = f"""WITH {WATCHLIST_ENTRIES_CTE}
SELECT list_name, line_no, ticker, '$' || ticker AS cashtag, name, sector FROM wl_entries"""

UNION_WATCHLISTS_SQL = f"""WITH {WATCHLIST_ENTRIES_CTE}
SELECT ticker, CAST(count(DISTINCT list_name) AS INTEGER) AS lists FROM wl_entries
WHERE ticker IS NOT NULL GROUP BY ticker"""

WATCHED_POSTS_SQL = rf"""WITH {POSTS_CTE}, {WATCHLIST_ENTRIES_CTE}
SELECT id, text FROM posts p
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(regexp_extract_all(p.text, '\$([A-Z]+)', 1)) AS t) m
              JOIN watched w ON w.ticker = m.t)"""

TRACKED_POSTS_SQL = rf"""WITH {FEED_DOCS_CTE}, {WATCHLIST_ENTRIES_CTE}
SELECT msg_offset, doc_id AS id, doc_text AS text, value FROM feed_read f
WHERE has_text AND EXISTS (SELECT 1 FROM (SELECT unnest(regexp_extract_all(f.doc_text, '\$([A-Z]+)', 1)) AS t) m
                           JOIN watched w ON w.ticker = m.t)"""

GEO_TEXT_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT id, text AS value FROM posts
WHERE lang = 'en' AND text IS NOT NULL AND len(coordinates.coordinates) = 2
  AND coordinates.coordinates[1] BETWEEN -180 AND 180 AND coordinates.coordinates[2] BETWEEN -90 AND 90"""

PAGE_MESSAGES_SQL = """
SELECT page_id, symbol, CAST(i AS INTEGER) AS position, messages[i + 1] AS message
FROM (SELECT page_id, symbol, messages, unnest(range(len(messages))) AS i FROM message_pages
      WHERE response.status = 200 AND messages IS NOT NULL)"""

DISTINCT_MESSAGES_SQL = """
WITH m AS (
  SELECT page_id, symbol, unnest(messages) AS msg FROM message_pages
  WHERE response.status = 200 AND messages IS NOT NULL
), f AS (
  SELECT page_id, symbol, TRY_CAST(json_extract(msg, '$.id') AS BIGINT) AS message_id,
    json_extract_string(msg, '$.body') AS body,
    timezone('UTC', try_strptime(json_extract_string(msg, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ')) AS ts,
    TRY_CAST(json_extract(msg, '$.user.id') AS BIGINT) AS user_id,
    json_extract_string(msg, '$.user.username') AS username,
    json_extract_string(msg, '$.entities.sentiment.basic') AS sentiment
  FROM m
)
SELECT message_id, min(symbol) AS symbol, min(body) AS body, min(ts) AS ts, min(user_id) AS user_id,
       min(username) AS username, min(sentiment) AS sentiment, CAST(count(DISTINCT page_id) AS BIGINT) AS pages
FROM f WHERE message_id IS NOT NULL GROUP BY message_id"""
