"""Streaming series: running mentions and sentiment per ticker and bucket.

The running totals are Spark state (an update-mode aggregation keyed by
grain, bucket and ticker).  Every micro-batch emits only the keys it changed,
with their new totals, and ``foreachBatch`` upserts them into the stored view
(totals, never increments, so a replayed batch changes nothing).

Event time has no watermark by default: a post of any age updates its old
bucket, and the state is as large as the series and the ids behind it.  ``lateness``
bounds it instead; then posts whose bucket lies behind the watermark are dropped
and the state of closed buckets is released.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions.text import Lexicon, mentions
from mentionflow.functions.timegrain import bucket_start, check_grain, post_time
from mentionflow.sources import views
from mentionflow.sources.posts import parse_post_documents
from mentionflow.streaming.sources import MESSAGE_KEY, distinct_arrivals, partitioned, posts_of, trigger_kwargs

GRAIN_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _timed_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return posts.select(
        "id",
        post_time(F.col("created_at")).alias("ts"),
        mentions(F.col("text")).alias("tickers"),
        lexicon.score(F.col("text")).alias("score"),
        "received_at",
    ).where(F.col("ts").isNotNull())


def stream_mentions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Mention rows of a post stream without copies: ts, ticker, score, received_at.  No post is ever late."""
    distinct = distinct_arrivals(_timed_posts(posts, lexicon).where(F.size("tickers") > 0), ["id"])
    return distinct.select("ts", F.explode("tickers").alias("ticker"), "score", "received_at")


def running_series(posts: DataFrame, lexicon: Lexicon, grains: Sequence[str]) -> DataFrame:
    """Streaming aggregate with the series of every grain in one state store."""
    keys = F.array(
        *[
            F.struct(F.lit(check_grain(g)).alias("grain"), bucket_start(F.col("ts"), g).alias("bucket_start"))
            for g in grains
        ]
    )
    rows = stream_mentions(posts, lexicon).select(F.inline(keys), "ticker", "score")
    return rows.groupBy("grain", "ticker", "bucket_start").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("score").cast("bigint").alias("sentiment"),
    )


def bounded_series(posts: DataFrame, lexicon: Lexicon, grain: str, lateness: str) -> DataFrame:
    """Series with an event-time watermark: late posts dropped, closed buckets released.

    The watermark follows all posts with a time, whether they mention a ticker or not.  A
    post is late when its whole bucket lies behind the watermark, so copies are
    told apart within the bucket and their state goes with it.
    """
    timed = _timed_posts(posts, lexicon).withWatermark("ts", lateness)
    placed = timed.withColumn("w", F.window("ts", f"{GRAIN_SECONDS[grain]} seconds"))
    rows = placed.dropDuplicates(["id", "w"]).select("w", F.explode("tickers").alias("ticker"), "score")
    agg = rows.groupBy("w", "ticker").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("score").cast("bigint").alias("sentiment"),
    )
    return agg.select(F.lit(grain).alias("grain"), "ticker", F.col("w.start").alias("bucket_start"),
                      "frequency", "sentiment")


def late_rows(query: StreamingQuery) -> int:
    """How many rows a query has dropped as late since it was started, by its last progress reports."""
    return sum(op["numRowsDroppedByWatermark"] for report in query.recentProgress for op in report["stateOperators"])


SERIES_PARTITIONS = ("grain", "period")
SERIES_STREAM_KEY = ["grain", *views.SERIES_KEY]


def upsert_series_batch(root: str, view: str, merge_on_read: bool = False, compact_every: int = 0):
    """A ``foreachBatch`` function writing changed series rows into ``view``.

    By default rows are upserted (copy-on-write: touched partitions are
    rewritten).  With ``merge_on_read`` each batch appends its changed totals
    stamped with the batch id, and every ``compact_every`` batches the view is
    compacted to the newest version per key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("period", views.period_by_grain(F.col("bucket_start"), F.col("grain")))
        if merge_on_read:
            # Streams run without adaptive execution, so rows are brought together here: one file for each period.
            views.append_versions(rows.repartition(*SERIES_PARTITIONS), root, view, batch_id, SERIES_PARTITIONS)
            if compact_every and batch_id % compact_every == compact_every - 1:
                views.compact_versions(spark, root, view, views.SERIES_SCHEMA, SERIES_STREAM_KEY, SERIES_PARTITIONS)
            return
        rows.persist()
        try:
            views.upsert_view(spark, rows, root, view, SERIES_STREAM_KEY, partitions=SERIES_PARTITIONS)
        finally:
            rows.unpersist()

    return write


def start_series_stream(
    posts: DataFrame,
    lexicon: Lexicon,
    root: str,
    checkpoint: str,
    view: str = "ticker_series_stream",
    grains: Sequence[str] = ("minute", "hour", "day"),
    every: str = "15 seconds",
    available_now: bool = False,
    lateness: str | None = None,
    merge_on_read: bool = False,
    compact_every: int = 0,
) -> StreamingQuery:
    """Start the streaming series job; one checkpoint location per query.

    Restarting with the same checkpoint resumes the state and the source
    offsets: nothing committed is processed again and nothing is lost.  With
    ``merge_on_read`` a trigger costs only its changed rows (read the view
    with ``read_series_view(..., merge_on_read=True)``).
    """
    if lateness is None:
        agg = running_series(posts, lexicon, grains)
    else:
        if len(grains) != 1:
            raise ValueError("a lateness bound takes exactly one grain")
        agg = bounded_series(posts, lexicon, grains[0], lateness)
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(upsert_series_batch(root, view, merge_on_read, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )


def start_topic_series(
    messages: DataFrame,
    lexicon: Lexicon,
    root: str,
    checkpoint: str,
    grains: Sequence[str] = ("hour",),
    every: str = "15 seconds",
    available_now: bool = False,
) -> list[StreamingQuery]:
    """The series of the posts in a raw topic, and its rejected messages with their reasons.

    Two queries read the topic, each with its own checkpoint, so both resume by
    themselves.  A message that is read again, and a post that is sent again in
    another message, count once.  Rejects are stored below ``<root>/rejects``.
    """
    series = start_series_stream(
        posts_of(messages), lexicon, root, f"{checkpoint}/series", grains=grains, every=every, available_now=available_now
    )
    parsed = parse_post_documents(distinct_arrivals(partitioned(messages), MESSAGE_KEY))
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(*MESSAGE_KEY, "value", "reject_reason")
    stored = (
        rejects.writeStream.format("parquet")
        .option("path", f"{root}/rejects")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )
    return [series, stored]


def read_series_view(spark, root: str, view: str = "ticker_series_stream", merge_on_read: bool = False) -> DataFrame:
    if merge_on_read:
        stored = views.read_latest(spark, root, view, views.SERIES_SCHEMA, SERIES_STREAM_KEY, SERIES_PARTITIONS)
    else:
        stored = views.read_view(spark, root, view, views.SERIES_SCHEMA, partitions=SERIES_PARTITIONS)
    return stored.select("grain", "ticker", "bucket_start", "frequency", "sentiment")


def start_batch_increments(
    posts: DataFrame,
    lexicon: Lexicon,
    root: str,
    checkpoint: str,
    grain: str = "minute",
    every: str = "15 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Record each micro-batch's own series (before merging into running state).

    Every batch's rows are written under its batch id, replacing what a replay
    of the same batch wrote, so the increments are stored exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("ticker", bucket_start(F.col("ts"), grain).alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum("score").cast("bigint").alias("sentiment"),
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        views.write_view(rows, root, "batch_increments", partitions=("batch_id",))

    return (
        stream_mentions(posts, lexicon)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )


def read_batch_increments(spark, root: str) -> DataFrame:
    stored = views.read_view(spark, root, "batch_increments", views.SERIES_SCHEMA, partitions=("batch_id",))
    return stored.select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "ticker", "bucket_start", "frequency", "sentiment"
    )
