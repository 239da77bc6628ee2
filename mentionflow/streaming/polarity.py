"""Positive and negative lexicon hits over the arriving post stream.

Hits come from the second tokenizer (ASCII only, single-space split,
case-sensitive).  Per-minute batch counts key on the arrival minute, a
tumbling event-time window over ``received_at``; its watermark (the same one
that bounds re-delivery state) closes old minutes and releases their state.
All-time totals are a two-row complete-mode aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions.text import Lexicon
from mentionflow.sources import views
from mentionflow.streaming.sources import distinct_arrivals, trigger_kwargs

BATCHES_VIEW = "polarity_batches"
TOTALS_VIEW = "polarity_totals"
TOTALS_SCHEMA = "polarity STRING, count BIGINT"


def polarity_rows(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(received_at, polarity, hits) for every distinct post with at least one hit."""
    distinct = distinct_arrivals(posts, ["id"])
    pos, neg = lexicon.polarity_counts(F.col("text"))
    pairs = F.array(
        F.struct(F.lit("positive").alias("polarity"), pos.alias("hits")),
        F.struct(F.lit("negative").alias("polarity"), neg.alias("hits")),
    )
    return distinct.select("received_at", F.inline(pairs)).where(F.col("hits") > 0)


def start_polarity_batches(
    posts: DataFrame,
    lexicon: Lexicon,
    root: str,
    checkpoint: str,
    every: str = "60 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Hits per arrival minute and polarity, upserted into a view keyed (batch_start, polarity)."""
    counts = polarity_rows(posts, lexicon).groupBy(
        F.window("received_at", "1 minute").alias("w"), "polarity"
    ).agg(F.sum("hits").cast("bigint").alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.select(F.col("w.start").alias("batch_start"), "polarity", "count").withColumn(
                "period", F.date_format("batch_start", "yyyy-MM-dd")
            )
            views.upsert_view(batch.sparkSession, rows, root, BATCHES_VIEW, ["batch_start", "polarity"])
        finally:
            batch.unpersist()

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )


def start_polarity_totals(
    posts: DataFrame,
    lexicon: Lexicon,
    root: str,
    checkpoint: str,
    every: str = "60 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """All-time hits per polarity; each trigger rewrites the complete two-row table."""
    totals = polarity_rows(posts, lexicon).groupBy("polarity").agg(F.sum("hits").cast("bigint").alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(views.view_path(root, TOTALS_VIEW))

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )


def read_polarity_batches(spark: SparkSession, root: str) -> DataFrame:
    return views.read_view(spark, root, BATCHES_VIEW, views.POLARITY_BATCH_SCHEMA).drop("period")


def read_polarity_totals(spark: SparkSession, root: str) -> DataFrame:
    return views.read_view(spark, root, TOTALS_VIEW, TOTALS_SCHEMA, partitions=())
