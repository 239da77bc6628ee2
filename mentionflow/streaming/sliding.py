"""Sliding ten-minute ticker totals and the live top five, from five-second panes.

A sliding window of 600 s every 5 s copies each mention into 120 windows.
Instead of keeping 120 window states per mention, the stream keeps one state
row per (ticker, 5 s pane) and upserts changed panes into a pane view.  A
window is the sum of its 120 panes, so window totals and rankings are derived
from the pane view, and only for windows near the panes that changed in the batch.

No watermark is set on event time: a late post still updates its pane, and
every window containing that pane is re-ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions.text import Lexicon
from mentionflow.operators.ranking import rank_within_periods
from mentionflow.sources import views
from mentionflow.streaming.series import stream_mentions
from mentionflow.streaming.sources import trigger_kwargs

PANE_SECONDS = 5
WINDOW_SECONDS = 600
#: Stretches of time within which hopeless tickers are left out before windows are ranked.
SPAN_SECONDS = 60
PANES_VIEW = "ticker_panes"
SNAPSHOTS_VIEW = "top_trending_snapshots"


def pane_of(ts) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / PANE_SECONDS) * PANE_SECONDS)


def running_panes(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Streaming per-(ticker, pane) totals."""
    rows = stream_mentions(posts, lexicon)
    return rows.groupBy("ticker", pane_of(F.col("ts")).alias("pane_start")).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("score").cast("bigint").alias("sentiment"),
    )


def _block(seconds: F.Column, window: int = WINDOW_SECONDS) -> F.Column:
    """Number of the stretch of time, as long as a window, in which a window starts."""
    return F.floor(seconds / window)


def _runs(panes: DataFrame, window: int, slide: int, blocks: DataFrame | None = None) -> DataFrame:
    """Totals with the window starts they hold for, ``at`` up to ``until``, distributed by the ``block`` of these.

    A pane enters the totals with the first window that holds it and leaves them after
    the last.  A ticker's total is the running sum of these changes and stays the same up to
    the next one, so each pane takes part with three rows instead of one for every window.
    Sums begin anew in each block.  ``blocks`` limits the result to the blocks listed there.
    """
    pane = F.unix_seconds("pane_start")
    first, after = pane - (window - slide), pane + slide
    block = _block(first, window)
    border = (block + 1) * window

    def change(block: F.Column, at: F.Column, sign: int) -> F.Column:
        amounts = ((sign * F.col(name)).alias(name) for name in ("frequency", "sentiment"))
        return F.struct(block.alias("block"), at.alias("at"), *amounts)

    changes = panes.select(
        "ticker", F.inline(F.array(change(block, first, 1), change(block + 1, border, 1), change(block + 1, after, -1)))
    )
    if blocks is not None:
        changes = changes.join(F.broadcast(blocks), "block", "left_semi")
    # Changes at the same time are peers: all have the full sum, and only the last has a later one behind it.
    order = Window.partitionBy("block", "ticker").orderBy("at")
    return changes.repartition("block").select(
        "block",
        "ticker",
        "at",
        F.coalesce(F.lead("at").over(order), (F.col("block") + 1) * window).alias("until"),
        F.sum("frequency").over(order).alias("frequency"),
        F.sum("sentiment").over(order).alias("sentiment"),
    ).where("frequency > 0 AND at < until")


def _leading_runs(runs: DataFrame, k: int, span: int = SPAN_SECONDS) -> DataFrame:
    """``runs`` cut into spans of time, without those that can't be among the top ``k`` of any window.

    A run that lasts for a whole span ranks before all lower ones in each of its windows.
    So a run with ``k`` of them before it is out, and need not be written out and ranked.
    """
    borders = F.sequence(F.floor(F.col("at") / span) * span, F.col("until") - 1, F.lit(span))
    cut = runs.withColumn("span", F.explode(borders)).withColumns(
        {"at": F.greatest("at", "span"), "until": F.least("until", F.col("span") + span)}
    )
    lasting = F.when(F.col("until") - F.col("at") == span, 1).otherwise(0)
    order = Window.partitionBy("block", "span").orderBy(F.desc("frequency"), "ticker")
    before = F.sum(lasting).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - lasting
    return cut.withColumn("before", before).where(F.col("before") < k).drop("before", "span")


def _by_window(runs: DataFrame, window: int, slide: int) -> DataFrame:
    """A row for each window of every run, still distributed by ``block``."""
    starts = F.explode(F.sequence(F.col("at"), F.col("until") - slide, F.lit(slide)))
    return runs.select("block", "ticker", "frequency", "sentiment", starts.alias("start")).select(
        "block",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + window).alias("window_end"),
        "ticker",
        "frequency",
        "sentiment",
    )


def window_totals(panes: DataFrame, window: int = WINDOW_SECONDS, slide: int = PANE_SECONDS) -> DataFrame:
    """Totals per (window_start, ticker) over every window holding a pane with mentions.

    Panes are ``slide`` seconds long, and ``window`` is a multiple of that.
    """
    return _by_window(_runs(panes, window, slide), window, slide).drop("block")


def top_per_window(totals: DataFrame, k: int = 5) -> DataFrame:
    """Top k tickers of every window as snapshot rows stamped with the window end (ms).

    Totals that are distributed by ``block`` are ranked where they are.
    """
    period = [name for name in ("block", "window_end") if name in totals.columns]
    ranked = rank_within_periods(totals, period).where(F.col("rank") <= k)
    return ranked.select(
        F.unix_millis("window_end").alias("timestamp"),
        (F.col("rank") - 1).cast("int").alias("id"),
        "ticker",
        "frequency",
        "sentiment",
    )


def _pane_period(col: F.Column) -> F.Column:
    return F.date_format(col, "yyyy-MM-dd")


def refresh_snapshots(spark: SparkSession, changed: DataFrame, root: str, k: int = 5) -> None:
    """Re-rank the windows around every changed pane and upsert their snapshots.

    The work follows the changed panes: the pane view is pruned to the days
    that can hold their windows (a list bounded by the calendar span of the
    batch), and windows are ranked in the 600 s blocks where a window with a changed
    pane can start: a list of at most 144 entries per day.
    """
    reach = F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))
    nearby = F.array(*(_pane_period(F.col("pane_start") + i * reach) for i in (-2, 0, 2)))
    days = sorted(r[0] for r in changed.select(F.explode(nearby)).distinct().collect())
    block = _block(F.unix_seconds("pane_start"))
    blocks = changed.select(F.explode(F.array(block - 1, block)).alias("block")).distinct()
    panes = views.read_view(spark, root, PANES_VIEW, views.PANE_SCHEMA).where(F.col("period").isin(days))
    leading = _leading_runs(_runs(panes, WINDOW_SECONDS, PANE_SECONDS, blocks), k)
    totals = _by_window(leading, WINDOW_SECONDS, PANE_SECONDS)
    snaps = top_per_window(totals, k).withColumn(
        "period", F.date_format(F.timestamp_millis(F.col("timestamp")), "yyyy-MM-dd")
    )
    views.upsert_view(spark, snaps, root, SNAPSHOTS_VIEW, views.SNAPSHOT_KEY)


def start_pane_stream(
    posts: DataFrame,
    lexicon: Lexicon,
    root: str,
    checkpoint: str,
    snapshots: bool = True,
    k: int = 5,
    every: str = "5 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep pane totals in the pane view and, if asked, append ranked snapshots."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            rows = batch.withColumn("period", _pane_period(F.col("pane_start")))
            views.upsert_view(spark, rows, root, PANES_VIEW, ["ticker", "pane_start"])
            if snapshots:
                refresh_snapshots(spark, batch.select("pane_start"), root, k)
        finally:
            batch.unpersist()

    return (
        running_panes(posts, lexicon)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(every, available_now))
        .start()
    )


def read_panes(spark: SparkSession, root: str) -> DataFrame:
    return views.read_view(spark, root, PANES_VIEW, views.PANE_SCHEMA).drop("period")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return views.read_view(spark, root, SNAPSHOTS_VIEW, views.SNAPSHOT_SCHEMA).drop("period")
