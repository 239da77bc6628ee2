"""Streaming jobs over small landing folders the tests write themselves."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from mentionflow.config import run_dir
from mentionflow.functions.text import Lexicon
from mentionflow.operators import series as batch_series
from mentionflow.sources import views
from mentionflow.sources.posts import POST_SCHEMA
from mentionflow.streaming import messages as message_streams
from mentionflow.streaming import polarity, series, sliding
from mentionflow.streaming.sources import MESSAGE_SCHEMA, message_file_stream, post_file_stream

LEXICON = Lexicon.from_weights({"buy": 1, "good": 1, "sell": -1, "short": -1, "down": -1})

# Made-up posts for the tests: (id, created_at, text, received_at).  Post 2 is
# delivered twice; post 7 arrives two days late; post 8 has no usable time.
POSTS = [
    (1, "Sat Nov 05 03:26:06 +0000 2016", "$AAPL $AAPL buy", "2016-11-05 03:26:07"),
    (2, "Sat Nov 05 03:26:30 +0000 2016", "$AAPL $AAPL buy", "2016-11-05 03:26:31"),
    (2, "Sat Nov 05 03:26:30 +0000 2016", "$AAPL $AAPL buy", "2016-11-05 03:26:31"),
    (3, "Sat Nov 05 03:26:59 +0000 2016", "sell short $IBM, buy $GE", "2016-11-05 03:27:00"),
    (4, "Sat Nov 05 03:40:00 +0000 2016", "$AAPL down", "2016-11-05 03:40:01"),
    (5, "Sun Jan 01 00:00:00 +0000 2017", "top10 buy_now $GE", "2017-01-01 00:00:02"),
    (6, "SUN NOV 06 09:00:00 +0100 2016", "good $IBM good", "2016-11-06 08:00:05"),
    (9, "Sun Nov 06 12:00:00 +0000 2016", "$MSFT", "2016-11-06 12:00:05"),
    (7, "Sat Nov 05 03:31:00 +0000 2016", "$AAPL sell", "2016-11-07 10:00:00"),
    (8, "junk", "$AAPL buy", "2016-11-07 11:00:00"),
]


def _posts_df(spark, rows=POSTS):
    df = spark.createDataFrame(
        [(i, c, t, r) for i, c, t, r in rows], "id bigint, created_at string, text string, received_at string"
    ).withColumn("received_at", F.to_timestamp("received_at"))
    empty = spark.createDataFrame([], POST_SCHEMA)
    return empty.unionByName(df, allowMissingColumns=True)


def _land(spark, rows, dest, per_file=1):
    """Write rows in received_at order, ``per_file`` rows per landing file."""
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    for n, chunk in enumerate(itertools.batched(ordered, per_file)):
        _posts_df(spark, list(chunk)).coalesce(1).write.mode("overwrite").parquet(f"{dest}/f{n:04d}")


def _stream(spark, dest, files_per_trigger=1):
    return post_file_stream(spark, f"{dest}/f*/*.parquet", files_per_trigger)


def _batch(spark, grains):
    rows = batch_series.mention_rows(_posts_df(spark), LEXICON)
    return {tuple(r) for r in batch_series.series_at_grains(rows, grains).collect()}


@pytest.mark.parametrize("per_file,per_trigger", [(1, 1), (3, 2), (20, 5)])
def test_running_series_equals_batch_for_any_cut(spark, per_file, per_trigger):
    root = run_dir(spark, "stream-test")
    _land(spark, POSTS, f"{root}/landing", per_file)
    q = series.start_series_stream(_stream(spark, f"{root}/landing", per_trigger), LEXICON, root,
                                   f"{root}/ck", grains=("minute", "hour", "day"), available_now=True)
    q.awaitTermination()
    got = {tuple(r) for r in series.read_series_view(spark, root).collect()}
    assert got == _batch(spark, ("minute", "hour", "day"))
    minute = {(r[1], str(r[2])): (r[3], r[4]) for r in got if r[0] == "minute"}
    assert minute[("AAPL", "2016-11-05 03:26:00")] == (4, 4)


def test_restart_resumes_from_checkpoint(spark):
    root = run_dir(spark, "restart-test")
    first = [r for r in POSTS if r[3] < "2016-11-06"]
    rest = [r for r in POSTS if r[3] >= "2016-11-06"]
    _land(spark, first, f"{root}/landing/a", 2)
    stream = post_file_stream(spark, f"{root}/landing/*/f*/*.parquet", 1)
    series.start_series_stream(stream, LEXICON, root, f"{root}/ck", grains=("hour",),
                               available_now=True).awaitTermination()
    _land(spark, rest, f"{root}/landing/b", 2)
    stream = post_file_stream(spark, f"{root}/landing/*/f*/*.parquet", 1)
    series.start_series_stream(stream, LEXICON, root, f"{root}/ck", grains=("hour",),
                               available_now=True).awaitTermination()
    got = {tuple(r) for r in series.read_series_view(spark, root).collect()}
    assert got == _batch(spark, ("hour",))


def test_lateness_bound_drops_only_late_posts(spark):
    root = run_dir(spark, "late-test")
    _land(spark, POSTS, f"{root}/landing", 1)
    series.start_series_stream(_stream(spark, f"{root}/landing"), LEXICON, root, f"{root}/ck",
                               grains=("hour",), lateness="1 hour", available_now=True).awaitTermination()
    got = {(r.ticker, str(r.bucket_start)): r.frequency for r in series.read_series_view(spark, root).collect()}
    full = {(r[1], str(r[2])): r[3] for r in _batch(spark, ("hour",))}
    assert all(got[k] <= full[k] for k in got)
    # post 7 (2016-11-05 03:31) arrives two batches after post 6 moved the
    # watermark to 2016-11-06 07:00; late rows are filtered against the
    # watermark of the batch before last, so post 9 sits in between
    assert got[("AAPL", "2016-11-05 03:00:00")] == full[("AAPL", "2016-11-05 03:00:00")] - 1


def test_batch_increments_add_up(spark):
    root = run_dir(spark, "increments-test")
    _land(spark, POSTS, f"{root}/landing", 2)
    series.start_batch_increments(_stream(spark, f"{root}/landing"), LEXICON, root, f"{root}/ck",
                                  available_now=True).awaitTermination()
    inc = series.read_batch_increments(spark, root)
    assert inc.select("batch_id").distinct().count() > 1
    summed = {tuple(r) for r in inc.groupBy("ticker", "bucket_start").agg(
        F.sum("frequency").cast("bigint"), F.sum("sentiment").cast("bigint")).collect()}
    want = {(t, b, f, s) for g, t, b, f, s in _batch(spark, ("minute",))}
    assert summed == want


def _brute_windows(spark):
    """Every 600 s window starting on a 5 s boundary, summed by brute force."""
    rows = batch_series.mention_rows(_posts_df(spark), LEXICON).collect()
    out = {}
    for r in rows:
        t = int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp())
        pane = t - t % 5
        for k in range(120):
            start = pane - 5 * k
            key = (start, r.ticker)
            f, s = out.get(key, (0, 0))
            out[key] = (f + 1, s + r.score)
    return out


def test_panes_give_sliding_totals_and_snapshots(spark):
    root = run_dir(spark, "panes-test")
    _land(spark, POSTS, f"{root}/landing", 2)
    sliding.start_pane_stream(_stream(spark, f"{root}/landing"), LEXICON, root, f"{root}/ck",
                              snapshots=True, available_now=True).awaitTermination()
    totals = sliding.window_totals(sliding.read_panes(spark, root))
    got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.ticker): (r.frequency, r.sentiment)
           for r in totals.collect()}
    want = _brute_windows(spark)
    assert got == want
    by_end = {}
    for (start, ticker), (f, s) in want.items():
        by_end.setdefault((start + 600) * 1000, []).append((-f, ticker, f, s))
    want_snaps = set()
    for end, items in by_end.items():
        for i, (_, ticker, f, s) in enumerate(sorted(items)[:5]):
            want_snaps.add((end, i, ticker, f, s))
    assert {tuple(r) for r in sliding.read_snapshots(spark, root).collect()} == want_snaps


def _panes(spark):
    """Made-up panes of two tickers around midnight, dense and sparse."""
    start = dt.datetime(2016, 11, 4, 23, 40)
    rows = [("AB"[i % 2], start + dt.timedelta(seconds=5 * (i * i % 700)), 1 + i % 3, i % 5 - 2) for i in range(150)]
    panes = {(ticker, at): (frequency, sentiment) for ticker, at, frequency, sentiment in rows}
    return panes, spark.createDataFrame([(*key, *value) for key, value in panes.items()], views.PANE_SCHEMA)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_sliding_totals_move_panes_not_windows(spark):
    panes, frame = _panes(spark)
    want = {}
    for (ticker, at), (frequency, sentiment) in panes.items():
        for k in range(120):
            key = (at - dt.timedelta(seconds=5 * k), ticker)
            f, s = want.get(key, (0, 0))
            want[key] = (f + frequency, s + sentiment)
    totals = sliding.window_totals(frame)
    got = [((r.window_start, r.ticker), (r.frequency, r.sentiment)) for r in totals.collect()]
    assert len(got) == len(want) and dict(got) == want
    # Windows are written out after the shuffle, at the top of the plan.
    assert _plan(totals).index("Generate explode") < _plan(totals).index("Exchange")


def test_refresh_ranks_only_around_changed_panes(spark, monkeypatch):
    panes, frame = _panes(spark)
    root, ranked = run_dir(spark, "refresh-test"), []
    views.write_view(frame.withColumn("period", F.date_format("pane_start", "yyyy-MM-dd")), root, sliding.PANES_VIEW)
    monkeypatch.setattr(sliding.views, "upsert_view", lambda _, rows, *rest: ranked.append(rows))
    changed = min(at for _, at in panes) + dt.timedelta(minutes=20)
    sliding.refresh_snapshots(spark, spark.createDataFrame([(changed,)], "pane_start timestamp"), root)
    # Totals are ranked where they were summed, without another shuffle.
    assert "hashpartitioning(window_end" not in _plan(ranked[0])
    every = {tuple(r) for r in sliding.top_per_window(sliding.window_totals(frame)).collect()}
    found = {tuple(r)[:5] for r in ranked[0].collect()}
    end = int(changed.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000
    assert {r for r in every if end < r[0] <= end + 600_000} <= found < every


def test_only_leading_runs_are_ranked(spark):
    # Made-up panes: ten tickers with equal counts, and one that overtakes them for a while.
    start = dt.datetime(2016, 11, 5, 10)
    rows = [(ticker, start, 2, 1) for ticker in "ABCDEFGHIJ"] + [("Z", start + dt.timedelta(seconds=35), 3, 1)]
    runs = sliding._runs(spark.createDataFrame(rows, views.PANE_SCHEMA), 600, 5)
    leading = sliding._leading_runs(runs, 5)
    every, left = (sliding._by_window(found, 600, 5) for found in (runs, leading))
    top = {tuple(r) for r in sliding.top_per_window(every).collect()}
    assert {tuple(r) for r in sliding.top_per_window(left).collect()} == top
    assert {r[2] for r in top} == set("ABCDEZ")
    assert left.count() < 0.7 * every.count()


def test_polarity_streams(spark):
    root = run_dir(spark, "polarity-test")
    _land(spark, POSTS, f"{root}/landing", 2)
    polarity.start_polarity_totals(_stream(spark, f"{root}/landing"), LEXICON, root, f"{root}/ck1",
                                   available_now=True).awaitTermination()
    totals = {r.polarity: r["count"] for r in polarity.read_polarity_totals(spark, root).collect()}
    # positive: buy in posts 1, 2, 3 and 8, good twice in post 6; negative: sell
    # in posts 3 and 7, short, down; "buy_now" is not a hit
    assert totals == {"positive": 6, "negative": 4}
    polarity.start_polarity_batches(_stream(spark, f"{root}/landing"), LEXICON, root, f"{root}/ck2",
                                    available_now=True).awaitTermination()
    batches = {(str(r.batch_start), r.polarity): r["count"] for r in polarity.read_polarity_batches(spark, root).collect()}
    assert batches[("2016-11-05 03:26:00", "positive")] == 2
    assert batches[("2016-11-05 03:27:00", "negative")] == 2
    assert sum(v for (b, p), v in batches.items() if p == "positive") == 6


def _messages(spark, rows, dest):
    df = spark.createDataFrame(rows, "topic string, msg_offset bigint, received_at string, value string")
    df.withColumn("received_at", F.to_timestamp("received_at")).coalesce(1).write.mode("overwrite").parquet(dest)


def test_post_parsing_and_archive(spark):
    root = run_dir(spark, "messages-test")
    # made-up topic messages for the test, including a truncated document,
    # a notice without text, a numeric text and a re-delivery
    rows = [
        ("posts_json", 1, "2025-11-01 10:06:00", '{"id": 11, "created_at": "Sat Nov 01 10:05:59 +0000 2025", "text": "$AB buy", "lang": "en", "coordinates": {"type": "Point", "coordinates": [1.5, 2.5]}, "user": {"screen_name": "u1", "followers_count": 5, "friends_count": 20, "description": "d"}}'),
        ("posts_json", 1, "2025-11-01 10:06:00", '{"id": 11, "created_at": "Sat Nov 01 10:05:59 +0000 2025", "text": "$AB buy", "lang": "en", "coordinates": {"type": "Point", "coordinates": [1.5, 2.5]}, "user": {"screen_name": "u1", "followers_count": 5, "friends_count": 20, "description": "d"}}'),
        ("posts_json", 2, "2025-11-01 10:23:00", '{"id": 12, "text": "trunc'),
        ("posts_json", 3, "2025-11-01 10:59:00", '{"delete": {"status": {"id": 5}}}'),
        ("posts_json", 4, "2025-11-01 11:00:00", '{"id": 13, "text": 42, "created_at": "Sat Nov 01 10:05:59 +0000 2025"}'),
        ("posts_json", 5, "2025-11-01 11:01:00", '{"id": 14, "text": "x", "created_at": "2025-11-01T10:00:00Z"}'),
        ("posts_text", 1, "2025-11-01 11:02:00", "plain text"),
    ]
    _messages(spark, rows, f"{root}/landing/f0")
    stream = message_file_stream(spark, f"{root}/landing/f*/*.parquet", 1)
    message_streams.start_post_parsing(stream, f"{root}/posts", f"{root}/ck1", available_now=True).awaitTermination()
    parsed = {r.msg_offset: r for r in message_streams.read_parsed_posts(spark, f"{root}/posts").collect()}
    assert {k: v.reject_reason for k, v in parsed.items()} == {
        1: None, 2: "malformed_json", 3: "no_text", 4: "no_text", 5: "bad_created_at"}
    good = parsed[1]
    assert (good.id, good.text, good.screen_name, good.longitude, good.latitude) == (11, "$AB buy", "u1", 1.5, 2.5)
    assert parsed[2].id is None and parsed[2].text is None

    stream = message_file_stream(spark, f"{root}/landing/f*/*.parquet", 1)
    message_streams.start_archive(stream, f"{root}/archive", f"{root}/ck2", roll_bytes=50,
                                  available_now=True).awaitTermination()
    archived = message_streams.read_archive(spark, f"{root}/archive")
    got = sorted((r.topic, r.slot, r.msg_offset) for r in archived.collect())
    assert got == [
        ("posts_json", "20251101100000", 1), ("posts_json", "20251101101500", 2),
        ("posts_json", "20251101104500", 3), ("posts_json", "20251101110000", 4),
        ("posts_json", "20251101110000", 5), ("posts_text", "20251101110000", 1),
    ]
    assert {r.value for r in archived.collect()} >= {rows[0][3], "plain text"}
    chunks = spark.read.parquet(f"{root}/archive").select("topic", "slot", "chunk").distinct().count()
    assert chunks == 6  # the 11:00 slot of posts_json rolls over the 50-byte limit


def test_archive_replay_replaces_its_own_files(spark):
    root = run_dir(spark, "archive-replay")
    rows = spark.createDataFrame(
        [("t", i, "2025-11-01 10:00:00", f"m{i}") for i in range(5)],
        "topic string, msg_offset bigint, received_at string, value string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    write = message_streams.archive_batch(f"{root}/archive")
    write(rows, 7)
    write(rows, 7)
    assert message_streams.read_archive(spark, f"{root}/archive").count() == 5


def test_archive_keeps_messages_without_topic_or_time(spark):
    root = run_dir(spark, "archive-nulls")
    rows = [("t", 1, "2025-11-01 10:00:00", "a"), ("t", 2, None, "b"), (None, 3, "2025-11-01 10:00:00", "c"), (None, 4, None, None)]
    batch = spark.createDataFrame(rows, "topic string, msg_offset bigint, received_at string, value string")
    message_streams.archive_batch(f"{root}/archive")(batch.withColumn("received_at", F.to_timestamp("received_at")), 1)
    stored = {tuple(r) for r in message_streams.read_archive(spark, f"{root}/archive").collect()}
    slot = "20251101100000"
    assert stored == {("t", slot, 1, "a"), ("t", None, 2, "b"), (None, slot, 3, "c"), (None, None, 4, None)}


@pytest.mark.parametrize("compact_every", [0, 2])
def test_merge_on_read_series_equals_batch(spark, compact_every):
    root = run_dir(spark, "mor-test")
    _land(spark, POSTS, f"{root}/landing", 1)
    series.start_series_stream(_stream(spark, f"{root}/landing"), LEXICON, root, f"{root}/ck",
                               grains=("minute", "hour"), available_now=True, merge_on_read=True,
                               compact_every=compact_every).awaitTermination()
    got = [tuple(r) for r in series.read_series_view(spark, root, merge_on_read=True).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _batch(spark, ("minute", "hour"))


def test_merge_on_read_writes_one_file_for_each_period(spark):
    root = run_dir(spark, "mor-files")
    rows = [("hour", f"T{i}", dt.datetime(2025, 1, 1 + i % 2, 10), 1, i) for i in range(40)]
    schema = "grain string, ticker string, bucket_start timestamp, frequency bigint, sentiment bigint"
    batch = spark.createDataFrame(rows, schema).repartition(8)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a running stream
    try:
        series.upsert_series_batch(root, "v", merge_on_read=True)(batch, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    stored = spark.read.parquet(f"{root}/v")
    assert stored.count() == 40
    assert len(stored.inputFiles()) == 2


def test_preview_shows_a_small_stream(spark):
    from mentionflow.streaming.sources import preview

    root = run_dir(spark, "preview-test")
    _land(spark, POSTS, f"{root}/landing", 3)
    counts = _stream(spark, f"{root}/landing", 10).groupBy("id").count()
    query = preview(counts, "preview_counts", mode="complete")
    try:
        query.processAllAvailable()
        got = {r.id: r["count"] for r in spark.table("preview_counts").collect()}
    finally:
        query.stop()
    assert got[2] == 2 and len(got) == 9


def test_compaction_keeps_only_newest_versions(spark):
    from mentionflow.sources import views

    root = run_dir(spark, "compact-test")
    schema = "ticker string, bucket_start timestamp, frequency bigint, sentiment bigint"
    for version, freq in [(0, 1), (1, 2), (2, 5)]:
        rows = spark.createDataFrame([("A", dt.datetime(2025, 1, 1, 10), freq, 1)], schema).withColumn(
            "period", F.lit("2025-01-01"))
        views.append_versions(rows, root, "v", version)
    stored = views.read_view(spark, root, "v", views.SERIES_SCHEMA + ", version BIGINT")
    assert stored.count() == 3
    views.compact_versions(spark, root, "v", views.SERIES_SCHEMA, views.SERIES_KEY)
    compacted = views.read_view(spark, root, "v", views.SERIES_SCHEMA + ", version BIGINT").collect()
    assert [(r.frequency, r.version) for r in compacted] == [(5, 2)]
    latest = views.read_latest(spark, root, "v", views.SERIES_SCHEMA, views.SERIES_KEY).collect()
    assert [(r.ticker, r.frequency) for r in latest] == [("A", 5)]
