"""Streams over inputs that arrive out of order or from several partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from mentionflow.config import run_dir
from mentionflow.functions.text import Lexicon
from mentionflow.sources.posts import parse_post_documents
from mentionflow.streaming import messages, polarity, series
from mentionflow.streaming.sources import MESSAGE_SCHEMA, message_file_stream, post_file_stream, posts_of
from tests.test_streaming import LEXICON, POSTS, _batch, _posts_df

# Made-up messages: (partition, offset, value).  Offset 0 exists in both partitions,
# and the first message is delivered twice.
MESSAGES = [(0, 0, "first"), (1, 0, "second"), (0, 0, "first"), (1, 1, "third")]


def _land_newest_first(spark, dest):
    """One file a post, the latest arrival in the oldest file, a copy in the last."""
    rows = sorted(POSTS, key=lambda r: r[3], reverse=True)
    for n, row in enumerate([*rows, rows[2]]):
        _posts_df(spark, [row]).coalesce(1).write.parquet(f"{dest}/f{n:04d}")


def test_posts_that_arrive_days_behind_the_newest_count(spark):
    root = run_dir(spark, "order-test")
    _land_newest_first(spark, f"{root}/landing")
    posts = post_file_stream(spark, f"{root}/landing/f*/*.parquet", 1)
    series.start_series_stream(posts, LEXICON, root, f"{root}/ck", grains=("minute", "day"),
                               available_now=True).awaitTermination()
    assert {tuple(r) for r in series.read_series_view(spark, root).collect()} == _batch(spark, ("minute", "day"))


def test_polarity_totals_don_t_depend_on_arrival_order(spark):
    root = run_dir(spark, "order-test")
    _land_newest_first(spark, f"{root}/landing")
    posts = post_file_stream(spark, f"{root}/landing/f*/*.parquet", 1)
    polarity.start_polarity_totals(posts, LEXICON, root, f"{root}/ck", available_now=True).awaitTermination()
    stored = spark.read.parquet(f"{root}/{polarity.TOTALS_VIEW}")
    distinct = _posts_df(spark).dropDuplicates(["id"])
    positive, negative = LEXICON.polarity_counts(F.col("text"))
    want = distinct.agg(F.sum(positive), F.sum(negative)).first()
    assert {r["polarity"]: r["count"] for r in stored.collect()} == {"positive": want[0], "negative": want[1]}


def test_equal_offsets_of_two_partitions_are_two_messages(spark):
    root = run_dir(spark, "partition-test")
    rows = [("posts_json", p, o, None, v) for p, o, v in MESSAGES]
    landed = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("received_at", F.lit("2025-11-03 10:00:00").cast("timestamp"))
    landed.write.parquet(f"{root}/landing")
    stream = message_file_stream(spark, f"{root}/landing")
    messages.start_archive(stream, f"{root}/archive", f"{root}/ck", roll_bytes=6, available_now=True).awaitTermination()
    stored = messages.read_archive(spark, f"{root}/archive").collect()
    assert sorted(r["value"] for r in stored) == ["first", "second", "third"]


def test_posts_without_an_id_stay_apart(spark):
    value = '{"text": "$AB up", "created_at": "Mon Nov 03 10:00:00 +0000 2025"}'
    rows = [("posts_json", 0, 1, None, value), ("posts_json", 1, 1, None, value), ("posts_json", 0, 2, None, "[1]")]
    posts = posts_of(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert len(posts) == 2 and len({p["id"] for p in posts}) == 2


def test_a_lexicon_of_any_size_scores_streams_and_batches_alike(spark):
    words = [(f"word_{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}", i % 5 - 2) for i in range(2000)]
    table = spark.createDataFrame(words, "word string, weight int")
    posts = spark.createDataFrame([(1, "word_aaa, WORD_BAA word_caa word_eaa word_eaa"), (2, None), (3, "")], "id int, text string")
    large, small = Lexicon.from_table(table, limit=100), Lexicon.from_table(table)
    per_row = {r["id"]: r["s"] for r in posts.select("id", large.score(F.col("text")).alias("s")).collect()}
    joined = {r["id"]: r["score"] for r in large.scored(posts, ["id"]).collect()}
    assert per_row == joined == {1: -2 - 1 + 0 + 2 + 2, 2: 0, 3: 0}
    assert small.inline and not large.inline


def test_only_a_single_document_is_a_post(spark):
    post = '{"text": "$AB up", "created_at": "Mon Nov 03 10:00:00 +0000 2025"}'
    values = [post, f" {post}\n", f"{post} x", f"{post} {post}", f"{post},{post}", f"[{post}]", "", None]
    frame = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    reasons = [r["reject_reason"] for r in parse_post_documents(frame).orderBy("n").collect()]
    assert reasons == [None, None] + ["malformed_json"] * 6


def test_text_after_a_document_is_a_reject_whatever_brackets_it_has(spark):
    post = '{"text": "$AB up", "created_at": "Mon Nov 03 10:00:00 +0000 2025"}'
    values = [post, f"{post} ] tail }}", f"{post}] [{{}}", f"{post}, 1", f"{post},{{}}", f"{post}]", f"[{post}"]
    frame = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    parsed = parse_post_documents(frame)
    assert [r["reject_reason"] for r in parsed.orderBy("n").collect()] == [None] + ["malformed_json"] * 6
    plan = parsed.where("reject_reason is null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_topic_series_counts_messages_and_posts_once_over_a_restart(spark):
    """Made-up messages: a copy of a message, a post sent again, a post without an id, and rejects."""
    post = '{{"id": {}, "text": "$AB good $CD", "created_at": "Mon Nov 03 10:20:00 +0000 2025"}}'
    unnamed = '{"text": "$AB down", "created_at": "Mon Nov 03 10:40:00 +0000 2025"}'
    runs = [
        [(0, 0, post.format(1)), (1, 0, unnamed), (0, 1, "{}"), (0, 1, "{}")],
        [(0, 0, post.format(1)), (2, 5, post.format(1)), (2, 0, unnamed), (2, 1, "junk"), (0, 1, "{}")],
    ]
    root = run_dir(spark, "topic-series-test")
    for n, rows in enumerate(runs):
        landed = spark.createDataFrame([("t", p, o, None, v) for p, o, v in rows], MESSAGE_SCHEMA)
        landed.coalesce(1).write.parquet(f"{root}/landing/f{n}")
        stream = message_file_stream(spark, f"{root}/landing/f*/*.parquet")
        for query in series.start_topic_series(stream, LEXICON, root, f"{root}/ck", available_now=True):
            query.awaitTermination()
    found = {(r.ticker, str(r.bucket_start), r.frequency, r.sentiment) for r in series.read_series_view(spark, root).collect()}
    assert found == {("AB", "2025-11-03 10:00:00", 3, -1), ("CD", "2025-11-03 10:00:00", 1, 1)}
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert sorted((r.topic_partition, r.msg_offset, r.reject_reason) for r in rejects) == [(0, 1, "no_text"), (2, 1, "malformed_json")]


def test_a_post_is_late_only_when_its_hour_lies_behind_the_watermark(spark):
    """The newest post, of a Sunday, mentions no ticker and still moves the watermark."""
    batches = [
        [(1, "Sun Nov 09 23:59:30 +0000 2025", "no ticker"), (2, "Sun Nov 09 12:10:00 +0000 2025", "$AB good")],
        [(3, "Sat Nov 08 22:59:59 +0000 2025", "$AB"), (4, "Sat Nov 08 23:00:00 +0000 2025", "$AB down"),
         (2, "Sun Nov 09 12:10:00 +0000 2025", "$AB good"), (4, "Sat Nov 08 23:00:00 +0000 2025", "$AB down")],
    ]
    root, dropped = run_dir(spark, "late-test"), 0
    for n, rows in enumerate(batches):
        _posts_df(spark, [(*row, "2025-11-10 00:00:00") for row in rows]).coalesce(1).write.parquet(f"{root}/landing/f{n}")
        posts = post_file_stream(spark, f"{root}/landing/f*/*.parquet")
        query = series.start_series_stream(posts, LEXICON, root, f"{root}/ck", grains=("hour",), lateness="24 hours",
                                           available_now=True)
        query.awaitTermination()
        dropped += series.late_rows(query)
    found = {(str(r.bucket_start), r.frequency, r.sentiment) for r in series.read_series_view(spark, root).collect()}
    assert found == {("2025-11-09 12:00:00", 1, 1), ("2025-11-08 23:00:00", 1, -1)}
    assert dropped == 1
