"""Jobs over quotes, trades, message pages, watchlists and raw feed messages
against their DuckDB restatements, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionflow.plans import feed_jobs, price_jobs, quote_jobs, trade_jobs
from mentionflow.sources import messages, quotes, trades
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (quote_jobs.decode_intraday, quote_jobs.DECODED_QUOTES_SQL, None),
    (quote_jobs.distinct_records, quote_jobs.REPEATED_QUOTE_LINES_SQL, None),
    (quote_jobs.intraday_daily_bars, quote_jobs.EASTERN_DAILY_BARS_SQL, None),
    (quote_jobs.quote_bars_batch, quote_jobs.QUOTE_PERIOD_BARS_SQL, None),
    (trade_jobs.read_trades, trade_jobs.READ_TRADES_SQL, None),
    (trade_jobs.snapshot_delta, trade_jobs.NEW_DUMP_LINES_SQL, None),
    (feed_jobs.read_posts, feed_jobs.READ_POSTS_SQL, None),
    (feed_jobs.keep_text_posts, feed_jobs.KEEP_TEXT_POSTS_SQL, None),
    (feed_jobs.feed_lines_series, feed_jobs.FEED_HOURLY_SERIES_SQL, None),
    (feed_jobs.assign_time_slot, feed_jobs.TIME_SLOTS_SQL, None),
    (feed_jobs.load_universe, feed_jobs.UNIVERSE_SQL, None),
    (feed_jobs.union_watchlists, feed_jobs.UNION_WATCHLISTS_SQL, None),
    (feed_jobs.filter_watchlist, feed_jobs.WATCHED_POSTS_SQL, None),
    (feed_jobs.publish_watchlist_posts, feed_jobs.TRACKED_POSTS_SQL, None),
    (feed_jobs.publish_text_posts, feed_jobs.GEO_TEXT_POSTS_SQL, None),
    (feed_jobs.flatten_messages, feed_jobs.DISTINCT_MESSAGES_SQL, None),
    (feed_jobs.publish_message_pages, feed_jobs.PAGE_MESSAGES_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_small, job, sql, cols):
    assert_same_rows(job(spark, sf_small), duck_rows(sf_small, sql), cols)


def test_publish_intraday_bars_matches_decoded(spark, sf_small):
    published = quote_jobs.publish_intraday_bars(spark, sf_small)
    want = duck_rows(sf_small, quote_jobs.QUOTES_CTE.join(["WITH ", "\nSELECT DISTINCT ON (fetch_id, line) fetch_id, ticker, ts, CAST(open_t AS DOUBLE), CAST(high_t AS DOUBLE), CAST(low_t AS DOUBLE), CAST(close_t AS DOUBLE), CAST(volume_t AS DOUBLE) FROM decoded WHERE reject_reason IS NULL ORDER BY fetch_id, line, line_no"]))
    assert_same_rows(published, want, ["fetch_id", "ticker", "ts", "open", "high", "low", "close", "volume"])
    row = published.first()
    fields = row.value.split(",")
    assert len(fields) == 8 and fields[1] == row.ticker


def test_publish_trade_deltas_match_new_lines(spark, sf_small):
    published = trade_jobs.publish_trade_deltas(spark, sf_small)
    sql = trade_jobs.TRADES_CTE.join(["WITH ", """
SELECT DISTINCT r.dump_id, r.ticker, r.line FROM trade_read r JOIN fresh f ON f.dump_id = r.dump_id AND f.line = r.line
WHERE r.reject_reason IS NULL"""])
    assert_same_rows(published, duck_rows(sf_small, sql), ["dump_id", "ticker", "line"])


def _quote_lines(spark, rows):
    return spark.createDataFrame(
        [("Q", "f1", "2016-12-05 20:00:00", i, line) for i, line in enumerate(rows)],
        "ticker string, fetch_id string, fetched_at string, line_no int, line string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_decode_anchors_and_offsets(spark):
    lines = _quote_lines(spark, [
        "HEADER",
        "COLUMNS=DATE,CLOSE,HIGH,LOW,OPEN,VOLUME",
        "5,1,1,1,1,1",
        "a1480689000,10,12,9,11,100",
        "1,10,12,9,11,100",
        "3,10,12,9,11,100",
        "a1480948200,10,12",
        "2,10,12,9,-,100",
        "4,10,12,9,11,100",
    ])
    rows = quotes.decode_intraday(lines).orderBy("line_no").collect()
    got = [(r.line_no, str(r.ts) if r.ts else None, r.reject_reason) for r in rows]
    assert got == [
        (2, None, "no_anchor"),
        (3, "2016-12-02 14:30:00", None),
        (4, "2016-12-02 14:31:00", None),
        (5, "2016-12-02 14:33:00", None),
        (6, "2016-12-05 14:30:00", "bad_shape"),
        (7, "2016-12-05 14:32:00", "bad_number"),
        (8, "2016-12-05 14:34:00", None),
    ]
    first = rows[1]
    assert (first.open, first.high, first.low, first.close, first.volume) == (11, 12, 9, 10, 100)


def test_snapshot_delta_exact_lines(spark):
    lines = spark.createDataFrame(
        [
            ("d1", "T", "2025-01-01 10:00:00", 0, "time,price,quantity,board,source,buyer,seller,initiator"),
            ("d1", "T", "2025-01-01 10:00:00", 1, "a"),
            ("d2", "T", "2025-01-01 11:00:00", 0, "a"),
            ("d2", "T", "2025-01-01 11:00:00", 1, "b"),
            ("d2", "T", "2025-01-01 11:00:00", 2, "b"),
            ("d2", "T", "2025-01-01 11:00:00", 3, ""),
        ],
        "dump_id string, ticker string, fetched_at string, line_no int, line string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = sorted((r.dump_id, r.line) for r in trades.new_lines(lines).collect())
    assert got == [("d1", "a"), ("d2", "b")]


def test_flatten_skips_failed_pages(spark):
    # made-up service responses for the test
    pages = spark.createDataFrame(
        [
            (1, "AB", 200, ['{"id": 7, "body": "x", "created_at": "2025-11-01T07:26:58Z", "user": {"id": 3, "username": "u"}, "entities": {"sentiment": {"basic": "Bullish"}}}',
                            '{"id": 8, "body": "y", "created_at": "2025-11-01T07:20:00Z", "user": {"id": 4, "username": "v"}, "entities": {"sentiment": null}}']),
            (2, "AA", 429, None),
            (3, "AA", 200, ['{"id": 7, "body": "x", "created_at": "2025-11-01T07:26:58Z", "user": {"id": 3, "username": "u"}, "entities": {"sentiment": {"basic": "Bullish"}}}']),
        ],
        "page_id bigint, symbol string, status int, messages array<string>",
    ).select("page_id", "symbol", F.struct(F.col("status").alias("status")).alias("response"), "messages")
    rows = {r.message_id: r for r in messages.flatten_messages(pages).collect()}
    assert set(rows) == {7, 8}
    assert rows[7].symbol == "AA" and rows[7].pages == 2 and rows[7].sentiment == "Bullish"
    assert rows[8].sentiment is None and str(rows[8].ts) == "2025-11-01 07:20:00"


def test_previous_dump_crosses_days(spark):
    lines = spark.createDataFrame(
        [
            ("d1", "T", "2025-01-01 10:00:00"), ("d2", "T", "2025-01-01 23:59:00"),
            ("d3", "T", "2025-01-03 09:00:00"), ("d4", "T", "2025-01-03 09:00:00"),
            ("e1", "U", "2025-01-02 09:00:00"),
        ],
        "dump_id string, ticker string, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    prev = {r.dump_id: r.prev_dump_id for r in trades.previous_dumps(lines).collect()}
    assert prev == {"d1": None, "d2": "d1", "d3": "d2", "d4": "d3", "e1": None}


def test_dump_delta_can_keep_repeated_trades(spark):
    lines = spark.createDataFrame(
        [("d1", "T", "2025-01-01 10:00:00", 0, "a"), ("d2", "T", "2025-01-01 11:00:00", 0, "a"),
         ("d2", "T", "2025-01-01 11:00:00", 1, "b"), ("d2", "T", "2025-01-01 11:00:00", 2, "b")],
        "dump_id string, ticker string, fetched_at string, line_no int, line string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    collapsed = sorted((r.dump_id, r.line) for r in trades.new_lines(lines).collect())
    repeated = sorted((r.dump_id, r.line) for r in trades.new_lines(lines, keep_repeats=True).collect())
    assert collapsed == [("d1", "a"), ("d2", "b")]
    assert repeated == [("d1", "a"), ("d2", "b"), ("d2", "b")]


def test_file_readers(spark, tmp_path):
    from mentionflow.sources import bars as bar_source
    from mentionflow.sources import posts as post_source

    bar_file = tmp_path / "bars.csv"
    bar_file.write_text("1.5,A,2016-12-02 06:30:00,1,2,0.5,1.5,10\n\n1,A,S,1,1,1,1,1\n")
    lines = bar_source.bar_files(spark, str(bar_file))
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [
        (0, "1.5,A,2016-12-02 06:30:00,1,2,0.5,1.5,10"), (1, ""), (2, "1,A,S,1,1,1,1,1")]
    assert [r.reject_reason for r in bar_source.read_bars(lines).orderBy("line_no").collect()] == [None, "bad_time"]
    # made-up post documents for the test
    post_file = tmp_path / "posts.json"
    post_file.write_text('{"id": 1, "created_at": "Sat Nov 05 03:26:06 +0000 2016", "text": "$A buy"}\n{"id": 2, "text": "x\n')
    parsed = post_source.read_post_files(spark, str(post_file)).collect()
    assert sorted(r.reject_reason or "" for r in parsed) == ["", "malformed_json"]
