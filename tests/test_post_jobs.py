"""Per-post jobs against their DuckDB restatements, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionflow.functions.text import Lexicon, mentions
from mentionflow.functions.timegrain import post_time
from mentionflow.operators import posts as post_ops
from mentionflow.plans import post_jobs as jobs
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (jobs.assign_event_time, jobs.EVENT_TIME_SQL),
    (jobs.bucket_time, jobs.CALENDAR_KEYS_SQL),
    (jobs.bucket_iso_week, jobs.ISO_WEEK_SQL),
    (jobs.extract_mentions, jobs.CASHTAG_OCCURRENCES_SQL),
    (jobs.tokenize_posts, jobs.POST_TOKENS_SQL),
    (jobs.score_posts, jobs.POST_SCORES_SQL),
    (jobs.label_polarity, jobs.POLARITY_HITS_SQL),
    (jobs.author_influence, jobs.AUTHOR_INFLUENCE_SQL),
    (jobs.serve_recent_posts, jobs.RECENT_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_rows(sf_small, sql))


LEXICON = Lexicon.from_weights(
    {"good": 1, "buy": 1, "top": 1, "bull": 1, "sell": -1, "short": -1, "down": -1}
)


@pytest.mark.parametrize(
    "text,tickers,score",
    [
        ("$AAPL $AAPL buy", ["AAPL", "AAPL"], 1),
        ("$aapl $Goog $BRK-B $5 US$X", ["G", "BRK", "X"], 0),
        ("good good, not bad $F", ["F"], 2),
        ("$F\nbuy", ["F"], 1),
        ("top10 buy_now $GE", ["GE"], 1),
        ("$BULL", ["BULL"], 1),
        ("ébuy $T", ["T"], 1),
        ("sell short $IBM, buy $GE", ["IBM", "GE"], -1),
        (None, None, 0),
        ("", [], 0),
    ],
)
def test_cashtags_and_scores(spark, text, tickers, score):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(mentions(F.col("text")).alias("m"), LEXICON.score(F.col("text")).alias("s")).first()
    assert row["m"] == tickers
    assert row["s"] == score


@pytest.mark.parametrize(
    "created_at,expected",
    [
        ("Sat Nov 05 03:26:06 +0000 2016", "2016-11-05 03:26:06"),
        ("SAT NOV 05 10:00:00 +0100 2016", "2016-11-05 09:00:00"),
        ("sat nov 5 10:00:00 -0500 2016", "2016-11-05 15:00:00"),
        ("Mon Nov 3 14:22:05 2025", None),
        ("2025-11-03T14:22:05.000Z", None),
        ("1762179725000", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_post_time(spark, created_at, expected):
    df = spark.createDataFrame([(created_at,)], "c string")
    got = df.select(F.date_format(post_time(F.col("c")), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == expected


def test_polarity_tokenizer(spark):
    # made-up post text for the test
    tweets = spark.createDataFrame([(1, "buy Buy buy, sell ébuy")], "id bigint, text string")
    rows = post_ops.polarity_hits(tweets, Lexicon.from_weights({"buy": 1, "sell": -1})).orderBy("position").collect()
    assert [(r.position, r.word, r.polarity) for r in rows] == [
        (0, "buy", "positive"),
        (3, "sell", "negative"),
        (4, "buy", "positive"),
    ]


def test_iso_week_year_boundary(spark):
    tweets = spark.createDataFrame(
        [(1, "Mon Dec 29 00:00:00 +0000 2025"), (2, "Sun Jan 04 23:59:59 +0000 2026"), (3, "Sun Dec 28 12:00:00 +0000 2025")],
        "id bigint, created_at string",
    )
    rows = {r.id: (r.year, r.week, str(r.week_start)) for r in post_ops.iso_week_keys(tweets).collect()}
    assert rows[1] == (2026, 1, "2025-12-29 00:00:00")
    assert rows[2] == (2026, 1, "2025-12-29 00:00:00")
    assert rows[3] == (2025, 52, "2025-12-22 00:00:00")


def test_hourly_ranking_of_sample_posts(spark):
    from mentionflow.operators import ranking, series

    # made-up posts for the test
    tweets = spark.createDataFrame(
        [
            (1, "Sat Nov 05 03:26:06 +0000 2016", "$AAPL $AAPL buy"),
            (2, "Sat Nov 05 03:26:30 +0000 2016", "$AAPL $AAPL buy"),
            (3, "Sat Nov 05 03:26:59 +0000 2016", "sell short $IBM, buy $GE"),
            (4, "Sat Nov 05 03:40:00 +0000 2016", "$AAPL down"),
            (5, "Sun Jan 01 00:00:00 +0000 2017", "top10 buy_now $GE"),
        ],
        "id bigint, created_at string, text string",
    )
    hourly = series.ticker_series(tweets, LEXICON, "hour")
    top = ranking.top_k_per_period(hourly, 10).where(F.col("bucket_start") == "2016-11-05 03:00:00")
    got = [(r.ticker, r.frequency, r.sentiment, r.rank) for r in top.orderBy("rank").collect()]
    assert got == [("AAPL", 5, 3, 1), ("GE", 1, -1, 2), ("IBM", 1, -1, 3)]


@pytest.mark.parametrize(
    "ts,minutes,label",
    [
        ("2013-01-04 10:06:00", 15, "20130104100000"),
        ("2013-01-04 10:23:00", 15, "20130104101500"),
        ("2013-01-04 10:59:00", 15, "20130104104500"),
        ("2013-01-04 10:21:00", 30, "20130104100000"),
        ("2013-01-04 10:49:00", 30, "20130104103000"),
        ("2013-01-04 11:18:00", 0, "2013-01-04"),
    ],
)
def test_time_slots(spark, ts, minutes, label):
    from mentionflow.functions.timegrain import time_slot

    df = spark.createDataFrame([(ts,)], "t string").select(F.to_timestamp("t").alias("t"))
    assert df.select(time_slot(F.col("t"), minutes)).first()[0] == label


def test_author_influence_ratios(spark):
    tweets = spark.createDataFrame(
        [(1, (830, 378, "d")), (2, (500, 10, None)), (3, (22, 11, "")), (4, (None, 50, "x")), (5, (7, None, "y"))],
        "id bigint, user struct<followers_count: bigint, friends_count: bigint, description: string>",
    )
    got = {r.id: (round(r.influence, 4), r.description) for r in post_ops.author_influence(tweets).collect()}
    assert got == {1: (2.1958, "d"), 2: (1.0, None), 3: (2.0, ""), 4: (1.0, "x"), 5: (1.0, "y")}
