"""Core jobs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from mentionflow.plans import feed_jobs, price_jobs, quote_jobs, series_jobs, trade_jobs
from tests.conftest import assert_same_rows, data_root, duck_rows

CASES = [
    (series_jobs.mention_frequency, series_jobs.MENTION_FREQUENCY_SQL),
    (series_jobs.top_k_per_period, series_jobs.HOURLY_TOP_TEN_SQL),
    (series_jobs.text_sentiment, series_jobs.TEXT_SENTIMENT_SQL),
    (feed_jobs.read_posts, feed_jobs.READ_POSTS_SQL),
    (feed_jobs.load_universe, feed_jobs.UNIVERSE_SQL),
    (feed_jobs.flatten_messages, feed_jobs.DISTINCT_MESSAGES_SQL),
    (price_jobs.read_bars, price_jobs.READ_BARS_SQL),
    (price_jobs.rollup_ohlcv, price_jobs.OHLCV_SQL),
    (quote_jobs.decode_intraday, quote_jobs.DECODED_QUOTES_SQL),
    (trade_jobs.read_trades, trade_jobs.READ_TRADES_SQL),
    (trade_jobs.snapshot_delta, trade_jobs.NEW_DUMP_LINES_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_duckdb(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_rows(odd_dir, sql))
