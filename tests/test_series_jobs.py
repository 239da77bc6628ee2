"""Series jobs against their DuckDB restatements on the small tables."""

from __future__ import annotations

import pytest

from mentionflow.plans import series_jobs as jobs
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (jobs.mention_frequency, jobs.MENTION_FREQUENCY_SQL),
    (jobs.text_sentiment, jobs.TEXT_SENTIMENT_SQL),
    (jobs.ticker_sentiment, jobs.TICKER_SENTIMENT_SQL),
    (jobs.top_k_per_period, jobs.HOURLY_TOP_TEN_SQL),
    (jobs.rank_tickers, jobs.TOP_FIVE_TICKERS_SQL),
    (jobs.classify_sentiment, jobs.HOURLY_SENTIMENT_COLOUR_SQL),
    (jobs.hourly_series, jobs.HOURLY_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_small, job, sql):
    result = job(spark, sf_small)
    assert_same_rows(result, duck_rows(sf_small, sql))


def test_large_lexicon_join_path_matches_inline(spark, sf_small):
    from mentionflow.functions.text import Lexicon
    from mentionflow.operators import posts, series
    from mentionflow.plans.feed_jobs import feed_series
    from mentionflow.sources.tables import read_table

    table = read_table(spark, sf_small, "sentiment_words")
    inline = Lexicon.from_table(table)
    joined = Lexicon.from_table(table, limit=10)
    assert inline.inline and not joined.inline
    tweets = read_table(spark, sf_small, "tweets")
    feed = read_table(spark, sf_small, "feed_lines")

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(posts.post_scores(tweets, joined)) == rows(posts.post_scores(tweets, inline))
    assert rows(series.ticker_series(tweets, joined, "hour")) == rows(series.ticker_series(tweets, inline, "hour"))
    assert rows(series.text_sentiment(tweets, joined)) == rows(series.text_sentiment(tweets, inline))
    assert rows(posts.polarity_hits(tweets, joined)) == rows(posts.polarity_hits(tweets, inline))
    assert rows(feed_series(feed, joined)[0]) == rows(feed_series(feed, inline)[0])
