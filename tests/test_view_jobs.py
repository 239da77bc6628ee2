"""View jobs: stored views equal their DuckDB restatements; upserts are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionflow.config import run_dir
from mentionflow.plans import view_jobs as jobs
from mentionflow.sources import views
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (jobs.ticker_series_batch, jobs.SERIES_AT_ALL_GRAINS_SQL),
    (jobs.trending_board_batch, jobs.TRENDING_BOARDS_SQL),
    (jobs.upsert_series_view, jobs.HOURLY_SERIES_SQL),
    (jobs.merge_layers, jobs.MERGED_LAYERS_SQL),
    (jobs.export_view_csv, jobs.HOURLY_SERIES_SQL),
    (jobs.read_view, jobs.HOURLY_SERIES_SQL),
    (jobs.summarize_view, jobs.SERIES_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_rows(sf_small, sql))


def test_upsert_replaces_by_key_and_replay_is_idempotent(spark):
    root = run_dir(spark, "upsert-test")
    schema = "ticker string, bucket_start timestamp, frequency bigint, sentiment bigint"
    first = spark.createDataFrame(
        [("A", "2025-01-01 10:00:00", 1, 1), ("B", "2025-01-01 11:00:00", 2, -1), ("C", "2025-01-02 09:00:00", 5, 0)],
        "ticker string, bucket_start string, frequency bigint, sentiment bigint",
    ).withColumn("bucket_start", F.to_timestamp("bucket_start"))
    second = spark.createDataFrame(
        [("A", "2025-01-01 10:00:00", 3, 2), ("D", "2025-01-01 12:00:00", 1, 1)],
        "ticker string, bucket_start string, frequency bigint, sentiment bigint",
    ).withColumn("bucket_start", F.to_timestamp("bucket_start"))
    for batch in (first, second, second):
        views.upsert_view(spark, jobs.with_period(batch), root, "v", views.SERIES_KEY)
    got = sorted(
        (r.ticker, str(r.bucket_start), r.frequency, r.sentiment)
        for r in views.read_view(spark, root, "v", schema).collect()
    )
    assert got == [
        ("A", "2025-01-01 10:00:00", 3, 2),
        ("B", "2025-01-01 11:00:00", 2, -1),
        ("C", "2025-01-02 09:00:00", 5, 0),
        ("D", "2025-01-01 12:00:00", 1, 1),
    ]


def test_an_upsert_that_stops_while_swapping_loses_no_row(spark, monkeypatch):
    root, schema = run_dir(spark, "stopped-test"), views.SERIES_SCHEMA

    def batch(*rows):
        frame = spark.createDataFrame(rows, "ticker string, bucket_start string, frequency bigint, sentiment bigint")
        return jobs.with_period(frame.withColumn("bucket_start", F.to_timestamp("bucket_start")))

    views.upsert_view(spark, batch(("A", "2025-01-01 10:00:00", 1, 1), ("B", "2025-01-01 11:00:00", 2, 0)), root, "v", views.SERIES_KEY)
    whole = views.write_view

    def stopped(merged, root, name, partitions):  # the stored partition is gone, the new one isn't there yet
        views.remove_own_folder(spark, f"{root}/{name}/period=2025-01-01")
        raise KeyboardInterrupt

    monkeypatch.setattr(views, "write_view", stopped)
    with pytest.raises(KeyboardInterrupt):
        views.upsert_view(spark, batch(("A", "2025-01-01 10:00:00", 5, 1)), root, "v", views.SERIES_KEY)
    monkeypatch.setattr(views, "write_view", whole)
    for _ in range(2):
        views.upsert_view(spark, batch(("C", "2025-01-01 12:00:00", 7, 0)), root, "v", views.SERIES_KEY)
        stored = views.read_view(spark, root, "v", schema).collect()
        assert sorted((r.ticker, r.frequency) for r in stored) == [("A", 5), ("B", 2), ("C", 7)]


def test_missing_view_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        views.read_view(spark, run_dir(spark, "nothing"), "absent", views.SERIES_SCHEMA)


def test_empty_summary(spark):
    empty = spark.createDataFrame([], views.SERIES_SCHEMA)
    row = views.summarize(empty, views.SERIES_KEY, "frequency").first()
    assert row.row_count == 0 and row.first_ticker is None and row.frequency_sum is None


def _sample_posts(spark, rows):
    # made-up posts for the test: (id, created_at, text)
    return spark.createDataFrame(rows, "id bigint, created_at string, text string")


def test_board_rerun_leaves_no_stale_rows(spark):
    from mentionflow.functions.text import Lexicon

    lexicon = Lexicon.from_weights({"buy": 1})
    root = run_dir(spark, "board-rerun")
    first = _sample_posts(spark, [
        (1, "Sat Nov 05 03:26:06 +0000 2016", "$AAPL buy"),
        (2, "Sat Nov 05 03:27:06 +0000 2016", "$IBM"),
        (3, "Sun Nov 06 10:00:00 +0000 2016", "$GE"),
    ])
    second = _sample_posts(spark, [(1, "Sat Nov 05 03:26:06 +0000 2016", "$AAPL buy")])
    jobs.trending_boards_into(spark, first, lexicon, root, grains=("hour",))
    jobs.trending_boards_into(spark, second, lexicon, root, grains=("hour",))
    stored = views.read_view(spark, root, "trending_board", views.BOARD_SCHEMA, partitions=("grain", "period"))
    got = sorted((r.ticker, str(r.bucket_start), r.rank) for r in stored.collect())
    # the 2016-11-05 period was rewritten, so IBM is gone; the GE period was not touched
    assert got == [("AAPL", "2016-11-05 03:00:00", 1), ("GE", "2016-11-06 10:00:00", 1)]


def test_series_rerun_replaces_equal_keys(spark):
    from mentionflow.functions.text import Lexicon

    lexicon = Lexicon.from_weights({"buy": 1})
    root = run_dir(spark, "series-rerun")
    posts = _sample_posts(spark, [
        (1, "Sat Nov 05 03:26:06 +0000 2016", "$AAPL buy"),
        (2, "junk", "$AAPL"),
    ])
    first = jobs.ticker_series_into(spark, posts, lexicon, root, grains=("hour", "day"))
    jobs.ticker_series_into(spark, posts, lexicon, root, grains=("hour", "day"))
    stored = sorted(tuple(r) for r in jobs.read_series_views(spark, root).collect())
    assert first == {"untimed_posts": 1}
    assert [(g, t, f, s) for g, t, _, f, s in stored] == [("day", "AAPL", 1, 1), ("hour", "AAPL", 1, 1)]
