"""Dashboard jobs against their DuckDB restatements, plus parameter cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionflow.operators import serving
from mentionflow.plans import serving_jobs as jobs
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (jobs.serve_hour_trending, jobs.HOUR_BOARD_SQL),
    (jobs.serve_ticker_timeline, jobs.TIMELINE_SQL),
    (jobs.serve_trailing_range, jobs.TRAILING_DAY_SQL),
    (jobs.serve_regrouped_series, jobs.REGROUPED_FOUR_HOURS_SQL),
    (jobs.serve_price_vs_mentions, jobs.PRICE_VS_MENTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_rows(sf_small, sql))


def test_eastern_hours(spark):
    row = spark.range(1).select(
        F.date_format(serving.hour_start_utc("2016_11_04_23"), "yyyy-MM-dd HH:mm").alias("a"),
        F.date_format(serving.hour_start_utc("2016_11_06_01"), "yyyy-MM-dd HH:mm").alias("b"),
        F.date_format(serving.hour_start_utc("2016_03_13_02"), "yyyy-MM-dd HH:mm").alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == ("2016-11-05 03:00", "2016-11-06 05:00", "2016-03-13 07:00")


def test_regroup_months_and_weeks(spark):
    minutes = spark.createDataFrame(
        [("A", "2025-11-30 23:59:00", 1, 2), ("A", "2025-12-01 00:00:00", 2, -1), ("A", "2026-01-01 00:00:00", 3, 0)],
        "ticker string, bucket_start string, frequency bigint, sentiment bigint",
    ).withColumn("bucket_start", F.to_timestamp("bucket_start"))
    two_months = sorted((str(r.bucket_start), r.frequency, r.sign_sum)
                        for r in serving.regroup_series(minutes, "month", 2).collect())
    assert two_months == [("2025-11-01 00:00:00", 3, 0), ("2026-01-01 00:00:00", 3, 0)]
    weeks = sorted(str(r.bucket_start) for r in serving.regroup_series(minutes, "week", 1).collect())
    assert weeks == ["2025-11-24 00:00:00", "2025-12-01 00:00:00", "2025-12-29 00:00:00"]
    with pytest.raises(ValueError):
        serving.regroup_series(minutes, "hour", 5)


def test_live_board_takes_newest_snapshot(spark):
    snaps = spark.createDataFrame(
        [(10, 0, "A", 5, 1), (10, 1, "B", 3, -2), (20, 0, "C", 4, 0), (20, 1, "A", 2, 3)],
        "timestamp bigint, id int, ticker string, frequency bigint, sentiment bigint",
    )
    got = sorted(tuple(r) for r in serving.live_board(snaps).collect())
    assert got == [("A", 2, "green"), ("C", 4, "blue")]
    assert serving.live_board(snaps.limit(0)).count() == 0
