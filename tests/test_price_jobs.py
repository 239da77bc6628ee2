"""Bar-line jobs against their DuckDB restatements, plus hand-worked cases."""

from __future__ import annotations

import pytest

from mentionflow.operators import prices
from mentionflow.plans import price_jobs as jobs
from mentionflow.sources import bars as bar_source
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (jobs.check_record_shape, jobs.RECORD_SHAPE_SQL),
    (jobs.check_timestamps, jobs.TIME_CHECK_SQL),
    (jobs.read_bars, jobs.READ_BARS_SQL),
    (jobs.convert_zone, jobs.ZONE_VIEW_SQL),
    (jobs.rollup_ohlcv, jobs.OHLCV_SQL),
    (jobs.price_bars_batch, jobs.LATEST_BAR_PER_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_rows(sf_small, sql))


def _lines(spark, rows):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(rows)], "archive_file string, line_no int, line string")


def test_time_field_checks(spark):
    lines = _lines(spark, [
        "1,A,2002-10-15 10:55:01,1,1,1,1,1",
        "1,A,2016-12-02 19:46:00,1,1,1,1,1",
        "1,A,S,1,1,1,1,1",
        "1,A,2016-12-02 00:46:00,1,1,1,1,1",
        "1,A,2016-12-02 24:00:00,1,1,1,1,1",
        "1,A,2016-13-02 10:00:00,1,1,1,1,1",
        "1,A,2016-02-30 10:00:00,1,1,1,1,1",
        "1,A,2016-12-02 9:5:7,1,1,1,1,1",
    ])
    got = [r.valid for r in bar_source.time_checks(lines).orderBy("line_no").collect()]
    assert got == [True, True, False, True, False, False, False, True]


def test_reject_reasons(spark):
    lines = _lines(spark, [
        "",
        "   ",
        "1,A,2016-12-02 06:30:00,1,2,0.5,1.5",
        "1,A,2016-12-02 24:00:00,1,2,0.5,1.5,10",
        "1,A,2016-12-02 06:30:00,nan,2,0.5,1.5,10",
        "1,A,2016-12-02 06:30:00,1.2.3,2,0.5,1.5,10",
        " 1.5 , A ,2016-12-02 06:30:00, 1 ,2,0.5,1.5,10\r",
    ])
    rows = bar_source.read_bars(lines).orderBy("line_no").collect()
    assert [r.reject_reason for r in rows] == ["bad_shape", "bad_time", "bad_number", "bad_number", None]
    good = rows[-1]
    assert good.ticker == "A" and str(good.ts) == "2016-12-02 14:30:00" and good.volume == 10.0


def test_latest_bar_and_rollup(spark):
    # two bars in one Pacific hour, the second a later minute
    lines = _lines(spark, [
        "1,A,2016-12-02 06:30:00,10,14,9,11,100",
        "1,A,2016-12-02 06:31:00,11,13,10,12,50",
        "2,A,2016-12-02 06:31:00,11,13,10,12,50",
    ])
    latest = prices.latest_statements(bar_source.valid_bars(lines), ["ingest_time"])
    hour_last = prices.last_bar_per_period(latest, ["hour"]).first()
    assert (hour_last.open, hour_last.high, hour_last.low, hour_last.close, hour_last.volume) == (11, 13, 10, 12, 50)
    hour_roll = prices.rollup_ohlcv(latest, ["hour"]).first()
    assert (hour_roll.open, hour_roll.high, hour_roll.low, hour_roll.close, hour_roll.volume, hour_roll.bars) == (10, 14, 9, 12, 150, 2)
