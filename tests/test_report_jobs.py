"""Reports over several sources, by hand on a few rows and against DuckDB on the tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionflow.functions.text import Lexicon
from mentionflow.operators import prices, reports, serving
from mentionflow.plans import price_jobs, quote_jobs, report_jobs, trade_jobs
from tests.conftest import assert_same_rows, data_root, duck_rows

CASES = [
    (report_jobs.hour_trending_clock_change, report_jobs.LABELLED_HOUR_BOARDS_SQL),
    (report_jobs.mention_price_correlation, report_jobs.MENTION_PRICE_CORRELATION_SQL),
    (report_jobs.ticker_day_report, report_jobs.TICKER_DAY_REPORT_SQL),
    (report_jobs.lexicon_from_tags, report_jobs.WORDS_AGAINST_TAGS_SQL),
    (report_jobs.ticker_pairs, report_jobs.TICKER_PAIRS_SQL),
    (report_jobs.sector_board, report_jobs.SECTOR_BOARD_SQL),
    (report_jobs.author_track_record, report_jobs.AUTHOR_TRACK_RECORD_SQL),
    (report_jobs.mention_surges, report_jobs.MENTION_SURGES_SQL),
    (trade_jobs.trade_minute_bars, trade_jobs.TRADE_MINUTE_BARS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_duckdb(spark, job, sql, tables):
    folder = f"{data_root()}/{tables}"
    found = job(spark, folder)
    expected = duck_rows(folder, sql)
    assert expected
    assert_same_rows(found, expected)


def _utc(text):
    return dt.datetime.fromisoformat(text)


def test_labels_around_both_clock_changes(spark):
    hours = ["2025-11-02 04:00", "2025-11-02 05:00", "2025-11-02 06:00", "2025-11-02 07:00", "2026-03-08 06:00",
             "2026-03-08 07:00", "2026-03-08 08:00"]
    frame = spark.createDataFrame([(_utc(hour),) for hour in hours], "hour timestamp_ntz").select(F.col("hour").cast("timestamp"))
    labels = [row[0] for row in frame.orderBy("hour").select(serving.hour_labels(F.col("hour"))).collect()]
    assert labels == [["2025_11_02_00"], ["2025_11_02_01"], [], ["2025_11_02_02"], ["2026_03_08_01"],
                      ["2026_03_08_03", "2026_03_08_02"], ["2026_03_08_04"]]


def test_trades_of_a_session_count_once(spark):
    """Made-up dumps: the second repeats the first's trades, two of them are equal, one has no volume."""
    first = [(0, "09:30:05", 10.0, 100), (1, "09:30:40", 12.0, 300)]
    second = first + [(2, "09:30:40", 12.0, 300), (3, "09:31:00", 9.0, 0)]
    rows = [("AB", dump, _utc(at), n, f"2025-11-03 {time}", price, quantity)
            for dump, at, lines in (("a", "2025-11-03 14:31", first), ("b", "2025-11-03 14:32", second))
            for n, time, price, quantity in lines]
    trades = spark.createDataFrame(
        rows, "ticker string, dump_id string, fetched_at timestamp, line_no int, trade_time string, price double, quantity long"
    )
    found = [tuple(row) for row in prices.trade_minute_bars(trades).orderBy("bucket_start").collect()]
    assert [row[2:] for row in found] == [(10.0, 12.0, 10.0, 12.0, 700, 3, 8200 / 700), (9.0, 9.0, 9.0, 9.0, 0, 1, None)]
    assert str(found[0][1]) == "2025-11-03 14:30:00"


def test_correlation_is_null_where_it_is_undefined(spark):
    at = _utc("2025-11-03 15:00")
    closes = {"AB": [1.0, 3.0, 2.0, 5.0], "CD": [4.0], "EF": [2.0, 2.0]}
    bars = [(t, at + dt.timedelta(minutes=i), c, 10.0 * i) for t, all_ in closes.items() for i, c in enumerate(all_)]
    mentions = [("AB", at, 2), ("AB", at + dt.timedelta(minutes=3), 7), ("AB", at + dt.timedelta(minutes=9), 50), ("EF", at, 1)]
    found = reports.mention_price_correlation(
        spark.createDataFrame(mentions, "ticker string, bucket_start timestamp, frequency long"),
        spark.createDataFrame(bars, "ticker string, ts timestamp, close double, volume double"),
    )
    rows = {row.ticker: row for row in found.collect()}
    assert (rows["AB"].minutes, rows["AB"].mentions) == (4, 9)
    assert rows["AB"].price_corr == pytest.approx(np.corrcoef(closes["AB"], [2, 0, 0, 7])[0, 1])
    assert (rows["CD"].price_corr, rows["CD"].volume_corr, rows["EF"].price_corr) == (None, None, None)
    assert rows["EF"].volume_corr == pytest.approx(-1)


def test_lexicon_against_tags(spark):
    """Made-up messages with the tags that their authors set."""
    rows = [(1, "Bullish", "good good"), (2, "Bullish", None), (3, "Bullish", "bad"), (4, "Bearish", "BAD!"), (5, None, "good"),
            (6, "Bullish", "good")]
    messages = spark.createDataFrame(rows, "message_id long, sentiment string, body string")
    found = reports.lexicon_against_tags(messages, Lexicon.from_weights({"good": 1, "bad": -1})).collect()
    assert sorted(map(tuple, found)) == [("Bearish", -1, 1, 1.0), ("Bullish", -1, 1, 0.25), ("Bullish", 0, 1, 0.25),
                                         ("Bullish", 1, 2, 0.5)]


def test_consolidated_bars_never_mix_sources(spark, sf_small):
    found = {(r.ticker, r.bucket_start): r for r in report_jobs.consolidated_price_bars(spark, sf_small).collect()}
    sources = {"archive": price_jobs.price_bars_batch(spark, sf_small), "quotes": quote_jobs.quote_bars_batch(spark, sf_small)}
    bars = {name: frame.where("grain = 'minute'").collect() for name, frame in sources.items()}
    bars["trades"] = trade_jobs.trade_minute_bars(spark, sf_small).collect()
    expected = {}
    for name, rows in bars.items():
        for row in rows:
            expected.setdefault((row.ticker, row.bucket_start), []).append((name, row))
    assert found.keys() == expected.keys()
    for key, known in expected.items():
        row, (name, first), closes = found[key], known[0], [bar.close for _, bar in known]
        assert (row.source, row.sources, row.close_spread) == (name, len(known), max(closes) - min(closes))
        assert all(row[price] == first[price] for price in ("open", "high", "low", "close", "volume"))
