"""Hand-worked quote, watchlist and price cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mentionflow.functions.timegrain import PACIFIC, bucket_start_in_zone
from mentionflow.operators.serving import price_vs_mentions
from mentionflow.plans import quote_jobs
from mentionflow.sources.universe import load_universe

UTC = dt.timezone.utc
QUOTE_SCHEMA = "ticker string, fetch_id string, fetched_at timestamp, line_no int, line string"


def _quotes(spark, folder, fetches):
    """Store made-up responses: {fetch id: (fetch time, lines)}."""
    rows = [("AB", f, at, i, line) for f, (at, lines) in fetches.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, QUOTE_SCHEMA).write.parquet(f"{folder}/quote_lines.parquet")


def test_equal_lines_of_two_sessions_are_two_bars(spark, tmp_path):
    first, second = (int(dt.datetime(2025, 11, day, 15, tzinfo=UTC).timestamp()) for day in (3, 4))
    lines = [f"a{first},9,9,9,9,1", "1,10,12,9,11,100", f"a{second},8,8,8,8,1", "1,10,12,9,11,100"]
    _quotes(spark, str(tmp_path), {"f1": (dt.datetime(2025, 11, 5), lines)})
    days = quote_jobs.intraday_daily_bars(spark, str(tmp_path)).orderBy("day").collect()
    assert [(d["bars"], d["volume"]) for d in days] == [(2, 101.0), (2, 101.0)]
    minutes = quote_jobs.quote_bars_batch(spark, str(tmp_path)).where("grain = 'minute'")
    assert minutes.count() == 4


def test_of_two_fetches_at_one_instant_the_greater_id_counts(spark, tmp_path):
    start, at = int(dt.datetime(2025, 11, 3, 15, tzinfo=UTC).timestamp()), dt.datetime(2025, 11, 5)
    _quotes(spark, str(tmp_path), {"f1": (at, [f"a{start},99,99,99,99,9"]), "f2": (at, [f"a{start},1,1,1,1,1"])})
    hour = quote_jobs.quote_bars_batch(spark, str(tmp_path)).where("grain = 'hour'").collect()
    assert [r["close"] for r in hour] == [1.0]


def test_the_repeated_hour_has_two_starts(spark):
    times = [("2025-11-02 08:30:00",), ("2025-11-02 09:30:00",), ("2025-11-02 10:30:00",)]
    frame = spark.createDataFrame(times, "t string").select(F.col("t").cast("timestamp").alias("ts"))
    starts = frame.select(bucket_start_in_zone(F.col("ts"), "hour", PACIFIC).cast("string")).collect()
    assert [r[0][11:16] for r in starts] == ["08:00", "09:00", "10:00"]
    days = frame.select(bucket_start_in_zone(F.col("ts"), "day", PACIFIC).cast("string")).distinct().collect()
    assert [r[0] for r in days] == ["2025-11-02 07:00:00"]


def test_doubled_quotes_in_a_name(spark):
    lines = [("l", 0, "Symbol,Name,Sector"), ("l", 1, 'AB,"Foo ""Bar"", Inc",Tech')]
    row = load_universe(spark.createDataFrame(lines, "list_name string, line_no int, line string")).first()
    assert (row["ticker"], row["name"], row["sector"]) == ("AB", 'Foo "Bar", Inc', "Tech")


def test_a_bar_within_a_minute_meets_its_mentions(spark):
    bars = spark.createDataFrame([("AB", "2025-11-03 10:55:07", 1.0), ("AB", "2025-11-03 10:55:40", 2.0)], "ticker string, t string, open double")
    bars = bars.select("ticker", F.col("t").cast("timestamp").alias("ts"), "open", *(F.col("open").alias(n) for n in ("high", "low", "close")))
    counts = spark.createDataFrame([("AB", "2025-11-03 10:55:00", 3)], "ticker string, t string, frequency bigint")
    counts = counts.select("ticker", F.col("t").cast("timestamp").alias("bucket_start"), "frequency")
    rows = price_vs_mentions(bars, counts, "AB").collect()
    assert [(r["open"], r["frequency"]) for r in rows] == [(2.0, 3)]
