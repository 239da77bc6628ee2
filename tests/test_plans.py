"""Physical-plan checks: the series shuffles twice, copies are dropped by hash
aggregation, scans read only the needed columns, and no Python runs per row."""

from __future__ import annotations

import re

import pytest

from mentionflow.plans import feed_jobs, post_jobs, price_jobs, quote_jobs, series_jobs, serving_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [
    series_jobs.hourly_series,
    series_jobs.top_k_per_period,
    series_jobs.text_sentiment,
    post_jobs.score_posts,
    post_jobs.label_polarity,
    feed_jobs.read_posts,
    feed_jobs.filter_watchlist,
    price_jobs.rollup_ohlcv,
    quote_jobs.decode_intraday,
    serving_jobs.serve_trailing_range,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _formatted(job(spark, sf_small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_series_shuffles_twice_without_sorting(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(series_jobs.hourly_series(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _formatted(series_jobs.hourly_series(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    tweets_schema = [s for s in schemas if "created_at" in s][0]
    assert "received_at" not in tweets_schema and "user" not in tweets_schema
