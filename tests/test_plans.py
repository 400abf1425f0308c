"""Plan shapes: pruned scans, partitioned windows, no Python outside the model step."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from barlytics import jobs
from barlytics.operators.series import spread_series
from barlytics.plans.batch import RUN_KEYS, request_series
from barlytics.plans.strategy import indicator_signals
from barlytics.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.adx(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("volume" not in s and "open" not in s for s in schemas)


def test_windows_are_partitioned_and_no_python(spark, sf001):
    for job in (jobs.signal_generation, jobs.backtest_summary, jobs.parameter_sweep, jobs.batch_backtest_runs):
        text = plan_text(job(spark, sf001))
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
            assert not spec.strip().startswith(("date", "specifiedwindowframe")), spec
        assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text


def test_backtest_shuffles_bars_once(spark, sf001):
    text = plan_text(jobs.backtest_summary(spark, sf001))
    bar_exchanges = re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", text)
    assert len(bar_exchanges) == 1


def test_request_filter_reaches_scan(spark, sf001):
    text = plan_text(jobs.scan_prices(spark, sf001))
    assert "PushedFilters" in text and "IsNotNull(ticker)" in text


def test_tasks_hold_whole_series_and_no_more_rows_in_larger_tables(spark, sf001):
    bars = read_table(spark, sf001, "stock_prices")
    spread = spread_series(bars, rows_per_task=1_000)
    assert spread.rdd.getNumPartitions() == -(-bars.count() // 1_000)
    assert spread.withColumn("task", F.spark_partition_id()).groupBy("ticker").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
    text = plan_text(indicator_signals(spread))
    assert "REPARTITION_BY_NUM" in text and "ENSURE_REQUIREMENTS" not in text
    columns = ["ticker", "date", "adx", "positions"]
    assert indicator_signals(spread).select(columns).exceptAll(indicator_signals(bars).select(columns)).isEmpty()


@pytest.mark.parametrize("name", [
    "signal_generation",
    "backtest_ledger",
    "closed_trade_log",
    "trade_markers",
    "trade_return_quantiles",
    "veto_audit",
    "sentiment_veto",
])
def test_jobs_on_signals_deal_series_by_their_rows(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(jobs, "spread_series", partial(spread_series, rows_per_task=1_000))
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, sf001))


def test_requests_are_dealt_by_their_days(spark, sf001):
    bars = read_table(spark, sf001, "stock_prices")
    ticker = bars.first()["ticker"]
    runs = spark.range(1_000).selectExpr("id AS run_id", f"'{ticker}' AS ticker", "DATE'2010-01-01' AS start_date", "DATE'2020-01-01' AS end_date",
                                         "5 AS short_window", "20 AS long_window", "25 AS adx_threshold", "1e5D AS initial_capital")
    assert request_series(runs, bars).rdd.getNumPartitions() == -(-1_000 * 3_652 // 100_000)
    assert request_series(runs.limit(3), bars).groupBy(*RUN_KEYS).count().count() <= 3
