"""Many backtest requests in one job, each with its own ticker, range and parameters.

A request's bars are its ticker's bars inside ``[start_date, end_date)``; the
indicators restart at the range's first bar, so each request is its own
series keyed by ``run_id``, with its own window lengths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.lookups import attach_company_name
from barlytics.operators.runs import RUN_PARAMETERS, validate_runs
from barlytics.operators.series import ROWS_PER_TASK, spread_series
from barlytics.plans.strategy import generate_signals, run_backtest
from barlytics.schemas import METRIC_COLUMNS
from barlytics.sources.requests import bars_in_ranges

RUN_KEYS = ("run_id",)
RUN_COLUMNS = ("run_id", "short_window", "long_window", "adx_threshold", "initial_capital")


def request_series(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Each request's parameters and bars, whole requests dealt over enough tasks.

    A request has at most one bar for each day of its range, and no more tasks
    than requests are of use.
    """
    days = F.greatest(F.datediff("end_date", "start_date"), F.lit(0)).cast("bigint")
    asked = runs.agg(F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum(days), F.lit(0)).alias("days")).first()
    series = bars_in_ranges(runs, bars, request_cols=RUN_COLUMNS)
    return spread_series(series, RUN_KEYS, min(asked["days"], asked["runs"] * ROWS_PER_TASK))


def _run_ledgers(
    runs: DataFrame, bars: DataFrame, headlines: DataFrame | None, replies: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Ledger rows and the ten metrics for each request with at least one bar."""
    series = request_series(runs, bars)
    signals = generate_signals(
        series,
        "short_window",
        "long_window",
        "adx_threshold",
        headlines,
        replies,
        keys=RUN_KEYS,
        keep_internal=True,
        with_text=False,
    )
    return run_backtest(signals, "initial_capital", RUN_KEYS)


def distinct_requests(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One request for each set of equal parameters, under its smallest id, and every ``run_id`` with its ``first_run_id``."""
    first = runs.groupBy(*RUN_PARAMETERS).agg(F.min("run_id").alias("first_run_id"))
    equal = [runs[c].eqNullSafe(first[c]) for c in RUN_PARAMETERS]
    members = runs.join(first, reduce(Column.__and__, equal)).select(runs["run_id"], "first_run_id")
    return first.withColumnRenamed("first_run_id", "run_id"), members


def run_backtests(
    runs: DataFrame,
    bars: DataFrame,
    headlines: DataFrame | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """The ten metrics for each request with at least one bar (requests must be valid).

    Requests of equal parameters are computed once, under the first one's id.
    """
    first, members = distinct_requests(runs)
    metrics = _run_ledgers(first, bars, headlines, replies)[1]
    return members.join(metrics.withColumnRenamed("run_id", "first_run_id"), "first_run_id").drop("first_run_id")


def run_charts(
    runs: DataFrame,
    bars: DataFrame,
    headlines: DataFrame | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """What a chart of each valid request shows, per bar of its range.

    Close, both averages and account value, ``side`` ('buy' or 'sell') where
    an order is placed, and ``trade_return`` on the bar that closes a trade.
    Invalid requests have no rows.
    """
    valid = validate_runs(runs).where(F.col("valid")).drop("valid", "error")
    ledger, _ = _run_ledgers(valid, bars, headlines, replies)
    side = F.when(F.col("positions") == 1, F.lit("buy")).when(F.col("positions") == -1, F.lit("sell"))
    return ledger.select(
        "run_id", "ticker", "date", "close", "short_mavg", "long_mavg", "total_value", side.alias("side"), "trade_return"
    )


def batch_backtest_runs(
    runs: DataFrame,
    bars: DataFrame,
    companies: DataFrame,
    headlines: DataFrame | None = None,
    replies: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Valid requests' results (with ticker and company name) and the rejected requests.

    Returns ``(results, rejected)``; ``rejected`` carries each invalid
    request with its ``error``.
    """
    checked = validate_runs(runs)
    valid = checked.where(F.col("valid")).drop("valid", "error")
    rejected = checked.where(~F.col("valid"))
    summary = run_backtests(valid, bars, headlines, replies)
    params = valid.select("run_id", "ticker", "start_date", "end_date", "short_window", "long_window", "adx_threshold")
    results = attach_company_name(summary.join(params, "run_id"), companies)
    return results.select(
        "run_id", "ticker", "company_name", *METRIC_COLUMNS, "start_date", "end_date", "short_window", "long_window",
        "adx_threshold",
    ), rejected
