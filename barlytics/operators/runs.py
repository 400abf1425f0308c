"""Checks on submitted backtest requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The request form's bounds, inclusive.
SHORT_WINDOW_RANGE = (5, 100)
LONG_WINDOW_RANGE = (20, 250)
ADX_THRESHOLD_RANGE = (0, 50)
CAPITAL_RANGE = (1_000.0, 10_000_000.0)


def _outside(column: str, bounds: tuple) -> F.Column:
    low, high = bounds
    return (F.col(column) < low) | (F.col(column) > high)


def run_error() -> F.Column:
    """The first rule a request breaks, or NULL when it is valid."""
    return (
        F.when(F.col("ticker").isNull() | (F.col("ticker") == ""), F.lit("missing_ticker"))
        .when(F.col("short_window") >= F.col("long_window"), F.lit("short_not_below_long"))
        .when(_outside("short_window", SHORT_WINDOW_RANGE), F.lit("short_window_out_of_range"))
        .when(_outside("long_window", LONG_WINDOW_RANGE), F.lit("long_window_out_of_range"))
        .when(_outside("adx_threshold", ADX_THRESHOLD_RANGE), F.lit("adx_threshold_out_of_range"))
        .when(F.col("initial_capital").isNull() | _outside("initial_capital", CAPITAL_RANGE), F.lit("capital_out_of_range"))
    )


def validate_runs(runs: DataFrame) -> DataFrame:
    """Every request with ``valid`` and the first failing rule in ``error``."""
    return runs.withColumn("error", run_error()).withColumn("valid", F.col("error").isNull())


RUN_PARAMETERS = ["ticker", "start_date", "end_date", "short_window", "long_window", "adx_threshold", "initial_capital"]


def duplicate_runs(runs: DataFrame) -> DataFrame:
    """Requests repeating another's parameters (NULL equals NULL): the group's first id and size.

    A grouped aggregate (partial before the shuffle) finds the groups; only
    groups of two or more are joined back, with null-safe equality.
    """
    groups = (
        runs.groupBy(*RUN_PARAMETERS)
        .agg(F.min("run_id").alias("first_run_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    cond = None
    for c in RUN_PARAMETERS:
        part = runs[c].eqNullSafe(groups[c])
        cond = part if cond is None else cond & part
    return runs.join(groups, cond, "inner").select(runs["run_id"], "first_run_id", F.col("copies").cast("bigint"))
