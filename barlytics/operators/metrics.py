"""Per-series backtest metrics as one grouped aggregation.

The ledger rows of a series are already hash-partitioned by the series keys
(the windows needed that), so grouping by the same keys adds no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.ledger import DEFAULT_CAPITAL
from barlytics.schemas import METRIC_COLUMNS

PERIODS_PER_YEAR = 252


def _capital(capital: float | str | Column) -> Column:
    if isinstance(capital, Column):
        return capital
    if isinstance(capital, str):
        return F.col(capital)
    return F.lit(float(capital))


def performance_summary(
    ledger: DataFrame,
    capital: float | str | Column = DEFAULT_CAPITAL,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
    periods: int = PERIODS_PER_YEAR,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """The ten metrics per series from ``account_ledger`` rows (with trade marks).

    Total return and drawdown are percentages; annualized return is the mean
    bar return times ``periods`` (not compounded) and the Sharpe ratio uses a
    zero risk-free rate, 0 when the deviation is exactly 0.  Win rate counts
    break-even trades as non-winners; the profit/loss ratio is infinite with
    trades but no loser and 0 without trades.  ``extra`` are further named
    aggregates, returned after the metrics.
    """
    capital_col = _capital(capital)
    closes = F.col("_closes")
    ret = F.col("trade_return")
    aggregated = ledger.groupBy(*keys).agg(
        F.first(capital_col).alias("initial_capital"),
        F.max_by("total_value", order).alias("final_portfolio_value"),
        (F.avg("returns") * F.lit(float(periods))).alias("annualized_return"),
        (F.stddev_samp("returns") * F.lit(math.sqrt(periods))).alias("annualized_std_dev"),
        (F.min("drawdown") * F.lit(100.0)).alias("max_drawdown_pct"),
        F.count_if(closes).alias("total_trades"),
        F.count_if(closes & (ret > 0)).alias("_wins"),
        F.avg(F.when(closes & (ret > 0), ret)).alias("_avg_win"),
        F.avg(F.when(closes & (ret < 0), ret)).alias("_avg_loss"),
        *extra,
    )
    own = aggregated.columns[len(aggregated.columns) - len(extra):] if extra else []
    trades = F.col("total_trades")
    avg_loss = F.abs(F.col("_avg_loss"))
    return aggregated.select(
        *keys,
        F.col("initial_capital").cast("double").alias("initial_capital"),
        "final_portfolio_value",
        ((F.col("final_portfolio_value") / F.col("initial_capital") - F.lit(1.0)) * F.lit(100.0)).alias(
            "total_return_pct"
        ),
        "annualized_return",
        "annualized_std_dev",
        F.when(F.col("annualized_std_dev") == 0, F.lit(0.0))
        .otherwise(F.col("annualized_return") / F.col("annualized_std_dev"))
        .alias("sharpe_ratio"),
        F.coalesce(F.col("max_drawdown_pct"), F.lit(0.0)).alias("max_drawdown_pct"),
        trades.cast("bigint").alias("total_trades"),
        F.when(trades == 0, F.lit(0.0))
        .otherwise(F.col("_wins") / trades * F.lit(100.0))
        .alias("win_rate_pct"),
        F.when(trades == 0, F.lit(0.0))
        .when(F.col("_avg_loss").isNull(), F.lit(float("inf")))
        .otherwise(F.coalesce(F.col("_avg_win"), F.lit(0.0)) / avg_loss)
        .alias("profit_loss_ratio"),
        *own,
    )


__all__ = ["performance_summary", "METRIC_COLUMNS", "PERIODS_PER_YEAR"]
