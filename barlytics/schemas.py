"""Declared schemas of the stored and landed tables.

Reading with a declared schema keeps jobs independent of what a file happens
to infer, and lets Spark prune columns before it touches the data.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BARS = _schema(
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)
BAR_COLUMNS = [f.name for f in BARS.fields]

PRICE_FEED = _schema(
    ("ticker", StringType()),
    ("bar_date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("batch_id", LongType()),
    ("landed_at", TimestampNTZType()),
)

COMPANIES = _schema(("ticker", StringType()), ("company_name", StringType()))

HEADLINES = _schema(
    ("headline_id", LongType()),
    ("news_date", DateType()),
    ("ticker", StringType()),
    ("headline", StringType()),
    ("source", StringType()),
)

SENTIMENT_REPLIES = _schema(
    ("headline_id", LongType()),
    ("attempt", IntegerType()),
    ("model", StringType()),
    ("reply", StringType()),
    ("error", StringType()),
    ("replied_at", TimestampNTZType()),
)

BACKTEST_RUNS = _schema(
    ("run_id", LongType()),
    ("ticker", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("short_window", IntegerType()),
    ("long_window", IntegerType()),
    ("adx_threshold", IntegerType()),
    ("initial_capital", DoubleType()),
    ("submitted_at", TimestampNTZType()),
)

BACKTEST_REPORTS = _schema(
    ("id", LongType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("run_timestamp", StringType()),
    ("strategy_params", StringType()),
    ("performance_metrics", StringType()),
    ("chart_image", StringType()),
)

TABLES = {
    "stock_prices": BARS,
    "price_feed": PRICE_FEED,
    "companies": COMPANIES,
    "headlines": HEADLINES,
    "sentiment_replies": SENTIMENT_REPLIES,
    "backtest_runs": BACKTEST_RUNS,
    "backtest_reports": BACKTEST_REPORTS,
}

# The ten backtest metrics, in report order.
METRIC_COLUMNS = [
    "initial_capital",
    "final_portfolio_value",
    "total_return_pct",
    "annualized_return",
    "annualized_std_dev",
    "sharpe_ratio",
    "max_drawdown_pct",
    "total_trades",
    "win_rate_pct",
    "profit_loss_ratio",
]

# The six strategy parameters stored with a report, in report order.
PARAM_COLUMNS = ["short_window", "long_window", "adx_threshold", "start_date", "end_date", "initial_capital"]

METRICS = _schema(*[(name, LongType() if name == "total_trades" else DoubleType()) for name in METRIC_COLUMNS])

__all__ = [
    "BARS",
    "BAR_COLUMNS",
    "PRICE_FEED",
    "COMPANIES",
    "HEADLINES",
    "SENTIMENT_REPLIES",
    "BACKTEST_RUNS",
    "BACKTEST_REPORTS",
    "TABLES",
    "METRIC_COLUMNS",
    "PARAM_COLUMNS",
    "METRICS",
]
