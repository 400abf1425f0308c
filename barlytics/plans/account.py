"""Other accounts than one share per order: all series as one, one share held, everything invested."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.functions.exact import exact_units, units_to_double
from barlytics.operators.ledger import DEFAULT_CAPITAL, account_ledger, drawdown, in_trade, period_returns, share_position
from barlytics.operators.series import row_number_col, series_window, with_row_number


def combined_account(orders: DataFrame, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """Cash, holdings, value, return and drawdown per date of one account that follows all tickers' orders.

    The account starts with ``capital`` for every ticker.  A ticker's holdings
    change in value on the dates of its own bars only, so these changes are added
    up by date, and their running sum is the value of all holdings, those of
    tickers without a bar that day included.  No table of all dates times all
    tickers is needed.  Sums are exact, so they do not depend on row order.
    """
    held = share_position(orders)
    value = exact_units(F.coalesce("shares", F.lit(0)) * F.col("close"))
    spent = exact_units(F.coalesce("positions", F.lit(0)) * F.col("close"))
    changes = held.select("date", (row_number_col() == 1).alias("starts"), spent.alias("spent"),
                          (value - F.coalesce(F.lag(value).over(series_window()), F.lit(0).cast("decimal(38,0)"))).alias("change"))
    daily = changes.groupBy("date").agg(F.count_if("starts").alias("started"), F.sum("spent").alias("spent"), F.sum("change").alias("change"))
    # One row per date from here on: a calendar's length, which one task sorts.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tickers = F.sum("started").over(Window.partitionBy())
    account = daily.select("date", (F.lit(float(capital)) * tickers - units_to_double(F.sum("spent").over(so_far))).alias("cash"),
                           units_to_double(F.sum("change").over(so_far)).alias("holdings_value"))
    account = account.withColumn("total_value", F.col("cash") + F.col("holdings_value"))
    return drawdown(period_returns(account, keys=()), keys=()).select("date", "cash", "holdings_value", "total_value", "returns", "drawdown")


def held_share_ledger(bars: DataFrame, capital: float = DEFAULT_CAPITAL, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """The ledger of an account that buys one share at a series' first close and never sells."""
    numbered = with_row_number(bars, keys)
    return account_ledger(numbered.withColumn("positions", (row_number_col() == 1).cast("int")), capital, keys)


def full_investment_ledger(orders: DataFrame, capital: float = DEFAULT_CAPITAL, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """The ledger of an account that puts all its money into the series at every buy and takes all of it out at the sell.

    It earns the change of the close while a trade runs and nothing otherwise, nor
    after a zero close.  Trades are those of ``round_trip_trades``, an open one included.
    """
    change = F.try_divide("close", F.lag("close").over(series_window(keys))) - F.lit(1.0)
    returns = F.when(in_trade(keys), F.coalesce(change, F.lit(0.0))).otherwise(F.lit(0.0))
    account = drawdown(orders.withColumn("returns", returns), keys)
    return account.withColumn("total_value", F.lit(float(capital)) * F.col("growth"))
