"""Account ledger and round-trip trades of a one-share-per-order account.

Everything is a window over the series in date order, so the ledger, its
compounded growth and the closed trades all come out of one sorted pass
without an event loop:

* ``cash`` = capital minus the running sum of ``positions * close``;
* ``shares`` = the running sum of orders (never clamped);
* a trade opens on a buy while flat and closes on the next sell.  After any
  buy the account is long and after any sell it is flat, so a buy opens a
  trade exactly when the last earlier +1/-1 order is not a buy, and a sell
  closes one exactly when that order is a buy.

A NULL order on a series' first row makes that row's cash, shares and value
NULL; a NULL order later counts as no order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.series import (
    before_window,
    row_number_col,
    running_window,
    series_window,
    with_row_number,
)

DEFAULT_CAPITAL = 100000.0


def _capital(capital: float | str | Column) -> Column:
    if isinstance(capital, Column):
        return capital
    if isinstance(capital, str):
        return F.col(capital)
    return F.lit(float(capital))


def _undefined_first_row() -> Column:
    return (row_number_col() == 1) & F.col("positions").isNull()


def cash_ledger(
    orders: DataFrame,
    capital: float | str | Column = DEFAULT_CAPITAL,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
) -> DataFrame:
    """``cash``: capital minus the running cost of one share per unit order at the close."""
    df = with_row_number(orders, keys, order)
    spent = F.sum(F.coalesce(F.col("positions"), F.lit(0)) * F.col("close")).over(running_window(keys, order))
    return df.withColumn("cash", F.when(~_undefined_first_row(), _capital(capital) - spent))


def share_position(orders: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """``shares``: running sum of orders; may go negative or above one."""
    df = with_row_number(orders, keys, order)
    held = F.sum(F.coalesce(F.col("positions"), F.lit(0)).cast("bigint")).over(running_window(keys, order))
    return df.withColumn("shares", F.when(~_undefined_first_row(), held))


def equity_curve(
    orders: DataFrame,
    capital: float | str | Column = DEFAULT_CAPITAL,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
) -> DataFrame:
    """``cash``, ``shares``, ``holdings_value`` = shares * close and ``total_value``."""
    df = share_position(cash_ledger(orders, capital, keys, order), keys, order)
    return df.withColumn("holdings_value", F.col("shares") * F.col("close")).withColumn(
        "total_value", F.col("cash") + F.col("holdings_value")
    )


def period_returns(portfolio: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """``returns``: fractional change of ``total_value``; 0 where undefined (never NULL).

    A change from a zero or missing value is 0 rather than infinite.
    """
    previous = F.lag("total_value").over(series_window(keys, order))
    change = F.try_divide(F.col("total_value"), previous) - F.lit(1.0)
    return portfolio.withColumn("returns", F.coalesce(change, F.lit(0.0)))


def cumulative_growth(portfolio: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """``growth``: running product of ``1 + returns`` (negative factors included)."""
    return portfolio.withColumn("growth", F.product(F.lit(1.0) + F.col("returns")).over(running_window(keys, order)))


def drawdown(portfolio: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """``peak`` of growth so far and ``drawdown`` = (growth - peak) / peak (never positive)."""
    df = portfolio if "growth" in portfolio.columns else cumulative_growth(portfolio, keys, order)
    df = df.withColumn("peak", F.max("growth").over(running_window(keys, order)))
    return df.withColumn("drawdown", (F.col("growth") - F.col("peak")) / F.col("peak"))


def trade_order() -> Column:
    """``positions`` where it can open or close a trade, else NULL: exactly +1 or -1, and no buy at a zero
    close (a zero entry price would read as no trade)."""
    return F.when(F.col("positions").isin(1, -1) & ~((F.col("positions") == 1) & (F.col("close") == 0)), F.col("positions"))


def in_trade(keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> Column:
    """Whether a trade from an earlier row is still open when a row begins."""
    return F.coalesce(F.last(trade_order(), ignorenulls=True).over(before_window(keys, order)) == 1, F.lit(False))


def open_trades(orders: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """The trade that each series still has open after its last row; series without one have no row.

    ``open_return`` values it at the last close, and ``bars_held`` counts the
    rows after the entry.
    """
    df = with_row_number(orders, keys, order).withColumn("_in_trade", in_trade(keys, order))
    row = F.struct(F.col(order).alias("date"), F.col("close"), row_number_col().alias("number"))
    ends = df.groupBy(*keys).agg(
        F.max(F.when((trade_order() == 1) & ~F.col("_in_trade"), row)).alias("entry"),
        F.max(row).alias("last"),
        F.max(F.when(trade_order().isNotNull(), F.struct(F.col(order), trade_order().alias("side"))))["side"].alias("side"),
    )
    entry, last = F.col("entry"), F.col("last")
    return ends.where(F.col("side") == 1).select(
        *keys, entry["date"].alias("entry_date"), entry["close"].alias("entry_price"), last["date"].alias("last_date"),
        last["close"].alias("last_close"), ((last["close"] - entry["close"]) / entry["close"]).alias("open_return"),
        (last["number"] - entry["number"]).cast("bigint").alias("bars_held"))


def mark_trades(orders: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """Mark closing sells with their trade: ``_closes``, entry date/price and ``trade_return``.

    Only the orders of ``trade_order`` count.
    """
    df = orders.withColumn("_kept", trade_order())
    before = before_window(keys, order)
    df = df.withColumn("_prev_kept", F.last("_kept", ignorenulls=True).over(before))
    effective = F.col("_kept").isNotNull() & (F.col("_kept") != F.coalesce(F.col("_prev_kept"), F.lit(-1)))
    df = df.withColumn("_opens", effective & (F.col("_kept") == 1)).withColumn(
        "_closes", F.coalesce(effective & (F.col("_kept") == -1), F.lit(False))
    )
    entry = F.last(F.when(F.col("_opens"), F.struct(F.col(order).alias("d"), F.col("close").alias("p"))), ignorenulls=True)
    df = df.withColumn("_entry", F.when(F.col("_closes"), entry.over(before)))
    return (
        df.withColumn("entry_date", F.col("_entry.d"))
        .withColumn("entry_price", F.col("_entry.p"))
        .withColumn(
            "trade_return",
            F.when(F.col("_closes"), (F.col("close") - F.col("entry_price")) / F.col("entry_price")),
        )
        .drop("_kept", "_prev_kept", "_opens", "_entry")
    )


def round_trip_trades(orders: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """One row per closed long trade; a trade still open at the end is not listed."""
    marked = mark_trades(orders, keys, order)
    return marked.where(F.col("_closes")).select(
        *keys,
        "entry_date",
        F.col(order).alias("exit_date"),
        "entry_price",
        F.col("close").alias("exit_price"),
        "trade_return",
    )


def account_ledger(
    orders: DataFrame,
    capital: float | str | Column = DEFAULT_CAPITAL,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
    with_trades: bool = True,
) -> DataFrame:
    """The whole ledger in one sorted pass: cash, shares, values, returns,
    growth, drawdown and (optionally) closing-trade marks.

    Same results as chaining ``equity_curve``, ``period_returns``,
    ``cumulative_growth``, ``drawdown`` and ``mark_trades``, but independent
    window expressions share a window node, so the series is walked four
    times instead of nine.
    """
    df = with_row_number(orders, keys, order)
    run, before, w = running_window(keys, order), before_window(keys, order), series_window(keys, order)
    pos = F.col("positions")
    defined = ~((row_number_col() == 1) & pos.isNull())
    kept = trade_order()
    df = df.select(
        "*",
        F.when(defined, _capital(capital) - F.sum(F.coalesce(pos, F.lit(0)) * F.col("close")).over(run)).alias("cash"),
        F.when(defined, F.sum(F.coalesce(pos, F.lit(0)).cast("bigint")).over(run)).alias("shares"),
        kept.alias("_kept"),
        F.last(kept, ignorenulls=True).over(before).alias("_prev_kept"),
    )
    df = df.withColumn("holdings_value", F.col("shares") * F.col("close")).withColumn(
        "total_value", F.col("cash") + F.col("holdings_value")
    )
    effective = F.col("_kept").isNotNull() & (F.col("_kept") != F.coalesce(F.col("_prev_kept"), F.lit(-1)))
    df = df.withColumn("_opens", effective & (F.col("_kept") == 1)).withColumn(
        "_closes", F.coalesce(effective & (F.col("_kept") == -1), F.lit(False))
    )
    entry = F.last(
        F.when(F.col("_opens"), F.struct(F.col(order).alias("d"), F.col("close").alias("p"))), ignorenulls=True
    ).over(before)
    change = F.try_divide(F.col("total_value"), F.lag("total_value").over(w)) - F.lit(1.0)
    df = df.select("*", F.coalesce(change, F.lit(0.0)).alias("returns"), F.when(F.col("_closes"), entry).alias("_entry"))
    df = df.withColumn("growth", F.product(F.lit(1.0) + F.col("returns")).over(run))
    df = df.withColumn("peak", F.max("growth").over(run)).withColumn(
        "drawdown", (F.col("growth") - F.col("peak")) / F.col("peak")
    )
    df = (
        df.withColumn("entry_date", F.col("_entry.d"))
        .withColumn("entry_price", F.col("_entry.p"))
        .withColumn("trade_return", F.when(F.col("_closes"), (F.col("close") - F.col("entry_price")) / F.col("entry_price")))
        .drop("_kept", "_prev_kept", "_opens", "_entry")
    )
    if not with_trades:
        df = df.drop("_closes", "entry_date", "entry_price", "trade_return")
    return df
