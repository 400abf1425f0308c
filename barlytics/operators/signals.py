"""Crossover signals, orders, the trend gate, headlines and the sentiment veto."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.functions.sentiment import NEGATIVE
from barlytics.operators.indicators import (
    mean_from_sum,
    window_count,
    window_sum,
    with_exact_prefix,
    with_window_sums,
)
from barlytics.operators.joins import broadcast_bounded
from barlytics.operators.series import row_number_col, series_window

DEFAULT_SHORT = 40
DEFAULT_LONG = 100
DEFAULT_THRESHOLD = 25


def check_windows(short_window: int | str | Column, long_window: int | str | Column) -> None:
    """Reject literal window pairs that cannot cross (short must be below long)."""
    if isinstance(short_window, int) and isinstance(long_window, int):
        if short_window < 1 or long_window < 1:
            raise ValueError("Moving-average windows must be positive.")
        if short_window >= long_window:
            raise ValueError("short_window has to be below long_window")


def _as_col(value: int | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def crossover_signal(
    df: DataFrame,
    short_window: int | str = DEFAULT_SHORT,
    long_window: int | str = DEFAULT_LONG,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
) -> DataFrame:
    """Add ``short_mavg``, ``long_mavg`` and the state ``signal``.

    ``signal`` is 1 where the short mean is strictly above the long mean and
    the row number is past the short window (a warm-up of ``short_window``
    rows, while the long mean may still be partial), else 0.  The comparison
    is exact: ``short_sum * long_count > long_sum * short_count`` on exact
    integer sums.  Windows are literals, or names of columns that are constant
    within a series.
    """
    check_windows(short_window, long_window)
    df = with_exact_prefix(df, "close", keys, order)
    rn = row_number_col()
    if isinstance(short_window, int) and isinstance(long_window, int):
        df = df.select("*", window_sum(short_window, keys, order).alias("_short_sum"), window_sum(long_window, keys, order).alias("_long_sum"))
    else:
        df = with_window_sums(df, {"_short_sum": _as_col(short_window), "_long_sum": _as_col(long_window)}, keys, order)
    short_n, long_n = window_count(_as_col(short_window)), window_count(_as_col(long_window))
    above = F.col("_short_sum") * long_n.cast("decimal(10,0)") > F.col("_long_sum") * short_n.cast("decimal(10,0)")
    return (
        df.withColumn("short_mavg", mean_from_sum(F.col("_short_sum"), short_n))
        .withColumn("long_mavg", mean_from_sum(F.col("_long_sum"), long_n))
        .withColumn("signal", F.when((rn > _as_col(short_window)) & above, F.lit(1)).otherwise(F.lit(0)))
        .drop("_short_sum", "_long_sum")
    )


def crossover_orders(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """``positions`` = first difference of ``signal``: +1 buy, -1 sell, NULL on row 1."""
    previous = F.lag("signal").over(series_window(keys, order))
    return df.withColumn("positions", (F.col("signal") - previous).cast("int"))


def adx_gate(df: DataFrame, threshold: int | str | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Zero buys and sells where ``adx`` is below the threshold.

    A NULL ``adx`` (warm-up) passes.  A blocked order is lost, not delayed.
    """
    weak = F.col("adx") < _as_col(threshold)
    return df.withColumn("positions", F.when(weak, F.lit(0)).otherwise(F.col("positions")))


def daily_headlines(headlines: DataFrame, by_ticker: bool = False) -> DataFrame:
    """At most one headline per news date (per ticker if ``by_ticker``): the smallest id.

    Bounded by the number of calendar days (times tickers with news), so it
    is safe to broadcast its fixed-width columns.
    """
    keys = ["news_date", "ticker"] if by_ticker else ["news_date"]
    first = F.min(F.struct("headline_id", "headline")).alias("_h")
    return (
        headlines.groupBy(*keys)
        .agg(first)
        .select(F.col("news_date").alias("date"), *(["ticker"] if by_ticker else []), "_h.headline_id", "_h.headline")
    )


def attach_headlines(
    bars: DataFrame,
    headlines: DataFrame,
    by_ticker: bool = False,
    with_text: bool = True,
    max_text_bytes: int = 64 << 20,
) -> DataFrame:
    """Attach ``headline_id`` (and ``headline``) by exact date; bars never repeat.

    Market news applies to every ticker unless ``by_ticker``.  The per-date
    ids are broadcast (bounded by calendar days); the text side is broadcast
    only after its measured size stays under ``max_text_bytes``.
    """
    daily = daily_headlines(headlines, by_ticker)
    keys = ["date", "ticker"] if by_ticker else ["date"]
    if not with_text:
        return bars.join(F.broadcast(daily.drop("headline")), keys, "left")
    side = broadcast_bounded(daily, F.octet_length("headline") + F.lit(24), max_text_bytes)
    return bars.join(side, keys, "left")


def sentiment_candidates(signals: DataFrame) -> DataFrame:
    """Rows still buys after the gate that have a headline: the only news to classify."""
    return signals.where((F.col("positions") == 1) & F.col("headline_id").isNotNull())


def sentiment_veto(signals: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Cancel buys whose headline is labelled Negative; everything else passes.

    ``labels`` has ``headline_id`` and ``label``; it is joined unless the
    signals already carry a ``label`` column.
    """
    if labels is not None:
        signals = signals.join(labels.select("headline_id", "label"), "headline_id", "left")
    vetoed = (F.col("positions") == 1) & (F.col("label") == NEGATIVE)
    return signals.withColumn("positions", F.when(vetoed, F.lit(0)).otherwise(F.col("positions")))


def trade_markers(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Chart markers: buys and sells placed at the short moving average."""
    return signals.where(F.col("positions").isin(1, -1)).select(
        *keys,
        "date",
        F.when(F.col("positions") == 1, F.lit("buy")).otherwise(F.lit("sell")).alias("side"),
        F.col("short_mavg").alias("marker_value"),
    )
