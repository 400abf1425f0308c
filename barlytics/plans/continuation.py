"""The strategy on appended bars: each ticker goes on from its latest rows.

An order depends on at most ``KEPT_ROWS`` earlier closes and on the smoothed
movements of the row before.  These rows are kept per ticker, so new bars need
neither the older history nor a scan of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, StringType, StructField, StructType

from barlytics.operators.indicators import adx
from barlytics.operators.series import row_number_col
from barlytics.operators.signals import DEFAULT_LONG, adx_gate, crossover_orders, crossover_signal, sentiment_veto
from barlytics.plans.strategy import attach_news

KEPT_ROWS = DEFAULT_LONG
STATE = ["adx", "plus_smoothed", "minus_smoothed"]

# Orders, and each ticker's latest rows to go on from.
PROGRESS = StructType(
    [StructField("ticker", StringType(), True), StructField("date", DateType(), True)]
    + [StructField(c, DoubleType(), True) for c in ("high", "low", "close", *STATE)]
    + [StructField("positions", IntegerType(), True), StructField("recent", BooleanType(), True),
       StructField("restarted", BooleanType(), True)]
)


def whole_signals(bars: DataFrame, news: DataFrame) -> DataFrame:
    """The default strategy's orders on whole histories, and the latest rows per ticker."""
    return _progress(bars.select("ticker", "date", "high", "low", "close"), news, None)


def continued_signals(recent: DataFrame, new_bars: DataFrame, news: DataFrame) -> DataFrame:
    """The orders of ``new_bars``, which follow their tickers' ``recent`` rows, and the latest rows after them.

    Only tickers that ``can_go_on`` may be given.
    """
    before = recent.select("ticker", "date", "high", "low", "close", *[F.col(c).alias(f"known_{c}") for c in STATE])
    new = new_bars.select("ticker", "date", "high", "low", "close")
    return _progress(before.unionByName(new, allowMissingColumns=True), news, KEPT_ROWS)


def can_go_on(new_bars: DataFrame, recent: DataFrame) -> DataFrame:
    """Per ticker with new bars: ``goes_on`` if they all follow its recent rows and these suffice.

    They don't for short histories, nor for those without any price movement.
    """
    first = new_bars.groupBy("ticker").agg(F.min("date").alias("_first"))
    state = recent.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("date").alias("_last"),
        F.max_by(F.col("plus_smoothed") + F.col("minus_smoothed"), "date").alias("_movement"))
    follows = (F.col("_rows") == KEPT_ROWS) & (F.col("_first") > F.col("_last")) & (F.col("_movement") > 0)
    return first.join(state, "ticker", "left").select("ticker", F.coalesce(follows, F.lit(False)).alias("goes_on"))


def _progress(rows: DataFrame, news: DataFrame, known_row: int | None) -> DataFrame:
    df = adx(crossover_signal(rows), known_row=known_row, keep_smoothed=True)
    df = sentiment_veto(attach_news(adx_gate(crossover_orders(df)), news))
    rn = row_number_col()
    last = F.max(rn).over(Window.partitionBy("ticker"))
    positions = F.when(rn > known_row, F.col("positions")).otherwise(0) if known_row else F.col("positions")
    df = df.withColumns({"recent": last - rn < KEPT_ROWS, "positions": positions, "restarted": F.lit(known_row is None)})
    return df.where(F.col("recent") | F.col("positions").isin(1, -1)).select(*PROGRESS.fieldNames())
