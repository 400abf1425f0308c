"""Trading days missing inside a ticker's stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.dates import parse_bar_date
from barlytics.operators.ranges import count_in_ranges
from barlytics.operators.series import series_window


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Every date on which some ticker has a bar, with its ``place`` and the trading days around it.

    One row per calendar day at most, so it is small enough to number in one task and to broadcast.
    """
    in_order = Window.orderBy("date")
    return bars.select("date").distinct().select(
        "date", F.row_number().over(in_order).alias("place"), F.lag("date").over(in_order).alias("day_before"),
        F.lead("date").over(in_order).alias("day_after"))


def bar_gaps(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Each unbroken run of trading days that a ticker lacks between two of its bars.

    Two bars in a row whose places in the trading calendar differ by more than
    one enclose a gap.  ``rejected_rows`` counts the ticker's feed rows dated in
    it: had one been valid, the load would have stored a bar for its date.
    """
    placed = bars.select("ticker", "date").join(F.broadcast(trading_calendar(bars)), "date")
    series = series_window()
    steps = placed.select("ticker", F.lag("day_after").over(series).alias("first_missing"), F.col("day_before").alias("last_missing"),
                          (F.col("place") - F.lag("place").over(series) - 1).cast("bigint").alias("missing_days"))
    gaps = steps.where(F.col("missing_days") > 0).withColumn("_end", F.date_add("last_missing", 1))
    delivered = feed.select("ticker", parse_bar_date(F.col("bar_date")).alias("date"))
    counted = count_in_ranges(gaps, delivered, "first_missing", "_end")
    return counted.select("ticker", "first_missing", "last_missing", "missing_days", F.col("row_count").alias("rejected_rows"))
