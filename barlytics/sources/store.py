"""The bar store: stored bars plus appended segments, and the incremental load.

Parquet has no keys or transactions, so the store is append-only: a load
appends only keys the store does not hold, which makes stored values win and
a repeated load a no-op.  A store is read as its base files plus every
segment appended to its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from barlytics.schemas import BAR_COLUMNS, BARS
from barlytics.sources.feed import latest_versions, quarantine, valid_feed_bars

KEYS = ["ticker", "date"]
YEARLY_BARS = StructType([*BARS.fields, StructField("year", IntegerType(), True)])


class BarStore:
    """Stored bars at ``base_paths`` (read-only) plus appended rows under ``append_dir``."""

    def __init__(self, spark: SparkSession, append_dir: str, *base_paths: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_dir = append_dir
        # An empty first segment makes the folder readable before any append.
        self.append(spark.createDataFrame([], BARS))

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """All bars, or those of ``[start, end)``; of the appended ones, only the range's years are read."""
        bars = self.spark.read.schema(YEARLY_BARS).parquet(self.append_dir)
        if start is not None:
            bars = bars.where(F.col("year") >= start.year)
        if end is not None:
            bars = bars.where(F.col("year") <= end.year)
        bars = bars.drop("year")
        if self.base_paths:
            bars = self.spark.read.schema(BARS).parquet(*self.base_paths).unionByName(bars)
        if start is not None:
            bars = bars.where(F.col("date") >= F.lit(start))
        return bars if end is None else bars.where(F.col("date") < F.lit(end))

    def append(self, new_bars: DataFrame) -> None:
        """Write new bars as a segment (the caller guarantees they are new keys).

        Each year has a folder.  Rows are sorted by (ticker, date) within each file,
        so Parquet row-group statistics let later scans skip other tickers and
        dates.  Rebalancing gives a year few files, and splits years too big for one.
        """
        yearly = new_bars.select(*BAR_COLUMNS, F.year("date").alias("year")).hint("rebalance", "year")
        yearly.sortWithinPartitions("year", "ticker", "date").write.mode("append").partitionBy("year").parquet(self.append_dir)


def append_prices(candidates: DataFrame, stored: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Bars a load appends: one winning version per key absent from ``stored``, with its ``lineage`` columns.

    ``candidates`` are valid feed rows (with ``batch_id`` and ``landed_at``).
    The anti join reuses the grouping's partitioning on (ticker, date), so
    only the stored side shuffles.
    """
    winners = latest_versions(candidates, lineage)
    return winners.join(stored.select(*KEYS), KEYS, "left_anti")


def load_feed(store: BarStore, feed: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Append every new key of the landed feed to the store; returns the appended rows' plan.

    With ``quarantine_dir``, the rejected feed rows (with their reason) are
    appended there as Parquet, so bad deliveries can be inspected later.  A
    delivery (``batch_id``) whose rejected rows are there already is left out, so
    a repeated load adds nothing.
    """
    if quarantine_dir:
        rejected = quarantine(feed)
        store.spark.createDataFrame([], rejected.schema).write.mode("append").parquet(quarantine_dir)
        known = store.spark.read.schema(rejected.schema).parquet(quarantine_dir).select("batch_id").distinct()
        rejected.join(known, "batch_id", "left_anti").select(*rejected.columns).write.mode("append").parquet(quarantine_dir)
    new_rows = append_prices(valid_feed_bars(feed), store.read())
    store.append(new_rows)
    return new_rows


def latest_dates(bars: DataFrame) -> DataFrame:
    """Latest stored date per ticker over its whole history."""
    return bars.groupBy("ticker").agg(F.max("date").alias("latest_date"))


def bar_coverage_stats(bars: DataFrame) -> DataFrame:
    """Bars per ticker, first and last date, lowest low and highest high."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("low").alias("lowest_low"),
        F.max("high").alias("highest_high"),
    )
