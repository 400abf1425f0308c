"""Share splits: bring bars delivered at different times onto one price basis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.dates import parse_bar_date
from barlytics.sources.feed import PRICES, rejection_reason, valid_feed_bars
from barlytics.sources.store import append_prices, latest_dates


def share_splits(feed: DataFrame) -> DataFrame:
    """One row per ticker and date with a split: ``ratio`` new shares for each old one.

    Where deliveries disagree, the latest landing counts, then the greatest
    batch, then the greatest ratio.  Rows that the load rejects don't count.
    """
    ratio = F.col("stock_splits")
    real = (ratio > 0) & (ratio < float("inf")) & (ratio != 1)  # NaN is greater than infinity
    splits = feed.where(rejection_reason(feed).isNull() & real)
    return splits.groupBy("ticker", parse_bar_date(F.col("bar_date")).alias("date")).agg(
        F.max(F.struct("landed_at", "batch_id", "stock_splits"))["stock_splits"].alias("ratio"))


def rebased_prices(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """All bars after loading the feed, with prices and volumes as if every split had come before the first bar.

    A vendor's prices reflect the splits known when it delivers them.  A bar from
    the feed therefore lacks the splits after the day that it landed, and a stored
    bar those after its ticker's latest stored date.  ``split_factor`` is the
    product of the ratios of these splits, as far as they are dated after the bar
    itself; prices are divided by it and volumes multiplied.

    A ticker's splits travel as one short array, since at most one falls on a day.
    """
    known = stored.join(latest_dates(stored).withColumnRenamed("latest_date", "basis"), "ticker")
    added = append_prices(valid_feed_bars(feed), stored, lineage=("landed_at",))
    bars = known.unionByName(added.withColumn("basis", F.to_date("landed_at")).drop("landed_at"))
    splits = share_splits(feed).groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("date", "ratio"))).alias("splits"))
    missing = F.filter("splits", lambda split: split["date"] > F.greatest("date", "basis"))
    factor = F.aggregate(missing, F.lit(1.0), lambda product, split: product * split["ratio"])
    rebased = bars.join(splits, "ticker", "left").withColumn("split_factor", F.coalesce(factor, F.lit(1.0)))
    return rebased.select("ticker", "date", *[(F.col(c) / F.col("split_factor")).alias(c) for c in PRICES],
                          (F.col("volume") * F.col("split_factor")).alias("volume"), "split_factor")
