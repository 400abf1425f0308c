"""Requests for date ranges of a ticker's bars: scan, coverage, missing tails, sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barlytics.operators.ranges import count_in_ranges, merge_ranges
from barlytics.schemas import BAR_COLUMNS
from barlytics.sources.feed import valid_feed_bars
from barlytics.sources.store import BarStore, append_prices, latest_dates

# Requests for one ticker and year that one task pairs with its bars; more are split over several.
REQUESTS_PER_TASK = 4_096


def bars_in_ranges(
    requests: DataFrame,
    bars: DataFrame,
    start: str = "start_date",
    end: str = "end_date",
    request_cols: tuple[str, ...] = ("run_id",),
) -> DataFrame:
    """Pair each request with its ticker's bars in ``[start, end)``; request columns, then bar columns.

    Both sides meet by ticker, year and part.  A year of a ticker that many
    requests ask for has several parts: its requests are dealt over them and its
    bars go to each.  The table of such years has at most one row for
    ``REQUESTS_PER_TASK`` requests, and is broadcast.
    """
    keep = ["ticker", start, end, *[c for c in request_cols if c not in ("ticker", start, end)]]
    reqs = requests.where(F.col("ticker").isNotNull() & (F.col(end) > F.col(start))).select(*keep)
    bars = prune_to_requests(bars, reqs, start, end)
    asked = reqs.withColumn("_year", F.explode(F.sequence(F.year(start), F.year(F.date_sub(F.col(end), 1)))))
    busy = F.broadcast(asked.groupBy("ticker", "_year").count().where(F.col("count") > REQUESTS_PER_TASK).select(
        "ticker", "_year", F.ceil(F.col("count") / REQUESTS_PER_TASK).cast("int").alias("_parts")))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    side = asked.join(busy, ["ticker", "_year"], "left").withColumn("_part", F.pmod(F.xxhash64(*keep), parts).cast("int"))
    dealt = bars.withColumn("_year", F.year("date")).join(busy, ["ticker", "_year"], "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    # Without this shuffle, the few scan tasks that hold a much requested ticker would emit all its pairs.
    keys = ["ticker", "_year", "_part"]
    paired = dealt.repartition(*keys).join(side, keys).where((F.col("date") >= F.col(start)) & (F.col("date") < F.col(end)))
    return paired.select(*keep, *[c for c in BAR_COLUMNS if c != "ticker"])


def overall_range(reqs: DataFrame, start: str = "start_date", end: str = "end_date") -> Row:
    """First and last ticker, earliest start (``lo``) and latest end (``hi``) of all requests."""
    return reqs.agg(F.min("ticker").alias("first"), F.max("ticker").alias("last"), F.min(start).alias("lo"), F.max(end).alias("hi")).first()


def prune_to_requests(rows: DataFrame, reqs: DataFrame, start: str, end: str) -> DataFrame:
    """Restrict a scan to the requests' overall range of tickers and, where ``rows`` has them, dates.

    These are plain literal filters, so Catalyst pushes them into the Parquet
    scan and row groups outside them are skipped.  Each request's own range is
    left to what follows.
    """
    bounds = overall_range(reqs, start, end)
    if bounds["first"] is None:
        return rows.where(F.lit(False))
    rows = rows.where(F.col("ticker").between(bounds["first"], bounds["last"]))
    if "date" not in rows.columns:
        return rows
    return rows.where((F.col("date") >= F.lit(bounds["lo"])) & (F.col("date") < F.lit(bounds["hi"])))


def scan_prices(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Each request's stored bars in its half-open range (end excluded)."""
    paired = bars_in_ranges(requests, bars)
    return paired.select("run_id", *BAR_COLUMNS)


def price_coverage(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Per request: stored bars in range, the last one, and whether the store reaches the end.

    Complete means at least one bar and a last bar on or after the day before
    the (exclusive) end; gaps and a late first bar are not checked.
    """
    reqs = requests.where(F.col("ticker").isNotNull()).select("run_id", "ticker", "start_date", "end_date")
    counted = count_in_ranges(reqs, bars)
    complete = (F.col("row_count") > 0) & (F.col("last_date") >= F.date_sub(F.col("end_date"), 1))
    return counted.select("run_id", "ticker", F.col("row_count").alias("bar_count"), "last_date",
                          F.coalesce(complete, F.lit(False)).alias("complete"), "start_date", "end_date")


def missing_ranges(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """For incomplete requests, the tail to fetch: from the day after the ticker's
    latest stored bar (or the start when it has none) up to the exclusive end.

    There is no backfill, so the range may start before the request or be empty.
    """
    coverage = price_coverage(requests, bars).where(~F.col("complete"))
    latest = latest_dates(bars)
    out = coverage.join(latest, "ticker", "left")
    return out.select(
        "run_id",
        "ticker",
        F.coalesce(F.date_add(F.col("latest_date"), 1), F.col("start_date")).alias("fetch_start"),
        F.col("end_date").alias("fetch_end"),
    )


def sync_prices(requests: DataFrame, store: BarStore, feed: DataFrame) -> DataFrame:
    """Read-through load for many requests: append each missing tail from the feed,
    then return every request's bars from the updated store.

    Missing ranges are fixed against the store before the load; feed rows
    outside every missing range are not loaded; stored keys keep their values.
    However many requests a ticker has, its missing ranges are merged to a few.
    """
    before = store.read()
    tails = merge_ranges(missing_ranges(requests, before), "fetch_start", "fetch_end")
    new = append_prices(valid_feed_bars(prune_to_requests(feed, tails, "fetch_start", "fetch_end")), before)
    wanted = (new["ticker"] == tails["ticker"]) & (new["date"] >= tails["fetch_start"]) & (new["date"] < tails["fetch_end"])
    store.append(new.join(tails, wanted, "left_semi"))
    asked = overall_range(requests)
    return scan_prices(requests, store.read(asked["lo"], asked["hi"]))
