"""Landed vendor deliveries: typed scan, date parsing, validation, quarantine, winners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.dates import parse_bar_date
from barlytics.schemas import BAR_COLUMNS, PRICE_FEED

PRICES = ("open", "high", "low", "close")
VALUES = (*PRICES, "volume")
PARSED = "_date"


def read_bar_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan landed deliveries (CSV, JSON or Parquet) with the declared feed schema."""
    reader = spark.read.schema(PRICE_FEED).format(fmt)
    if fmt == "csv":
        # Tickers are kept exactly as delivered, padding included.
        reader = reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
        reader = reader.option("ignoreTrailingWhiteSpace", "false")
    return reader.options(**options).load(path)


def _missing(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def with_parsed_dates(feed: DataFrame) -> DataFrame:
    """The columns a load needs and the parsed date in ``_date``, for callers that keep the rows and read them several times."""
    return feed.select("ticker", "bar_date", *VALUES, "batch_id", "landed_at", parse_bar_date(F.col("bar_date")).alias(PARSED))


def _bar_date(feed: DataFrame) -> Column:
    return F.col(PARSED) if PARSED in feed.columns else parse_bar_date(F.col("bar_date"))


def rejection_reason(feed: DataFrame) -> Column:
    """Why the load rejects a feed row, or NULL for a valid row."""
    bad_price = _missing(F.col("open")) | _missing(F.col("high")) | _missing(F.col("low")) | _missing(F.col("close"))
    return (
        F.when(_bar_date(feed).isNull(), F.lit("bad_date"))
        .when(bad_price, F.lit("missing_price"))
        .when(F.col("volume").isNull(), F.lit("missing_volume"))
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Every rejected feed row exactly as delivered, with its ``reason``."""
    cols = ["ticker", "bar_date", *VALUES, "batch_id", "landed_at"]
    return feed.select(*cols, rejection_reason(feed).alias("reason")).where(F.col("reason").isNotNull())


def normalize_feed_bars(feed: DataFrame) -> DataFrame:
    """Typed bar rows with lineage: parsed date, NaN prices as NULL; unparseable dates dropped."""
    return feed.select(
        "ticker",
        _bar_date(feed).alias("date"),
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in PRICES],
        "volume",
        "batch_id",
        "landed_at",
    ).where(F.col("date").isNotNull())


def valid_feed_bars(feed: DataFrame) -> DataFrame:
    """Normalized rows the load accepts: a real date, all four prices and a volume."""
    bars = normalize_feed_bars(feed)
    complete = F.col("volume").isNotNull()
    for c in PRICES:
        complete = complete & F.col(c).isNotNull()
    return bars.where(complete)


def winning_version() -> Column:
    """Order whose maximum picks a key's winning delivery: latest landing,
    then greatest batch, then the smallest (open, high, low, close, volume)."""
    return F.struct(
        F.col("landed_at").alias("l"),
        F.col("batch_id").alias("b"),
        *[(-F.col(c)).alias(c) for c in VALUES],
    )


def latest_versions(valid: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """One bar per (ticker, date) from valid feed rows, by ``winning_version``,
    with the winning row's ``lineage`` columns.

    A grouped ``max_by`` combines partially before the shuffle, so a key
    re-delivered many times (the hot ticker's overlapping windows) shrinks
    map-side instead of landing whole in one task.
    """
    values = F.struct(*VALUES, *lineage)
    return (
        valid.groupBy("ticker", "date")
        .agg(F.max_by(values, winning_version()).alias("_v"))
        .select("ticker", "date", "_v.*")
        .select(*BAR_COLUMNS, *lineage)
    )
