"""Tickers that were typed or delivered in different spellings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.sentiment import without_outer_white_space
from barlytics.schemas import BAR_COLUMNS


def clean_ticker(ticker: Column | str) -> Column:
    """A ticker without outer white space and with a to z in upper case; all other characters stay."""
    return F.translate(without_outer_white_space(ticker), ascii_lowercase, ascii_uppercase)


def merge_spellings(bars: DataFrame) -> DataFrame:
    """One history per clean ticker, with the ticker as written in ``source_ticker``.

    Where several spellings have a bar on one date, the clean one wins, then
    the smallest.  A bar is taken whole, so values of different bars never mix.
    The grouped minimum combines map-side and needs one shuffle.
    """
    clean = clean_ticker("ticker")
    values = [c for c in BAR_COLUMNS if c not in ("ticker", "date")]
    bar = F.struct(*values, F.col("ticker").alias("source_ticker"))
    rank = F.struct(F.col("ticker") != clean, F.col("ticker"))
    merged = bars.groupBy(clean.alias("ticker"), "date").agg(F.min_by(bar, rank).alias("_bar"))
    return merged.select("ticker", "date", "_bar.*")
