"""How prices moved after news of each sentiment label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.sentiment import SENTIMENT_LABELS
from barlytics.operators.ranges import rows_before
from barlytics.operators.series import series_window

HORIZONS = (1, 5, 20)


def _later_returns(horizons: Sequence[int]) -> Column:
    """The changes from a bar's close to those so many bars later, where both exist."""
    moves = [F.struct(F.lit(k).alias("bars"), (F.try_divide(F.lead("close", k).over(series_window()), F.col("close")) - 1).alias("change"))
             for k in horizons]
    return F.filter(F.array(*moves), lambda m: m["change"].isNotNull())


def _market_news_up_to(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Per day with news or bars, the market headlines of each label dated up to it; at most one row per calendar day."""
    days = news.where(F.col("ticker").isNull()).select(F.col("news_date").alias("day"), "label", "count").unionByName(
        bars.select(F.col("date").alias("day")).distinct(), allowMissingColumns=True)
    daily = days.groupBy("day").agg(*[F.sum(F.when(F.col("label") == x, F.col("count")).otherwise(0)).alias(x) for x in SENTIMENT_LABELS])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", F.array(*[F.sum(x).over(so_far) for x in SENTIMENT_LABELS]).alias("up_to"))


def news_outcomes(bars: DataFrame, headlines: DataFrame, labels: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean price change after headlines, by scope, label and number of bars.

    A headline counts from the last bar before its date: its ticker's, or every
    ticker's if it names none.  Market news is not copied to the tickers.  A bar
    is the last one before all news dated after it and up to the ticker's next
    bar, so two running totals say how many headlines of each label it stands
    for.  ``labels`` holds ``headline_id`` and ``label``.
    """
    news = headlines.select("headline_id", "ticker", "news_date").join(labels, "headline_id").groupBy("ticker", "news_date", "label").count()
    moved = bars.select("ticker", "date", F.lead("date").over(series_window()).alias("next_date"), _later_returns(horizons).alias("moves"))
    known = moved.where(F.size("moves") > 0)

    totals = _market_news_up_to(news, bars)
    before = F.broadcast(totals.select(F.col("day").alias("date"), F.col("up_to").alias("_before")))
    until = F.broadcast(totals.select(F.col("day").alias("next_date"), F.col("up_to").alias("_until")))
    per_label = F.array(*[F.struct(F.lit(x).alias("label"), (F.col("_until")[i] - F.col("_before")[i]).alias("count")) for i, x in enumerate(SENTIMENT_LABELS)])
    market = known.join(before, "date").join(until, "next_date").select(F.lit("market").alias("scope"), F.inline(per_label), "moves")

    company = news.where(F.col("ticker").isNotNull())
    last_bars = rows_before(company.select("ticker", F.col("news_date").alias("day")), moved, payload=F.col("moves"))
    own = company.join(last_bars, (company["ticker"] == last_bars["ticker"]) & (company["news_date"] == last_bars["day"])).select(
        F.lit("company").alias("scope"), "label", "count", F.col("last_row").alias("moves"))

    outcomes = market.where(F.col("count") > 0).unionByName(own).select("scope", "label", "count", F.inline("moves"))
    summed = outcomes.groupBy("scope", "label", "bars").agg(
        F.sum("count").alias("outcomes"), F.sum(F.col("count") * F.col("change")).alias("total"),
        F.sum(F.when(F.col("change") > 0, F.col("count")).otherwise(0)).alias("up"))
    return summed.select("scope", "label", "bars", "outcomes", (F.col("total") / F.col("outcomes")).alias("mean_return"),
                         (F.lit(100.0) * F.col("up") / F.col("outcomes")).alias("up_pct"))
