"""Headlines that a language model must still label before the news veto can use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators.runs import validate_runs
from barlytics.operators.series import spread_series
from barlytics.operators.signals import daily_headlines, sentiment_candidates
from barlytics.plans.batch import RUN_KEYS, distinct_requests, request_series
from barlytics.plans.strategy import attach_news, indicator_signals


def unanswered_news(headlines: DataFrame, replies: DataFrame) -> DataFrame:
    """The headline of each date, where no headline of the same text has a reply yet.

    A model sees only the text, so one reply answers all headlines with that
    text.  A failed call leaves a NULL reply, which answers nothing.
    """
    replied = replies.where(F.col("reply").isNotNull()).select("headline_id")
    answered = headlines.join(replied, "headline_id", "left_semi").select("headline")
    return daily_headlines(headlines).join(answered, "headline", "left_anti")


def pending_headlines(runs: DataFrame, bars: DataFrame, headlines: DataFrame, replies: DataFrame) -> DataFrame:
    """Each text still to label, with the buys and the requests that wait for it.

    Texts count where the default strategy on whole histories, or a valid request
    on its own range, would buy on the date of the news.  Requests of equal
    parameters are computed once and all counted in ``runs``.
    """
    news = unanswered_news(headlines, replies)
    ids = news.select("date", "headline_id")
    first, members = distinct_requests(validate_runs(runs).where("valid").drop("valid", "error"))
    by_run = indicator_signals(request_series(first, bars), "short_window", "long_window", "adx_threshold", keys=RUN_KEYS)
    waiting = sentiment_candidates(attach_news(by_run, ids)).select(F.col("run_id").alias("first_run_id"), "ticker", "date", "headline_id")
    default = sentiment_candidates(attach_news(indicator_signals(spread_series(bars)), ids)).select("ticker", "date", "headline_id")
    buys = waiting.join(members, "first_run_id").drop("first_run_id").unionByName(default, allowMissingColumns=True)
    return buys.join(news.select("headline_id", "headline"), "headline_id").groupBy("headline").agg(
        F.count_distinct("ticker", "date").alias("buys"), F.count_distinct("run_id").alias("runs"))
