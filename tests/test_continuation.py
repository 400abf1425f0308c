"""Going on from a ticker's latest rows gives the orders of the whole history."""

import random

from pyspark.sql import functions as F

from barlytics.plans.continuation import KEPT_ROWS, can_go_on, continued_signals, whole_signals
from barlytics.plans.strategy import generate_signals, headline_labels
from barlytics.schemas import HEADLINES, SENTIMENT_REPLIES
from barlytics.session import write_once
from helpers import BAR_SCHEMA, series_frame


def _walk(ticker: str, rows: int, seed: int) -> list[tuple]:
    rng, close, out = random.Random(seed), 50.0, []
    for _ in range(rows):
        close = max(5.0, close + rng.gauss(0, 1.5))
        out.append((close, close + rng.random(), close - rng.random(), round(close, 2)))
    return series_frame(out, ticker)


def _orders(df):
    return sorted(tuple(r) for r in df.where(F.col("positions").isin(1, -1)).select("ticker", "date", "positions", "close").collect())


def test_appended_bars_continue_like_the_whole_history(spark):
    rows = [r for i, ticker in enumerate(["A", "B", "C"]) for r in _walk(ticker, 700, i)]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    days = sorted({r[1] for r in rows})
    # News made up for the test: bad news on every third day.
    heads = spark.createDataFrame([(i, d, None, f"news {i}", None) for i, d in enumerate(days)], HEADLINES)
    replies = spark.createDataFrame([(i, 1, "m", "Negative" if i % 3 == 0 else "Neutral", None, None) for i in range(len(days))], SENTIMENT_REPLIES)
    news = headline_labels(heads, replies, with_text=False)
    want = _orders(generate_signals(bars, headlines=heads, replies=replies))

    cuts = [days[250], days[251], days[430], days[699]]
    state = write_once(whole_signals(bars.where(F.col("date") <= cuts[0]), news), "progress")
    got = _orders(state)
    for low, high in zip(cuts, cuts[1:]):
        new = bars.where((F.col("date") > low) & (F.col("date") <= high))
        recent = state.where("recent")
        assert {r.goes_on for r in can_go_on(new, recent).collect()} == {True}
        state = write_once(continued_signals(recent, new, news), "progress")
        assert {r["count"] for r in state.where("recent").groupBy("ticker").count().collect()} == {KEPT_ROWS}
        got += _orders(state)
    assert len(want) > 5 and sorted(got) == want

    full = {(r.ticker, r.date): r.adx for r in generate_signals(bars).where(F.col("date") == days[-1]).collect()}
    for r in state.where(F.col("date") == days[-1]).collect():
        assert abs(r.adx - full[r.ticker, r.date]) < 1e-9


def test_late_short_and_flat_series_start_anew(spark):
    news = headline_labels(spark.createDataFrame([], HEADLINES), None, with_text=False)
    rows = _walk("late", 150, 1) + _walk("short", 60, 2) + series_frame([10.0] * 150, "flat") + _walk("fine", 150, 3)
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    day = {t: sorted(r[1] for r in rows if r[0] == t) for t in ("late", "short", "flat", "fine")}
    old = bars.where(~F.col("date").isin(day["late"][120]) | (F.col("ticker") != "late"))
    recent = whole_signals(old.where(F.col("date") < day["fine"][-1]), news).where("recent")
    new = bars.where((F.col("date") == day["fine"][-1]) | (F.col("date") == day["short"][-1]) & (F.col("ticker") == "short")
                     | (F.col("date") == day["late"][120]) & (F.col("ticker") == "late"))
    assert {r.ticker: r.goes_on for r in can_go_on(new, recent).collect()} == {
        "late": False, "short": False, "flat": False, "fine": True}
