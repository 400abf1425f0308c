"""Open trades, invested accounts, price bases, ticker spellings and pending news against brute force."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from barlytics import jobs
from barlytics.functions.dates import parse_bar_date
from barlytics.operators.ledger import open_trades
from barlytics.plans.pending_news import pending_headlines
from barlytics.plans.strategy import generate_signals
from barlytics.sources.feed import rejection_reason
from barlytics.sources.spellings import merge_spellings
from helpers import close_enough

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
VALUES = ["open", "high", "low", "close", "volume"]


def tables(spark, data_dir, *names):
    return [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in names]


def walk_trades(closes, orders):
    """For each bar whether a trade runs when it begins, and the index of the entry still open at the end."""
    entry, running = None, []
    for at, (close, order) in enumerate(zip(closes, orders, strict=True)):
        running.append(entry is not None)
        if order == 1 and entry is None and close != 0:
            entry = at
        elif order == -1:
            entry = None
    return running, entry


@FOLDERS
def test_open_trades_equal_a_walk_through_the_orders(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = jobs.price_feed_ingest(spark, data_dir)
    orders = generate_signals(bars, 40, 100, 25, *tables(spark, data_dir, "headlines", "sentiment_replies")).toPandas()
    want = {}
    for ticker, own in orders.sort_values("date").groupby("ticker"):
        dates, closes = list(own.date), list(own.close)
        _, entry = walk_trades(closes, own.positions)
        if entry is not None:
            want[ticker] = (dates[entry], closes[entry], dates[-1], closes[-1], closes[-1] / closes[entry] - 1, len(dates) - 1 - entry)
    got = {r[0]: tuple(r)[1:] for r in jobs.open_trades(spark, data_dir).collect()}
    assert got.keys() == want.keys() and got
    assert all(close_enough(g, w) if isinstance(w, float) else g == w for t in want for g, w in zip(got[t], want[t], strict=True))


def test_open_trades_ignore_later_buys_and_free_shares(spark):
    series = {"twice": [(None, 2.0), (1, 4.0), (1, 5.0), (0, 6.0)], "closed": [(1, 2.0), (-1, 3.0)], "free": [(1, 0.0), (0, 1.0)],
              "last": [(-1, 1.0), (1, 8.0)], "again": [(1, 1.0), (-1, 2.0), (0, 3.0), (1, 4.0), (0, 2.0)], "idle": [(None, 1.0)]}
    rows = [(name, dt.date(2024, 1, 1 + at), *row) for name, own in series.items() for at, row in enumerate(own)]
    got = open_trades(spark.createDataFrame(rows, "ticker string, date date, positions int, close double"))
    found = {r["ticker"]: (r["entry_price"], r["last_close"], r["open_return"], r["bars_held"]) for r in got.collect()}
    assert found == {"twice": (4.0, 6.0, 0.5, 2), "last": (8.0, 8.0, 0.0, 0), "again": (4.0, 2.0, -0.5, 1)}


@FOLDERS
def test_invested_account_earns_what_its_trades_earn(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = jobs.signal_generation(spark, data_dir).toPandas().drop_duplicates(["ticker", "date"]).sort_values("date")
    got = {r["ticker"]: r for r in jobs.full_investment_backtest(spark, data_dir).collect()}
    assert got.keys() == set(orders.ticker)
    for ticker, own in orders.groupby("ticker"):
        closes = own.close.to_numpy()
        running, _ = walk_trades(closes, own.positions)
        returns = np.array([closes[i] / closes[i - 1] - 1 if on and closes[i - 1] else 0.0 for i, on in enumerate(running)])
        growth = np.cumprod(1 + returns)
        spread = returns.std(ddof=1) if len(returns) > 1 else math.nan
        row = got[ticker]
        assert close_enough(row["final_value"], 100000 * growth[-1]) and close_enough(row["total_return_pct"], 100 * growth[-1] - 100, abs_=1e-7)
        assert close_enough(row["annualized_return"], 252 * returns.mean())
        assert close_enough(row["sharpe_ratio"], None if math.isnan(spread) else 0.0 if spread == 0 else returns.mean() / spread * math.sqrt(252))
        assert close_enough(row["max_drawdown_pct"], 100 * (growth / np.maximum.accumulate(growth) - 1).min())


@FOLDERS
def test_rebased_prices_equal_split_by_split_products(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (feed,) = tables(spark, data_dir, "price_feed")
    valid = feed.where(rejection_reason(feed).isNull()).withColumn("date", parse_bar_date(F.col("bar_date"))).toPandas()
    stored = pd.read_parquet(f"{data_dir}/stock_prices.parquet").drop_duplicates(["ticker", "date"])
    latest = stored.groupby("ticker").date.max()
    basis = {(r.ticker, r.date): latest[r.ticker] for r in stored.itertuples()}
    splits = {}
    for row in valid.sort_values(["landed_at", "batch_id", "stock_splits"]).itertuples():
        if 0 < row.stock_splits < math.inf and row.stock_splits != 1:
            splits.setdefault(row.ticker, {})[row.date] = row.stock_splits
    for (ticker, date), landed in valid.groupby(["ticker", "date"]).landed_at.max().items():
        basis.setdefault((ticker, date), landed.date())
    plain = {(r["ticker"], r["date"]): r for r in jobs.price_feed_ingest(spark, data_dir).collect()}
    got = jobs.split_rebased_prices(spark, data_dir).collect()
    assert len(got) == len(plain) == len(basis)
    for row in got:
        key = row["ticker"], row["date"]
        factor = math.prod(ratio for date, ratio in splits.get(key[0], {}).items() if date > max(key[1], basis[key]))
        assert close_enough(row["split_factor"], factor)
        assert all(close_enough(row[c], plain[key][c] / factor) for c in VALUES[:-1]) and close_enough(row["volume"], plain[key]["volume"] * factor)
    assert any(row["split_factor"] != 1 for row in got)


def test_spellings_of_a_ticker_become_one_history(spark):
    written = ["AB", "ab", " AB", "　aB\n", "A b", "éa", "ÉA", "ab"]
    days = [1, 1, 2, 2, 1, 1, 1, 3]
    rows = [(ticker, dt.date(2024, 1, day), *[float(at)] * 4, at) for at, (ticker, day) in enumerate(zip(written, days, strict=True))]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume bigint")
    merged = merge_spellings(bars)
    got = {(r["ticker"], r["date"].day): (r["source_ticker"], r["volume"], r["close"]) for r in merged.collect()}
    assert got == {("AB", 1): ("AB", 0, 0.0), ("AB", 2): (" AB", 2, 2.0), ("AB", 3): ("ab", 7, 7.0), ("A B", 1): ("A b", 4, 4.0),
                   ("éA", 1): ("éa", 5, 5.0), ("ÉA", 1): ("ÉA", 6, 6.0)}
    again = merge_spellings(merged.drop("source_ticker"))
    assert again.drop("source_ticker").exceptAll(merged.drop("source_ticker")).isEmpty() and again.count() == merged.count()


def test_merged_histories_keep_clean_bars_and_lose_no_date(spark, sf001):
    bars = jobs.price_feed_ingest(spark, sf001).toPandas()
    bars["clean"] = bars.ticker.str.strip().str.upper()
    got = jobs.merged_ticker_history(spark, sf001).toPandas()
    assert set(zip(got.ticker, got.date)) == set(zip(bars.clean, bars.date)) and not got.duplicated(["ticker", "date"]).any()
    joined = got.merge(bars[bars.ticker == bars.clean], on=["ticker", "date"], suffixes=("", "_own"))
    assert (joined.source_ticker == joined.ticker).all() and all((joined[c] == joined[f"{c}_own"]).all() for c in VALUES)
    assert (got.source_ticker != got.ticker).any()


@FOLDERS
def test_pending_texts_equal_a_run_by_run_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    runs, bars, headlines, replies = tables(spark, data_dir, "backtest_runs", "stock_prices", "headlines", "sentiment_replies")
    # Texts and replies are changed for the test, so that headlines share texts and many wait for an answer.
    few = replies.where("headline_id % 5 = 0").withColumn("reply", F.when(F.col("headline_id") % 2 == 0, F.col("reply")))
    shared = headlines.withColumn("headline", F.when(F.col("headline_id") % 3 == 0, F.lit("")).otherwise(F.col("headline")))
    shared = shared.withColumn("headline", F.when(F.col("headline_id") % 7 == 0, F.lit("One text")).otherwise(F.col("headline")))
    few = few.where("headline_id % 7 != 0 AND headline_id % 3 != 0")
    runs = runs.where("run_id % 4 = 0")
    texts = dict(shared.select("headline_id", "headline").collect())
    answered = {texts[r["headline_id"]] for r in few.where("reply IS NOT NULL").collect() if r["headline_id"] in texts}
    news = {}
    for r in shared.orderBy("headline_id").collect():
        news.setdefault(r["news_date"], (r["headline_id"], r["headline"]))
    series = {t: g.sort_values("date") for t, g in bars.toPandas().drop_duplicates(["ticker", "date"]).groupby("ticker")}
    valid = {r["run_id"] for r in jobs.validate_runs(spark, data_dir).collect() if r["valid"]}
    asked = [(None, ticker, dt.date.min, dt.date.max, 40, 100, 25) for ticker in series]
    asked += [tuple(r) for r in runs.select("run_id", "ticker", "start_date", "end_date", "short_window", "long_window", "adx_threshold").collect()
              if r["run_id"] in valid and r["ticker"] in series]
    buys, waiting = {}, {}
    for run_id, ticker, start, end, *parameters in asked:
        own = series[ticker]
        own = own[(own.date >= start) & (own.date < end)].reset_index(drop=True)
        for row in model.signals(own, *parameters, news=news) if len(own) else []:
            if row["positions"] == 1 and row["headline"] is not None and row["headline"] not in answered:
                buys.setdefault(row["headline"], set()).add((ticker, row["date"]))
                waiting.setdefault(row["headline"], set()).update({run_id} - {None})
    got = {r["headline"]: (r["buys"], r["runs"]) for r in pending_headlines(runs, bars, shared, few).collect()}
    assert got == {text: (len(buys[text]), len(waiting[text])) for text in buys} and any(n for _, n in got.values())
