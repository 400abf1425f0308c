"""Account, gap, news and report studies against brute force in pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlytics import jobs
from barlytics.functions.dates import parse_bar_date
from barlytics.operators.signals import crossover_signal
from barlytics.plans.batch import run_backtests
from barlytics.plans.strategy import backtest_summary, generate_signals
from helpers import BAR_SCHEMA, close_enough, series_frame

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd_dir"])


@FOLDERS
def test_combined_account_equals_a_grid_of_all_tickers_and_dates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ledger = jobs.backtest_ledger(spark, data_dir).toPandas()
    ledger["spent"] = ledger.positions.fillna(0) * ledger.close
    ledger["held"] = ledger.shares.fillna(0) * ledger.close
    held = ledger.pivot(index="date", columns="ticker", values="held").sort_index().ffill().fillna(0).sum(axis=1)
    cash = 100000.0 * ledger.ticker.nunique() - ledger.groupby("date").spent.sum().sort_index().cumsum()
    total = cash + held
    growth = (total / total.shift()).fillna(1).cumprod()
    got = jobs.combined_account_backtest(spark, data_dir).toPandas().set_index("date").sort_index()
    assert list(got.index) == list(total.index)
    for name, want in {"cash": cash, "holdings_value": held, "total_value": total, "returns": (total / total.shift()).fillna(1) - 1,
                       "drawdown": growth / growth.cummax() - 1}.items():
        assert np.allclose(got[name], want, rtol=1e-12, atol=1e-6 if name in ("cash", "holdings_value", "total_value") else 1e-12), name
    final = jobs.backtest_summary(spark, data_dir).toPandas().final_portfolio_value.fillna(100000).sum()
    assert close_enough(got.total_value.iloc[-1], final)


@FOLDERS
def test_gaps_equal_a_walk_through_the_calendar(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = jobs.price_feed_ingest(spark, data_dir).select("ticker", "date").toPandas()
    feed = spark.read.parquet(f"{data_dir}/price_feed.parquet").select("ticker", parse_bar_date("bar_date").alias("date")).toPandas().dropna()
    delivered = {t: list(g.date) for t, g in feed.groupby("ticker")}
    calendar, want = sorted(set(bars.date)), set()
    for ticker, own in bars.groupby("ticker"):
        days, run = set(own.date), []
        for day in [d for d in calendar if min(days) <= d <= max(days)]:
            if day not in days:
                run.append(day)
            elif run:
                want.add((ticker, run[0], run[-1], len(run), sum(run[0] <= d <= run[-1] for d in delivered.get(ticker, []))))
                run = []
    got = jobs.bar_gaps(spark, data_dir).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


@FOLDERS
def test_news_outcomes_equal_headline_by_headline_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = pd.read_parquet(f"{data_dir}/stock_prices.parquet").drop_duplicates(["ticker", "date"]).sort_values("date")
    series = {t: (g.date.to_numpy(), g.close.to_numpy()) for t, g in bars.groupby("ticker")}
    labels = {r["headline_id"]: r["label"] for r in jobs.classify_sentiment(spark, data_dir).collect()}
    found = {}
    for row in pd.read_parquet(f"{data_dir}/headlines.parquet").itertuples():
        market = row.ticker is None or row.ticker != row.ticker
        for dates, closes in series.values() if market else [series[row.ticker]] if row.ticker in series else []:
            base = np.searchsorted(dates, row.news_date) - 1
            for k in (1, 5, 20):
                if base >= 0 and base + k < len(dates) and closes[base]:
                    found.setdefault(("market" if market else "company", labels[row.headline_id], k), []).append(closes[base + k] / closes[base] - 1)
    got = {(r["scope"], r["label"], r["bars"]): r for r in jobs.news_label_outcomes(spark, data_dir).collect()}
    assert got.keys() == found.keys() and got
    for key, changes in found.items():
        assert got[key]["outcomes"] == len(changes)
        assert close_enough(got[key]["mean_return"], np.mean(changes))
        assert close_enough(got[key]["up_pct"], 100 * np.mean(np.array(changes) > 0))


@FOLDERS
def test_holding_one_share_equals_its_plain_account(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = pd.read_parquet(f"{data_dir}/stock_prices.parquet").drop_duplicates(["ticker", "date"]).sort_values("date")
    summary = {r["ticker"]: r for r in jobs.backtest_summary(spark, data_dir).collect()}
    got = jobs.strategy_vs_holding(spark, data_dir).collect()
    assert {r["ticker"] for r in got} == summary.keys() == set(bars.ticker)
    for r in got:
        total = 100000 + bars[bars.ticker == r["ticker"]].close.to_numpy()
        total = total - total[0] + 100000
        returns = np.append(0.0, total[1:] / total[:-1] - 1)
        growth = np.cumprod(1 + returns)
        spread = returns.std(ddof=1) if len(total) > 1 else math.nan
        sharpe = None if math.isnan(spread) else 0.0 if spread == 0 else returns.mean() * 252 / (spread * math.sqrt(252))
        assert close_enough(r["hold_return_pct"], total[-1] / 1000 - 100)
        assert close_enough(r["hold_sharpe"], sharpe, rel=1e-6)
        assert close_enough(r["hold_drawdown_pct"], 100 * (growth / np.maximum.accumulate(growth) - 1).min())
        own = summary[r["ticker"]]
        assert (r["strategy_return_pct"], r["strategy_sharpe"]) == (own["total_return_pct"], own["sharpe_ratio"])


def test_thresholds_extend_the_parameter_sweep(spark, sf0001):
    names = ["ticker", "short_window", "long_window"]
    rows = jobs.sweep_adx_thresholds(spark, sf0001).toPandas()
    plain = jobs.parameter_sweep(spark, sf0001).toPandas()
    assert len(rows) == 4 * len(plain) > 0
    same = rows[rows.adx_threshold == 25].merge(plain, on=names, suffixes=("", "_plain"))
    assert len(same) == len(plain)
    for name in ("sharpe_ratio", "total_return_pct", "max_drawdown_pct", "total_trades", "win_rate_pct"):
        assert np.allclose(same[name], same[f"{name}_plain"], rtol=1e-12, equal_nan=True)
    blocked = rows.pivot(index=names, columns="adx_threshold", values="blocked_orders").to_numpy()
    assert (np.diff(blocked, axis=1) >= 0).all() and blocked.max() > 0
    one = backtest_summary(spark.read.parquet(f"{sf0001}/stock_prices.parquet"), 10, 50, 15, 100000.0, *(
        spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("headlines", "sentiment_replies"))).toPandas()
    mine = rows[(rows.short_window == 10) & (rows.long_window == 50) & (rows.adx_threshold == 15)].merge(one, on="ticker", suffixes=("", "_one"))
    assert np.allclose(mine.total_return_pct, mine.total_return_pct_one) and len(mine) == len(one)


def test_reports_are_compared_with_the_same_run_today(spark, sf001):
    got = jobs.run_report_diff(spark, sf001).toPandas()
    decoded = jobs.report_metrics_decode(spark, sf001).toPandas()
    assert len(got) == 10 * len(decoded) and not got.duplicated(["id", "metric"]).any()
    stored = got.merge(decoded.rename(columns={"sharpe_ratio": "want"})[["id", "want"]], on="id")
    stored = stored[stored.metric == "sharpe_ratio"]
    assert np.allclose(stored.stored_value, stored.want, equal_nan=True)
    reports = spark.read.parquet(f"{sf001}/backtest_reports.parquet")
    bars = jobs.price_feed_ingest(spark, sf001)
    news = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("headlines", "sentiment_replies")]
    current = got[got.metric == "final_portfolio_value"].dropna(subset="current_value")
    assert len(current)
    for row in current.head(2).itertuples():
        run = decoded[decoded.id == row.id].iloc[0]
        own = bars.where((F.col("ticker") == row.ticker) & F.col("date").between(run.start_date, run.end_date) & (F.col("date") != run.end_date))
        alone = backtest_summary(own, int(run.short_window), int(run.long_window), int(run.adx_threshold), run.initial_capital, *news).first()
        assert close_enough(alone["final_portfolio_value"], row.current_value)
    assert reports.count() == len(decoded)


def test_metrics_differ_beyond_rounding_only(spark):
    from barlytics.plans.report_check import _differs

    inf, nan = math.inf, math.nan
    cases = [(None, None, False), (nan, None, False), (None, 1.0, True), (1.0, nan, True), (inf, inf, False), (inf, 1.0, True), (1.0, inf, True),
             (inf, -inf, True), (1.0, 1.0 + 9e-7, False), (1.0, 1.0 + 2e-6, True), (0.0, 9e-11, False), (0.0, 2e-10, True)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "i int, a double, b double")
    assert [r["d"] for r in df.select("i", _differs(F.col("a"), F.col("b")).alias("d")).orderBy("i").collect()] == [c[2] for c in cases]


def test_equal_requests_are_computed_once_and_all_answered(spark, sf001, monkeypatch):
    from barlytics.plans import batch

    bars = spark.read.parquet(f"{sf001}/stock_prices.parquet")
    ticker, first, last = bars.groupBy("ticker").agg(F.min("date"), F.max("date")).orderBy("ticker").first()
    rows = [(i, ticker, first, last, 5 + i % 2, 20, 25, 5000.0) for i in range(6)]
    runs = spark.createDataFrame(rows, "run_id bigint, ticker string, start_date date, end_date date, short_window int, long_window int, "
                                       "adx_threshold int, initial_capital double")
    computed, plain = [], batch._run_ledgers
    monkeypatch.setattr(batch, "_run_ledgers", lambda runs, *rest: computed.append(runs.count()) or plain(runs, *rest))
    got = {r["run_id"]: r["final_portfolio_value"] for r in run_backtests(runs, bars).collect()}
    assert computed == [2] and sorted(got) == list(range(6)) and got[0] == got[2] == got[4] and got[1] == got[3]


def test_window_lengths_may_differ_per_series(spark):
    rng = np.random.default_rng(1)
    rows = [r for i in range(30) for r in series_frame([float(x) for x in rng.uniform(0.5, 9, 40 + i)], f"T{i}")]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    number = F.substring("ticker", 2, 3).cast("int")
    mixed = crossover_signal(bars.withColumns({"s": number + 1, "l": number + 3}), "s", "l").select("ticker", "date", "short_mavg", "long_mavg", "signal")
    got = {t: g.drop(columns="ticker").sort_values("date").to_numpy().tolist() for t, g in mixed.toPandas().groupby("ticker")}
    for i in (0, 7, 29):
        plain = crossover_signal(bars.where(F.col("ticker") == f"T{i}"), i + 1, i + 3).orderBy("date")
        assert got[f"T{i}"] == [list(r) for r in plain.select("date", "short_mavg", "long_mavg", "signal").collect()]


def test_news_by_ticker_needs_no_text(spark, sf0001):
    tables = [spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("stock_prices", "headlines", "sentiment_replies")]
    both = [generate_signals(tables[0], headlines=tables[1], replies=tables[2], by_ticker=True, with_text=text).select("ticker", "date", "positions")
            for text in (True, False)]
    assert both[0].exceptAll(both[1]).isEmpty() and both[1].count() == tables[0].count()
