"""Requests, per-run backtests, sweeps and stored reports."""

import json
import math

import pandas as pd
from pyspark.sql import functions as F

import model
from barlytics import jobs
from helpers import close_enough

METRICS = ["final_portfolio_value", "total_return_pct", "annualized_return", "annualized_std_dev", "sharpe_ratio",
           "max_drawdown_pct", "total_trades", "win_rate_pct", "profit_loss_ratio"]


def _news(data_dir):
    heads = pd.read_parquet(f"{data_dir}/headlines.parquet")
    reps = pd.read_parquet(f"{data_dir}/sentiment_replies.parquet").drop_duplicates()
    news = {}
    for r in heads.sort_values("headline_id").itertuples():
        news.setdefault(r.news_date, (r.headline_id, r.headline))
    import regex

    def norm(x):
        if x is None:
            return "Neutral"
        s = regex.sub(r"^\p{White_Space}+|\p{White_Space}+$", "", x)
        s = s[:1].upper() + s[1:].lower()
        return s if s in ("Positive", "Negative", "Neutral") else "Neutral"

    reps["nul"] = reps.reply.isna().astype(int)
    reps = reps.sort_values(["headline_id", "attempt", "replied_at", "nul", "reply"],
                            ascending=[True, False, False, True, True])
    labels = {r.headline_id: norm(r.reply) for r in reps.groupby("headline_id").head(1).itertuples()}
    return news, labels


def test_batch_runs_equal_single_runs(spark, sf001):
    got = jobs.batch_backtest_runs(spark, sf001).toPandas().set_index("run_id")
    runs = pd.read_parquet(f"{sf001}/backtest_runs.parquet")
    bars = pd.read_parquet(f"{sf001}/stock_prices.parquet").sort_values(["ticker", "date"])
    valid = {r.run_id: r.valid for r in jobs.validate_runs(spark, sf001).collect()}
    news, labels = _news(sf001)
    expected = 0
    for r in runs.itertuples():
        if not valid[r.run_id]:
            assert r.run_id not in got.index
            continue
        series = bars[(bars.ticker == r.ticker) & (bars.date >= r.start_date) & (bars.date < r.end_date)]
        if series.empty:
            assert r.run_id not in got.index
            continue
        expected += 1
        rows = model.signals(series.reset_index(drop=True), r.short_window, r.long_window, r.adx_threshold, news, labels)
        _, _, m = model.backtest([x["close"] for x in rows], [x["positions"] for x in rows], r.initial_capital)
        for k in METRICS:
            assert close_enough(m[k], got.loc[r.run_id, k] if not pd.isna(got.loc[r.run_id, k]) else None), (r.run_id, k)
    assert expected == len(got)


def test_run_charts_end_where_the_metrics_do(spark, sf001):
    charts = jobs.run_chart_data(spark, sf001).toPandas()
    metrics = jobs.batch_backtest_runs(spark, sf001).toPandas().set_index("run_id")
    assert not charts.duplicated(["run_id", "date"]).any() and set(charts.run_id) == set(metrics.index)
    for run, bars in charts.sort_values("date").groupby("run_id"):
        want = metrics.loc[run]
        assert set(bars.ticker) == {want.ticker} and pd.isna(bars.total_value.iloc[0])
        assert bars.trade_return.notna().sum() == want.total_trades
        assert set(bars[bars.trade_return.notna()].side) <= {"sell"}
        if len(bars) > 1:
            assert close_enough(bars.total_value.iloc[-1], want.final_portfolio_value)


def test_reports_round_trip(spark, sf001):
    built = jobs.build_reports(spark, sf001).collect()
    results = jobs.batch_backtest_runs(spark, sf001).toPandas().set_index("run_id")
    for r in built:
        params = json.loads(r.strategy_params)
        metrics = json.loads(r.performance_metrics)
        assert set(params) == {"short_window", "long_window", "adx_threshold", "start_date", "end_date", "initial_capital"}
        for k in METRICS:
            assert close_enough(float(metrics[k]), float(results.loc[r.run_id, k]))
    saved = jobs.save_reports(spark, sf001).orderBy("id").collect()
    stored_max = spark.read.parquet(f"{sf001}/backtest_reports.parquet").agg(F.max("id")).first()[0]
    assert [s.id for s in saved] == list(range(stored_max + 1, stored_max + 1 + len(built)))
    assert len({s.run_timestamp for s in saved}) <= 1
    assert [s.ticker for s in saved] == [b.ticker for b in sorted(built, key=lambda b: b.run_id)]


def test_decode_and_list_reports(spark, odd_dir):
    decoded = {r.id: r for r in jobs.report_metrics_decode(spark, odd_dir).collect()}
    raw = pd.read_parquet(f"{odd_dir}/backtest_reports.parquet")
    for r in raw.itertuples():
        metrics = json.loads(r.performance_metrics)
        params = json.loads(r.strategy_params)
        d = decoded[r.id]
        assert close_enough(float(params["initial_capital"]), d.initial_capital)
        for k, v in metrics.items():
            if k != "initial_capital":
                assert close_enough(float(v), getattr(d, k)), (r.id, k)
    listed = jobs.list_reports(spark, odd_dir).orderBy("rn").collect()
    keys = [(x.run_timestamp, x.id) for x in listed]
    assert keys == sorted(keys, reverse=True) and [x.rn for x in listed] == list(range(1, len(listed) + 1))


def test_duplicate_and_invalid_runs(spark, odd_dir):
    runs = pd.read_parquet(f"{odd_dir}/backtest_runs.parquet")
    cols = ["ticker", "start_date", "end_date", "short_window", "long_window", "adx_threshold", "initial_capital"]
    keyed = runs.assign(k=runs[cols].astype(str).agg("|".join, axis=1))
    sizes = keyed.groupby("k").run_id.agg(["min", "count"])
    want = {r.run_id: (sizes.loc[r.k, "min"], sizes.loc[r.k, "count"]) for r in keyed.itertuples() if sizes.loc[r.k, "count"] > 1}
    got = {r.run_id: (r.first_run_id, r.copies) for r in jobs.duplicate_runs(spark, odd_dir).collect()}
    assert got == want


def test_ticker_news_backtest_matches_model(spark, sf001):
    got = jobs.ticker_news_backtest(spark, sf001).toPandas().set_index("ticker")
    bars = pd.read_parquet(f"{sf001}/stock_prices.parquet").sort_values(["ticker", "date"])
    heads = pd.read_parquet(f"{sf001}/headlines.parquet").dropna(subset=["ticker"])
    _, labels = _news(sf001)
    for t, g in bars.groupby("ticker"):
        news = {}
        for r in heads[heads.ticker == t].sort_values("headline_id").itertuples():
            news.setdefault(r.news_date, (r.headline_id, r.headline))
        rows = model.signals(g.reset_index(drop=True), news=news, labels=labels)
        _, _, m = model.backtest([x["close"] for x in rows], [x["positions"] for x in rows])
        for k in METRICS:
            v = got.loc[t, k]
            assert close_enough(m[k], None if pd.isna(v) else v), (t, k)


def test_yearly_returns_compound_to_total(spark, sf001):
    yearly = jobs.yearly_returns(spark, sf001).toPandas()
    summary = jobs.backtest_summary(spark, sf001).toPandas().set_index("ticker")
    for t, g in yearly.groupby("ticker"):
        growth = float((1 + g.return_pct / 100).prod())
        final = summary.loc[t, "final_portfolio_value"]
        if not pd.isna(final):
            assert close_enough(growth, final / 100000.0, rel=1e-9)
        assert g.trades.sum() == summary.loc[t, "total_trades"]


def test_report_store_appends_repeatedly_without_gaps(spark):
    from barlytics.session import new_work_dir
    from barlytics.sources.reports import ReportStore, list_reports

    n = 20_000
    built = spark.range(n).selectExpr(
        "id AS run_id", "'T' AS ticker", "'Name' AS company_name",
        "repeat('p', 300) AS strategy_params", "repeat('m', 300) AS performance_metrics",
    )
    store = ReportStore(spark, new_work_dir(spark, "reports"))
    assert store.append(built.limit(0), "2024-01-01 00:00:00").count() == 0
    first = store.append(built, "2024-01-02 00:00:00")
    assert first.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()[:] == (1, n, n)
    second = store.append(built, "2024-01-03 00:00:00")
    assert second.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()[:] == (n + 1, 2 * n, n)
    listed = list_reports(store.read())
    assert listed.agg(F.min("rn"), F.max("rn"), F.countDistinct("rn")).first()[:] == (1, 2 * n, 2 * n)
    assert listed.filter("rn = 1").first()["id"] == 2 * n
