"""Composite jobs agree with the jobs they are built from."""

import math

import pandas as pd
from pyspark.sql import functions as F

from barlytics import jobs
from barlytics.schemas import METRIC_COLUMNS


def test_funnel_counts_agree_with_stages(spark, sf001):
    funnel = jobs.signal_funnel_counts(spark, sf001).toPandas().set_index("ticker")
    assert (funnel.after_veto == funnel.after_gate - funnel.vetoed).all()
    orders = jobs.crossover_orders(spark, sf001).where(F.col("positions").isin(1, -1)).groupBy("ticker").count()
    for r in orders.collect():
        assert funnel.loc[r.ticker, "crossovers"] == r["count"]
    cands = jobs.sentiment_candidates(spark, sf001).groupBy("ticker").count().collect()
    assert sum(funnel.candidates) == sum(r["count"] for r in cands)
    audit = jobs.veto_audit(spark, sf001).count()
    assert audit == funnel.vetoed.sum()
    final = jobs.trade_markers(spark, sf001).count()
    assert final == funnel.after_veto.sum()


def test_format_metrics_and_cli(spark, sf001):
    summary = jobs.backtest_summary(spark, sf001).toPandas().set_index("ticker")
    lines = jobs.format_metrics(spark, sf001).toPandas()
    assert len(lines) == 10 * len(summary)
    for r in lines.itertuples():
        value = summary.loc[r.ticker, r.metric]
        label = r.metric.replace("_", " ").title().ljust(25)
        if value is None or (isinstance(value, float) and math.isnan(value)):
            text = "nan"
        elif math.isinf(value):
            text = "inf" if value > 0 else "-inf"
        else:
            text = f"{float(value):,.2f}"
        assert r.line == f"{label}: {text}"
        assert METRIC_COLUMNS[r.metric_order - 1] == r.metric
    cli = jobs.cli_backtest(spark, sf001).orderBy("line_no").collect()
    if cli:
        assert cli[0].line.startswith("--- Backtest Performance for ") and cli[0].line.endswith("(ZQXR) ---")
        assert [c.line_no for c in cli] == list(range(11))


def _rank_ok(values, chosen, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == chosen]
    return any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks)


def test_quantiles_are_values_near_their_rank(spark, sf001):
    trades = [r.trade_return for r in jobs.closed_trade_log(spark, sf001).collect()]
    for r in jobs.trade_return_quantiles(spark, sf001).collect():
        assert r.trades == len(trades) and _rank_ok(trades, r.trade_return, r.quantile)
    sharpes = [r.sharpe_ratio for r in jobs.parameter_sweep(spark, sf001).collect() if r.sharpe_ratio is not None]
    for r in jobs.sweep_sharpe_percentiles(spark, sf001).collect():
        assert r.n_values == len(sharpes) and _rank_ok(sharpes, r.sharpe_ratio, r.percentile / 100)


def test_top_tickers_and_extremes(spark, sf001):
    summary = jobs.backtest_summary(spark, sf001).toPandas()
    ranked = summary.dropna(subset=["sharpe_ratio"]).sort_values(["sharpe_ratio", "ticker"], ascending=[False, True])
    top = jobs.top_tickers_by_sharpe(spark, sf001).orderBy("place").toPandas()
    assert list(top.ticker) == list(ranked.ticker[:20]) and list(top.place) == list(range(1, len(top) + 1))
    ledger = jobs.backtest_ledger(spark, sf001).toPandas()
    ext = jobs.position_extremes(spark, sf001).toPandas().set_index("ticker")
    for t, g in ledger.groupby("ticker"):
        shares = g.shares.dropna()
        assert ext.loc[t, "min_shares"] == shares.min() and ext.loc[t, "max_shares"] == shares.max()
    chart = jobs.chart_series(spark, sf001).toPandas().merge(ledger, on=["ticker", "date"])
    assert chart.total_value_x.equals(chart.total_value_y) or (
        (chart.total_value_x.fillna(-1) == chart.total_value_y.fillna(-1)).all()
    )


def test_latest_report_per_ticker(spark, odd_dir):
    reports = pd.read_parquet(f"{odd_dir}/backtest_reports.parquet")
    got = jobs.latest_report_per_ticker(spark, odd_dir).toPandas().set_index("ticker")
    for t, g in reports.groupby("ticker"):
        best = g.sort_values(["run_timestamp", "id"], ascending=False).iloc[0]
        assert got.loc[t, "id"] == best.id
