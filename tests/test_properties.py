"""Properties of the signal and ledger plans that must hold for any input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlytics.plans.strategy import generate_signals, run_backtest
from barlytics.sources.tables import read_table

COLS = ["ticker", "date", "short_mavg", "long_mavg", "adx", "signal", "positions"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


@pytest.fixture(scope="module")
def bars(spark, sf001):
    return read_table(spark, sf001, "stock_prices")


def test_independent_of_partitioning_and_order(spark, bars):
    base = _rows(generate_signals(bars))
    shuffled = bars.orderBy(F.rand(11)).repartition(5)
    assert _rows(generate_signals(shuffled)) == base
    assert _rows(generate_signals(bars.coalesce(1))) == base


def test_independent_of_other_tickers(spark, bars):
    tickers = [r.ticker for r in bars.select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    alone = _rows(generate_signals(bars.where(F.col("ticker").isin(tickers))))
    full = [r for r in _rows(generate_signals(bars)) if r[0] in tickers]
    assert alone == full


def test_later_bars_never_change_earlier_rows(spark, bars):
    cut = dt.date(2020, 6, 30)
    early = _rows(generate_signals(bars.where(F.col("date") <= cut)))
    full = [r for r in _rows(generate_signals(bars)) if r[1] <= cut]
    assert early == full


def test_ranges(spark, bars):
    signals = generate_signals(bars, keep_internal=True)
    ledger, _ = run_backtest(signals)
    stats = ledger.agg(
        F.min("adx").alias("lo"), F.max("adx").alias("hi"), F.max("drawdown").alias("dd"),
        F.count_if(~F.col("positions").isin(-1, 0, 1)).alias("bad"),
    ).first()
    assert 0.0 <= stats.lo and stats.hi <= 100.0 + 1e-9
    assert stats.dd <= 0.0
    assert stats.bad == 0
