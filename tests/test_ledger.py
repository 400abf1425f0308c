import datetime as dt
import math

import pytest

from barlytics.operators.ledger import account_ledger, round_trip_trades
from barlytics.operators.metrics import performance_summary
from barlytics.plans.strategy import run_backtest
from barlytics.operators.signals import crossover_orders, crossover_signal
from helpers import BAR_SCHEMA, close_enough, series_frame

ORDER_SCHEMA = "ticker string, date date, close double, positions int"


def orders_frame(spark, closes, positions, ticker="T", start=dt.date(2022, 1, 1)):
    rows = [(ticker, start + dt.timedelta(days=i), float(c), p) for i, (c, p) in enumerate(zip(closes, positions))]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_crossover_to_metrics_golden(spark):
    closes = [10, 10, 10, 12, 14, 13, 9, 8, 11, 15, 16, 18, 17, 16]
    bars = spark.createDataFrame(series_frame(closes), BAR_SCHEMA)
    orders = crossover_orders(crossover_signal(bars, 2, 4))
    ledger, summary = run_backtest(orders, 100.0)
    rows = ledger.orderBy("date").collect()
    assert [r.signal for r in rows] == [0, 0, 0, 1, 1, 1, 0, 0, 0, 1, 1, 1, 1, 0]
    assert [r.positions for r in rows] == [None, 0, 0, 1, 0, 0, -1, 0, 0, 1, 0, 0, 0, -1]
    assert [r.total_value for r in rows] == [None, 100, 100, 100, 102, 101, 97, 97, 97, 97, 98, 100, 99, 98]
    assert [r.short_mavg for r in rows][:6] == [10, 10, 10, 11, 13, 13.5]
    assert [r.long_mavg for r in rows][3:7] == [10.5, 11.5, 12.25, 12]
    s = summary.first().asDict()
    expected = dict(
        final_portfolio_value=98.0, total_return_pct=-2.0, annualized_return=-0.338246, annualized_std_dev=0.231479,
        sharpe_ratio=-1.461240, max_drawdown_pct=-4.901961, total_trades=2, win_rate_pct=50.0,
        profit_loss_ratio=0.266667,
    )
    for k, v in expected.items():
        assert close_enough(round(s[k], 6), v), (k, s[k], v)


def test_demo_deterministic(spark):
    closes = [100 + i for i in range(252)]
    pos = [0] * 252
    pos[20], pos[80], pos[150], pos[220] = 1, -1, 1, -1
    ledger, summary = run_backtest(orders_frame(spark, closes, pos), 100000.0)
    trades = [round(r.trade_return, 12) for r in round_trip_trades(orders_frame(spark, closes, pos)).orderBy("entry_date").collect()]
    assert trades == [0.5, 0.28]
    s = summary.first()
    assert s.final_portfolio_value == 100130.0
    assert s.max_drawdown_pct == 0.0
    assert s.win_rate_pct == 100.0
    assert math.isinf(s.profit_loss_ratio)


def test_unbalanced_orders(spark):
    df = orders_frame(spark, [10, 11, 12, 15, 14, 13], [-1, 1, 1, -1, -1, 1])
    rows = account_ledger(df, 100.0).orderBy("date").collect()
    assert [r.shares for r in rows] == [-1, 0, 1, 0, -1, 0]
    assert [r.total_value for r in rows] == [100, 99, 99, 102, 102, 103]
    trades = round_trip_trades(df).collect()
    assert [(t.entry_price, t.exit_price) for t in trades] == [(11.0, 15.0)]


@pytest.mark.parametrize(
    "closes,positions,expected",
    [
        ([10, 11, 12, 13], [None, 0, 0, 0], dict(sharpe_ratio=0.0, max_drawdown_pct=0.0, total_trades=0, win_rate_pct=0.0, profit_loss_ratio=0.0)),
        ([10, 10, 10], [None, 1, -1], dict(total_trades=1, win_rate_pct=0.0, profit_loss_ratio=math.inf)),
        ([10, 10, 9, 8], [None, 1, -1, 0], dict(total_trades=1, win_rate_pct=0.0, profit_loss_ratio=0.0)),
        ([10, 12, 15], [None, 1, 0], dict(total_trades=0, final_portfolio_value=100003.0)),
        ([10], [None], dict(annualized_std_dev=None, sharpe_ratio=None)),
    ],
)
def test_metric_edges(spark, closes, positions, expected):
    ledger = account_ledger(orders_frame(spark, closes, positions), 100000.0)
    s = performance_summary(ledger, 100000.0).first().asDict()
    for k, v in expected.items():
        assert close_enough(v, s[k]), (k, s[k], v)


def test_zero_price_buy_ignored_and_null_orders(spark):
    df = orders_frame(spark, [5, 0, 6, 7, 8], [None, 1, None, 1, -1])
    trades = round_trip_trades(df).collect()
    assert [(t.entry_price, t.exit_price) for t in trades] == [(7.0, 8.0)]
    rows = account_ledger(df, 100.0).orderBy("date").collect()
    assert rows[0].cash is None and rows[2].cash == 100.0
