import random

import pytest

import model
from barlytics.operators.indicators import adx, directional_movement, moving_averages, wilder_smooth
from barlytics.plans.strategy import generate_signals
from helpers import BAR_SCHEMA, close_enough, series_frame


def test_adx_rising_and_constant(spark):
    rising = [(10 + i, 11 + i, 9 + i, 10 + i) for i in range(60)]
    rows = adx(spark.createDataFrame(series_frame(rising), BAR_SCHEMA)).orderBy("date").collect()
    assert all(r.adx is None for r in rows[:27])
    assert all(abs(r.adx - 100.0) < 1e-9 for r in rows[27:])
    flat = adx(spark.createDataFrame(series_frame([50.0] * 40), BAR_SCHEMA)).orderBy("date").collect()
    assert all(r.adx == 0.0 for r in flat[27:])


def test_adx_gate_edges(spark):
    from barlytics.operators.signals import adx_gate

    df = spark.createDataFrame([(1, 24.99), (1, 25.0), (1, None), (-1, 24.99), (None, 10.0)], "positions int, adx double")
    assert [r.positions for r in adx_gate(df).collect()] == [0, 1, 1, 0, 0]


def test_wilder_long_series_matches_recurrence(spark):
    rng = random.Random(7)
    price, rows = 100.0, []
    for _ in range(12000):
        price = max(1.0, price + rng.uniform(-1, 1))
        hi, lo = price + rng.uniform(0, 1), price - rng.uniform(0, 1)
        rows.append((round(price, 2), round(hi, 2), round(lo, 2), round(price, 2)))
    bars = spark.createDataFrame(series_frame(rows), BAR_SCHEMA)
    got = wilder_smooth(directional_movement(bars), "tr", "s").orderBy("date").select("s").collect()
    highs, lows, closes = [r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows]
    tr, _, _ = model.directional(highs, lows, closes)
    want = model.wilder(tr, 14, 1)
    assert all(close_enough(w, g.s, rel=1e-12) for w, g in zip(want, got))
    want_adx = model.adx_series(highs, lows, closes)
    got_adx = adx(bars).orderBy("date").select("adx").collect()
    assert all(close_enough(w, g.adx, rel=1e-10, abs_=1e-9) for w, g in zip(want_adx, got_adx))


def test_directional_ties(spark):
    rows = [(10, 11.1, 9.1, 10), (10, 11.2, 9.0, 10), (10, 11.3, 8.9, 10)]
    got = directional_movement(spark.createDataFrame(series_frame(rows), BAR_SCHEMA)).orderBy("date").collect()
    assert got[0].tr is None and got[0].plus_dm is None
    assert got[1].plus_dm == 0.0 and got[1].minus_dm == 0.0


def test_moving_average_exact_ties(spark):
    closes = [0.1, 0.2, 0.3, 0.2, 0.2, 0.2, 0.1, 0.3]
    bars = spark.createDataFrame(series_frame(closes), BAR_SCHEMA)
    rows = moving_averages(bars, {"s": 2, "l": 4}).orderBy("date").collect()
    for i, r in enumerate(rows):
        assert close_enough(float(model.moving_means(closes, 2)[i]), r.s, rel=1e-15)
        assert close_enough(float(model.moving_means(closes, 4)[i]), r.l, rel=1e-15)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_signals_match_row_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    from barlytics.sources.tables import read_table

    bars = read_table(spark, data_dir, "stock_prices")
    got = generate_signals(bars).toPandas().sort_values(["ticker", "date"])
    pb = bars.toPandas().sort_values(["ticker", "date"])
    mismatches = 0
    for ticker, g in pb.groupby("ticker"):
        want = model.signals(g.reset_index(drop=True))
        mine = got[got.ticker == ticker].reset_index(drop=True)
        assert len(mine) == len(want)
        for w, (_, m) in zip(want, mine.iterrows()):
            if w["signal"] != m.signal or not close_enough(w["positions"], None if m.positions != m.positions else m.positions):
                mismatches += 1
            assert close_enough(w["short_mavg"], m.short_mavg, rel=1e-12)
            assert close_enough(w["adx"], None if m.adx != m.adx else m.adx, rel=1e-9, abs_=1e-8)
    assert mismatches == 0


def test_adx_keeps_its_value_over_long_flat_stretches(spark):
    rising = [(10 + i, 11 + i, 9 + i, 10 + i) for i in range(100)]
    rows = rising + [rising[-1]] * 4200
    got = adx(spark.createDataFrame(series_frame(rows), BAR_SCHEMA)).orderBy("date").collect()
    assert all(abs(r.adx - 100.0) < 1e-9 for r in got[27:])


def test_crossovers_are_exact_on_very_large_and_small_closes(spark):
    for unit in (5e10, 0.001, 0.0001):
        closes = [unit * x for x in (1, 2, 3, 2, 2, 2, 1, 3, 3, 3, 3, 1)]
        rows = generate_signals(spark.createDataFrame(series_frame(closes), BAR_SCHEMA), 2, 4).orderBy("date").collect()
        for i, r in enumerate(rows):
            short, long = model.moving_means(closes, 2)[i], model.moving_means(closes, 4)[i]
            assert close_enough(float(short), r.short_mavg, rel=1e-15, abs_=0) and r.signal == int(i >= 2 and short > long)
