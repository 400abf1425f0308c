"""A plain-Python row-by-row model of the strategy, used as an independent oracle.

It walks each series with loops and the literal recurrences (no windows, no
closed forms), so agreement with the Spark plans checks the window algebra.
"""

from __future__ import annotations

import math

import numpy as np
from fractions import Fraction

import pandas as pd

NEUTRAL = "Neutral"


def moving_means(closes, window):
    out = []
    for i in range(len(closes)):
        part = closes[max(0, i - window + 1) : i + 1]
        out.append(sum(Fraction(c) for c in part) / len(part))
    return out


def directional(highs, lows, closes):
    tr, pdm, mdm = [None], [None], [None]
    for i in range(1, len(closes)):
        up = highs[i] - highs[i - 1]
        down = lows[i - 1] - lows[i]
        ru, rd = round(up, 6), round(down, 6)
        tr.append(max(highs[i] - lows[i], abs(highs[i] - closes[i - 1]), abs(lows[i] - closes[i - 1])))
        pdm.append(up if (ru > rd and ru > 0) else 0.0)
        mdm.append(down if (rd > ru and rd > 0) else 0.0)
    return tr, pdm, mdm


def wilder(values, n, first_index):
    """Seed on index first_index + n - 1 with the mean of n inputs, then recurse."""
    out = [None] * len(values)
    seed = first_index + n - 1
    if seed >= len(values):
        return out
    s = sum(values[first_index : seed + 1]) / n
    out[seed] = s
    for i in range(seed + 1, len(values)):
        s = (s * (n - 1) + values[i]) / n
        out[i] = s
    return out


def adx_series(highs, lows, closes, n=14):
    _, pdm, mdm = directional(highs, lows, closes)
    sp = wilder(pdm, n, 1)
    sm = wilder(mdm, n, 1)
    dx = [None] * len(closes)
    for i in range(len(closes)):
        if sp[i] is not None:
            t = sp[i] + sm[i]
            dx[i] = 0.0 if t == 0 else 100.0 * abs(sp[i] - sm[i]) / t
    return wilder(dx, n, n)


def signals(series: pd.DataFrame, short=40, long=100, threshold=25, news=None, labels=None):
    """series: one ticker sorted by date with open/high/low/close.  news: date -> (id, text)."""
    closes = list(series["close"])
    sm, lm = moving_means(closes, short), moving_means(closes, long)
    adx = adx_series(list(series["high"]), list(series["low"]), closes)
    sig = [1 if (i >= short and sm[i] > lm[i]) else 0 for i in range(len(closes))]
    pos = [None] + [sig[i] - sig[i - 1] for i in range(1, len(sig))]
    rows = []
    for i, d in enumerate(series["date"]):
        p = pos[i]
        if adx[i] is not None and adx[i] < threshold:
            p = 0
        hid, text = (news or {}).get(d, (None, None))
        if p == 1 and hid is not None and (labels or {}).get(hid, NEUTRAL) == "Negative":
            p = 0
        rows.append(
            dict(date=d, close=closes[i], short_mavg=float(sm[i]), long_mavg=float(lm[i]), adx=adx[i],
                 signal=sig[i], positions=p, headline_id=hid, headline=text)
        )
    return rows


def trade_statistics(returns):
    """Percentage of trades that gained, and the mean gain over the mean loss (infinite without losses)."""
    if not returns:
        return 0.0, 0.0
    returns = np.array(returns)
    mean = {sign: returns[np.sign(returns) == sign].mean() if sign in np.sign(returns) else 0.0 for sign in (1, -1)}
    return 100 * float(np.mean(returns > 0)), float(mean[1] / -mean[-1]) if mean[-1] else math.inf


def backtest(closes, positions, capital=100000.0):
    """Ledger rows, closed trades and the ten metrics by explicit state."""
    cash, shares, total, rets = [], [], [], []
    c_sum, s_sum = 0.0, 0
    for i, (c, p) in enumerate(zip(closes, positions)):
        if i == 0 and p is None:
            cash.append(None); shares.append(None); total.append(None)
            continue
        q = p or 0
        c_sum += q * c
        s_sum += q
        cash.append(capital - c_sum); shares.append(s_sum); total.append(cash[-1] + s_sum * c)
    for i in range(len(total)):
        prev = total[i - 1] if i > 0 else None
        if i == 0 or prev is None or prev == 0 or total[i] is None:
            rets.append(0.0)
        else:
            rets.append(total[i] / prev - 1)
    growth, peak, dd = 1.0, -math.inf, []
    for r in rets:
        growth *= 1 + r
        peak = max(peak, growth)
        dd.append((growth - peak) / peak)
    trades, entry = [], None
    for i, (c, p) in enumerate(zip(closes, positions)):
        if p == 1 and entry is None and c != 0:
            entry = (i, c)
        elif p == -1 and entry is not None:
            trades.append((entry[0], i, entry[1], c, (c - entry[1]) / entry[1]))
            entry = None
    n = len(rets)
    mean = sum(rets) / n
    std = math.sqrt(sum((r - mean) ** 2 for r in rets) / (n - 1)) if n > 1 else None
    ann_r, ann_s = mean * 252, (std * math.sqrt(252) if std is not None else None)
    win_rate, pl = trade_statistics([t[4] for t in trades])
    final = total[-1]
    metrics = dict(
        initial_capital=capital,
        final_portfolio_value=final,
        total_return_pct=None if final is None else (final / capital - 1) * 100,
        annualized_return=ann_r,
        annualized_std_dev=ann_s,
        sharpe_ratio=None if ann_s is None else (0.0 if ann_s == 0 else ann_r / ann_s),
        max_drawdown_pct=min(dd) * 100,
        total_trades=len(trades),
        win_rate_pct=win_rate,
        profit_loss_ratio=pl,
    )
    ledger = dict(cash=cash, shares=shares, total_value=total, returns=rets, drawdown=dd)
    return ledger, trades, metrics
