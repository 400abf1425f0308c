import math

import pandas as pd


def close_enough(a, b, rel=1e-9, abs_=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    if isinstance(a, float) and math.isinf(a):
        return a == b
    return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))


def series_frame(rows, ticker="T"):
    """A bar frame from (close) or (open, high, low, close) rows on consecutive weekdays."""
    dates = pd.bdate_range("2022-01-03", periods=len(rows))
    out = []
    for d, r in zip(dates, rows):
        if isinstance(r, (int, float)):
            r = (r, r, r, r)
        o, h, l, c = r
        out.append((ticker, d.date(), float(o), float(h), float(l), float(c), 1000))
    return out


BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume bigint"
