"""Each job with an expected-result SQL statement returns what DuckDB computes from it."""

import math
import os

import duckdb
import pandas as pd
import pytest

from barlytics import jobs
from barlytics.sql import statements

TABLES = ["stock_prices", "price_feed", "companies", "headlines", "sentiment_replies", "backtest_runs", "backtest_reports"]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _value(v):
    if v is None or v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def canonical(df: pd.DataFrame):
    """Rows as tuples, sorted by their non-float fields and then by rounded floats."""
    rows = [tuple(_value(v) for v in rec) for rec in df.itertuples(index=False)]

    def key(row):
        exact = tuple(repr(v) for v in row if not isinstance(v, float))
        approx = tuple(round(v, 4) if v is not None and math.isfinite(v) else repr(v) for v in row if isinstance(v, float))
        return exact, repr(approx)

    return sorted(rows, key=key)


def same(x, y):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


@pytest.mark.parametrize("name", sorted(statements()))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    mine = getattr(jobs, name)(spark, data_dir)
    want = duck(data_dir, statements()[name])
    got = mine.toPandas()
    assert list(got.columns) == list(want.columns)
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b)
    mismatched = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(same(p, q) for p, q in zip(x, y))]
    assert not mismatched, mismatched[:3]
