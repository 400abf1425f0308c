"""The bar load against a brute-force pandas version, plus the incremental-load cases."""

import datetime as dt

import pandas as pd
import pytest

from barlytics import jobs
from barlytics.schemas import PRICE_FEED
from barlytics.sources.feed import quarantine, valid_feed_bars, with_parsed_dates
from barlytics.sources.requests import missing_ranges, price_coverage, sync_prices
from barlytics.sources.store import BarStore, append_prices
from barlytics.session import new_work_dir

KEY = ["ticker", "date"]
VALUES = ["open", "high", "low", "close", "volume"]


def brute_force_load(data_dir):
    import re

    feed = pd.read_parquet(f"{data_dir}/price_feed.parquet")
    stored = pd.read_parquet(f"{data_dir}/stock_prices.parquet")
    shape = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?)?\Z", re.ASCII)

    def parse(text):
        if not isinstance(text, str) or not shape.match(text):
            return None
        try:
            day = dt.date.fromisoformat(text[:10])
        except ValueError:
            return None
        if len(text) >= 19 and (text[11:13] > "23" or text[14:16] > "59" or text[17:19] > "59"):
            return None
        if len(text) == 25 and (text[20:22] > "23" or text[23:25] > "59"):
            return None
        return day

    feed["date"] = feed.bar_date.map(parse)
    ok = feed.date.notna() & feed.volume.notna()
    for c in ["open", "high", "low", "close"]:
        ok &= feed[c].notna()
    valid = feed[ok].copy()
    valid = valid.sort_values(["landed_at", "batch_id", "open", "high", "low", "close", "volume"],
                              ascending=[False, False, True, True, True, True, True])
    winners = valid.drop_duplicates(KEY, keep="first")
    stored_keys = set(zip(stored.ticker, stored.date))
    new = winners[[k not in stored_keys for k in zip(winners.ticker, winners.date)]]
    return stored, new[KEY + VALUES]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_load_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored, new = brute_force_load(data_dir)
    got = jobs.append_prices(spark, data_dir).toPandas()
    want = {(r.ticker, r.date): tuple(getattr(r, c) for c in VALUES) for r in new.itertuples()}
    mine = {(r.ticker, r.date): tuple(getattr(r, c) for c in VALUES) for r in got.itertuples()}
    assert mine == want
    loaded = jobs.price_feed_ingest(spark, data_dir)
    assert loaded.count() == len(stored) + len(new)
    assert loaded.groupBy(*KEY).count().where("count > 1").count() == 0


def test_rerun_appends_nothing(spark, sf001):
    store = BarStore(spark, new_work_dir(spark, "rerun"), f"{sf001}/stock_prices.parquet")
    feed = spark.read.parquet(f"{sf001}/price_feed.parquet")
    first = append_prices(valid_feed_bars(feed), store.read())
    store.append(first)
    before = store.read().count()
    second = append_prices(valid_feed_bars(feed), store.read())
    assert second.count() == 0
    store.append(second)
    assert store.read().count() == before


def test_quarantine_counts_every_rejected_row(spark, odd_dir):
    q = jobs.price_feed_quarantine(spark, odd_dir)
    feed = pd.read_parquet(f"{odd_dir}/price_feed.parquet")
    valid = jobs.normalize_feed_bars(spark, odd_dir).dropna(subset=VALUES).count()
    assert q.count() + valid == len(feed)


REQ = "run_id bigint, ticker string, start_date date, end_date date"
BARS = "ticker string, date date, open double, high double, low double, close double, volume bigint"


def _bars(spark, ticker, days):
    return spark.createDataFrame([(ticker, d, 1.0, 1.0, 1.0, 1.0, 1) for d in days], BARS)


@pytest.mark.parametrize(
    "stored,complete,fetch_from",
    [
        ([], False, dt.date(2022, 1, 3)),
        ([dt.date(2022, 1, 3), dt.date(2022, 1, 4), dt.date(2022, 1, 5)], False, dt.date(2022, 1, 6)),
        ([dt.date(2022, 1, d) for d in range(3, 8)], True, None),
        ([dt.date(2022, 1, 7)], True, None),
        ([dt.date(2021, 12, 20)], False, dt.date(2021, 12, 21)),
        ([dt.date(2022, 2, 1)], False, dt.date(2022, 2, 2)),
    ],
)
def test_incremental_load_cases(spark, stored, complete, fetch_from):
    req = spark.createDataFrame([(1, "T", dt.date(2022, 1, 3), dt.date(2022, 1, 8))], REQ)
    bars = _bars(spark, "T", stored) if stored else spark.createDataFrame([], BARS)
    cov = price_coverage(req, bars).first()
    assert cov.complete is complete
    tails = missing_ranges(req, bars).collect()
    assert [t.fetch_start for t in tails] == ([fetch_from] if fetch_from else [])


def test_sync_twice_is_stable(spark, sf001):
    store = BarStore(spark, new_work_dir(spark, "sync"), f"{sf001}/stock_prices.parquet")
    runs = spark.read.parquet(f"{sf001}/backtest_runs.parquet")
    feed = spark.read.parquet(f"{sf001}/price_feed.parquet")
    first = sorted(tuple(r) for r in sync_prices(runs, store, feed).collect())
    size = store.read().count()
    second = sorted(tuple(r) for r in sync_prices(runs, store, feed).collect())
    assert first == second and store.read().count() == size
    assert len(first) >= jobs.scan_prices(spark, sf001).count()


def _brute_force_pairs(requests, bars):
    pairs = requests.merge(bars, on="ticker")
    return pairs[(pairs.date >= pairs.start_date) & (pairs.date < pairs.end_date)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_range_lookups_match_brute_force(spark, request, folder, monkeypatch):
    monkeypatch.setattr("barlytics.sources.requests.REQUESTS_PER_TASK", 3)  # so that most tickers' years are split
    data_dir = request.getfixturevalue(folder)
    runs = pd.read_parquet(f"{data_dir}/backtest_runs.parquet")[["run_id", "ticker", "start_date", "end_date"]]
    runs = runs[runs.ticker.notna()]
    pairs = _brute_force_pairs(runs, pd.read_parquet(f"{data_dir}/stock_prices.parquet")[["ticker", "date"]])
    got = jobs.scan_prices(spark, data_dir).select("run_id", "date").toPandas()
    assert sorted(zip(got.run_id, got.date)) == sorted(zip(pairs.run_id, pairs.date)) != []
    counts = pairs.groupby("run_id").date.agg(["count", "max"])
    for r in jobs.price_coverage(spark, data_dir).collect():
        assert (r["bar_count"], r["last_date"]) == (tuple(counts.loc[r["run_id"]]) if r["run_id"] in counts.index else (0, None))


def test_merged_ranges_cover_the_same_days(spark):
    import random

    from barlytics.operators.ranges import merge_ranges

    rng, day0 = random.Random(2), dt.date(2022, 1, 1)
    rows = []
    for i in range(60):
        first = rng.randrange(300)
        rows.append((i % 3, str(i % 3), day0 + dt.timedelta(first), day0 + dt.timedelta(first + rng.randrange(-2, 12))))
    rows += [(9, None, day0, day0 + dt.timedelta(3)), (9, "x", None, day0)]

    def days(ranges):
        return sorted((r[1], r[2] + dt.timedelta(i)) for r in ranges if None not in r for i in range((r[3] - r[2]).days))

    merged = [(0, r["ticker"], r["start_date"], r["end_date"]) for r in merge_ranges(spark.createDataFrame(rows, REQ)).collect()]
    assert days(merged) == sorted(set(days(rows))) and len(merged) < 50


def test_load_sets_rejected_rows_aside(spark, odd_dir):
    from barlytics.sources.store import load_feed

    store = BarStore(spark, new_work_dir(spark, "quarantined"), f"{odd_dir}/stock_prices.parquet")
    folder = new_work_dir(spark, "quarantine")
    load_feed(store, spark.read.parquet(f"{odd_dir}/price_feed.parquet"), folder)
    kept = spark.read.parquet(folder)
    assert kept.count() == jobs.price_feed_quarantine(spark, odd_dir).count() > 0
    load_feed(store, spark.read.parquet(f"{odd_dir}/price_feed.parquet"), folder)
    assert spark.read.parquet(folder).count() == kept.count()
    assert set(r.reason for r in kept.select("reason").distinct().collect()) <= {"bad_date", "missing_price", "missing_volume"}


def test_scan_of_one_year_reads_one_folder(spark):
    store = BarStore(spark, new_work_dir(spark, "yearly"))
    assert store.read().count() == 0
    days = [dt.date(year, month, 1) for year in (2020, 2021, 2022) for month in range(1, 13)]
    store.append(_bars(spark, "T", days))
    store.append(_bars(spark, "U", days[:1]))
    assert store.read().count() == 37 and store.read().columns == [c.split()[0] for c in BARS.split(", ")]
    year = store.read(dt.date(2021, 1, 1), dt.date(2021, 12, 31))
    assert sorted(r.date for r in year.collect()) == days[12:24]
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert sorted(r.date for r in store.read(end=dt.date(2020, 3, 1)).collect()) == [days[0], days[0], days[1]]


def test_dates_are_parsed_once_for_all_passes_over_kept_rows(spark):
    landed = dt.datetime(2024, 1, 5)
    days = ["2024-01-03", "2024-01-04 23:00:00-05:00", "2024-02-30", None]  # made up, two of them not dates
    feed = spark.createDataFrame([("A", day, 1.0, 2.0, 0.5, 1.5, volume, 0.0, 0.0, 1, landed) for day in days for volume in (7, None)], PRICE_FEED)
    parsed = with_parsed_dates(feed).persist()
    for step in (quarantine, valid_feed_bars):
        assert sorted(map(str, step(parsed).collect())) == sorted(map(str, step(feed).collect()))
        plan = step(parsed)._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
        assert "RLIKE" not in plan.upper()
    parsed.unpersist()
