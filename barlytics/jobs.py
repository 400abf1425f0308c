"""Ready-to-run jobs over a folder of tables, one per report or load.

Each job takes a SparkSession and the folder holding the one-file Parquet
tables (``stock_prices``, ``price_feed``, ``companies``, ``headlines``,
``sentiment_replies``, ``backtest_runs``, ``backtest_reports``) and returns a
DataFrame.  Jobs that load or append write to a fresh folder under the
session's ``spark.checkpoint.dir``; the input folder is never modified.

Defaults are the strategy's: moving averages of 40 and 100 rows, ADX 14
with threshold 25, capital 100,000.  "Plain orders" are the crossover orders
without trend gate or news veto; "default strategy" adds both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.dates import parse_bar_date
from barlytics.functions.headline_tone import headline_tone
from barlytics.functions.sentiment import normalize_sentiment as normalize_reply
from barlytics.operators import indicators, ledger, signals
from barlytics.operators.lookups import attach_company_name as lookup_company_name
from barlytics.operators.metrics import performance_summary as summarize
from barlytics.operators.runs import duplicate_runs as find_duplicate_runs
from barlytics.operators.runs import validate_runs as check_runs
from barlytics.operators.sentiment import Classifier, classify_from_replies, classify_with_model
from barlytics.operators.series import spread_series
from barlytics.plans import account, batch, news_outcomes, overfitting, pending_news, report_check, report_text, strategy, sweep
from barlytics.schemas import BAR_COLUMNS, METRIC_COLUMNS
from barlytics.session import new_work_dir, write_once
from barlytics.sources import feed as feed_source
from barlytics.sources import gaps as gap_source
from barlytics.sources import reports as report_source
from barlytics.sources import requests as request_source
from barlytics.sources import spellings, splits
from barlytics.sources.answers import AnswerTable
from barlytics.sources import store as store_source
from barlytics.sources.tables import read_table, table_path

SHORT, LONG, THRESHOLD, CAPITAL = 40, 100, 25, 100000.0


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars, by ticker in tasks that can hold them with all indicators and ledger columns."""
    return spread_series(_bars(spark, data_dir))


def _news(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "headlines"), read_table(spark, data_dir, "sentiment_replies")


def _bar_store(spark: SparkSession, data_dir: str) -> store_source.BarStore:
    return store_source.BarStore(spark, new_work_dir(spark, "bar-store"), table_path(data_dir, "stock_prices"))


# ---------------------------------------------------------------- loading


def price_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed delivery into a copy-on-append bar store; returns the store after the load.

    Rejected rows are set aside in a quarantine table next to the store.
    """
    store = _bar_store(spark, data_dir)
    store_source.load_feed(store, read_table(spark, data_dir, "price_feed"), f"{store.append_dir}-quarantine")
    return store.read()


def price_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the load rejects, as delivered, with the first reason."""
    return feed_source.quarantine(read_table(spark, data_dir, "price_feed"))


def parse_bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of the feed with the bar date it denotes (or NULL)."""
    texts = read_table(spark, data_dir, "price_feed").select("bar_date").distinct()
    return texts.select("bar_date", parse_bar_date(F.col("bar_date")).alias("date"))


def normalize_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows with parsed dates and NaN as NULL, keeping batch and landing time."""
    return feed_source.normalize_feed_bars(read_table(spark, data_dir, "price_feed"))


def append_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars a load would append: new keys only, one winning version each."""
    valid = feed_source.valid_feed_bars(read_table(spark, data_dir, "price_feed"))
    return store_source.append_prices(valid, _bars(spark, data_dir))


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored bar date per ticker."""
    return store_source.latest_dates(_bars(spark, data_dir))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars per request range and whether the store reaches the range's end."""
    runs = read_table(spark, data_dir, "backtest_runs")
    cov = request_source.price_coverage(runs, _bars(spark, data_dir))
    return cov.select("run_id", "ticker", "bar_count", "last_date", "complete")


def missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tail still to fetch for every incomplete request."""
    runs = read_table(spark, data_dir, "backtest_runs")
    return request_source.missing_ranges(runs, _bars(spark, data_dir))


def price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-through load for all requests: append missing tails from the feed, return each request's bars."""
    store = _bar_store(spark, data_dir)
    runs = read_table(spark, data_dir, "backtest_runs")
    return request_source.sync_prices(runs, store, read_table(spark, data_dir, "price_feed"))


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's stored bars in its half-open range."""
    runs = read_table(spark, data_dir, "backtest_runs")
    return request_source.scan_prices(runs, _bars(spark, data_dir))


def feed_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys whose valid deliveries disagree with each other or with the stored bar.

    Distinct versions and batches are counted from per-key sets, which
    combine map-side (a key's versions and batches are few even when it is
    delivered very often).
    """
    valid = feed_source.valid_feed_bars(read_table(spark, data_dir, "price_feed"))
    values = F.struct(*feed_source.VALUES)
    per_key = valid.groupBy("ticker", "date").agg(
        F.size(F.collect_set(values)).alias("versions"),
        F.size(F.collect_set("batch_id")).alias("batches"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    stored = _bars(spark, data_dir).select(
        "ticker", "date", F.struct(*feed_source.VALUES).alias("_stored"), F.col("close").alias("stored_close")
    )
    joined = per_key.join(stored, ["ticker", "date"], "left")
    differs = F.col("_stored").isNotNull() & ((F.col("_lo") != F.col("_stored")) | (F.col("_hi") != F.col("_stored")))
    return joined.where((F.col("versions") > 1) | differs).select(
        "ticker", "date", F.col("versions").cast("bigint"), F.col("batches").cast("bigint"),
        "stored_close", "min_close", "max_close",
    )


def bar_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: bar count, first and last date, lowest low and highest high."""
    return store_source.bar_coverage_stats(_bars(spark, data_dir))


# ---------------------------------------------------------------- indicators and signals


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """40- and 100-row trailing means of the close for every stored bar."""
    df = indicators.moving_averages(_bars(spark, data_dir), {"short_mavg": SHORT, "long_mavg": LONG})
    return df.select("ticker", "date", "close", "short_mavg", "long_mavg")


def directional_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range and directional movement of every stored bar."""
    return indicators.directional_movement(_bars(spark, data_dir)).select(
        "ticker", "date", "tr", "plus_dm", "minus_dm"
    )


def wilder_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder's 14-bar smoothing of the true range."""
    df = indicators.directional_movement(_bars(spark, data_dir))
    return indicators.wilder_smooth(df, "tr", "tr_smooth").select("ticker", "date", "tr_smooth")


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar Average Directional Index of every stored bar."""
    return indicators.adx(_bars(spark, data_dir)).select("ticker", "date", "adx")


def _plain_orders(bars: DataFrame) -> DataFrame:
    return signals.crossover_orders(signals.crossover_signal(bars, SHORT, LONG))


def crossover_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """40/100 crossover state signal after a 40-row warm-up."""
    return signals.crossover_signal(_bars(spark, data_dir), SHORT, LONG).select("ticker", "date", "signal")


def crossover_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover orders: +1 buy, -1 sell, 0 nothing, NULL on each ticker's first bar."""
    return _plain_orders(_series(spark, data_dir)).select("ticker", "date", "positions")


def _gated(bars: DataFrame) -> DataFrame:
    return strategy.indicator_signals(bars, SHORT, LONG, THRESHOLD)


def adx_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover orders with buys and sells zeroed where ADX is below 25."""
    return _gated(_series(spark, data_dir)).select("ticker", "date", "adx", "positions")


def attach_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one headline per stored bar by exact date (market news applies to all)."""
    heads, _ = _news(spark, data_dir)
    return signals.attach_headlines(_bars(spark, data_dir), heads).select("ticker", "date", "headline_id", "headline")


def _with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    heads, reps = _news(spark, data_dir)
    return strategy.attach_news(_gated(_series(spark, data_dir)), strategy.headline_labels(heads, reps))


def sentiment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated buys that have a headline: the only news needing a label."""
    return signals.sentiment_candidates(_with_news(spark, data_dir)).select("ticker", "date", "headline_id", "headline")


def normalize_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw classifier reply with its label."""
    replies = read_table(spark, data_dir, "sentiment_replies").select("reply").distinct()
    return replies.select("reply", normalize_reply(F.col("reply")).alias("label"))


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per headline from the landed replies; Neutral when none is usable."""
    heads, reps = _news(spark, data_dir)
    return classify_from_replies(heads, reps)


def sentiment_veto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated orders with buys cancelled where the headline is labelled Negative."""
    return signals.sentiment_veto(_with_news(spark, data_dir)).select(
        "ticker", "date", "headline_id", "label", "positions"
    )


def _default_signals(spark: SparkSession, data_dir: str, keep_internal: bool = False, with_text: bool = True) -> DataFrame:
    heads, reps = _news(spark, data_dir)
    return strategy.generate_signals(
        _series(spark, data_dir), SHORT, LONG, THRESHOLD, heads, reps, keep_internal=keep_internal, with_text=with_text
    )


def signal_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole signal job for every ticker: averages, ADX, signal, orders, gate, veto."""
    return _default_signals(spark, data_dir).select("ticker", *strategy.SIGNAL_COLUMNS)


def signal_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, orders kept by each stage: crossovers, gate, news candidates, veto."""
    df = _default_signals(spark, data_dir, keep_internal=True, with_text=False)
    crossed, gated, final = F.col("_crossover_positions"), F.col("_gated_positions"), F.col("positions")
    return df.groupBy("ticker").agg(
        F.count_if(crossed.isin(1, -1)).cast("bigint").alias("crossovers"),
        F.count_if(gated.isin(1, -1)).cast("bigint").alias("after_gate"),
        F.count_if((gated == 1) & F.col("headline_id").isNotNull()).cast("bigint").alias("candidates"),
        F.count_if((gated == 1) & (final == 0)).cast("bigint").alias("vetoed"),
        F.count_if(final.isin(1, -1)).cast("bigint").alias("after_veto"),
    )


def trade_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart markers of the default strategy's final orders at the short average."""
    return signals.trade_markers(_default_signals(spark, data_dir, with_text=False))


def veto_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys cancelled by negative news, with the headline and the raw reply behind each."""
    df = _default_signals(spark, data_dir, keep_internal=True)
    vetoed = (F.col("_gated_positions") == 1) & (F.col("positions") == 0)
    return df.where(vetoed).select("ticker", "date", "close", "headline_id", "headline", "reply")


def attach_company_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored ticker's company name, or the ticker itself when unknown."""
    tickers = _bars(spark, data_dir).select("ticker").distinct()
    return lookup_company_name(tickers, read_table(spark, data_dir, "companies")).select("ticker", "company_name")


def sentiment_model_scoring(spark: SparkSession, data_dir: str, classifier: Classifier = headline_tone,
                            answers_dir: str | None = None) -> DataFrame:
    """Label each distinct headline text with a caller-supplied model, by default a word list.

    Answers are kept in ``answers_dir`` (default: a new folder).  A later run
    with the same folder asks the model only about new texts.
    """
    heads = read_table(spark, data_dir, "headlines")
    answers = AnswerTable(spark, answers_dir or new_work_dir(spark, "answers"))
    return classify_with_model(heads, classifier, answers=answers).withColumnRenamed("text", "headline")


# ---------------------------------------------------------------- ledger under plain orders


def _plain_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.account_ledger(_plain_orders(_series(spark, data_dir)), CAPITAL)


def cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cash of a one-share-per-order account under the plain orders."""
    df = ledger.cash_ledger(_plain_orders(_series(spark, data_dir)), CAPITAL)
    return df.select("ticker", "date", "positions", "close", "cash")


def share_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares held after each bar under the plain orders (never clamped)."""
    return ledger.share_position(_plain_orders(_series(spark, data_dir))).select("ticker", "date", "shares")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, shares, holdings and total value per bar under the plain orders."""
    df = ledger.equity_curve(_plain_orders(_series(spark, data_dir)), CAPITAL)
    return df.select("ticker", "date", "cash", "shares", "holdings_value", "total_value")


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-to-bar change of account value under the plain orders."""
    df = ledger.period_returns(ledger.equity_curve(_plain_orders(_series(spark, data_dir)), CAPITAL))
    return df.select("ticker", "date", "total_value", "returns")


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded growth factor per bar under the plain orders."""
    return _plain_ledger(spark, data_dir).select("ticker", "date", "growth")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak of growth and the drawdown from it under the plain orders."""
    return _plain_ledger(spark, data_dir).select("ticker", "date", "peak", "drawdown")


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed long trades of the plain orders with their returns."""
    return ledger.round_trip_trades(_plain_orders(_series(spark, data_dir)))


def _plain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(_plain_ledger(spark, data_dir), CAPITAL)


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final account value and total return in percent under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", "final_portfolio_value", "total_return_pct")


def annualized_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bar return times 252 under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", "annualized_return")


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of bar returns times sqrt(252) under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", "annualized_std_dev")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized return over annualized deviation under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", "sharpe_ratio")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest drawdown in percent under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", "max_drawdown_pct")


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed trades and the share that made money under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", "total_trades", "win_rate_pct")


def profit_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean win over absolute mean loss under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", "profit_loss_ratio")


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten metrics per ticker under the plain orders."""
    return _plain_summary(spark, data_dir).select("ticker", *METRIC_COLUMNS)


# ---------------------------------------------------------------- default strategy backtest


def _default_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.account_ledger(_default_signals(spark, data_dir, keep_internal=True, with_text=False), CAPITAL)


def backtest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default strategy's account ledger for every ticker."""
    return _default_ledger(spark, data_dir).select(
        "ticker", "date", "close", "positions", "cash", "shares", "holdings_value", "total_value", "returns"
    )


def closed_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed long trades of the default strategy."""
    return ledger.round_trip_trades(_default_signals(spark, data_dir, keep_internal=True, with_text=False))


def position_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest and most shares the default strategy holds per ticker."""
    return _default_ledger(spark, data_dir).groupBy("ticker").agg(
        F.min("shares").alias("min_shares"), F.max("shares").alias("max_shares")
    )


def _default_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(_default_ledger(spark, data_dir), CAPITAL)


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default strategy's ten metrics for every ticker, from one signal pass."""
    return _default_summary(spark, data_dir).select("ticker", *METRIC_COLUMNS)


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten printable report lines per ticker of the default strategy's metrics."""
    return report_text.format_metrics(_default_summary(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, both averages and account value per bar: the data behind the strategy chart."""
    return _default_ledger(spark, data_dir).select("ticker", "date", "close", "short_mavg", "long_mavg", "total_value")


def top_tickers_by_sharpe(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The tickers with the highest Sharpe ratio under the default strategy (top 20)."""
    best = (
        _default_summary(spark, data_dir)
        .where(F.col("sharpe_ratio").isNotNull())
        .orderBy(F.col("sharpe_ratio").desc(), F.col("ticker").asc())
        .limit(top)
        .select("ticker", "sharpe_ratio", "total_return_pct")
    )
    from pyspark.sql import Window

    place = F.row_number().over(Window.orderBy(F.col("sharpe_ratio").desc(), F.col("ticker").asc()))
    return best.select(place.cast("int").alias("place"), "ticker", "sharpe_ratio", "total_return_pct")


def trade_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of closed trade returns (default strategy)."""
    trades = ledger.round_trip_trades(_default_signals(spark, data_dir, keep_internal=True, with_text=False))
    qs = [0.1, 0.5, 0.9]
    agg = trades.agg(
        F.percentile_approx("trade_return", qs, 10000).alias("_v"), F.count(F.lit(1)).alias("trades")
    ).where(F.col("trades") > 0)
    entries = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("trade_return"))
    return agg.select(F.explode(entries).alias("_q"), "trades").select(
        F.col("_q.quantile").alias("quantile"), F.col("_q.trade_return").alias("trade_return"), "trades"
    )


# ---------------------------------------------------------------- requests, reports, sweeps


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted request, flagged with the first form rule it breaks."""
    return check_runs(read_table(spark, data_dir, "backtest_runs")).select("run_id", "valid", "error")


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that repeat another's parameters, with the group's first id and size."""
    return find_duplicate_runs(read_table(spark, data_dir, "backtest_runs"))


def _batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    heads, reps = _news(spark, data_dir)
    return batch.batch_backtest_runs(
        read_table(spark, data_dir, "backtest_runs"), _bars(spark, data_dir),
        read_table(spark, data_dir, "companies"), heads, reps,
    )


def _batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir)[0]


def batch_backtest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request backtested in one job, with its reports stored.

    Invalid requests are set aside, with their error, in a table next to the
    report store.
    """
    results, rejected = _batch(spark, data_dir)
    store = report_source.ReportStore(
        spark, new_work_dir(spark, "report-store"), table_path(data_dir, "backtest_reports")
    )
    rejected.write.mode("append").parquet(f"{store.append_dir}-rejected-runs")
    results = write_once(results, "run-results")
    store.append(report_source.build_reports(results))
    return results.select("run_id", "ticker", "company_name", *METRIC_COLUMNS)


def run_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, averages, account value, orders and closed trades behind every valid request's chart."""
    return batch.run_charts(read_table(spark, data_dir, "backtest_runs"), _bars(spark, data_dir), *_news(spark, data_dir))


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finished request's parameters and metrics as two JSON documents."""
    return report_source.build_reports(_batch_results(spark, data_dir))


def save_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the built reports to a copy-on-append report store; returns the appended rows."""
    store = report_source.ReportStore(
        spark, new_work_dir(spark, "report-store"), table_path(data_dir, "backtest_reports")
    )
    return store.append(report_source.build_reports(_batch_results(spark, data_dir)))


def list_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored reports, newest first, numbered."""
    return report_source.list_reports(read_table(spark, data_dir, "backtest_reports"))


def report_metrics_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reports' parameters and metrics as typed columns."""
    decoded = report_source.decode_reports(read_table(spark, data_dir, "backtest_reports"))
    return decoded.drop("ticker", "run_timestamp")


def latest_report_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's newest stored report with its Sharpe ratio and total return."""
    return report_source.latest_report_per_ticker(read_table(spark, data_dir, "backtest_reports"))


def _sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    heads, reps = _news(spark, data_dir)
    return sweep.sweep_backtests(_bars(spark, data_dir), heads, reps)


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker backtested under the 29 window pairs of the grid."""
    return _sweep(spark, data_dir).select(
        "ticker", "short_window", "long_window", "sharpe_ratio", "total_return_pct", "max_drawdown_pct",
        "total_trades", "win_rate_pct",
    )


def best_parameters_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's window pair with the highest Sharpe ratio in the sweep."""
    return sweep.best_parameters(_sweep(spark, data_dir))


def sweep_sharpe_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles (5, 25, 50, 75, 95) of the sweep's Sharpe ratios."""
    ps = [5, 25, 50, 75, 95]
    values = _sweep(spark, data_dir).where(F.col("sharpe_ratio").isNotNull())
    agg = values.agg(
        F.percentile_approx("sharpe_ratio", [p / 100 for p in ps], 10000).alias("_v"),
        F.count(F.lit(1)).alias("n_values"),
    ).where(F.col("n_values") > 0)
    entries = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"), F.col("_v").alias("sharpe_ratio"))
    return agg.select(F.explode(entries).alias("_p"), "n_values").select(
        F.col("_p.percentile").cast("int").alias("percentile"), F.col("_p.sharpe_ratio").alias("sharpe_ratio"),
        F.col("n_values").cast("bigint"),
    )


def walk_forward_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and test year: the window pair with the best Sharpe ratio over the three
    previous years, its results in the test year, and the chained out-of-sample return."""
    heads, reps = _news(spark, data_dir)
    return sweep.walk_forward(_bars(spark, data_dir), heads, reps)


def cli_backtest(spark: SparkSession, data_dir: str, ticker: str = "ZQXR",
                 start: str = "2018-01-01", end: str = "2023-01-01") -> DataFrame:
    """The command-line report: sync one ticker's range, backtest it, print the metric lines."""
    store = _bar_store(spark, data_dir)
    request = spark.createDataFrame(
        [(0, ticker, start, end)], "run_id bigint, ticker string, start_date string, end_date string"
    ).select("run_id", "ticker", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"))
    bars = request_source.sync_prices(request, store, read_table(spark, data_dir, "price_feed")).select(*BAR_COLUMNS)
    heads, reps = _news(spark, data_dir)
    summary = strategy.backtest_summary(bars, SHORT, LONG, THRESHOLD, CAPITAL, heads, reps)
    named = write_once(lookup_company_name(summary, read_table(spark, data_dir, "companies")), "summary")
    lines = report_text.format_metrics(named, ("ticker", "company_name"))
    title = named.select(
        F.lit(0).alias("line_no"),
        F.concat(F.lit("--- Backtest Performance for "), F.col("company_name"), F.lit(" ("), F.col("ticker"), F.lit(") ---")).alias("line"),
    )
    return title.unionByName(lines.select(F.col("metric_order").alias("line_no"), "line"))


# ---------------------------------------------------------------- further studies


def ticker_news_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default strategy's metrics when a buy is vetoed only by news about its own ticker.

    Headlines attach by (date, ticker), so market-wide news (no ticker) is
    ignored; compare with ``backtest_summary`` to see what company-specific
    news alone changes.
    """
    heads, reps = _news(spark, data_dir)
    signals_df = strategy.generate_signals(
        _series(spark, data_dir), SHORT, LONG, THRESHOLD, heads, reps, by_ticker=True, keep_internal=True
    )
    return summarize(ledger.account_ledger(signals_df, CAPITAL), CAPITAL).select("ticker", *METRIC_COLUMNS)


def yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year performance of the default strategy per ticker.

    ``return_pct`` compounds the year's bar returns; ``end_value`` is the
    account value on the year's last bar; ``trades`` counts trades closed in
    the year.  Grouping by (ticker, year) reuses the ledger's partitioning.
    """
    df = _default_ledger(spark, data_dir)
    yearly = df.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        ((F.product(F.lit(1.0) + F.col("returns")) - F.lit(1.0)) * F.lit(100.0)).alias("return_pct"),
        F.max_by("total_value", "date").alias("end_value"),
        F.count_if(F.col("_closes")).alias("trades"),
    )
    return yearly.select("ticker", F.col("year").cast("int"), F.col("bars").cast("bigint"), "return_pct", "end_value",
                         F.col("trades").cast("bigint"))


def combined_account_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default strategy on all tickers as one account: cash, holdings, value, return and drawdown per day."""
    return account.combined_account(_default_signals(spark, data_dir, with_text=False), CAPITAL)


def strategy_vs_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, Sharpe ratio and deepest drawdown of the default strategy and of holding one share, per ticker."""
    metrics = {"return_pct": "total_return_pct", "sharpe": "sharpe_ratio", "drawdown_pct": "max_drawdown_pct"}
    held = summarize(account.held_share_ledger(_series(spark, data_dir), CAPITAL), CAPITAL)
    sides = [df.select("ticker", *[F.col(m).alias(f"{side}_{name}") for name, m in metrics.items()])
             for side, df in (("strategy", _default_summary(spark, data_dir)), ("hold", held))]
    return sides[0].join(sides[1], "ticker").select("ticker", *[f"{side}_{name}" for name in metrics for side in ("strategy", "hold")])


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing inside each ticker's history after loading every delivery.

    The incremental load asks for days after a ticker's latest bar only, so these are never fetched again.
    """
    return gap_source.bar_gaps(price_feed_ingest(spark, data_dir), read_table(spark, data_dir, "price_feed"))


def news_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved 1, 5 and 20 bars after news of each label: whether vetoing buys on negative news pays off."""
    heads, reps = _news(spark, data_dir)
    return news_outcomes.news_outcomes(_bars(spark, data_dir), heads, classify_from_replies(heads, reps))


def sweep_adx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker under all window pairs and four ADX thresholds: how much the trend gate matters."""
    return sweep.sweep_thresholds(_bars(spark, data_dir), *_news(spark, data_dir)).select(
        "ticker", "short_window", "long_window", "adx_threshold", "blocked_orders", "sharpe_ratio", "total_return_pct",
        "max_drawdown_pct", "total_trades", "win_rate_pct",
    )


def run_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored report against the same backtest on all bars delivered since: which reports are stale."""
    return report_check.report_differences(
        read_table(spark, data_dir, "backtest_reports"), price_feed_ingest(spark, data_dir), *_news(spark, data_dir))


def open_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that the default strategy still has open after loading every delivery."""
    bars = spread_series(price_feed_ingest(spark, data_dir))
    orders = strategy.generate_signals(bars, SHORT, LONG, THRESHOLD, *_news(spark, data_dir), keep_internal=True, with_text=False)
    return ledger.open_trades(orders)


def full_investment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default strategy with the whole account invested at every buy: what following it would earn."""
    orders = _default_signals(spark, data_dir, keep_internal=True, with_text=False)
    invested = account.full_investment_ledger(orders, CAPITAL)
    # Trades are not counted here, so none is marked as closed.
    unmarked = invested.withColumns({"_closes": F.lit(False), "trade_return": F.lit(None).cast("double")})
    return summarize(unmarked, CAPITAL).select("ticker", F.col("final_portfolio_value").alias("final_value"), "total_return_pct",
                                               "annualized_return", "sharpe_ratio", "max_drawdown_pct")


def merged_ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history per ticker after loading every delivery, whatever the case and outer spaces it was written with."""
    return spellings.merge_spellings(price_feed_ingest(spark, data_dir))


def split_rebased_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars after loading every delivery on one price basis, so that a later split doesn't look like a crash."""
    return splits.rebased_prices(_bars(spark, data_dir), read_table(spark, data_dir, "price_feed"))


def pending_sentiment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline texts that still need a label for the default signals or a submitted backtest, each once."""
    return pending_news.pending_headlines(read_table(spark, data_dir, "backtest_runs"), _bars(spark, data_dir), *_news(spark, data_dir))


def sweep_overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ticker's best window pair also does well on periods not used to choose it."""
    return overfitting.sweep_overfitting(_bars(spark, data_dir), *_news(spark, data_dir))
