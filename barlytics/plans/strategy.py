"""The crossover strategy's signal job and backtest over many series at once.

Plan shape: one shuffle by the series keys, then stacked windows over each
series in date order (sorts reuse the partitioning), broadcast lookups of
per-date headlines and labels, and one grouped aggregation for the metrics
that needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.indicators import ADX_LENGTH, adx
from barlytics.operators.joins import broadcast_bounded
from barlytics.operators.ledger import DEFAULT_CAPITAL, account_ledger
from barlytics.operators.metrics import performance_summary
from barlytics.operators.sentiment import Classifier, classify_from_replies, classify_with_model
from barlytics.operators.series import drop_internal, require_columns
from barlytics.operators.signals import (
    DEFAULT_LONG,
    DEFAULT_SHORT,
    DEFAULT_THRESHOLD,
    adx_gate,
    check_windows,
    crossover_orders,
    crossover_signal,
    daily_headlines,
    sentiment_candidates,
    sentiment_veto,
)
from barlytics.session import checkpoint_root
from barlytics.sources.answers import AnswerTable

SIGNAL_COLUMNS = ["date", "close", "short_mavg", "long_mavg", "adx", "signal", "positions", "headline"]
MAX_HEADLINE_BYTES = 64 << 20


def headline_labels(
    headlines: DataFrame, replies: DataFrame | None, by_ticker: bool = False, with_text: bool = True
) -> DataFrame:
    """Per news date: the attached headline's id, label and (with text) its text and chosen raw reply.

    At most one row per calendar date, so the table stays small however
    many bars or headlines there are.
    """
    daily = daily_headlines(headlines, by_ticker)
    if replies is None:
        news = daily.withColumn("label", F.lit(None).cast("string")).withColumn("reply", F.lit(None).cast("string"))
    else:
        labels = classify_from_replies(headlines, replies, keep_reply=True)
        news = daily.join(labels, "headline_id", "left")
    return news if with_text else news.drop("headline", "reply")


def indicator_signals(
    bars: DataFrame,
    short_window: int | str = DEFAULT_SHORT,
    long_window: int | str = DEFAULT_LONG,
    adx_threshold: int | str = DEFAULT_THRESHOLD,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
    adx_length: int = ADX_LENGTH,
) -> DataFrame:
    """Averages, ADX, signal, orders and the trend gate (no news yet).

    The orders before the gate and after it are kept in the internal columns
    ``_crossover_positions`` and ``_gated_positions`` for stage-by-stage reports.
    """
    require_columns(bars, ["open", "high", "low", "close"], "generate_signals")
    check_windows(short_window, long_window)
    df = crossover_signal(bars, short_window, long_window, keys, order)
    df = adx(df, adx_length, keys, order)
    df = crossover_orders(df, keys, order).withColumn("_crossover_positions", F.col("positions"))
    return adx_gate(df, adx_threshold).withColumn("_gated_positions", F.col("positions"))


def attach_news(signals: DataFrame, news: DataFrame, by_ticker: bool = False) -> DataFrame:
    """Join the per-date headline/label table.

    Without text columns the table is fixed-width with at most one row per
    calendar date, so it is broadcast as is; with text (or keyed by ticker)
    it is broadcast only after its measured size passes a limit.
    """
    keys = ["date", "ticker"] if by_ticker else ["date"]
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c in ("headline", "reply") if c in news.columns]
    if not by_ticker and not texts:
        return signals.join(F.broadcast(news), keys, "left")
    side = broadcast_bounded(news, sum(texts, F.lit(48)), MAX_HEADLINE_BYTES)
    return signals.join(side, keys, "left")


def generate_signals(
    bars: DataFrame,
    short_window: int | str = DEFAULT_SHORT,
    long_window: int | str = DEFAULT_LONG,
    adx_threshold: int | str = DEFAULT_THRESHOLD,
    headlines: DataFrame | None = None,
    replies: DataFrame | None = None,
    classifier: Classifier | None = None,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
    adx_length: int = ADX_LENGTH,
    by_ticker: bool = False,
    keep_internal: bool = False,
    with_text: bool = True,
    answers: AnswerTable | None = None,
) -> DataFrame:
    """The strategy's signals: averages, ADX, signal, orders, gate, then news veto.

    Buys with a Negative headline label are cancelled.  ``with_text=False``
    leaves ``headline`` NULL (for backtests that need only the labels), which
    keeps the broadcast news table fixed-width.  Labels come from
    landed classifier ``replies`` or from a caller's ``classifier`` (applied
    once to each distinct candidate headline, or only to those that ``answers``
    lacks); with neither, every label is
    Neutral and nothing is vetoed.  Raises ``ValueError`` when OHLC columns
    are missing or a literal short window is not below the long one.
    """
    gated = indicator_signals(bars, short_window, long_window, adx_threshold, keys, order, adx_length)
    if headlines is None:
        out = gated.withColumn("headline_id", F.lit(None).cast("bigint")).withColumn(
            "headline", F.lit(None).cast("string")
        ).withColumn("label", F.lit(None).cast("string")).withColumn("reply", F.lit(None).cast("string"))
    elif classifier is None:
        news = headline_labels(headlines, replies, by_ticker, with_text)
        out = sentiment_veto(attach_news(gated, news, by_ticker))
        if not with_text:
            out = out.withColumn("headline", F.lit(None).cast("string")).withColumn("reply", F.lit(None).cast("string"))
    else:
        news = daily_headlines(headlines, by_ticker)
        checkpoint_root(bars.sparkSession)
        with_news = attach_news(
            gated, news.withColumn("reply", F.lit(None).cast("string")), by_ticker
        ).checkpoint(eager=True)
        labels = classify_with_model(sentiment_candidates(with_news), classifier, answers=answers)
        labelled = with_news.join(
            broadcast_bounded(labels, F.octet_length("text") + F.lit(16), MAX_HEADLINE_BYTES),
            with_news["headline"] == labels["text"],
            "left",
        ).drop("text")
        out = sentiment_veto(labelled.withColumn("label", F.when(F.col("positions") == 1, F.col("label"))))
    return out if keep_internal else drop_internal(out)


def run_backtest(
    orders: DataFrame,
    capital: float | str = DEFAULT_CAPITAL,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "date",
) -> tuple[DataFrame, DataFrame]:
    """Ledger rows and the ten metrics per series, from ``close`` and ``positions``.

    Both come from one windowed pass over the orders; the metrics group the
    same rows without another shuffle.
    """
    require_columns(orders, ["close", "positions"], "run_backtest")
    ledger = account_ledger(orders, capital, keys, order)
    return ledger, performance_summary(ledger, capital, keys, order)


def backtest_summary(
    bars: DataFrame,
    short_window: int | str = DEFAULT_SHORT,
    long_window: int | str = DEFAULT_LONG,
    adx_threshold: int | str = DEFAULT_THRESHOLD,
    capital: float | str = DEFAULT_CAPITAL,
    headlines: DataFrame | None = None,
    replies: DataFrame | None = None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Signals, ledger, trades and metrics for every series in one plan."""
    signals = generate_signals(
        bars, short_window, long_window, adx_threshold, headlines, replies, keys=keys,
        keep_internal=True, with_text=False,
    )
    _, summary = run_backtest(signals, capital, keys)
    return summary
