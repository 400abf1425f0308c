"""Continuous jobs: bar load, latest dates, headline labels, crossover alerts, run reports.

Each ``start_*`` function takes a streaming DataFrame of landed rows and the
tables it writes, starts the query with a checkpoint, and returns the
``StreamingQuery``; each ``read_*`` function returns the job's current
result from what it has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from barlytics.functions.sentiment import normalize_sentiment
from barlytics.operators.sentiment import reply_rank
from barlytics.plans import batch
from barlytics.plans.continuation import can_go_on, continued_signals, whole_signals
from barlytics.plans.strategy import headline_labels
from barlytics.schemas import BACKTEST_RUNS, BAR_COLUMNS, METRIC_COLUMNS
from barlytics.sources.feed import valid_feed_bars, with_parsed_dates
from barlytics.sources.reports import build_reports
from barlytics.sources.store import latest_dates
from barlytics.streaming.bar_store import UpsertBarStore
from barlytics.streaming.epochs import EpochTable


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           output_mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- bar load


def _load(store: UpsertBarStore, batch_df: DataFrame, epoch: int) -> None:
    """Upsert a micro-batch, whose dates are parsed once for all the passes over it."""
    parsed = with_parsed_dates(batch_df).persist()
    store.upsert(parsed, epoch)
    parsed.unpersist()


def start_feed_ingest(deliveries: DataFrame, store: UpsertBarStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of deliveries into ``store`` (invalid rows quarantined)."""

    def handle(batch_df: DataFrame, epoch: int) -> None:
        _load(store, batch_df, epoch)

    return _start(deliveries, handle, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- latest dates

LATEST_SCHEMA = StructType([StructField("ticker", StringType(), True), StructField("latest_date", DateType(), True)])


def start_latest_dates(deliveries: DataFrame, table: EpochTable, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep each ticker's latest valid delivered date in streaming state; write changed rows."""
    latest = valid_feed_bars(deliveries).groupBy("ticker").agg(F.max("date").alias("latest_date"))
    return _start(latest, lambda df, epoch: table.write(df, epoch), checkpoint, "update", available_now)


def read_latest_dates(table: EpochTable, stored_bars: DataFrame) -> DataFrame:
    """Latest date per ticker over the stored bars and every delivery so far."""
    seen = table.read().select("ticker", "latest_date")
    both = latest_dates(stored_bars).unionByName(seen)
    return both.groupBy("ticker").agg(F.max("latest_date").alias("latest_date"))


# ---------------------------------------------------------------- headline labels

LABEL_STATE_SCHEMA = StructType(
    [StructField("headline_id", LongType(), True), StructField("reply", StringType(), True),
     StructField("a", LongType(), True), StructField("t", LongType(), True), StructField("n", LongType(), True)]
)


def start_sentiment_labels(replies: DataFrame, table: EpochTable, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep each headline's most trusted reply in streaming state (greatest attempt,
    latest time, smallest text, failed calls last); a late reply with a lower
    attempt never replaces a higher one."""
    best = replies.groupBy("headline_id").agg(F.min(reply_rank()).alias("_r")).select(
        "headline_id", "_r.reply", F.col("_r.a").cast("long").alias("a"), "_r.t", F.col("_r.n").cast("long").alias("n")
    )
    return _start(best, lambda df, epoch: table.write(df, epoch), checkpoint, "update", available_now)


def read_sentiment_labels(table: EpochTable) -> DataFrame:
    """Current label per headline id from the written state updates."""
    rows = table.read()
    best = rows.groupBy("headline_id").agg(F.min(F.struct("a", "t", "n", "reply")).alias("_r"))
    return best.select("headline_id", normalize_sentiment(F.col("_r.reply")).alias("label"))


# ---------------------------------------------------------------- crossover alerts

def start_crossover_alerts(deliveries: DataFrame, store: UpsertBarStore, progress: EpochTable,
                           headlines: DataFrame, replies: DataFrame, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Load each micro-batch into ``store``, then bring its tickers' orders up to date.

    A ticker whose new bars all follow its last one goes on from its latest rows,
    kept in ``progress``.  A late or revised bar can change later orders, so
    such a ticker is computed anew from the store, which is read only then.
    ``seed_crossover_alerts`` must have written epoch -1 before the first start.
    """

    def handle(batch_df: DataFrame, epoch: int) -> None:
        _load(store, batch_df, epoch)
        fresh = store.versions.read().where(F.col("epoch") == epoch).select(*BAR_COLUMNS)
        before = progress.read().where((F.col("epoch") == epoch - 1) & F.col("recent")).drop("epoch")
        news = headline_labels(headlines, replies, with_text=False)
        going_on = can_go_on(fresh, before).persist()
        rows = continued_signals(before.join(going_on.where("goes_on"), "ticker", "left_semi"),
                                 fresh.join(going_on.where("goes_on"), "ticker", "left_semi"), news)
        late = going_on.where(~F.col("goes_on"))
        if not late.isEmpty():
            rows = rows.unionByName(whole_signals(store.read().join(late, "ticker", "left_semi"), news))
        untouched = before.join(going_on, "ticker", "left_anti").withColumns({"positions": F.lit(0), "restarted": F.lit(False)})
        progress.write(rows.unionByName(untouched), epoch)
        going_on.unpersist()

    return _start(deliveries, handle, checkpoint, available_now=available_now)


def seed_crossover_alerts(store: UpsertBarStore, progress: EpochTable, headlines: DataFrame, replies: DataFrame) -> None:
    """Orders and latest rows of the initial store, as epoch -1 (safe to repeat)."""
    progress.write(whole_signals(store.base(), headline_labels(headlines, replies, with_text=False)), -1)


def read_crossover_alerts(progress: EpochTable) -> DataFrame:
    """Each ticker's orders since it was last computed anew."""
    rows = progress.read()
    last = rows.where("restarted").groupBy("ticker").agg(F.max("epoch").alias("_since"))
    orders = rows.where(F.col("positions").isin(1, -1)).join(last, "ticker").where(F.col("epoch") >= F.col("_since"))
    return orders.select("ticker", "date", "positions", "close")


# ---------------------------------------------------------------- run reports

RESULT_SCHEMA = StructType(
    [StructField("run_id", LongType(), True), StructField("ticker", StringType(), True),
     StructField("company_name", StringType(), True)]
    + [StructField(m, LongType() if m == "total_trades" else DoubleType(), True) for m in METRIC_COLUMNS]
    + [StructField("strategy_params", StringType(), True), StructField("performance_metrics", StringType(), True)]
)
REJECTED_SCHEMA = StructType(list(BACKTEST_RUNS.fields) + [StructField("error", StringType(), True)])


def start_run_reports(submissions: DataFrame, bars: DataFrame, companies: DataFrame, headlines: DataFrame,
                      replies: DataFrame, results: EpochTable, rejected: EpochTable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Backtest each micro-batch of submitted requests against ``bars`` and write
    one report row per valid request with bars; invalid requests go to
    ``rejected`` with their error.  Epoch folders make replays idempotent, so
    each request is reported once across restarts."""

    def handle(batch_df: DataFrame, epoch: int) -> None:
        batch_df.persist()
        done, bad = batch.batch_backtest_runs(batch_df, bars, companies, headlines, replies)
        rejected.write(bad, epoch)
        results.write(build_reports(done, keep=METRIC_COLUMNS), epoch)
        batch_df.unpersist()

    return _start(submissions, handle, checkpoint, available_now=available_now)


def read_run_reports(results: EpochTable) -> DataFrame:
    """Every reported request so far."""
    return results.read().drop("epoch")
