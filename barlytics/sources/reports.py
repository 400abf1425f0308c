"""Stored backtest reports: encode, append, list and decode."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.numbering import number_rows
from barlytics.schemas import BACKTEST_REPORTS, METRIC_COLUMNS

REPORT_COLUMNS = [f.name for f in BACKTEST_REPORTS.fields]
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"

_PARAM_SCHEMA = (
    "short_window int, long_window int, adx_threshold int, start_date string, end_date string, "
    "initial_capital double"
)
_METRIC_SCHEMA = ", ".join(f"{m} {'bigint' if m == 'total_trades' else 'double'}" for m in METRIC_COLUMNS)
# Python writes non-finite numbers as bare tokens; Spark's JSON reader
# accepts them with this option.
_JSON_OPTIONS = {"allowNonNumericNumbers": "true"}


def build_reports(results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two JSON documents per finished run: its six parameters and ten metrics.

    NULL values are written as ``null``, never omitted.  Columns in ``keep`` stay.
    """
    params = F.struct(
        "short_window",
        "long_window",
        "adx_threshold",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        "initial_capital",
    )
    metrics = F.struct(*METRIC_COLUMNS)
    opts = {"ignoreNullFields": "false"}
    return results.select(
        "run_id",
        "ticker",
        "company_name",
        *keep,
        F.to_json(params, opts).alias("strategy_params"),
        F.to_json(metrics, opts).alias("performance_metrics"),
    )


class ReportStore:
    """Stored reports at ``base_paths`` (read-only) plus appended rows under ``append_dir``."""

    def __init__(self, spark: SparkSession, append_dir: str, *base_paths: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_dir = append_dir

    def _appended(self) -> DataFrame:
        """Rows appended so far; the folder appears with the first append."""
        try:
            return self.spark.read.schema(BACKTEST_REPORTS).parquet(self.append_dir)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], BACKTEST_REPORTS)

    def read(self) -> DataFrame:
        appended = self._appended()
        if not self.base_paths:
            return appended
        return self.spark.read.schema(BACKTEST_REPORTS).parquet(*self.base_paths).unionByName(appended)

    def append(self, reports: DataFrame, run_timestamp: str | None = None) -> DataFrame:
        """Append built reports with ids after the largest stored id, in run order.

        All rows of one call share ``run_timestamp`` (default: the local wall
        clock now, to the second).  Returns the appended rows as stored.
        With no reports, nothing is written.
        """
        stamp = run_timestamp or datetime.now().strftime(TIMESTAMP_FORMAT)
        max_id = self.read().agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
        numbered = number_rows(reports, [F.col("run_id")], start=int(max_id) + 1, name="id")
        rows = numbered.select(
            "id",
            "ticker",
            "company_name",
            F.lit(stamp).alias("run_timestamp"),
            "strategy_params",
            "performance_metrics",
            F.lit(None).cast("string").alias("chart_image"),
        )
        if not rows.isEmpty():
            rows.write.mode("append").parquet(self.append_dir)
        return self._appended().filter(F.col("id") > max_id)


def list_reports(reports: DataFrame) -> DataFrame:
    """All reports newest first (run time, then larger id), numbered from 1."""
    numbered = number_rows(reports, [F.col("run_timestamp").desc(), F.col("id").desc()], start=1, name="rn")
    return numbered.select("rn", *REPORT_COLUMNS)


def decode_reports(reports: DataFrame) -> DataFrame:
    """Typed parameters and metrics read back from the two JSON columns.

    Integer or decimal capital both read as double; bare Infinity and NaN
    read as themselves; a missing key or unreadable value gives NULL.
    """
    params = F.from_json("strategy_params", _PARAM_SCHEMA, _JSON_OPTIONS).alias("p")
    metrics = F.from_json("performance_metrics", _METRIC_SCHEMA, _JSON_OPTIONS).alias("m")
    decoded = reports.select("id", "ticker", "run_timestamp", params, metrics)
    return decoded.select(
        "id",
        "ticker",
        "run_timestamp",
        "p.short_window",
        "p.long_window",
        "p.adx_threshold",
        F.try_to_date(F.col("p.start_date"), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.col("p.end_date"), "yyyy-MM-dd").alias("end_date"),
        "p.initial_capital",
        *[f"m.{c}" for c in METRIC_COLUMNS if c != "initial_capital"],
    )


def stored_metrics() -> Column:
    """The ten metrics in ``performance_metrics`` as doubles; a missing or unreadable one is NULL."""
    return F.from_json("performance_metrics", ", ".join(f"{m} double" for m in METRIC_COLUMNS), _JSON_OPTIONS)


def latest_report_per_ticker(reports: DataFrame) -> DataFrame:
    """Each ticker's newest report (latest run time, then largest id) with two headline metrics."""
    latest = reports.groupBy("ticker").agg(
        F.max(F.struct("run_timestamp", "id", "performance_metrics")).alias("_r")
    )
    metrics = F.from_json("_r.performance_metrics", "sharpe_ratio double, total_return_pct double", _JSON_OPTIONS)
    return latest.select(
        "ticker",
        F.col("_r.id").alias("id"),
        F.col("_r.run_timestamp").alias("run_timestamp"),
        metrics.getField("sharpe_ratio").alias("sharpe_ratio"),
        metrics.getField("total_return_pct").alias("total_return_pct"),
    )
