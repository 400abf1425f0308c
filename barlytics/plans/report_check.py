"""Compare stored reports with what their parameters give on the bars of today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.runs import RUN_PARAMETERS, validate_runs
from barlytics.plans.batch import run_backtests
from barlytics.schemas import METRIC_COLUMNS
from barlytics.sources.reports import decode_reports, stored_metrics

ABSOLUTE, RELATIVE = 1e-10, 1e-6  # differences up to this size are rounding


def _differs(stored: Column, current: Column) -> Column:
    """Whether two metrics differ by more than rounding; NULL and NaN are both missing, and infinity equals itself."""
    missing = [c.isNull() | F.isnan(c) for c in (stored, current)]
    close = (stored == current) | ((F.abs(current) < float("inf")) & (F.abs(stored - current) <= ABSOLUTE + RELATIVE * F.abs(current)))
    return F.when(missing[0] | missing[1], ~(missing[0] & missing[1])).otherwise(~close)


def report_differences(reports: DataFrame, bars: DataFrame, headlines: DataFrame | None = None, replies: DataFrame | None = None) -> DataFrame:
    """One row per report and metric: the stored value, the one that ``bars`` give, and whether it ``changed``.

    The current value is NULL where a parameter is missing or invalid, or where
    the range has no bars.  Reports with equal parameters are computed once.
    """
    runs = decode_reports(reports).select(F.col("id").alias("run_id"), *RUN_PARAMETERS)
    complete = validate_runs(runs.dropna(subset=RUN_PARAMETERS)).where("valid").drop("valid", "error")
    current = run_backtests(complete, bars, headlines, replies)
    joined = reports.select("id", "ticker", stored_metrics().alias("_stored")).join(
        current.select(F.col("run_id").alias("id"), F.struct(*METRIC_COLUMNS).alias("_current")), "id", "left")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col("_stored")[m].cast("double").alias("stored_value"),
                               F.col("_current")[m].cast("double").alias("current_value")) for m in METRIC_COLUMNS])
    values = joined.select("id", "ticker", F.inline(pairs))
    return values.withColumn("changed", _differs(F.col("stored_value"), F.col("current_value")))
