"""Printable metric reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS
from barlytics.functions.formatting import metric_label, two_decimals
from barlytics.schemas import METRIC_COLUMNS


def format_metrics(summary: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Ten report lines per series: ``'Label padded to 25: 1,234.57'`` in metric order.

    The metrics are unpivoted into rows (``metric_order`` 1-10), then each
    gets a title-cased padded label and a comma-grouped two-decimal value.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("metric_order"),
                F.lit(name).alias("metric"),
                F.col(name).cast("double").alias("value"),
            )
            for i, name in enumerate(METRIC_COLUMNS)
        ]
    )
    long = summary.select(*keys, F.explode(entries).alias("_m")).select(*keys, "_m.*")
    line = F.concat(metric_label(F.col("metric")), F.lit(": "), two_decimals(F.col("value")))
    return long.select(*keys, F.col("metric_order").cast("int"), "metric", line.alias("line"))


def report_title(company_name: str, ticker: str) -> str:
    return f"--- Backtest Performance for {company_name} ({ticker}) ---"
