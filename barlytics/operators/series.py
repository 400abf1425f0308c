"""Window specifications and row numbering shared by the series operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics import SERIES_KEYS

ROW_NUMBER = "_rn"
ROWS_PER_TASK = 100_000  # the sorts of a strategy's windows hold about 2 kB for each of them


def series_window(keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> WindowSpec:
    """Rows of one series in order."""
    return Window.partitionBy(*keys).orderBy(order)


def running_window(keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> WindowSpec:
    """From a series' first row up to the current one."""
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_window(keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> WindowSpec:
    """All earlier rows of the series, excluding the current one."""
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)


def spread_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, rows: int | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with whole series dealt over as many partitions as its rows need.

    Windows hold many times the bytes that a shuffle moves, by which adaptive
    execution sizes its tasks.  Here a task's memory stays the same however many
    series there are, and windows over ``keys`` need no other shuffle.  ``rows`` is
    the number of rows if known.  What the session's cores can hold at once stays as it is.
    """
    tasks = math.ceil((df.count() if rows is None else rows) / rows_per_task)
    return df if tasks <= df.sparkSession.sparkContext.defaultParallelism else df.repartition(tasks, *keys)


def with_row_number(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "date") -> DataFrame:
    """Number each series' rows from 1 in ``_rn`` unless already numbered."""
    if ROW_NUMBER in df.columns:
        return df
    return df.withColumn(ROW_NUMBER, F.row_number().over(series_window(keys, order)))


def row_number_col() -> Column:
    return F.col(ROW_NUMBER)


def drop_internal(df: DataFrame) -> DataFrame:
    """Drop helper columns (names starting with an underscore)."""
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; got {df.columns}")
