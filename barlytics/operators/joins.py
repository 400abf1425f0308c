"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_bounded(df: DataFrame, row_bytes: Column, max_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast only if its measured size is under ``max_bytes``.

    ``row_bytes`` estimates one row's size.  The check runs one aggregate over
    ``df``; above the limit the join is left to the planner (shuffle join,
    with adaptive execution free to re-plan it at runtime).
    """
    measured = df.agg(F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")).first()["b"]
    return F.broadcast(df) if measured <= max_bytes else df
