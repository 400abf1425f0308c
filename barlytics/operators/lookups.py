"""Dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_company_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """``company_name`` by exact ticker, falling back to the ticker text itself.

    A left join on the ticker; the company table is one row per listed
    ticker, so the planner (with adaptive execution) may broadcast it.
    """
    names = companies.select(F.col("ticker").alias("_t"), F.col("company_name").alias("_name"))
    joined = df.join(names, df["ticker"] == names["_t"], "left")
    return joined.withColumn("company_name", F.coalesce(F.col("_name"), F.col("ticker"))).drop("_t", "_name")
