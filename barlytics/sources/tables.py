"""Read the stored and landed tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barlytics.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder of one-file Parquet tables."""
    candidate = os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir}/{name}.parquet"
    return candidate


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one known table; Catalyst prunes columns and pushes filters into the scan."""
    return read_parquet(spark, name, table_path(data_dir, name))


def read_parquet(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Scan Parquet files of a known table from one or more paths."""
    return spark.read.schema(TABLES[name]).parquet(*paths)
