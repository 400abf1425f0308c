"""Scans and stored intermediate results of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.session import new_work_dir
from barlytics.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one corpus table with the columns its files declare."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    repeating the work behind ``df``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
