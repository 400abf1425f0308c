"""Streaming scans of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.schemas import TABLES


def read_landing(spark: SparkSession, table: str, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``landing_dir`` as a stream, with the table's declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
