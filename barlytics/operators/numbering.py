"""Consecutive numbering of rows in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.session import new_work_dir


def number_rows(df: DataFrame, order: list[Column], start: int | Column = 1, name: str = "rn") -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (a total order).

    The rows are range-partitioned by ``order``, sorted within partitions and
    written once with their partition and place, so the rows and the counts
    below are read from the same stored result.  A running sum over the
    partitions' counts (one row per partition) gives each partition's offset.
    No task sees more than its own range.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", place.bitwiseAND(F.lit((1 << 33) - 1)))
    )
    stored = new_work_dir(spark, "numbered")
    ranged.write.parquet(stored)
    ranged = spark.read.schema(ranged.schema).parquet(stored)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.sum("_n").over(before).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (start_col + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")).cast("bigint")
    )
    return numbered.drop("_pid", "_pos", "_off")
