"""Tables written one micro-batch (epoch) at a time, replay-safe."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


class EpochTable:
    """A Parquet table under ``root`` partitioned by ``epoch``.

    ``write`` overwrites exactly one epoch's folder, so a replayed micro-batch
    is idempotent; ``read`` returns every epoch with an ``epoch`` column.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.full_schema = StructType(list(schema.fields) + [StructField("epoch", LongType(), True)])

    def write(self, df: DataFrame, epoch: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/epoch={int(epoch)}")

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.full_schema).parquet(self.root)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return self.spark.createDataFrame([], self.full_schema)
            raise
