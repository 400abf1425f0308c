"""A model's answers, kept between runs so that no text is paid for twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANSWERS = "text string, answer string"


class AnswerTable:
    """Raw answers by exact text in the Parquet folder ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # An empty first file makes the folder readable before any answer.
        spark.createDataFrame([], ANSWERS).write.mode("append").parquet(path)

    def read(self) -> DataFrame:
        """One answer per text."""
        return self.spark.read.schema(ANSWERS).parquet(self.path).groupBy("text").agg(F.min("answer").alias("answer"))

    def unanswered(self, texts: DataFrame) -> DataFrame:
        """The rows of ``texts`` (column ``text``) without an answer yet."""
        return texts.join(self.read(), "text", "left_anti")

    def add(self, answers: DataFrame) -> None:
        """Keep new answers.  A failed call has a NULL answer, isn't kept, and is made again next time."""
        answers.where(F.col("text").isNotNull() & F.col("answer").isNotNull()).select("text", "answer").write.mode("append").parquet(self.path)
