"""A bar store that takes upserts: stored bars plus a log of delivered versions.

Keys of the initial store never change.  Every other key's bar is the winning
version (latest landing, then batch, then smallest values) among all valid
deliveries logged so far, resolved when the store is read.  Because the
winner does not depend on arrival order, micro-batches may arrive in any
order, be replayed, or carry old bars, and the store still ends equal to a
single batch load of all deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from barlytics.schemas import BARS, PRICE_FEED
from barlytics.sources.feed import latest_versions, quarantine, valid_feed_bars
from barlytics.streaming.epochs import EpochTable

VERSION_SCHEMA = StructType(list(BARS.fields) + [PRICE_FEED["batch_id"], PRICE_FEED["landed_at"]])
QUARANTINE_SCHEMA = StructType(
    [PRICE_FEED[c] for c in ("ticker", "bar_date", "open", "high", "low", "close", "volume", "batch_id", "landed_at")]
    + [StructField("reason", StringType(), True)]
)


class UpsertBarStore:
    """Initial bars at ``base_paths`` plus version and quarantine logs under ``root``."""

    def __init__(self, spark: SparkSession, root: str, *base_paths: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.versions = EpochTable(spark, f"{root}/versions", VERSION_SCHEMA)
        self.quarantine = EpochTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def base(self) -> DataFrame:
        if not self.base_paths:
            return self.spark.createDataFrame([], BARS)
        return self.spark.read.schema(BARS).parquet(*self.base_paths)

    def upsert(self, deliveries: DataFrame, epoch: int) -> DataFrame:
        """Log one micro-batch: rejected rows to the quarantine, per-key winners of
        the valid rows (keys not in the initial store) to the version log.

        Returns the logged versions (ticker, date, values, batch_id, landed_at).
        """
        self.quarantine.write(quarantine(deliveries), epoch)
        valid = valid_feed_bars(deliveries)
        order = F.struct("landed_at", "batch_id", *[(-F.col(c)).alias(c) for c in ("open", "high", "low", "close", "volume")])
        best = valid.groupBy("ticker", "date").agg(
            F.max_by(F.struct(*VERSION_SCHEMA.fieldNames()), order).alias("_v")
        ).select("_v.*")
        span = valid.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        stored = self.base().select("ticker", "date")
        if span["lo"] is not None:
            # Only stored keys inside the micro-batch's dates can collide; the
            # literal range is pushed into the scan of the initial store.
            stored = stored.where((F.col("date") >= F.lit(span["lo"])) & (F.col("date") <= F.lit(span["hi"])))
        fresh = best.join(stored, ["ticker", "date"], "left_anti")
        self.versions.write(fresh, epoch)
        return fresh

    def read(self) -> DataFrame:
        """The current store: initial bars plus each other key's winning version."""
        logged = latest_versions(self.versions.read())
        return self.base().unionByName(logged)
