"""A current-location table kept by per-micro-batch upserts.

Each micro-batch writes a new version of the table (``v=<batch id>``): the
previous version merged with the batch's latest reading per person, where a
row is replaced only by a later reading in the order event time, arrival time,
topic, partition, offset. A replayed batch rewrites its own version from the
same inputs, so the table does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.sources import stores

ORDER = ["event_ts", "ingest_ts", "topic", "partition", "offset"]
STATE_SCHEMA = (
    "tenant string, part_id long, latest struct<event_ts: timestamp, ingest_ts: timestamp, topic: string, "
    "partition: int, offset: long, room: string>"
)


def version_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest version that an earlier batch wrote."""
    earlier = [v for v in stores.versions(spark, root) if v < batch_id]
    return earlier[-1] if earlier else None


def upsert_latest(spark: SparkSession, room_readings: DataFrame, root: str, batch_id: int) -> None:
    """Merge a batch's room readings into the state table as version ``batch_id``."""
    batch_latest = room_readings.groupBy("tenant", "part_id").agg(F.max(F.struct(*ORDER, "room")).alias("latest"))
    prev = version_before(spark, root, batch_id)
    merged = batch_latest
    if prev is not None:
        old = spark.read.schema(STATE_SCHEMA).parquet(stores.versioned_path(root, prev))
        merged = old.unionByName(batch_latest).groupBy("tenant", "part_id").agg(F.max("latest").alias("latest"))
    merged.write.mode("overwrite").parquet(stores.versioned_path(root, batch_id))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current table: one row per tenant and person with room and last_seen."""
    v = stores.latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], "tenant string, part_id long, room string, last_seen timestamp")
    df = spark.read.schema(STATE_SCHEMA).parquet(stores.versioned_path(root, v))
    return df.select("tenant", "part_id", F.col("latest.room").alias("room"), F.col("latest.event_ts").alias("last_seen"))
