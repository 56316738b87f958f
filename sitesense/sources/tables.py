"""Readers for the platform's parquet tables.

Every reader selects only the columns it names, so the scan's ReadSchema stays
narrow and filters placed after it are pushed into the parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the default parallelism when it has fewer partitions."""
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


class Tables:
    """The platform's inputs under one folder, read lazily and column-pruned."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, *columns)

    def messages(self, *columns: str) -> DataFrame:
        """The broker log, spread over at least the cluster's default parallelism.

        A large log is read in many splits already; a log held in a few big
        row groups would otherwise validate in a few tasks only.
        """
        return spread(self.read("messages", *(columns or MESSAGE_SCHEMA.fieldNames())))

    def sensors(self) -> DataFrame:
        return self.read("sensors", "topic", "tenant", "part_id", "kind", "registered_at")

    def tenants(self) -> DataFrame:
        return self.read("tenants")

    def rooms(self) -> DataFrame:
        return self.read("rooms", "tenant", "room", "capacity", "watched")

    def room_aliases(self) -> DataFrame:
        return self.read("room_aliases", "tenant", "alias", "room")

    def landing_files(self, *columns: str) -> DataFrame:
        return self.read("landing_files", *(columns or ("path", "tenant", "size_bytes", "modified_at", "content")))

    def store_receipts(self) -> DataFrame:
        return self.read("store_receipts", "store", "topic", "partition", "offset", "stored_at", "consumer")

    def room_history(self) -> DataFrame:
        return self.read("room_history", "tenant", "part_id", "ts_date", "ts_time", "room")
