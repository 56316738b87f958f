"""Topics on files: a folder of parquet message files stands in for a broker.

A message has the broker's envelope: ``topic, partition, offset, timestamp,
key, value``. Publishing appends files; subscribing is a file-stream read with
a fixed schema. ``format`` and ``options`` can point the same code at a real
broker connector (for example Kafka's), which is not exercised here.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.sources.stores import by_partition, is_folder
from sitesense.sources.tables import MESSAGE_SCHEMA, table_path

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]


def subscribe(
    spark: SparkSession,
    path: str,
    topics: Sequence[str] | None = None,
    *,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream the messages stored under ``path``; only ``topics`` when given (exact match).

    ``fmt`` and ``options`` select another source with the same envelope
    columns (a broker connector, for instance).
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**(options or {}))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.load(path).select(*ENVELOPE)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def subscribe_table(
    spark: SparkSession, data_dir: str, name: str, topics: Sequence[str] | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a message table, which is one parquet file or a folder of them."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return subscribe(spark, path, topics, max_files_per_trigger=max_files_per_trigger)
    # A file stream takes folders only: read the one file out of its folder.
    folder, file_name = path.rsplit("/", 1)
    return subscribe(spark, folder, topics, file_name=file_name, max_files_per_trigger=max_files_per_trigger)


def read_topic(spark: SparkSession, path: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Batch read of a topic folder."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*ENVELOPE)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def as_messages(df: DataFrame, topic: F.Column, value: F.Column, key: F.Column | None = None) -> DataFrame:
    """Shape records as messages with a null or given key (offsets are assigned by the log)."""
    return df.select(
        topic.alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("binary").alias("value"),
    )


def publish(messages: DataFrame, path: str, partition_by: Sequence[str] = ("topic",)) -> None:
    """Append messages to a topic folder, one sub-folder per topic."""
    by_partition(messages, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def publish_log(messages: DataFrame, path: str, files: int) -> None:
    """Lay a message log out as ``files`` files in broker-time order, for paced replays.

    The rows are unchanged; only their split into files changes, so a file
    stream with ``maxFilesPerTrigger`` sees several micro-batches.
    """
    messages.repartitionByRange(files, "timestamp", "topic", "partition", "offset").write.mode("overwrite").parquet(path)


def publish_in_order(messages: DataFrame, path: str, parts: int, partition_by: Sequence[str] = ()) -> Iterator[int]:
    """Publish a message log in ``parts`` turns of about equal size, oldest messages first.

    Yields after each turn, so that a stream can read what has come so far. Messages
    of one instant come together.
    """
    shares = [n / parts for n in range(1, parts)]
    cuts = messages.agg(F.percentile_approx(F.unix_micros("timestamp"), F.array(*map(F.lit, shares))).alias("at")).first()["at"] if shares else []
    time = F.unix_micros("timestamp")
    edges = [None, *(cuts or []), None]
    for turn, (low, high) in enumerate(zip(edges, edges[1:])):
        part = messages if low is None else messages.filter(time > low)
        (part if high is None else part.filter(time <= high)).write.partitionBy(*partition_by).parquet(f"{path}/part={turn}")
        yield turn
