"""Streaming analytics: event-time windows, live location, result tables and result topics.

Micro-batches store the messages they bring and recount what those touch, and write
idempotently (a result row is keyed and replaced, never appended twice), so a
replayed micro-batch leaves the result tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.operators.messages import MESSAGE_KEY
from sitesense.operators.monitoring import period_start
from sitesense.sources import stores, topics

def in_windows(readings: DataFrame, tenants: DataFrame) -> DataFrame:
    """Readings with the start and end of their tenant's epoch-aligned event-time window."""
    df = readings.join(F.broadcast(tenants.select("tenant", "window_hours")), ["tenant"])
    start = period_start(F.col("event_ts"), F.col("window_hours") * F.lit(3600))
    df = df.withColumn("window_start", start)
    return df.withColumn("window_end", F.col("window_start") + F.make_interval(hours=F.col("window_hours"))).drop("window_hours")


def window_counts(readings: DataFrame, tenants: DataFrame) -> DataFrame:
    """Events per tenant and event-time window of the tenant's length."""
    return in_windows(readings, tenants).groupBy("tenant", "window_start", "window_end").agg(F.count("*").alias("events"))


def recount(batch: DataFrame, path: str, key: list[str], count: Column) -> DataFrame:
    """Store a batch's new rows and count the keys that it touches again, over all rows stored.

    ``batch`` holds each message once, with its identity, the ``key`` columns and
    ``day``, a date that the key determines. Only the days that the batch touches are read. A
    message counts once however late or often it comes, so neither the order of
    batches nor a repeated batch changes the result.
    """
    stores.append_new(batch, path, MESSAGE_KEY, ["day"], distinct=True)
    days = stores.touched_values(batch, "day")
    stored = batch.sparkSession.read.schema(batch.schema).parquet(path).filter(F.col("day").isin(days))
    return stored.join(batch.select(*key).distinct(), key, "left_semi").groupBy("day", *key).agg(count)


def merge_keyed(spark, updates: DataFrame, path: str, key: list[str], partition_by: list[str]) -> None:
    """Replace the rows of ``updates`` by key in a partitioned result table (idempotent).

    Only touched partitions are rewritten; the merged rows are checkpointed
    first so the table is never read and overwritten by the same plan.
    """
    if stores.exists(spark, path):
        current = spark.read.schema(updates.schema).parquet(path)
        for col in partition_by:
            current = current.filter(F.col(col).isin(stores.touched_values(updates, col)))
        kept = current.join(updates.select(*key), key, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    else:
        merged = updates
    merged = merged.checkpoint(eager=True)
    stores.overwrite_partitions(merged, path, partition_by)


def publish_updates(updates: DataFrame, topic_dir: str, batch_id: int, prefix: str = "results-") -> None:
    """Publish update rows as JSON messages on ``results-<tenant>``; the offset is the batch id."""
    value = F.to_json(
        F.struct(
            F.col("tenant"),
            F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("window_start"),
            F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("window_end"),
            F.col("events"),
        )
    )
    msgs = updates.select(
        F.concat(F.lit(prefix), F.col("tenant")).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(batch_id).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
    topics.publish(msgs, topic_dir)


def read_results_feed(spark, topic_dir: str) -> DataFrame:
    """What each tenant's subscriber ends with: the last message per window, parsed back."""
    msgs = topics.read_topic(spark, topic_dir)
    schema = "tenant string, window_start string, window_end string, events long"
    parsed = msgs.select("topic", "offset", F.from_json(msgs["value"].cast("string"), schema).alias("r"))
    last = parsed.groupBy("r.tenant", "r.window_start").agg(F.max(F.struct("offset", "topic", "r")).alias("m"))
    ts = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    return last.select(
        F.col("m.topic").alias("topic"),
        F.col("m.r.tenant").alias("tenant"),
        F.to_timestamp(F.col("m.r.window_start"), ts).alias("window_start"),
        F.to_timestamp(F.col("m.r.window_end"), ts).alias("window_end"),
        F.col("m.r.events").alias("events"),
    )
