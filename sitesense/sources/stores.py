"""Parquet stores and result tables with idempotent writes.

Stores are partitioned folders. Writers never rely on unbounded streaming
state to avoid duplicates: an append first removes rows whose key is already
stored, reading only the partitions the batch touches, so a replayed
micro-batch or a re-delivered message adds nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_store(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a partitioned store; an absent or empty store reads as empty when a schema is given."""
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def touched_values(batch: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a batch (dates or tenants: a short list)."""
    return [r[0] for r in batch.select(column).distinct().collect()]


def by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows dealt by the partitions they are written to, so that a partition gets few files.

    Otherwise every task adds a file to every partition. Spark splits large partitions again.
    """
    return rows.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else rows


def not_stored(batch: DataFrame, path: str, key: list[str], partition_by: list[str]) -> DataFrame:
    """Rows of a batch whose key is not stored yet; only partitions whose values occur in the batch are read."""
    spark = batch.sparkSession
    if not exists(spark, path):
        return batch
    # Read with the batch's schema so partition values keep their types (topic "007" stays text).
    stored = spark.read.schema(batch.schema).parquet(path)
    for col in partition_by:
        stored = stored.filter(F.col(col).isin(touched_values(batch, col)))
    return batch.join(stored.select(*key, *partition_by), key + partition_by, "left_anti")


def append_new(
    batch: DataFrame, path: str, key: list[str], partition_by: list[str], *, distinct: bool = False
) -> None:
    """Append rows whose key is not stored yet (see ``not_stored``).

    The batch is de-duplicated on the key unless ``distinct`` says it already is.
    """
    if not distinct:
        batch = batch.dropDuplicates(key)
    fresh = not_stored(batch, path, key, partition_by)
    by_partition(fresh, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (
        by_partition(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def erase_person(spark: SparkSession, path: str, store: str, part_id: int, work: str) -> DataFrame:
    """Delete a person's rows from one store; report each date that held some.

    ``path`` holds stores partitioned by ``store`` and ``event_date``. Only the dates
    that hold the person are rewritten. Their other rows are first written to
    ``work``, a new folder, so a run that breaks off can be finished from there.
    The result has ``store, event_date, rows_before, removed, rows_after``, the last
    counted in the store afterwards.
    """
    is_person = F.coalesce(F.col("part_id") == part_id, F.lit(False))

    def rows() -> DataFrame:
        return spark.read.parquet(path).filter(F.col("store") == store)

    per_date = rows().groupBy("event_date").agg(F.count("*").alias("rows_before"), F.count_if(is_person).alias("removed"))
    held = per_date.filter("removed > 0").checkpoint()
    kept_on = {r["event_date"]: r["rows_before"] - r["removed"] for r in held.collect()}
    if kept_on:
        staged = os.path.join(work, "kept")
        rows().filter(F.col("event_date").isin(list(kept_on)) & ~is_person).write.partitionBy("store", "event_date").parquet(staged)
        schema = rows().schema
        if any(kept_on.values()):
            overwrite_partitions(spark.read.schema(schema).parquet(staged), path, ["store", "event_date"])
        nothing = spark.createDataFrame([], schema).drop("store", "event_date")
        for date in (d for d, kept in kept_on.items() if not kept):
            # A partition without rows can't be part of a dynamic overwrite.
            nothing.write.mode("overwrite").parquet(os.path.join(path, f"store={store}", f"event_date={date}"))
    left = rows().groupBy("event_date").agg(F.count("*").alias("rows_after"))
    return held.join(left, "event_date", "left").select(
        F.lit(store).alias("store"), "event_date", "rows_before", "removed", F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )


def versioned_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:012d}")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root`` (folders ``v=N`` holding ``_SUCCESS``), ascending."""
    if not exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under ``root``."""
    found = versions(spark, root)
    return found[-1] if found else None
