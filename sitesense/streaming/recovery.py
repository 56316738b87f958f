"""Recovery drills for checkpointed streams.

``replay_last_batch`` withdraws the commit record of a query's last
micro-batch, which is what a crash between writing a batch and committing it
leaves behind: on restart Spark runs that batch again with the same id and
the same input, and idempotent sinks must absorb it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    jvm, root, fs = _fs(spark, checkpoint)
    commits = jvm.org.apache.hadoop.fs.Path(root, "commits")
    if not fs.exists(commits):
        return None
    ids = [int(st.getPath().getName()) for st in fs.listStatus(commits) if st.getPath().getName().isdigit()]
    return max(ids) if ids else None


def replay_last_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Remove the last commit record (written by this query in this run); returns the batch id."""
    batch = last_committed_batch(spark, checkpoint)
    if batch is None:
        return None
    jvm, root, fs = _fs(spark, checkpoint)
    commits = jvm.org.apache.hadoop.fs.Path(root, "commits")
    for name in (str(batch), f".{batch}.crc"):
        p = jvm.org.apache.hadoop.fs.Path(commits, name)
        if fs.exists(p):
            fs.delete(p, False)
    return batch
