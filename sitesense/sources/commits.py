"""Tables that change together: readers see a batch's rows in all of them or in none.

A batch writes its rows to new folders and, when all are complete, one small commit
record that names them. Only then do readers see any of them. Folders of attempts that
broke off are named by no record and stay unseen. One writer at a time is assumed, as
Spark's checkpoints ensure for a stream.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from sitesense.sources.stores import by_partition, exists


class CommittedTables:
    """A group of tables under ``root`` with one list of commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.records = os.path.join(root, "commits")

    def begin(self) -> Attempt:
        """A new attempt to write one batch."""
        return Attempt(self)

    def folders(self, table: str) -> list[str]:
        """Folders of a table that commits name, oldest commit first."""
        if not exists(self.spark, self.records):
            return []
        records = [json.loads(r.value) for r in self.spark.read.text(self.records).collect()]
        named = sorted((r["batch"], r["tables"][table]) for r in records if table in r["tables"])
        return [os.path.join(self.root, table, folder) for _, folder in named]

    def read(self, table: str, schema: str) -> DataFrame:
        """The committed rows of a table; empty before its first commit."""
        wanted = self.spark.createDataFrame([], schema)
        folders = self.folders(table)
        if not folders:
            return wanted
        return self.spark.read.schema(schema).option("basePath", os.path.join(self.root, table)).parquet(*folders).select(*wanted.columns)


class Attempt:
    """The writes of one batch, unseen until ``commit``."""

    def __init__(self, tables: CommittedTables):
        self.tables, self.folder = tables, f"attempt={uuid.uuid4().hex}"
        self.written: dict[str, str] = {}

    def write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        by_partition(rows, partition_by).write.partitionBy(*partition_by).parquet(os.path.join(self.tables.root, table, self.folder))
        self.written[table] = self.folder

    def commit(self, batch: int) -> None:
        """Show everything written to readers, in one step. A batch that is committed already stays as it is."""
        spark = self.tables.spark
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        record = hadoop.Path(os.path.join(self.tables.records, f"{batch:012d}.json"))
        fs = record.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(record):
            return
        # Names that begin with an underscore are not read.
        draft = hadoop.Path(os.path.join(self.tables.records, f"_{self.folder}"))
        out = fs.create(draft)
        out.write(json.dumps({"batch": batch, "tables": self.written}).encode())
        out.close()
        if not fs.rename(draft, record):
            raise OSError(f"could not commit batch {batch}")
