"""Named batch-ingest queries over dropped CSV files.

The ingest job admits files per drop folder under the tenant's quota (the first
``max_files`` candidates in path order are examined; those over
``max_file_bytes`` are refused), logs the decision for every candidate, parses
admitted files by header name, sets bad lines aside with a reason and appends
the rest to the tenant's batch store, partitioned by event date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitesense.config import BATCH_STORE_PREFIX, run_folder
from sitesense.functions.time import date_text, time_text
from sitesense.operators import files as Fi
from sitesense.plans.inputs import Inputs
from sitesense.sources import stores, topics

# Unknown tenants named in the output of the routing job; the table it writes has all.
SHOWN_REJECTS = 20
# Streams that load dropped files side by side, each one file at a time.
BACKFILL_STREAMS = 12

BATCH_STORE_COLUMNS = [
    "store", "tenant", "event_date", "source_path", "line_no", "part_id", "event_ts", "room", "x", "y", "z",
]


def _candidates(inp: Inputs) -> DataFrame:
    return Fi.known_candidates(inp.tables.landing_files(*Fi.LISTING), inp.tenants)


def _landing(inp: Inputs) -> DataFrame:
    return inp.tables.landing_files("path", "content")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped file with folder, name, size and candidacy (listing only)."""
    return Fi.file_manifest(Inputs(spark, data_dir).tables.landing_files(*Fi.LISTING))


def file_count_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop folder, candidates ranked by path; the first N (tenant quota) are examined."""
    ranked = Fi.file_count_quota(_candidates(Inputs(spark, data_dir)))
    return ranked.select("path", "tenant", "folder", "rank", "examined")


def file_size_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates within their tenant's per-file byte limit."""
    return Fi.file_size_filter(_candidates(Inputs(spark, data_dir)))


def _admission(inp: Inputs) -> DataFrame:
    return Fi.admission_log(_candidates(inp))


def admission_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission decision for every candidate file, appended to the admission log and read back."""
    log = _admission(Inputs(spark, data_dir))
    path = os.path.join(run_folder(spark, "admission-log"), "admission_log")
    log.write.mode("append").partitionBy("tenant").parquet(path)
    return spark.read.parquet(path).select("path", "tenant", "status", "size_bytes", "logged_at", "line")


def admission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop folder: files examined, admitted, refused for size and skipped, and bytes admitted."""
    return Fi.admission_summary(_admission(Inputs(spark, data_dir)))


def _scanned(inp: Inputs) -> DataFrame:
    admitted = _admission(inp).filter(F.col("status") == "SUCCESS")
    return Fi.csv_scan(admitted, _landing(inp))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted CSV files parsed into text fields aligned by header name."""
    return _scanned(Inputs(spark, data_dir)).select("source_path", "line_no", *Fi.SENSOR_COLUMNS)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidate files concatenated by column name, ignoring quota and size limit."""
    inp = Inputs(spark, data_dir)
    return Fi.union_by_name(_candidates(inp), _landing(inp))


def _validated_lines(inp: Inputs) -> DataFrame:
    return Fi.validate_lines(_scanned(inp), inp.lookup)


def csv_reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines of admitted files that fail validation, with the first failing reason."""
    return Fi.csv_reject_rows(_validated_lines(Inputs(spark, data_dir)))


def run_tenant_route(spark: SparkSession, scanned: DataFrame, tenants: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write where parsed rows go, and how many of each unknown tenant go nowhere; both are read back."""
    scanned = scanned.select("source_path", "line_no", "tenant").persist()
    tables = []
    for name, rows in (("routes", Fi.tenant_route(scanned, tenants)), ("rejects", Fi.unrouted_rows(scanned, tenants))):
        rows.write.parquet(os.path.join(root, name))
        tables.append(spark.read.schema(rows.schema).parquet(os.path.join(root, name)))
    scanned.unpersist()
    return tables[0], tables[1]


def tenant_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows routed to their tenant's batch store; rows of unknown tenants are counted as rejects."""
    inp = Inputs(spark, data_dir)
    routes, rejects = run_tenant_route(spark, _scanned(inp), inp.tenants, run_folder(spark, "tenant-route"))
    for row in rejects.orderBy(F.desc("rows")).limit(SHOWN_REJECTS).collect():
        print(f"{row['rows']} rows of {row['tenant']} have no store")
    return routes


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed rows the batch ingest stores."""
    return Fi.batch_rows(_validated_lines(Inputs(spark, data_dir)))


def run_batch_ingest(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """The batch ingest job: admission log, quarantine, and the tenant batch stores under ``root``."""
    inp = Inputs(spark, data_dir)
    paths = {
        "admission_log": os.path.join(root, "admission_log"),
        "quarantine": os.path.join(root, "csv_quarantine"),
        "store": os.path.join(root, "stores"),
    }
    log = _admission(inp)
    log.write.mode("append").partitionBy("tenant").parquet(paths["admission_log"])
    admitted = spark.read.parquet(paths["admission_log"]).filter(F.col("status") == "SUCCESS").select("path", "tenant")
    # Both the rejects and the rows come from one pass over the files.
    lines = Fi.validate_lines(Fi.csv_scan(admitted, _landing(inp)), inp.lookup).persist()
    Fi.csv_reject_rows(lines).write.mode("append").partitionBy("tenant").parquet(paths["quarantine"])
    rows = Fi.batch_rows(lines).withColumn("store", F.concat(F.lit(BATCH_STORE_PREFIX), F.col("tenant")))
    rows.write.mode("append").partitionBy("store", "event_date").parquet(paths["store"])
    lines.unpersist()
    return paths


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch ingest job and return the rows it stored."""
    paths = run_batch_ingest(spark, data_dir, run_folder(spark, "batch-ingest"))
    return spark.read.parquet(paths["store"]).select(
        "tenant", "source_path", "line_no", "part_id", "event_ts", "event_date", "room", "x", "y", "z"
    )


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append validated batch rows to an empty store partitioned by event date; read the store back."""
    rows = Fi.batch_rows(_validated_lines(Inputs(spark, data_dir)))
    rows = rows.withColumn("store", F.concat(F.lit(BATCH_STORE_PREFIX), F.col("tenant")))
    path = os.path.join(run_folder(spark, "bulk-append"), "stores")
    rows.write.mode("append").partitionBy("store", "event_date").parquet(path)
    return spark.read.parquet(path).select(*BATCH_STORE_COLUMNS)


def split_oversize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut oversize candidate files into pieces within the size limit; write each piece with its header."""
    inp = Inputs(spark, data_dir)
    lines = Fi.split_oversize(_candidates(inp), _landing(inp))
    path = os.path.join(run_folder(spark, "split-oversize"), "pieces")
    piece_key = F.concat(F.substring(F.sha2("source_path", 256), 1, 32), F.lit("_part"), F.col("piece_no").cast("string"))
    header = lines.select("source_path", "piece_no", F.lit(0).cast("long").alias("line_no"), F.col("header_line").alias("line")).distinct()
    body = lines.select("source_path", "piece_no", "line_no", "line")
    out = header.unionByName(body).withColumn("piece", piece_key)
    (
        out.repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "line")
        .write.mode("overwrite")
        .partitionBy("piece")
        .text(path)
    )
    return Fi.piece_summary(lines)


def csv_backfill(spark: SparkSession, data_dir: str, streams: int = BACKFILL_STREAMS) -> DataFrame:
    """Every candidate file's data lines published as JSON messages on the tenant's backfill topic.

    The files bypass the quota. They are laid out one per folder and dealt to
    ``streams`` file streams with ``maxFilesPerTrigger=1``, so no micro-batch holds
    more than one file; each micro-batch publishes its lines, keyed by
    ``<source path>#<line number>``, and the topic is read back.
    """
    inp = Inputs(spark, data_dir)
    files = Fi.with_content(_candidates(inp).select("path", "tenant"), _landing(inp))
    root = run_folder(spark, "csv-backfill")
    landing_dir = os.path.join(root, "landing")
    topic_dir = os.path.join(root, "topics")
    files = files.withColumn("file_id", F.xxhash64("path")).withColumn("lane", F.pmod("file_id", F.lit(streams)))
    files.repartition("file_id").write.partitionBy("lane", "file_id").parquet(landing_dir)

    def start(lane: str) -> StreamingQuery:
        def publish(batch: DataFrame, batch_id: int) -> None:
            # Each micro-batch has a folder of its own, so a repeated one replaces its messages.
            msgs = Fi.backfill_messages(Fi.split_lines(batch.withColumnRenamed("path", "source_path")))
            key = F.concat(F.col("source_path"), F.lit("#"), F.col("line_no").cast("string"))
            messages = topics.as_messages(msgs, F.col("topic"), F.col("value"), key)
            messages.write.mode("overwrite").partitionBy("topic").parquet(os.path.join(topic_dir, lane, f"batch={batch_id}"))

        source = spark.readStream.schema("path string, tenant string, content binary, file_id long").option("maxFilesPerTrigger", 1)
        writer = source.parquet(os.path.join(landing_dir, lane)).writeStream.option("checkpointLocation", os.path.join(root, "checkpoints", lane))
        return writer.foreachBatch(publish).trigger(availableNow=True).start()

    lanes = [f"lane={n}" for n in range(streams)]
    running = [start(lane) for lane in lanes if stores.exists(spark, os.path.join(landing_dir, lane))]
    for query in running:
        query.awaitTermination()
    back = topics.read_topic(spark, topic_dir)
    key = back["key"].cast("string")
    return back.select(
        "topic",
        F.regexp_extract(key, r"^(.*)#[0-9]+$", 1).alias("source_path"),
        F.regexp_extract(key, r"#([0-9]+)$", 1).cast("long").alias("line_no"),
        back["value"].cast("string").alias("value"),
    )


def backfill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill messages computed in one batch pass (no publishing)."""
    inp = Inputs(spark, data_dir)
    files = Fi.with_content(_candidates(inp).select("path", "tenant"), _landing(inp)).withColumnRenamed("path", "source_path")
    return Fi.backfill_messages(Fi.split_lines(files))


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room readings saved as history CSV files, one folder per tenant; read back from the files."""
    r = Inputs(spark, data_dir).room_readings()
    out = r.select(
        "tenant",
        F.col("part_id").cast("string").alias("part_id"),
        date_text(F.col("event_ts")).alias("ts_date"),
        time_text(F.col("event_ts")).alias("ts_time"),
        "room",
    )
    path = os.path.join(run_folder(spark, "history-csv"), "history")
    out.write.mode("overwrite").partitionBy("tenant").option("header", True).option("escape", '"').csv(path)
    back = (
        spark.read.option("header", True)
        .option("escape", '"')
        .schema("part_id string, ts_date string, ts_time string, room string, tenant string")
        .csv(path)
    )
    return back.select("tenant", F.col("part_id").cast("long").alias("part_id"), "ts_date", "ts_time", "room")


def store_path(root: str) -> str:
    return os.path.join(root, "stores")


def read_batch_store(spark: SparkSession, root: str) -> DataFrame:
    return stores.read_store(spark, store_path(root))


