"""Named monitoring queries: ingest reports, advice, delays, losses and sensor health."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.config import STREAM_STORE_PREFIX, run_folder
from sitesense.operators import latency_summaries as summaries
from sitesense.operators import monitoring as Mo
from sitesense.operators import sequences as S
from sitesense.operators.messages import MESSAGE_KEY, decode_events, topic_owners
from sitesense.operators.panes import count_panes, peaks_per_day
from sitesense.operators.validate import readings, require_fields
from sitesense.plans.inputs import Inputs
from sitesense.sources import stores, topics

# Gap and as-of time of the silence report.
SILENCE_GAP_SECONDS = 24 * 3600
SILENCE_AS_OF = "2026-03-02 00:00:00"
# Pace at which trailing windows are refreshed.
PANE_SECONDS = 6


def _periods(inp: Inputs) -> DataFrame:
    return Mo.ingest_periods(inp.validated(extra=("n_bytes", "n_fields")), inp.tenants)


def ingest_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.ingest_message_count(_periods(Inputs(spark, data_dir)))


def ingest_total_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.ingest_total_size(_periods(Inputs(spark, data_dir)))


def ingest_avg_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.ingest_avg_time(_periods(Inputs(spark, data_dir)))


def load_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.load_advice(_periods(Inputs(spark, data_dir)))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period ingest report, written to a report table and read back."""
    report = Mo.ingest_report(_periods(Inputs(spark, data_dir)))
    path = os.path.join(run_folder(spark, "ingest-report"), "reports")
    report.write.mode("overwrite").partitionBy("tenant").parquet(path)
    return spark.read.parquet(path).select(
        "tenant", "period_start", "messages", "total_size", "period_bytes", "average_ingestion_time", "rate", "advice"
    )


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ingest report on the REPORT topic and to a JSON file; read the topic back."""
    msgs = Mo.report_messages(Mo.ingest_report(_periods(Inputs(spark, data_dir))))
    root = run_folder(spark, "report-publish")
    msgs.select("value").write.mode("overwrite").text(os.path.join(root, "reports-file"))
    topics.publish(topics.as_messages(msgs, F.col("topic"), F.col("value")), os.path.join(root, "topics"))
    back = topics.read_topic(spark, os.path.join(root, "topics"), ["REPORT"])
    parsed = back.select(
        "topic",
        back["value"].cast("string").alias("value"),
        F.get_json_object(back["value"].cast("string"), "$.tenant").alias("tenant"),
        F.to_timestamp(F.get_json_object(back["value"].cast("string"), "$.period_start"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("period_start"),
    )
    return parsed.select("topic", "tenant", "period_start", "value")


def event_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.event_latency(Inputs(spark, data_dir).readings())


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.latency_quantiles(Inputs(spark, data_dir).readings())


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.late_event_audit(Inputs(spark, data_dir).readings())


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Mo.sensor_health(inp.validated(), inp.sensors)


def sensor_silence(
    spark: SparkSession, data_dir: str, gap_seconds: int = SILENCE_GAP_SECONDS, as_of: str = SILENCE_AS_OF
) -> DataFrame:
    return S.sensor_silence(Inputs(spark, data_dir).readings(), gap_seconds, as_of)


def tenant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mo.tenant_daily_summary(Inputs(spark, data_dir).validated(extra=("n_bytes",)))


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return Mo.record_reconciliation(inp.validated(), inp.store_receipts, topic_owners(inp.sensors))


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the store write log to one entry per message; the compacted log is written and read back."""
    compacted = Mo.store_compaction(Inputs(spark, data_dir).store_receipts)
    path = os.path.join(run_folder(spark, "store-compaction"), "receipts")
    compacted.write.mode("overwrite").partitionBy("store").parquet(path)
    return spark.read.parquet(path).select(
        "store", "topic", "partition", "offset", "copies", "first_stored_at", "last_stored_at", "first_consumer"
    )


def arrival_closed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reports closed by arrivals: a period ends when a message comes a full period after its start."""
    from sitesense.operators.arrival_reports import arrival_closed_reports

    inp = Inputs(spark, data_dir)
    msgs = inp.validated(extra=("n_fields",)).select("tenant", "topic", "partition", "offset", "ingest_ts", "n_fields")
    return arrival_closed_reports(msgs, inp.tenants)


def lost_message_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that the stream stores lost once more, and return them.

    Each message written gets a receipt. A second pass runs over the old and the new
    receipts and must find nothing left.
    """
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "recovery")
    store, written = os.path.join(root, "stores"), os.path.join(root, "receipts")
    received = inp.routed("topic", "partition", "offset", "timestamp", "value").withColumn("store", F.concat(F.lit(STREAM_STORE_PREFIX), F.col("tenant")))
    columns = ["store", "tenant", "topic", "partition", "offset", "ingest_ts", "part_id", "ts_date", "ts_time", "room", "x", "y", "z"]
    receipts = inp.store_receipts.select(*Mo.STORE_KEY)
    for number in range(2):
        # Only what no receipt names is decoded.
        lost = decode_events(received.join(receipts, Mo.STORE_KEY, "left_anti"), extra=("ingest_ts", "store")).select(*columns)
        stores.append_new(lost, store, MESSAGE_KEY, ["store"], distinct=True)
        kept = spark.read.schema(lost.schema).parquet(store)
        if number == 0:
            found = kept.count()
            kept.select(*Mo.STORE_KEY).write.parquet(written)
            receipts = receipts.unionByName(spark.read.schema("store string, topic string, partition int, offset long").parquet(written))
    if kept.count() != found:
        raise RuntimeError("messages were still missing after they had been written again")
    return kept.select(*columns)


def latency_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Delay quantiles over the last ``days`` days of each day, from stored daily summaries.

    The summaries of all days but the last are written first; the last day is then
    added from its own messages alone.
    """
    inp = Inputs(spark, data_dir)
    path = os.path.join(run_folder(spark, "latency"), "days")
    columns = ("topic", "partition", "offset", "timestamp", "value")
    last = inp.messages("timestamp").agg(F.date_trunc("day", F.max("timestamp")).alias("day")).first()["day"]
    for part in (F.col("timestamp") < last, F.col("timestamp") >= last) if last else ():
        checked = require_fields(inp.messages(*columns).filter(part), inp.sensors, inp.lookup)
        summaries.store_days(readings(checked), path)
    if not stores.exists(spark, path):
        return summaries.latency_over(spark.createDataFrame([], summaries.SUMMARY_SCHEMA), days)
    return summaries.latency_over(summaries.read_summaries(spark, path), days)


def window_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each tenant's trailing window gets on each day, refreshed every six seconds."""
    inp = Inputs(spark, data_dir)
    panes = count_panes(inp.readings(), PANE_SECONDS).checkpoint()
    return peaks_per_day(panes, inp.tenants, PANE_SECONDS)
