"""Streaming ingest: raw and validated tenant stores, quarantine and the report ledger.

Each micro-batch is validated with the same operators as batch runs and
written with ``append_new``: rows whose message identity is already stored
are skipped, so re-delivered copies and replayed micro-batches store nothing
twice, and the final stores do not depend on micro-batch boundaries. Late
events are kept however late they are; event time never drops a row.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitesense.config import STREAM_STORE_PREFIX
from sitesense.operators.messages import MESSAGE_KEY, decode_events, topic_route
from sitesense.operators.tenant_code import run_tenant_code
from sitesense.operators.validate import readings, require_fields
from sitesense.sources.stores import append_new, overwrite_partitions, touched_values
from sitesense.sources.tables import spread

STORE_COLUMNS = [
    "store", "tenant", "event_date", "topic", "partition", "offset", "ingest_ts",
    "part_id", "event_ts", "room", "x", "y", "z",
]
RAW_COLUMNS = [
    "tenant", "topic", "partition", "offset", "ingest_ts", "ingest_date",
    "part_id", "ts_date", "ts_time", "room", "x", "y", "z",
]


@dataclass
class IngestPaths:
    """Where one stream-ingest deployment keeps its data."""

    root: str

    @property
    def store(self) -> str:
        return os.path.join(self.root, "stores")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    @property
    def raw(self) -> str:
        return os.path.join(self.root, "raw")

    @property
    def reports(self) -> str:
        return os.path.join(self.root, "reports")

    @property
    def report_days(self) -> str:
        return os.path.join(self.root, "report_days")

    @property
    def coded(self) -> str:
        return os.path.join(self.root, "coded_stores")

    @property
    def failed_code(self) -> str:
        return os.path.join(self.root, "failed_code")

    @property
    def topics(self) -> str:
        return os.path.join(self.root, "topics")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def update_reports(batch_ledger: DataFrame, tenants: DataFrame, paths: IngestPaths, batch_id: int) -> None:
    """Recount the report periods a micro-batch touched and publish them with their advice.

    Only ledger partitions of the touched ingestion days are read; each touched
    period is recounted from the ledger (so a replayed batch gives the same
    rows) and replaces its previous version in the report table, whose rows
    carry the load advice (``read_advice``). Updated reports are also published
    on the REPORT topic.
    """
    from sitesense.operators.monitoring import advice, ingest_periods, period_start, report_messages
    from sitesense.sources import topics
    from sitesense.streaming.analytics import merge_keyed

    spark = batch_ledger.sparkSession
    keyed = batch_ledger.join(F.broadcast(tenants.select("tenant", "report_period_s")), ["tenant"])
    start = period_start(F.col("ingest_ts"), F.col("report_period_s"))
    touched = keyed.select("tenant", "report_period_s", start.alias("period_start")).distinct().checkpoint()
    # A period may begin or end on another day than the batch's own messages.
    end = F.col("period_start") + F.make_interval(secs=F.col("report_period_s") - 1)
    spans = touched.select(F.explode(F.sequence(F.to_date("period_start"), F.to_date(end))).alias("day"))
    days = [r["day"] for r in spans.distinct().collect()]
    ledger = spark.read.parquet(paths.ledger).filter(F.col("ingest_date").isin(days))
    periods = ingest_periods(ledger, tenants).join(touched.drop("report_period_s"), ["tenant", "period_start"], "left_semi")
    periods = periods.withColumn("advice", advice(F.col("messages"), F.col("scale_out_below"), F.col("scale_in_at")))
    periods = periods.withColumn("average_ingestion_time", F.col("report_period_s") / F.col("messages"))
    periods = periods.withColumn("report_date", F.to_date("period_start")).checkpoint(eager=True)
    merge_keyed(spark, periods, paths.reports, ["tenant", "period_start"], ["report_date"])
    dates = touched_values(periods, "report_date")
    whole_days = spark.read.parquet(paths.reports).filter(F.col("report_date").isin(dates))
    overwrite_partitions(whole_days.groupBy("tenant", "report_date").agg(F.sum("period_fields").alias("day_fields")), paths.report_days, ["report_date"])
    reports = read_reports(spark, paths, dates).join(touched.drop("report_period_s"), ["tenant", "period_start"], "left_semi")
    messages = report_messages(reports)
    published = topics.as_messages(messages, F.col("topic"), F.col("value")).withColumn("offset", F.lit(batch_id).cast("long"))
    # A batch that runs again replaces what it published.
    published.write.mode("overwrite").parquet(os.path.join(paths.topics, f"batch={batch_id}"))


def read_reports(spark, paths: IngestPaths, dates: list | None = None) -> DataFrame:
    """The report table, or that of some dates, with each tenant's running total_size.

    Earlier dates count through one total for each tenant and date.
    """
    df = spark.read.parquet(paths.reports)
    if dates is not None:
        df = df.filter(F.col("report_date").isin(dates))
    earlier = Window.partitionBy("tenant").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = spark.read.parquet(paths.report_days).select("tenant", "report_date", F.coalesce(F.sum("day_fields").over(earlier), F.lit(0)).alias("carried"))
    day = Window.partitionBy("tenant", "report_date").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return df.join(carried, ["tenant", "report_date"]).select(
        "tenant", "period_start", "messages", (F.col("carried") + F.sum("period_fields").over(day)).cast("long").alias("total_size"),
        "period_bytes", "average_ingestion_time", (F.col("messages") / F.col("report_period_s")).alias("rate"), "advice",
    )


def read_advice(spark, paths: IngestPaths) -> DataFrame:
    """Load advice rows: one per tenant and report period."""
    return spark.read.parquet(paths.reports).select("tenant", "period_start", "messages", "advice")


def ingest_batch(
    batch: DataFrame, sensors: DataFrame, lookup: DataFrame, paths: IngestPaths,
    tenants: DataFrame | None = None, batch_id: int = 0,
) -> None:
    """Validate one micro-batch and write the store, the quarantine and the report ledger."""
    v = require_fields(spread(batch), sensors, lookup, keep_value=True, extra=("n_bytes", "n_fields")).persist()
    try:
        good = v.filter(F.col("reason").isNull()).select(
            F.concat(F.lit(STREAM_STORE_PREFIX), F.col("tenant")).alias("store"),
            F.to_date("event_ts").alias("event_date"),
            *[c for c in STORE_COLUMNS if c not in ("store", "event_date")],
        )
        append_new(good, paths.store, MESSAGE_KEY, ["store", "event_date"], distinct=True)
        bad = v.filter(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "tenant", "ingest_ts", "reason", "value",
            F.to_date("ingest_ts").alias("ingest_date"),
        )
        append_new(bad, paths.quarantine, MESSAGE_KEY, ["ingest_date"], distinct=True)
        ledger = v.select(
            "tenant", "topic", "partition", "offset", "ingest_ts", "reason", "n_fields", "n_bytes",
            F.to_date("ingest_ts").alias("ingest_date"),
        )
        append_new(ledger, paths.ledger, MESSAGE_KEY, ["ingest_date"], distinct=True)
        if tenants is not None:
            update_reports(ledger, tenants, paths, batch_id)
    finally:
        v.unpersist()


def start_stream_ingest(
    messages: DataFrame,
    sensors: DataFrame,
    lookup: DataFrame,
    paths: IngestPaths,
    *,
    tenants: DataFrame | None = None,
    available_now: bool = True,
    processing_time: str = "6 seconds",
) -> StreamingQuery:
    """Start the checkpointed ingest query over a stream of messages."""
    writer = (
        messages.writeStream.option("checkpointLocation", paths.checkpoint("ingest"))
        .foreachBatch(lambda df, bid: ingest_batch(df, sensors, lookup, paths, tenants, bid))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def raw_batch(batch: DataFrame, sensors: DataFrame, path: str) -> None:
    """Decode one micro-batch of messages into the raw (unvalidated) store."""
    routed = topic_route(spread(batch), sensors)
    rows = decode_events(routed, extra=("ingest_ts",)).withColumn("ingest_date", F.to_date("ingest_ts"))
    append_new(rows.select(*RAW_COLUMNS), path, MESSAGE_KEY, ["ingest_date"], distinct=True)


def start_stream_append(messages: DataFrame, sensors: DataFrame, paths: IngestPaths) -> StreamingQuery:
    return (
        messages.writeStream.option("checkpointLocation", paths.checkpoint("raw"))
        .foreachBatch(lambda df, _id: raw_batch(df, sensors, paths.raw))
        .trigger(availableNow=True)
        .start()
    )


def coded_batch(batch: DataFrame, sensors: DataFrame, lookup: DataFrame, codes: dict[str, str], paths: IngestPaths) -> None:
    """Run each tenant's own code on a micro-batch's readings, and store them with its results.

    Readings on which the code failed go to a quarantine with the error instead.
    """
    coded = run_tenant_code(readings(require_fields(spread(batch), sensors, lookup)), codes)
    coded = coded.withColumns({"store": F.concat(F.lit(STREAM_STORE_PREFIX), F.col("tenant")), "event_date": F.to_date("event_ts")}).persist()
    try:
        failed = F.col("code_error").isNotNull()
        append_new(coded.filter(~failed).select(*STORE_COLUMNS, "detail"), paths.coded, MESSAGE_KEY, ["store", "event_date"], distinct=True)
        append_new(coded.filter(failed).drop("detail"), paths.failed_code, MESSAGE_KEY, ["store", "event_date"], distinct=True)
    finally:
        coded.unpersist()


def start_coded_ingest(messages: DataFrame, sensors: DataFrame, lookup: DataFrame, codes: dict[str, str], paths: IngestPaths) -> StreamingQuery:
    """Start the checkpointed ingest that runs tenants' code between the stream and their stores."""
    return (
        messages.writeStream.option("checkpointLocation", paths.checkpoint("coded"))
        .foreachBatch(lambda df, _id: coded_batch(df, sensors, lookup, codes, paths))
        .trigger(availableNow=True)
        .start()
    )
