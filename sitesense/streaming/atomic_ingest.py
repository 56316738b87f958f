"""Ingest whose stores, quarantine and reports change together, even after a crash between writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.config import STREAM_STORE_PREFIX
from sitesense.operators.messages import MESSAGE_KEY
from sitesense.operators.monitoring import ingest_periods
from sitesense.operators.validate import require_fields
from sitesense.sources.commits import CommittedTables
from sitesense.streaming.ingest import STORE_COLUMNS

STORES, QUARANTINE, REPORTS, PROGRESS = "stores", "quarantine", "reports", "progress"
SCHEMAS = {
    STORES: "tenant string, topic string, partition int, offset long, ingest_ts timestamp, part_id long, event_ts timestamp, "
    "room string, x int, y int, z int, store string, event_date date",
    QUARANTINE: "tenant string, topic string, partition int, offset long, ingest_ts timestamp, reason string, value binary",
    REPORTS: "tenant string, period_start timestamp, messages long, period_fields long, period_bytes long",
    PROGRESS: "topic string, partition int, offset long",
}


def not_ingested(messages: DataFrame, tables: CommittedTables) -> DataFrame:
    """Messages after the last offset that a finished batch took from their partition."""
    done = tables.read(PROGRESS, SCHEMAS[PROGRESS]).groupBy("topic", "partition").agg(F.max("offset").alias("done"))
    return messages.join(done, ["topic", "partition"], "left").filter("done is null or offset > done").drop("done")


def ingest_together(
    messages: DataFrame,
    sensors: DataFrame,
    lookup: DataFrame,
    tenants: DataFrame,
    tables: CommittedTables,
    batch: int,
    after_stores: Callable[[], None] = lambda: None,
) -> None:
    """Write one batch of messages to all tables, seen by readers only when the last write is complete.

    A report period that two batches share has a row from each, to be added up.
    ``after_stores`` is called between the writes, for drills.
    """
    checked = require_fields(not_ingested(messages, tables), sensors, lookup, keep_value=True, extra=("n_bytes", "n_fields")).persist()
    try:
        attempt = tables.begin()
        good = checked.filter("reason is null").withColumns(
            {"store": F.concat(F.lit(STREAM_STORE_PREFIX), F.col("tenant")), "event_date": F.to_date("event_ts")}
        )
        attempt.write(STORES, good.select(*STORE_COLUMNS), ("store", "event_date"))
        after_stores()
        attempt.write(QUARANTINE, checked.filter("reason is not null").select("tenant", *MESSAGE_KEY, "ingest_ts", "reason", "value"))
        attempt.write(REPORTS, ingest_periods(checked, tenants).select("tenant", "period_start", "messages", "period_fields", "period_bytes"))
        attempt.write(PROGRESS, checked.groupBy("topic", "partition").agg(F.max("offset").alias("offset")))
        attempt.commit(batch)
    finally:
        checked.unpersist()
