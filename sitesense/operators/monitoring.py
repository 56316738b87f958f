"""Ingest monitoring: per-period reports, load advice, delays, losses and sensor health.

Reports follow the tenant's settings in ``tenants`` (report period, thresholds).
A report period is an epoch-aligned tumbling interval of broker time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesense.functions.time import seconds_between
from sitesense.operators.joins import lookup_join

STORE_KEY = ["store", "topic", "partition", "offset"]


def period_start(ts: F.Column, period_s: F.Column) -> F.Column:
    """Start of the epoch-aligned period of ``period_s`` seconds holding ``ts``."""
    micros = period_s.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("long") * micros)


def with_tenant_settings(df: DataFrame, tenants: DataFrame, *columns: str) -> DataFrame:
    """Attach tenant settings (a fixed, small table, so it is broadcast)."""
    return df.join(F.broadcast(tenants.select("tenant", *columns)), ["tenant"])


def ingest_periods(validated: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per tenant and report period: messages, field count, bytes and the tenant's settings.

    ``validated`` holds one row per distinct message on a tenant topic with
    ``n_fields`` (members + 1 when well-formed, else 0) and ``n_bytes``.
    """
    df = with_tenant_settings(validated, tenants, "report_period_s", "scale_out_below", "scale_in_at")
    df = df.withColumn("period_start", period_start(F.col("ingest_ts"), F.col("report_period_s")))
    return df.groupBy("tenant", "period_start", "report_period_s", "scale_out_below", "scale_in_at").agg(
        F.count("*").alias("messages"),
        F.sum("n_fields").cast("long").alias("period_fields"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("period_bytes"),
    )


def ingest_message_count(periods: DataFrame) -> DataFrame:
    return periods.select("tenant", "period_start", "messages")


def ingest_total_size(periods: DataFrame) -> DataFrame:
    """Running ``total_size`` (never reset) next to each period's own fields and bytes.

    The window holds one row per period of a tenant, so its size follows the
    time span covered, not the message volume.
    """
    w = Window.partitionBy("tenant").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select(
        "tenant", "period_start", "period_fields", F.sum("period_fields").over(w).cast("long").alias("total_size"), "period_bytes"
    )


def _avg_time(periods: DataFrame) -> list:
    p = F.col("report_period_s").cast("double")
    return [
        (p / F.col("messages")).alias("average_ingestion_time"),
        (F.col("messages") / p).alias("rate"),
    ]


def ingest_avg_time(periods: DataFrame) -> DataFrame:
    """Mean gap between arrivals (period / count) and the message rate per period."""
    return periods.select("tenant", "period_start", *_avg_time(periods))


def advice(messages: F.Column, scale_out_below: F.Column, scale_in_at: F.Column) -> F.Column:
    """Load advice: few messages ask for more consumers, many for fewer."""
    return (
        F.when(messages < scale_out_below, "scale_out").when(messages >= scale_in_at, "scale_in").otherwise("hold")
    )


def load_advice(periods: DataFrame) -> DataFrame:
    return periods.select(
        "tenant", "period_start", "messages", advice(F.col("messages"), F.col("scale_out_below"), F.col("scale_in_at")).alias("advice")
    )


def ingest_report(periods: DataFrame) -> DataFrame:
    """One row per tenant and period: volume, fields, bytes, mean gap, rate and advice."""
    w = Window.partitionBy("tenant").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select(
        "tenant",
        "period_start",
        "messages",
        F.sum("period_fields").over(w).cast("long").alias("total_size"),
        "period_bytes",
        *_avg_time(periods),
        advice(F.col("messages"), F.col("scale_out_below"), F.col("scale_in_at")).alias("advice"),
    )


def report_messages(reports: DataFrame, topic: str = "REPORT") -> DataFrame:
    """Reports as JSON messages whose members all hold strings."""
    value = F.to_json(
        F.struct(
            F.col("tenant").alias("tenant"),
            F.date_format("period_start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("period_start"),
            F.col("messages").cast("string").alias("messages"),
            F.col("total_size").cast("string").alias("total_size"),
            F.col("average_ingestion_time").cast("string").alias("average_ingestion_time"),
        )
    )
    return reports.select(F.lit(topic).alias("topic"), "tenant", "period_start", value.alias("value"))


def delays(readings: DataFrame) -> DataFrame:
    """Readings with ``delay``: seconds from event time to broker time (microsecond precision)."""
    return readings.withColumn("delay", seconds_between(F.col("event_ts"), F.col("ingest_ts")))


def event_latency(readings: DataFrame) -> DataFrame:
    d = delays(readings)
    return d.groupBy("tenant", "topic").agg(
        F.count("*").alias("n"),
        F.min("delay").alias("min_s"),
        F.avg("delay").alias("mean_s"),
        F.max("delay").alias("max_s"),
    )


def latency_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 delay per tenant and ingestion day (rank error about n / accuracy)."""
    d = delays(readings)
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return d.groupBy("tenant", F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("n"), q.alias("q")
    ).select("tenant", "ingest_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def late_event_audit(readings: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    d = delays(readings)
    return d.groupBy("tenant", F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("delay") > late_after_s).alias("late"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.max("delay").alias("max_delay_s"),
    )


def sensor_health(validated: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per registered sensor: messages, readings, rejects, first and last heard, reject share."""
    per_topic = validated.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("readings"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )
    out = sensors.select("topic", "tenant", "part_id").join(per_topic, ["topic"], "left")
    return out.select(
        "topic",
        "tenant",
        "part_id",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "first_seen",
        "last_seen",
        (F.col("rejected") / F.col("messages")).alias("rejected_share"),
    )


def tenant_daily_summary(validated: DataFrame) -> DataFrame:
    """Per tenant and ingestion day: messages, readings, rejects, people, rooms used and bytes."""
    ok = F.col("reason").isNull()
    return validated.groupBy("tenant", F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("messages"),
        F.count_if(ok).alias("readings"),
        F.count_if(~ok).alias("rejected"),
        F.count_distinct(F.when(ok, F.col("part_id"))).alias("people"),
        F.count_distinct(F.when(ok, F.col("room"))).alias("rooms_used"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def record_reconciliation(
    validated: DataFrame, receipts: DataFrame, owners: DataFrame, store_prefix: str = "stream_"
) -> DataFrame:
    """Per registered topic: well-formed messages received, written, missed, extra copies, stray receipts.

    Receipts are first reduced to one row per stored message with a copy count,
    so the full outer join with the messages is one-to-one on the identity.
    ``owners`` maps each registered topic to its tenant.
    """
    msgs = validated.select(
        F.concat(F.lit(store_prefix), F.col("tenant")).alias("store"),
        "topic",
        "partition",
        "offset",
        F.coalesce(F.col("reason") != "malformed", F.lit(True)).alias("ok"),
        F.lit(1).alias("is_msg"),
    )
    per_msg = receipts.groupBy(*STORE_KEY).agg(F.count("*").alias("copies"))
    j = msgs.join(per_msg, STORE_KEY, "full_outer")
    j = lookup_join(j, owners, ["topic"])
    rec = F.coalesce(F.col("ok"), F.lit(False))
    got = F.col("copies").isNotNull()
    out = j.groupBy("tenant", "topic").agg(
        F.count("is_msg").alias("_n"),
        F.count_if(rec).alias("received"),
        F.count_if(rec & got).alias("written"),
        F.count_if(rec & ~got).alias("missed"),
        F.coalesce(F.sum(F.when(rec & got, F.col("copies") - 1)), F.lit(0)).cast("long").alias("extra_copies"),
        F.coalesce(F.sum(F.when(~rec & got, F.col("copies"))), F.lit(0)).cast("long").alias("stray"),
    )
    return out.filter(F.col("_n") > 0).drop("_n")


def store_compaction(receipts: DataFrame) -> DataFrame:
    """One entry per stored message: copies, first and last write, first writer."""
    return receipts.groupBy(*STORE_KEY).agg(
        F.count("*").alias("copies"),
        F.min("stored_at").alias("first_stored_at"),
        F.max("stored_at").alias("last_stored_at"),
        F.min(F.struct("stored_at", "consumer")).alias("_f"),
    ).select(*STORE_KEY, "copies", "first_stored_at", "last_stored_at", F.col("_f.consumer").alias("first_consumer"))
