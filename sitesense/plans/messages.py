"""Named message-level queries: routing, checks, decoding, codecs, topics and audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesense.config import run_folder
from sitesense.functions.time import date_text, parse_event_time as event_time, time_text
from sitesense.operators import messages as M
from sitesense.operators import validate as V
from sitesense.operators.joins import lookup_join
from sitesense.plans.inputs import Inputs
from sitesense.sources import stores, topics
from sitesense.sources.offset_log import OffsetLog

# End of the trailing window served by ``sliding_window``.
SLIDING_WINDOW_END = "2026-02-20 12:00:00"
# Folders that the per-person topics of a tenant share.
KEYED_BUCKETS = 16
# Tasks that ``repartition_stream`` deals the stream to.
STREAM_PARTS = 5
# Folders that copies of topics are spread over.
COPY_BUCKETS = 64
# Turns in which a subscribed topic comes.
SUBSCRIBED_PARTS = 2


def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of registered topics with the owning tenant."""
    inp = Inputs(spark, data_dir)
    routed = inp.routed("topic", "partition", "offset", "timestamp")
    return M.distinct_messages(routed).select("topic", "partition", "offset", "ingest_ts", "tenant")


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages whose value is one non-empty, well-formed JSON object."""
    return M.drop_malformed(Inputs(spark, data_dir).messages("topic", "partition", "offset", "timestamp", "value"))


def malformed_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages dropped as malformed, per topic."""
    return M.malformed_per_topic(Inputs(spark, data_dir).messages("topic", "partition", "offset", "value"))


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that each tenant's sensors send, with JSON types and frequency, to notice changed payloads."""
    inp = Inputs(spark, data_dir)
    return M.payload_schema_profile(inp.messages("topic", "partition", "offset", "timestamp", "value"), inp.sensors)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed room or position records of well-formed tenant messages, not validated."""
    return Inputs(spark, data_dir).decoded()


def project_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person, time, date and raw room of decoded events."""
    return Inputs(spark, data_dir).decoded().select("topic", "partition", "offset", "part_id", "ts_time", "ts_date", "room")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time rebuilt from the two wire fields of each decoded event, null when invalid."""
    d = Inputs(spark, data_dir).decoded()
    return d.select("topic", "partition", "offset", event_time(F.col("ts_date"), F.col("ts_time")).alias("event_ts"))


def tenant_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw room spelling of a tenant's sensors mapped to the canonical room (or null)."""
    inp = Inputs(spark, data_dir)
    return V.tenant_transform(inp.decoded(), inp.lookup).select("tenant", "raw_room", "room")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tenant message with its validation outcome."""
    return Inputs(spark, data_dir).validated()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected tenant messages with raw value and reason, written to a quarantine table and read back."""
    inp = Inputs(spark, data_dir)
    rejected = inp.validated(keep_value=True).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "tenant", "ingest_ts", "reason", "value", F.to_date("ingest_ts").alias("ingest_date")
    )
    path = os.path.join(run_folder(spark, "quarantine"), "quarantine")
    stores.append_new(rejected, path, M.MESSAGE_KEY, ["ingest_date"])
    return stores.read_store(spark, path).select("topic", "partition", "offset", "tenant", "ingest_ts", "reason", "value")


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's event time split back into the yyyyMMdd and HH:mm:ss wire fields."""
    r = Inputs(spark, data_dir).readings()
    return r.select("topic", "partition", "offset", date_text(F.col("event_ts")).alias("ts_date"), time_text(F.col("event_ts")).alias("ts_time"))


def _encoded(r: DataFrame) -> F.Column:
    return F.to_json(
        F.struct(
            F.col("part_id").alias("part_id"),
            date_text(F.col("event_ts")).alias("ts_date"),
            time_text(F.col("event_ts")).alias("ts_time"),
            F.col("room").alias("room"),
            F.when(F.col("room").isNull(), F.col("x")).alias("X"),
            F.when(F.col("room").isNull(), F.col("y")).alias("Y"),
            F.when(F.col("room").isNull(), F.col("z")).alias("Z"),
        )
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading back in the sensors' JSON wire format (absent members omitted)."""
    r = Inputs(spark, data_dir).readings()
    return r.select("topic", "partition", "offset", _encoded(r).alias("value"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading to its tenant's clean topic without a key; read the topics back."""
    r = Inputs(spark, data_dir).readings()
    msgs = topics.as_messages(r, F.concat(F.lit("clean_"), F.col("tenant")), _encoded(r))
    path = os.path.join(run_folder(spark, "clean-topics"), "topics")
    topics.publish(msgs, path)
    back = topics.read_topic(spark, path)
    return back.select("topic", "key", back["value"].cast("string").alias("value"))


def _publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each reading on its person's topic, keyed by the person, and read the topics back.

    People are many, so their topics share a folder for each tenant and bucket of people.
    """
    r = Inputs(spark, data_dir).readings()
    msgs = r.select(
        F.concat(F.col("tenant"), F.lit("."), F.col("part_id").cast("string")).alias("out_topic"),
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("part_id").cast("string").cast("binary").alias("key"),
        _encoded(r).cast("binary").alias("value"),
        "tenant",
        F.pmod(F.xxhash64("part_id"), F.lit(KEYED_BUCKETS)).alias("bucket"),
    )
    path = os.path.join(run_folder(spark, "keyed-split"), "topics")
    stores.by_partition(msgs, ["tenant", "bucket"]).write.mode("append").partitionBy("tenant", "bucket").parquet(path)
    return spark.read.parquet(path)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading published to its person's own topic, keyed by the person id; read back."""
    back = _publish_keyed(spark, data_dir)
    return back.select("src_topic", "src_partition", "src_offset", "out_topic", F.col("key").cast("string").alias("key"))


def keyed_split_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of the per-person topics with their values parsed, to check keys and contents."""
    back = _publish_keyed(spark, data_dir)
    members = "part_id long, ts_date string, ts_time string, room string, X int, Y int, Z int"
    value = F.from_json(back["value"].cast("string"), members).alias("v")
    read = back.select(F.col("out_topic").alias("topic"), F.col("key").cast("string").alias("key"), value)
    return read.select("topic", "key", "v.part_id", "v.ts_date", "v.ts_time", "v.room", F.col("v.X").alias("x"), F.col("v.Y").alias("y"), F.col("v.Z").alias("z"))


def repartition_stream(spark: SparkSession, data_dir: str, parts: int = STREAM_PARTS) -> DataFrame:
    """The tenants' messages dealt evenly to ``parts`` tasks, with the part that handled each.

    Messages are dealt by identity, so a busy sensor's messages go to all parts.
    """
    inp = Inputs(spark, data_dir)
    source = topics.subscribe_table(spark, data_dir, "messages")
    root = run_folder(spark, "repartition")
    out = os.path.join(root, "handled")

    def batch(df: DataFrame, _id: int) -> None:
        routed = M.distinct_messages(M.topic_route(df, inp.sensors).select(*M.MESSAGE_KEY, "tenant"))
        # Each task writes its part as it comes: folders by tenant would make it sort the part first.
        M.deal(stores.not_stored(routed, out, M.MESSAGE_KEY, []), parts).write.mode("append").parquet(out)

    query = source.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(batch)
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema("topic string, partition int, offset long, part int, tenant string").parquet(out).select(*M.MESSAGE_KEY, "tenant", "part")


def unknown_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic on topics no tenant owns."""
    inp = Inputs(spark, data_dir)
    return M.unknown_topic_report(inp.messages("topic", "partition", "offset", "timestamp", "value"), inp.sensors)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivery per topic partition."""
    return M.duplicate_delivery_audit(Inputs(spark, data_dir).messages("topic", "partition", "offset"))


def stream_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` readings of each tenant in arrival order (a top-n report)."""
    r = Inputs(spark, data_dir).readings()
    w = Window.partitionBy("tenant").orderBy("ingest_ts", "topic", "partition", "offset")
    ranked = r.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "tenant", F.col("rank").cast("int").alias("rank"), "topic", "partition", "offset", "ingest_ts", "part_id", "event_ts", "room"
    )


def sliding_window(spark: SparkSession, data_dir: str, end: str = SLIDING_WINDOW_END) -> DataFrame:
    """Readings each tenant received in its trailing window ending at ``end``."""
    inp = Inputs(spark, data_dir)
    r = inp.readings().join(F.broadcast(inp.tenants.select("tenant", "window_hours")), ["tenant"])
    t = F.to_timestamp(F.lit(end))
    start = t - F.make_interval(hours=F.col("window_hours"))
    inside = r.filter((F.col("ingest_ts") > start) & (F.col("ingest_ts") <= t))
    return inside.select("tenant", "topic", "partition", "offset", "ingest_ts", "part_id", "event_ts", "room")


def busiest_topic(inp: Inputs) -> str:
    """The topic with the most messages (a single value derived from the data)."""
    row = inp.messages("topic").groupBy("topic").count().orderBy(F.desc("count"), "topic").first()
    return row["topic"]


def topic_subscribe(spark: SparkSession, data_dir: str, topic: str | None = None, parts: int = SUBSCRIBED_PARTS) -> DataFrame:
    """Stream one topic (default: the busiest) by its offsets into a copy, once per message, and read it back.

    The topic's messages come in ``parts`` turns; the subscriber stops after each and
    goes on at the offsets it stored.
    """
    inp = Inputs(spark, data_dir)
    spark.dataSource.register(OffsetLog)
    root = run_folder(spark, "subscribe")
    log = os.path.join(root, "log")
    own = inp.messages().filter(F.col("topic") == (topic or busiest_topic(inp)))
    for _ in topics.publish_in_order(own, log, parts, partition_by=("partition",)):
        copy = _run_copy(spark, topics.subscribe(spark, log, fmt=OffsetLog.name()), root)
    return copy


def multi_topic_stream(spark: SparkSession, data_dir: str, tenants: list[str] | None = None) -> DataFrame:
    """Merge each tenant's sensor topics into one stream (default: every tenant)."""
    inp = Inputs(spark, data_dir)
    owners = M.topic_owners(inp.sensors)
    if tenants is not None:
        owners = owners.filter(F.col("tenant").isin(tenants))
    src = topics.subscribe_table(spark, data_dir, "messages")
    src = lookup_join(src, owners.select("topic"), ["topic"], "left_semi")
    return _run_copy(spark, src, run_folder(spark, "multi-topic"))


def _run_copy(spark: SparkSession, src: DataFrame, root: str) -> DataFrame:
    """Copy what a stream brings, each message once, and read the copy; runs with one ``root`` go on where the last one ended."""
    out = os.path.join(root, "copy")
    # However many topics there are, a micro-batch touches a few of a fixed number of folders.
    bucket = F.pmod(F.crc32("topic"), F.lit(COPY_BUCKETS)).cast("int")
    q = (
        src.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
        .foreachBatch(lambda df, _id: stores.append_new(df.withColumn("bucket", bucket), out, M.MESSAGE_KEY, ["bucket"]))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return topics.read_topic(spark, out)
