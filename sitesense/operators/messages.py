"""Broker-log operators: routing, well-formedness, decoding and log audits.

A message's identity is ``(topic, partition, offset)``. Re-delivered copies are
identical in every column, so any one copy stands for the message. Operators
project and decode first and de-duplicate on the identity last, so the
de-duplicating shuffle carries a few narrow columns instead of raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesense.functions import json as J
from sitesense.operators.joins import lookup_join

MESSAGE_KEY = ["topic", "partition", "offset"]
# Payload members that readings are made of.
MEMBERS = ("part_id", "ts_date", "ts_time", "room", "X", "Y", "Z")


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message identity (copies are identical, so any one is kept).

    Rows are dealt by identity before copies are looked for: few messages come twice, and
    a search before the shuffle would make every reading task sort all its rows.

    Streams are de-duplicated once at their source, within a re-delivery
    horizon, so no unbounded state is kept here for them.
    """
    if df.isStreaming:
        return df
    # Offsets tell most messages apart, so they are compared first.
    return df.repartition(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY[::-1])


def deal(distinct: DataFrame, parts: int) -> DataFrame:
    """Distinct messages dealt evenly to ``parts`` tasks, with the ``part`` that each comes to.

    The tasks only pass messages on, so they need no more memory when there are more.
    """
    return distinct.repartition(parts, *MESSAGE_KEY).withColumn("part", F.spark_partition_id())


def topic_owners(sensors: DataFrame) -> DataFrame:
    """``(topic, tenant)`` of every registered sensor topic."""
    return sensors.select("topic", "tenant").dropDuplicates(["topic"])


def topic_route(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Messages on registered topics, with the owning tenant and ``ingest_ts``.

    Messages on topics no sensor owns are left out (see ``unknown_topic_report``).
    """
    routed = lookup_join(messages, topic_owners(sensors), ["topic"])
    return routed.withColumnRenamed("timestamp", "ingest_ts")


def with_payload(df: DataFrame) -> DataFrame:
    """Add ``_text`` (payload text), ``_json`` (VARIANT) and ``well_formed``."""
    df = df.withColumn("_text", J.text(F.col("value")))
    df = df.withColumn("_json", J.parse(F.col("_text")))
    return df.withColumn("well_formed", J.well_formed(F.col("value"), F.col("_json")))


def may_be_dated(value: Column, day: str) -> Column:
    """False for payloads that can't hold the event date ``day`` (yyyy-MM-dd), which then needn't be parsed.

    JSON may write any character as an escape, so payloads with a backslash can hold every date.
    """
    return J.text(value).contains(day.replace("-", "")) | J.text(value).contains("\\")


def drop_malformed(messages: DataFrame) -> DataFrame:
    """Distinct messages, all topics, whose value is a well-formed JSON object."""
    kept = with_payload(messages).filter("well_formed")
    return distinct_messages(kept.select("topic", "partition", "offset", "timestamp"))


def malformed_per_topic(messages: DataFrame) -> DataFrame:
    """Number of distinct messages per topic that ``drop_malformed`` drops."""
    flagged = with_payload(messages).select(*MESSAGE_KEY, "well_formed")
    return (
        distinct_messages(flagged)
        .groupBy("topic")
        .agg(F.count_if(~F.col("well_formed")).alias("dropped"), F.count("*").alias("messages"))
    )


def decoded_columns(df: DataFrame) -> DataFrame:
    """Typed payload members of rows carrying ``_json`` and ``well_formed``.

    Members are matched by exact name. ``part_id`` must be a JSON integer in the
    signed 64-bit range; ``X``, ``Y``, ``Z`` JSON integers in the 32-bit range;
    ``ts_date``, ``ts_time`` and ``room`` JSON strings. Anything else is null.
    Also adds ``_room_kind``: 'string', 'null' (absent or JSON null) or 'other'.
    """
    ok = F.col("well_formed")
    # All members are taken out of the payload in one pass, then typed.
    found = df.withColumn("_m", J.members_by_name(F.col("_json"), MEMBERS))
    room_type = F.schema_of_variant("_m.room")
    return found.select(
        *df.columns,
        F.when(ok, J.as_integer(F.col("_m.part_id"), "bigint")).alias("part_id"),
        *[F.when(ok, J.as_string(F.col(f"_m.{n}"))).alias(n) for n in ("ts_date", "ts_time", "room")],
        *[F.when(ok, J.as_integer(F.col(f"_m.{n}"), "int")).alias(n.lower()) for n in ("X", "Y", "Z")],
        F.when(room_type.isNull() | (room_type == "VOID"), "null")
        .when(room_type == "STRING", "string")
        .otherwise("other")
        .alias("_room_kind"),
    )


DECODED = ["topic", "partition", "offset", "tenant", "part_id", "ts_date", "ts_time", "room", "x", "y", "z"]


def decode_events(routed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed messages of tenant topics as typed, unvalidated records, with ``extra`` columns kept."""
    df = decoded_columns(with_payload(routed).filter("well_formed"))
    return distinct_messages(df.select(*DECODED, *extra))


def unknown_topic_report(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Traffic on topics that belong to no tenant: count, first/last time, bytes."""
    stray = lookup_join(messages.select(*MESSAGE_KEY, "timestamp", F.octet_length("value").alias("n_bytes")),
                        topic_owners(sensors).select("topic"), ["topic"], "left_anti")
    return (
        distinct_messages(stray)
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def duplicate_delivery_audit(messages: DataFrame) -> DataFrame:
    """Re-delivery per topic partition: rows, distinct offsets, extra rows, most copies."""
    per_offset = messages.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("copies"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count("*").alias("distinct_messages"),
        (F.sum("copies") - F.count("*")).cast("long").alias("redelivered"),
        F.max("copies").cast("long").alias("max_copies"),
    )


def payload_schema_profile(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Top-level members that each tenant's sensors send, by JSON type, with how often and since when.

    ``share`` is the part of the tenant's well-formed messages that have the member
    with that type. Members inside nested objects aren't listed.
    """
    sent = with_payload(topic_route(messages, sensors)).filter("well_formed")
    once = distinct_messages(sent.select(*MESSAGE_KEY, "tenant", "ingest_ts", J.members(F.col("_text")).alias("members")))
    # The message itself counts as a member without a name, which gives the tenant's total in the same pass.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("json_type")))
    each = once.select("tenant", "topic", "ingest_ts", F.explode(F.concat("members", whole)).alias("m"))
    by_topic = each.groupBy("tenant", "topic", F.col("m.name").alias("member"), F.col("m.json_type").alias("json_type")).agg(
        F.count("*").alias("messages"), F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen")
    )
    profile = by_topic.groupBy("tenant", "member", "json_type").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("topics"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    total = F.max(F.when(F.col("member").isNull(), F.col("messages"))).over(Window.partitionBy("tenant"))
    return (
        profile.withColumn("share", F.col("messages") / total)
        .filter(F.col("member").isNotNull())
        .select("tenant", "member", "json_type", "messages", "topics", "share", "first_seen", "last_seen")
    )
