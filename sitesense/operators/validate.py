"""Validation of decoded events and the tenant's room vocabulary.

``require_fields`` gives every distinct message on a tenant topic exactly one
outcome: a reading (``reason`` null) or a rejection with the first failing
check. Rows with a null reason are the *readings* every analytic starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.functions.json import member_count
from sitesense.functions.text import normalise_name
from sitesense.functions.time import parse_event_time, valid_date_text, valid_time_text
from sitesense.operators.joins import lookup_join
from sitesense.operators.messages import (
    MESSAGE_KEY,
    decoded_columns,
    distinct_messages,
    topic_route,
    with_payload,
)

REASONS = ("malformed", "bad_part_id", "bad_time", "bad_place")

VALIDATED = ["topic", "partition", "offset", "tenant", "ingest_ts", "part_id", "event_ts", "room", "x", "y", "z", "reason"]


def room_lookup(rooms: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(tenant, name_key, canonical)``: every normalised spelling of a tenant's rooms.

    A canonical room name wins over an alias with the same normalised text.
    """
    names = rooms.select("tenant", normalise_name(F.col("room")).alias("name_key"), "room", F.lit(0).alias("rank"))
    alias_names = aliases.select(
        "tenant", normalise_name(F.col("alias")).alias("name_key"), "room", F.lit(1).alias("rank")
    )
    best = names.unionByName(alias_names).groupBy("tenant", "name_key").agg(F.min(F.struct("rank", "room")).alias("m"))
    return best.select("tenant", "name_key", F.col("m.room").alias("canonical"))


def canonical_rooms(df: DataFrame, lookup: DataFrame, raw: str = "room", out: str = "canonical") -> DataFrame:
    """Add ``out``: the tenant's canonical room for the raw room text in ``raw``."""
    keyed = df.withColumn("name_key", normalise_name(F.col(raw)))
    joined = lookup_join(keyed, lookup.withColumnRenamed("canonical", out), ["tenant", "name_key"], "left", fixed=True)
    return joined.drop("name_key")


def tenant_transform(decoded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct raw room text of a tenant's events with its canonical room (or null)."""
    raw = decoded.filter(F.col("room").isNotNull()).select("tenant", F.col("room").alias("raw_room")).distinct()
    return canonical_rooms(raw, lookup, raw="raw_room", out="room")


def _is_digit(c):
    return F.coalesce(c.between(0, 9), F.lit(False))


def with_reason(decoded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``event_ts``, canonical ``room`` and ``reason`` to decoded rows of all messages.

    Input rows carry ``well_formed``, the decoded members and ``_room_kind``.
    """
    df = canonical_rooms(decoded, lookup).withColumn("event_ts", parse_event_time(F.col("ts_date"), F.col("ts_time")))
    kind = F.col("_room_kind")
    position_ok = _is_digit(F.col("x")) & _is_digit(F.col("y")) & _is_digit(F.col("z"))
    place_ok = F.when(kind == "string", F.col("canonical").isNotNull()).when(kind == "null", position_ok).otherwise(False)
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("part_id").isNull(), "bad_part_id")
        .when(F.col("event_ts").isNull(), "bad_time")
        .when(~place_ok, "bad_place")
    )
    df = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return df.select(
        *[c for c in df.columns if c not in ("part_id", "event_ts", "room", "x", "y", "z", "canonical", "reason")],
        F.when(valid, F.col("part_id")).alias("part_id"),
        F.when(valid, F.col("event_ts")).alias("event_ts"),
        F.when(valid, F.col("canonical")).alias("room"),
        F.when(valid, F.col("x")).alias("x"),
        F.when(valid, F.col("y")).alias("y"),
        F.when(valid, F.col("z")).alias("z"),
        "reason",
        F.col("room").alias("raw_room"),
    )


def require_fields(
    messages: DataFrame,
    sensors: DataFrame,
    lookup: DataFrame,
    *,
    keep_value: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One validated row per distinct message on a tenant topic.

    ``reason`` is the first failing check among malformed, bad_part_id, bad_time
    and bad_place, or null for a reading. ``keep_value`` also keeps the raw
    payload (for quarantine); ``extra`` names more decoded columns to keep
    (``ts_date``, ``ts_time``, ``raw_room``, ``n_bytes``, ``n_fields``).
    """
    routed = topic_route(messages, sensors)
    df = decoded_columns(with_payload(routed))
    df = df.withColumn("n_bytes", F.octet_length("value"))
    df = df.withColumn("n_fields", F.when(F.col("well_formed"), member_count(F.col("_json")) + 1).otherwise(0))
    df = with_reason(df, lookup)
    cols = VALIDATED + list(extra) + (["value"] if keep_value else [])
    return distinct_messages(df.select(*cols))


def readings(validated: DataFrame) -> DataFrame:
    """Validated rows that passed every check."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def room_readings(validated: DataFrame) -> DataFrame:
    """Readings that place a person in a room (position readings excluded)."""
    return readings(validated).filter(F.col("room").isNotNull())


def history_readings(history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Room readings of old exports: rows with a person, a valid time and a known room, repeated rows once."""
    timed = history.filter(
        F.col("part_id").isNotNull() & F.coalesce(valid_date_text(F.col("ts_date")) & valid_time_text(F.col("ts_time")), F.lit(False))
    ).withColumn("event_ts", parse_event_time(F.col("ts_date"), F.col("ts_time")))
    known = canonical_rooms(timed, lookup).filter(F.col("canonical").isNotNull())
    return known.select("tenant", "part_id", "event_ts", F.col("canonical").alias("room")).distinct()


__all__ = [
    "MESSAGE_KEY",
    "REASONS",
    "VALIDATED",
    "canonical_rooms",
    "history_readings",
    "readings",
    "require_fields",
    "room_lookup",
    "room_readings",
    "tenant_transform",
    "with_reason",
]
