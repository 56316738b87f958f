"""Alerts on overfull rooms and silent sensors, kept up micro-batch by micro-batch.

Time is the broker's. Messages come in the broker's order; copies delivered again later
change nothing. What a batch needs to know of earlier ones is small: each person's
latest reading, each room's headcount and since when it is overfull, and each topic's
last message. It is stored as a version for each batch, and a batch starts from the
version before its own, so a batch that runs again after a crash finds the same alerts.

An alert is published when it opens and again when it closes, under the same opening
time. One that is over in the instant it opens, because a later batch brought more
readings of that instant, is withdrawn by its closing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesense.functions.time import epoch_bucket
from sitesense.operators.joins import lookup_join
from sitesense.operators.sequences import PERSON, bucket_width, running_max, running_sum, with_neighbours
from sitesense.operators.validate import require_fields, room_readings
from sitesense.sources import stores, topics
from sitesense.sources.tables import spread
from sitesense.streaming.state import ORDER, STATE_SCHEMA, upsert_latest, version_before

SILENT_AFTER_HOURS = 24
ROOM = ["tenant", "room"]
ROOMS_SCHEMA = "tenant string, room string, people long, over_since timestamp"
TOPICS_SCHEMA = "tenant string, topic string, last timestamp"
FOUND = ["tenant", "kind", "subject", "opened_at", "closed_at"]
ALERT_SCHEMA = "tenant string, kind string, subject string, opened_at long, closed_at long"


def room_changes(readings: DataFrame, latest: DataFrame) -> DataFrame:
    """People who come into or leave a room: ``tenant, room, ts, net``, the readings of one instant together.

    A person is in the room of the latest reading received so far; ``latest`` holds
    those received before. The ordered steps pass over their input several times, so it is kept meanwhile.
    """
    instants = readings.groupBy(*PERSON, F.col("ingest_ts").alias("ts")).agg(F.max(F.struct(*ORDER, "room")).alias("read")).persist()
    width = bucket_width(instants, PERSON, "ts")
    known = running_max(instants, PERSON, ["ts"], "read", "newest", ts_col="ts", bucket_seconds=width)
    known = lookup_join(known.drop("read"), latest, PERSON, "left")
    known = known.withColumn("now", F.greatest("newest", "latest")).select(*PERSON, "ts", "latest", F.col("now.room").alias("room")).persist()
    moved = with_neighbours(known, PERSON, ["ts"], ["room"], ts_col="ts", bucket_seconds=width).withColumn("left", F.coalesce("prev_room", "latest.room"))
    moved = moved.filter(~F.col("room").eqNullSafe(F.col("left")))
    sides = F.array(F.struct(F.col("room").alias("room"), F.lit(1).alias("net")), F.struct(F.col("left").alias("room"), F.lit(-1).alias("net")))
    changes = moved.select("tenant", "ts", F.inline(sides)).filter(F.col("room").isNotNull())
    try:
        return changes.groupBy(*ROOM, "ts").agg(F.sum("net").cast("long").alias("net")).checkpoint()
    finally:
        known.unpersist()
        instants.unpersist()


def crowded(changes: DataFrame, before: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts that the changes open or close, and every room's state after them."""
    capacity = rooms.groupBy(*ROOM).agg(F.min("capacity").alias("capacity"))
    state = capacity.join(before, ROOM, "left").withColumn("people", F.coalesce("people", F.lit(0)))
    width = bucket_width(changes, ROOM, "ts")
    counted = running_sum(changes, ROOM, ["ts"], "net", "more", ts_col="ts", bucket_seconds=width).join(F.broadcast(state), ROOM)
    counted = counted.withColumn("over", F.col("people") + F.col("more") > F.col("capacity"))
    turns = with_neighbours(counted, ROOM, ["ts"], ["over"], ts_col="ts", bucket_seconds=width)
    turns = turns.filter(F.col("over") != F.coalesce("prev_over", F.col("over_since").isNotNull())).select(*ROOM, "ts", "over", "over_since").checkpoint()
    order = Window.partitionBy(*ROOM).orderBy("ts")
    spans = turns.withColumns({"next": F.lead("ts").over(order), "place": F.row_number().over(order)})
    opened = spans.filter("over").select("tenant", F.lit("crowded").alias("kind"), F.col("room").alias("subject"), F.col("ts").alias("opened_at"), F.col("next").alias("closed_at"))
    closed = spans.filter("not over and place = 1").select("tenant", F.lit("crowded"), "room", "over_since", "ts")
    last = turns.groupBy(*ROOM).agg(F.max(F.struct("ts", "over")).alias("last"))
    total = changes.groupBy(*ROOM).agg(F.sum("net").alias("more"))
    after = state.join(total, ROOM, "left").join(last, ROOM, "left").select(
        *ROOM,
        (F.col("people") + F.coalesce("more", F.lit(0))).alias("people"),
        F.when(F.col("last").isNull(), F.col("over_since")).when(F.col("last.over"), F.col("last.ts")).alias("over_since"),
    )
    return opened.union(closed), after


def silent(heard: DataFrame, before: DataFrame, now: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts on topics without a message for ``SILENT_AFTER_HOURS``, and each topic's last message.

    ``heard`` has ``tenant, topic, ingest_ts`` of new messages, ``now`` the latest time of any message.
    """
    new = lookup_join(heard, before.select("topic", "last"), ["topic"], "left").filter("last is null or ingest_ts > last")
    # A gap of more than an hour always lies between two hours, so an hour's first and last message are enough.
    hours = new.groupBy("tenant", "topic", epoch_bucket(F.col("ingest_ts"), 3600).alias("hour")).agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"))
    hours = hours.unionByName(before.select("tenant", "topic", F.lit(None).cast("long").alias("hour"), F.col("last").alias("first"), "last"))
    gaps = hours.withColumn("next", F.lead("first").over(Window.partitionBy("topic").orderBy("last")))
    gaps = gaps.withColumn("opened_at", F.col("last") + F.make_interval(hours=F.lit(SILENT_AFTER_HOURS))).join(F.broadcast(now))
    found = gaps.filter("next > opened_at or (next is null and opened_at <= now)")
    after = hours.groupBy("tenant", "topic").agg(F.max("last").alias("last"))
    return found.select("tenant", F.lit("silent").alias("kind"), F.col("topic").alias("subject"), "opened_at", F.col("next").alias("closed_at")), after


class AlertWatch:
    """The alerts of one deployment: its state and what it published, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, sensors: DataFrame, rooms: DataFrame, lookup: DataFrame):
        self.spark, self.root = spark, root
        self.sensors, self.rooms, self.lookup = sensors, rooms, lookup

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _before(self, name: str, schema: str, batch_id: int) -> DataFrame:
        version = version_before(self.spark, self._path(name), batch_id)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(stores.versioned_path(self._path(name), version))

    def _keep(self, name: str, state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(stores.versioned_path(self._path(name), batch_id))

    def run_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Find and publish what a micro-batch changes, then keep the state that follows."""
        checked = require_fields(spread(batch), self.sensors, self.lookup).persist()
        try:
            now = batch.agg(F.max("timestamp").alias("now"))
            heard = checked.select("tenant", "topic", "ingest_ts")
            quiet, last = silent(heard, self._before("topics", TOPICS_SCHEMA, batch_id), now)
            changes = room_changes(room_readings(checked), self._before("people", STATE_SCHEMA, batch_id))
            full, counts = crowded(changes, self._before("rooms", ROOMS_SCHEMA, batch_id), self.rooms)
            self.publish(full.unionByName(quiet), batch_id)
            self._keep("topics", last, batch_id)
            self._keep("rooms", counts, batch_id)
            upsert_latest(self.spark, room_readings(checked), self._path("people"), batch_id)
        finally:
            checked.unpersist()

    def publish(self, alerts: DataFrame, batch_id: int) -> None:
        """Alerts as JSON messages on ``alerts-<tenant>``; a batch that runs again replaces its own."""
        value = F.to_json(F.struct("tenant", "kind", "subject", *[F.unix_micros(c).alias(c) for c in ("opened_at", "closed_at")]))
        messages = topics.as_messages(alerts, F.concat(F.lit("alerts-"), F.col("tenant")), value)
        messages.write.mode("overwrite").parquet(os.path.join(self._path("alerts"), f"batch={batch_id}"))

    def read_alerts(self) -> DataFrame:
        """Each alert once, as its last message leaves it."""
        parsed = topics.read_topic(self.spark, self._path("alerts")).select(F.from_json(F.col("value").cast("string"), ALERT_SCHEMA).alias("a"))
        last = parsed.select("a.*").groupBy("tenant", "kind", "subject", "opened_at").agg(F.max("closed_at").alias("closed_at"))
        return last.filter("closed_at is null or closed_at > opened_at").withColumns({c: F.timestamp_micros(c) for c in ("opened_at", "closed_at")}).select(*FOUND)
