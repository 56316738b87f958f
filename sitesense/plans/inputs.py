"""Shared inputs of the named queries: tables of one folder and the validated events.

Each named query builds its plan from an ``Inputs`` object, so the validation
chain (route, check, decode, validate, de-duplicate) is written once and every
query over readings shares it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.config import ship_package, use_utc
from sitesense.operators import validate as V
from sitesense.operators.messages import decode_events, topic_route
from sitesense.sources.tables import Tables


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str, tenants: list[str] | None = None):
        """``tenants`` limits the inputs to those tenants' sensors, before any payload is parsed."""
        self.only = tenants
        use_utc(spark)
        ship_package(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    # raw tables -------------------------------------------------------------
    def messages(self, *columns: str) -> DataFrame:
        return self.tables.messages(*columns)

    @property
    def sensors(self) -> DataFrame:
        s = self.tables.sensors()
        return s if self.only is None else s.filter(F.col("tenant").isin(self.only))

    @property
    def tenants(self) -> DataFrame:
        return self.tables.tenants()

    @property
    def rooms(self) -> DataFrame:
        return self.tables.rooms()

    @property
    def room_aliases(self) -> DataFrame:
        return self.tables.room_aliases()

    @property
    def landing_files(self) -> DataFrame:
        return self.tables.landing_files()

    @property
    def store_receipts(self) -> DataFrame:
        return self.tables.store_receipts()

    # derived ----------------------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        return V.room_lookup(self.rooms, self.room_aliases)

    def routed(self, *columns: str) -> DataFrame:
        msgs = self.messages(*columns) if columns else self.messages()
        return topic_route(msgs, self.sensors)

    def decoded(self) -> DataFrame:
        return decode_events(self.routed("topic", "partition", "offset", "timestamp", "value"))

    def validated(self, *, keep_value: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
        msgs = self.messages("topic", "partition", "offset", "timestamp", "value")
        return V.require_fields(msgs, self.sensors, self.lookup, keep_value=keep_value, extra=extra)

    def readings(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return V.readings(self.validated(extra=extra))

    def room_readings(self) -> DataFrame:
        return V.room_readings(self.validated())

    def room_readings_once(self) -> DataFrame:
        """Room readings validated once and written to the checkpoint folder.

        For queries that pass over the readings several times (ordered
        analytics): the payloads are parsed once, and the lineage is cut at a
        copy that survives the loss of executors.
        """
        cols = ["tenant", "part_id", "event_ts", "ingest_ts", "topic", "partition", "offset", "room"]
        return self.room_readings().select(*cols).checkpoint(eager=True)

    def past_room_readings(self) -> DataFrame:
        """Room readings of the weeks before the message log, from old exports."""
        return V.history_readings(self.tables.room_history(), self.lookup)

    def tenant_rooms(self, tenant: str) -> list[str]:
        """A tenant's room names in table order (a fixed, small list used as column names)."""
        rows = self.rooms.filter(F.col("tenant") == tenant).select("room").collect()
        return [r["room"] for r in rows]
