"""Named location queries: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.config import run_folder
from sitesense.operators import analytics as A
from sitesense.operators import outbreaks
from sitesense.operators import sequences as S
from sitesense.plans.inputs import Inputs
from sitesense.sources import topics

# Tenant shown by the visit matrix when none is given.
DEFAULT_MATRIX_TENANT = "alder_house"
# Calendar of the reports by day.
TREND_FIRST_DAY = "2026-02-02"
TREND_LAST_DAY = "2026-03-01"

# Whom and when ``contact_trace`` looks at when not told otherwise.
TRACED_PERSON = 1000000
TRACE_START = "2026-02-09 00:00:00"
TRACE_END = "2026-02-23 00:00:00"


def daily_room_matrix(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_MATRIX_TENANT) -> DataFrame:
    """How many times each person visited each room of ``tenant`` per day; one column per room."""
    inp = Inputs(spark, data_dir, tenants=[tenant])
    return A.daily_room_matrix(inp.room_readings(), tenant, inp.tenant_rooms(tenant))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per tenant and person."""
    return A.count_by_key(Inputs(spark, data_dir).readings())


def daily_distinct_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different rooms each person visits per day."""
    return A.daily_distinct_rooms(Inputs(spark, data_dir).room_readings())


def room_daily_trend(
    spark: SparkSession, data_dir: str, first_day: str = TREND_FIRST_DAY, last_day: str = TREND_LAST_DAY
) -> DataFrame:
    """Each room's visits and visitors per day, zero-filled, with the change from the day before."""
    inp = Inputs(spark, data_dir)
    return A.room_daily_trend(inp.room_readings(), inp.rooms, first_day, last_day)


def room_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room use through the hours of the day over the whole period."""
    return A.room_hourly_usage(Inputs(spark, data_dir).room_readings())


def room_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms ranked from most to least used, unused rooms included."""
    inp = Inputs(spark, data_dir)
    return A.room_popularity(inp.room_readings(), inp.rooms)


def current_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's latest known room per tenant."""
    return A.current_location(Inputs(spark, data_dir).room_readings())


def room_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading that places a person in a watched room, published to the tenant's results topic."""
    inp = Inputs(spark, data_dir)
    alerts = A.room_alert(inp.room_readings(), inp.rooms)
    return _published(spark, alerts, "room-alert", F.concat(F.lit("results-"), F.col("tenant")))


def approx_room_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per room and day."""
    return A.approx_room_visitors(Inputs(spark, data_dir).room_readings())


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position readings per grid cell and day."""
    return A.position_heatmap(Inputs(spark, data_dir).readings())


def likely_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's most frequent room per hour of the day."""
    return A.likely_room(Inputs(spark, data_dir).room_readings())


def room_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive readings of a person in one room merged into numbered visits."""
    return S.room_visits(Inputs(spark, data_dir).room_readings_once())


def dwell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each person spends in each room per day."""
    return S.dwell_profile(Inputs(spark, data_dir).room_readings_once())


def room_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between rooms per person and day."""
    return S.room_transitions(Inputs(spark, data_dir).room_readings_once())


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in each room at every entry or exit instant."""
    return S.room_occupancy(Inputs(spark, data_dir).room_readings_once())


def overcrowding_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants when a room holds more people than its capacity, also published to the monitors' topic."""
    inp = Inputs(spark, data_dir)
    alerts = S.overcrowding_alert(S.room_occupancy(inp.room_readings_once()), inp.rooms)
    return _published(spark, alerts, "overcrowding", F.lit("monitors"))


def room_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's daily peak headcount and when it was first reached."""
    inp = Inputs(spark, data_dir)
    return S.room_peak_occupancy(S.room_occupancy(inp.room_readings_once()), inp.rooms)


def _published(spark: SparkSession, rows: DataFrame, name: str, topic: F.Column) -> DataFrame:
    """Write rows as JSON messages to ``topic``, then return the rows parsed back."""
    root = run_folder(spark, name)
    path = os.path.join(root, "topics")
    topics.publish(topics.as_messages(rows, topic, F.to_json(F.struct(*rows.columns))), path)
    back = topics.read_topic(spark, path)
    parsed = back.select(F.from_json(back["value"].cast("string"), rows.schema).alias("r"))
    return parsed.select("r.*")


def contact_trace(
    spark: SparkSession,
    data_dir: str,
    tenant: str = DEFAULT_MATRIX_TENANT,
    person: int = TRACED_PERSON,
    start: str = TRACE_START,
    end: str = TRACE_END,
) -> DataFrame:
    """Everyone who shared a room with a person in a period: for how long, when and in how many rooms."""
    readings = Inputs(spark, data_dir, tenants=[tenant]).room_readings_once()
    return S.contact_trace(readings, tenant, person, start, end)


def outbreak_spread(
    spark: SparkSession,
    data_dir: str,
    tenant: str = DEFAULT_MATRIX_TENANT,
    person: int = TRACED_PERSON,
    start: str = TRACE_START,
    end: str = TRACE_END,
) -> DataFrame:
    """Who may have caught an infection that ``person`` has from ``start`` on, when, and over how many people."""
    readings = Inputs(spark, data_dir, tenants=[tenant]).room_readings_once()
    return outbreaks.outbreak_spread(S.room_visits(readings), person, start, end)


def routine_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose use of rooms departs from their habits of earlier weeks, week by week."""
    inp = Inputs(spark, data_dir)
    return A.routine_change(inp.room_readings(), inp.past_room_readings())


def daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the published figures of each room and day changed as late readings came in."""
    return A.daily_restatement(Inputs(spark, data_dir).room_readings())


def space_use_report(spark: SparkSession, data_dir: str, first: str = TREND_FIRST_DAY, last: str = TREND_LAST_DAY) -> DataFrame:
    """How long each room stood in use, empty or overfull on each date."""
    inp = Inputs(spark, data_dir)
    return S.space_use(inp.room_readings_once(), inp.rooms, first, last)
