"""Named model queries: movement probabilities, presence shares, whereabouts, usage groups, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesense.operators import models as Md
from sitesense.operators import sequences as S
from sitesense.plans.inputs import Inputs

# First day of the held-out period of the whereabouts model.
WHEREABOUTS_SPLIT_DAY = "2026-02-23"


def room_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant, the probability of moving from each room to each other room."""
    return Md.room_transition_matrix(S.room_transitions(Inputs(spark, data_dir).room_readings_once()))


def stationary_room_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's long-run share of presence from the movement probabilities, with damping."""
    inp = Inputs(spark, data_dir)
    matrix = Md.room_transition_matrix(S.room_transitions(inp.room_readings_once()))
    return Md.stationary_room_share(matrix, inp.rooms)


def whereabouts_model(spark: SparkSession, data_dir: str, split_day: str = WHEREABOUTS_SPLIT_DAY) -> DataFrame:
    """Where a person is likely to be at a given time, scored on later days against a baseline."""
    return Md.whereabouts_scores(Inputs(spark, data_dir).room_readings_once(), split_day)


def room_usage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms grouped by how alike their use through day and week is, to guide lighting and ventilation.

    Learned from the exports of earlier weeks, which show long-run habits.
    """
    inp = Inputs(spark, data_dir)
    return Md.room_usage_clusters(Md.usage_profile(inp.past_room_readings(), inp.rooms))


def room_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly visits per room for the next week, from the same weekday and hour in history."""
    inp = Inputs(spark, data_dir)
    return Md.room_demand_forecast(inp.room_readings(), inp.rooms)
