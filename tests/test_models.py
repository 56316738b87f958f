"""Models of room use against planted habits and held-out weeks."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sitesense.operators import models
from sitesense.operators.validate import history_readings, room_lookup
from sitesense.plans.inputs import Inputs

MONDAY = dt.datetime(2026, 1, 5)
USE = "tenant string, part_id long, event_ts timestamp, room string"


def test_rooms_used_alike_share_a_cluster(spark):
    rng = random.Random(2)
    habits = {"office": (range(9, 17), range(5)), "bar": (range(18, 24), range(7)), "chapel": (range(7, 10), range(5, 7))}
    rows, rooms = [], [("a", "unused")]
    for kind, (hours, days) in habits.items():
        for tenant, room, visits in (("a", f"{kind} 1", 300), ("a", f"{kind} 2", 900), ("b", f"{kind} 1", 150)):
            rooms.append((tenant, room))
            for _ in range(visits):
                day = rng.choice(days) if rng.random() < 0.9 else rng.randrange(7)
                hour = rng.choice(hours) if rng.random() < 0.9 else rng.randrange(24)
                rows.append((tenant, 1, MONDAY + dt.timedelta(days=day, hours=hour), room))
    profiles = models.usage_profile(spark.createDataFrame(rows, USE), spark.createDataFrame(rooms, "tenant string, room string"))
    found = models.room_usage_clusters(profiles).collect()
    of_kind = {}
    for r in found:
        of_kind.setdefault(r.room.split()[0], set()).add(r.cluster)
    assert of_kind.pop("unused") == {None} and len(found) == 10
    assert all(len(c) == 1 for c in of_kind.values()) and len(set.union(*of_kind.values())) == 3


def test_few_or_no_rooms(spark):
    rooms = spark.createDataFrame([("a", "hall"), ("a", "attic")], "tenant string, room string")
    use = spark.createDataFrame([("a", 1, MONDAY, "hall")], USE)
    clusters = lambda u: {r.room: (r.cluster, r.visits, r.peak_hour) for r in models.room_usage_clusters(models.usage_profile(u, rooms)).collect()}
    assert clusters(use) == {"hall": (0, 1, 0), "attic": (None, 0, None)}
    assert clusters(use.limit(0)) == {"hall": (None, 0, None), "attic": (None, 0, None)}


def test_old_exports_are_checked(spark):
    lookup = room_lookup(
        spark.createDataFrame([("a", "Hall")], "tenant string, room string"),
        spark.createDataFrame([("a", "lobby", "Hall")], "tenant string, alias string, room string"),
    )
    good = ("a", 1, "20260105", "08:00:00", " LOBBY\t")
    rows = [good, good, ("a", 1, "20260105", "08:00:00", "hall"), (None, 1, *good[2:]), ("a", None, *good[2:]), ("a", 1, "20260230", *good[3:]), ("a", 1, "20260105", "8:00", "hall"), ("a", 1, None, None, None), ("a", 2, "20260105", "08:00:00", "cellar")]
    history = spark.createDataFrame(rows, "tenant string, part_id long, ts_date string, ts_time string, room string")
    assert [tuple(r) for r in history_readings(history, lookup).collect()] == [("a", 1, dt.datetime(2026, 1, 5, 8), "Hall")]


def test_forecast_of_a_held_out_week(spark, data_root):
    """The forecast errs little more than chance, and less than a room's mean over all hours."""
    inputs = Inputs(spark, os.path.join(data_root, "sf0.01"))
    use = inputs.past_room_readings().filter("event_ts < '2026-02-02'").cache()
    last_week = F.col("event_ts") >= "2026-01-26"
    known = use.filter(~last_week)
    forecast = models.room_demand_forecast(known, inputs.rooms)
    seen = use.filter(last_week).groupBy("tenant", "room", F.date_trunc("hour", "event_ts").alias("hour_start")).agg(F.count("*").alias("visits"))
    mean = known.groupBy("tenant", "room").agg((F.count("*") / (49 * 24)).alias("mean"))
    both = forecast.join(seen, ["tenant", "room", "hour_start"], "left").join(mean, ["tenant", "room"], "left").fillna(0)
    error = both.agg(
        F.avg((F.col("expected_visits") - F.col("visits")) ** 2).alias("forecast"),
        F.avg((F.col("mean") - F.col("visits")) ** 2).alias("flat"),
        F.avg("visits").alias("chance"),
        F.sum("expected_visits").alias("expected"),
        F.sum("visits").alias("visits"),
    ).first()
    assert both.count() == seen.select("tenant", "room").distinct().count() * 7 * 24
    assert error.forecast < 1.3 * error.chance and error.forecast < error.flat
    assert error.expected == pytest.approx(error.visits, rel=0.1)


def test_whereabouts_beat_the_hourly_mode_on_steady_habits(spark):
    """Mornings in one room and afternoons in another, with so few readings an hour that its mode is often wrong."""
    rng = random.Random(4)
    rows = []
    for person in range(30):
        for day in range(21):
            for hour in rng.sample(range(8, 18), 3):
                usual = "desk" if hour < 13 else "lab"
                room = usual if rng.random() < 0.6 else rng.choice(["hall", "yard", "attic"])
                rows.append(("a", person, MONDAY + dt.timedelta(days=day, hours=hour), room))
    score = models.whereabouts_scores(spark.createDataFrame(rows, USE), "2026-01-19").first()
    assert score.test_readings == 30 * 7 * 3
    assert score.accuracy > score.baseline_accuracy + 0.03
