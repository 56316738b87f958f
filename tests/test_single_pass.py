"""Jobs over the message log read and parse each message no more often than they must."""

from datetime import datetime

from pyspark.sql import functions as F

from sitesense.operators import models, sequences
from sitesense.operators.messages import distinct_messages, may_be_dated
from sitesense.plans import monitoring, streams
from sitesense.streaming.alerts import room_changes
from sitesense.streaming.state import STATE_SCHEMA

READINGS = "tenant string, part_id long, event_ts timestamp, ingest_ts timestamp, topic string, partition int, offset long, room string"


def counted(rows, seen):
    """The same rows; ``seen`` grows by one each time that one of them is computed."""

    def touch(tenant):
        seen.add(1)
        return tenant

    return rows.withColumn("tenant", F.udf(touch, "string").asNondeterministic()("tenant"))


def some_readings(spark):
    """Readings made up for the test: two people who change rooms every hour for two days."""
    rows = []
    for n in range(48):
        at = datetime(2026, 2, 2 + n // 24, n % 24)
        rows += [("a", person, at, at, str(person), 0, n, ("hall", "den")[(n + person) % 2]) for person in (1, 2)]
    return spark.createDataFrame(rows, READINGS)


def test_feed_validates_a_batch_once(spark, small_dir, monkeypatch):
    seen, validate, sizes = spark.sparkContext.accumulator(0), streams.V.require_fields, []

    def watched(*args, **kwargs):
        rows = validate(*args, **kwargs)
        sizes.append(rows.count())
        return counted(rows, seen)

    monkeypatch.setattr(streams.V, "require_fields", watched)
    assert streams.results_feed(spark, small_dir).count() > 0
    assert seen.value == sum(sizes)


def test_payloads_that_may_hold_a_date(spark):
    # Payloads made up for the test; the third writes a digit of the date as an escape.
    texts = ['{"ts_date":"20260210"}', '{"ts_date":"20260211"}', '{"ts_date":"2026021\\u0030"}', "{}"]
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    assert [r[0] for r in rows.select(may_be_dated(F.col("value"), "2026-02-10")).collect()] == [True, False, True, False]


def test_recovery_decodes_lost_messages_only(spark, small_dir, monkeypatch):
    decode, sizes = monitoring.decode_events, []

    def watched(messages, **kwargs):
        sizes.append(messages.dropDuplicates(["topic", "partition", "offset"]).count())
        return decode(messages, **kwargs)

    monkeypatch.setattr(monitoring, "decode_events", watched)
    found = monitoring.lost_message_recovery(spark, small_dir).count()
    received = monitoring.Inputs(spark, small_dir).routed().count()
    assert found <= sizes[0] < received / 2
    assert sizes[1] == sizes[0] - found


def test_forecast_reads_its_readings_once(spark):
    seen, readings = spark.sparkContext.accumulator(0), some_readings(spark)
    rooms = readings.select("tenant", "room").distinct()
    forecast = models.room_demand_forecast(counted(readings, seen), rooms).collect()
    # One full day, a Monday, came before the last day: each room had one visitor an hour.
    assert sum(r.expected_visits for r in forecast) == 48
    assert seen.value == readings.count()


def test_room_changes_read_their_input_once(spark):
    seen, readings = spark.sparkContext.accumulator(0), some_readings(spark)
    changes = room_changes(counted(readings, seen), spark.createDataFrame([], STATE_SCHEMA))
    # Both people enter a room at first; from then on they swap, which changes no headcount.
    assert sorted((r.room, r.net) for r in changes.collect() if r.net) == [("den", 1), ("hall", 1)]
    assert seen.value == readings.count()


def test_occupancy_finds_entries_and_exits_together(spark):
    seen, readings = spark.sparkContext.accumulator(0), some_readings(spark)
    occupancy = sequences.room_occupancy(counted(readings, seen)).collect()
    # Both people change rooms every hour, so each room always has one of them.
    assert len(occupancy) == 96 and {r.people for r in occupancy} == {1}
    # Once for the width of time buckets, then at most twice for the edges of buckets and the rows between them.
    assert seen.value <= 5 * readings.count(), seen.value / readings.count()


def test_messages_are_not_sorted_before_they_are_dealt(spark):
    rows = spark.createDataFrame([("1", 0, 5, "a"), ("1", 0, 5, "a"), ("1", 0, 6, "b")], "topic string, partition int, offset long, room string")
    once = distinct_messages(rows)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange hashpartitioning")
    assert sorted(r.room for r in once.collect()) == ["a", "b"]
