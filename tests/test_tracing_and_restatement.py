"""Contacts, restated days, recovered messages and dealt streams, on hand-written rows or small tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from sitesense.operators import models, sequences
from sitesense.operators.messages import deal
from sitesense.plans import location, messages, monitoring

READING = "tenant string, part_id long, event_ts timestamp, ingest_ts timestamp, topic string, partition int, offset long, room string"


def at(day, clock):
    return dt.datetime.strptime(f"2026-02-{day:02} {clock}", "%Y-%m-%d %H:%M")


def readings(spark, rows):
    """(person, day, time, room[, day of arrival]) as readings of one tenant."""
    full = [("A", p, at(d, t), at(late[0] if late else d, t), f"t{p}", 0, i, room) for i, (p, d, t, room, *late) in enumerate(rows)]
    return spark.createDataFrame(full, READING)


def test_contacts_of_a_person(spark):
    rows = [
        (1, 10, "09:00", "lounge"), (1, 10, "09:30", "hall"),
        (2, 10, "09:10", "lounge"), (2, 10, "09:20", "hall"), (2, 10, "09:25", "lounge"), (2, 10, "10:00", "bath"),
        (3, 10, "09:30", "lounge"), (3, 10, "09:40", "bath"),
        (4, 10, "08:00", "lounge"), (4, 10, "11:30", "bath"),
    ]
    r = readings(spark, rows)
    span = ("2026-02-01 00:00:00", "2026-02-20 00:00:00")
    found = {x.part_id: tuple(x)[1:] for x in sequences.contact_trace(r, "A", 1, *span).collect()}
    assert found == {2: (900, at(10, "09:10"), at(10, "09:30"), 1), 4: (1800, at(10, "09:00"), at(10, "09:30"), 1)}
    back = {x.part_id: x.seconds for x in sequences.contact_trace(r, "A", 2, *span).collect()}
    assert back[1] == 900


def test_contact_trace_is_mutual(spark, small_dir):
    span = (location.TRACE_START, location.TRACE_END)
    r = sequences.stays(location.Inputs(spark, small_dir).room_readings()).filter("tenant = 'alder_house'")
    person = r.groupBy("part_id").count().orderBy(F.desc("count")).first().part_id
    found = location.contact_trace(spark, small_dir, person=person).collect()
    assert found
    other = found[0]
    mirrored = location.contact_trace(spark, small_dir, person=other.part_id).filter(F.col("part_id") == person).first()
    assert mirrored.seconds == other.seconds and span[0] <= str(other.first_ts) < str(other.last_ts) <= span[1]


def test_forecast_repeats_a_steady_week(spark):
    # Two visits every Tuesday at nine, over two full weeks and the first hours of a last day.
    rows = [(p, d, "09:00", "hall") for d in (3, 10) for p in (1, 2)] + [(1, d, "12:00", "bath") for d in range(2, 17)]
    rooms = spark.createDataFrame([("A", "hall"), ("A", "bath")], "tenant string, room string")
    got = {(r.room, r.hour_start): r.expected_visits for r in models.room_demand_forecast(readings(spark, rows), rooms).collect()}
    assert got[("hall", at(17, "09:00"))] == 2 and sum(v for (room, _), v in got.items() if room == "hall") == 2
    assert sum(v for (room, _), v in got.items() if room == "bath") == 7


def test_lost_messages_are_those_that_reconciliation_misses(spark, small_dir):
    lost = {r.topic: r["count"] for r in monitoring.lost_message_recovery(spark, small_dir).groupBy("topic").count().collect()}
    missed = {r.topic: r.missed for r in monitoring.record_reconciliation(spark, small_dir).filter("missed > 0").collect()}
    assert lost == missed and lost


def test_stream_is_dealt_evenly(spark, small_dir):
    one = messages.repartition_stream(spark, small_dir, 10).collect()
    sizes = Counter(r.part for r in one)
    assert set(sizes) == set(range(10)) and all(abs(n - len(one) / 10) <= 0.2 * len(one) / 10 + 50 for n in sizes.values())
    routed = messages.topic_route(spark, small_dir)
    assert {(r.topic, r.offset, r.tenant) for r in one} == {(r.topic, r.offset, r.tenant) for r in routed.collect()}


def test_tasks_that_messages_are_dealt_to_do_not_sort_them(spark):
    sent = spark.range(1000).selectExpr("'t' as topic", "0 as partition", "id as offset").dropDuplicates(["topic", "partition", "offset"])
    dealt = deal(sent, 4)
    handled = dealt._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[0]
    assert "Sort" not in handled and "Aggregate" not in handled
    assert {r.part for r in dealt.collect()} == {0, 1, 2, 3}


def test_keyed_topics_name_one_person(spark, small_dir):
    back = messages.keyed_split_topics(spark, small_dir)
    assert back.count() == messages.keyed_split(spark, small_dir).count() > 0
    assert back.filter("key != cast(part_id as string) or not endswith(topic, concat('.', key)) or ts_date is null").count() == 0
