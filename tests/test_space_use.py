"""Use of rooms by day against counting every second of every stay."""

from collections import defaultdict
from datetime import date, datetime, timedelta

from sitesense.operators.sequences import space_use
from sitesense.plans import location


def test_use_of_rooms_second_by_second(spark):
    at = lambda day, time: datetime.fromisoformat(f"2026-02-{day:02} {time}")
    # One person is in the hall past midnight; the other comes, goes and never leaves the lab.
    path = {
        1: [(at(1, "23:59:00"), "hall"), (at(2, "00:10:00"), "hall"), (at(2, "00:20:00"), "lab"), (at(2, "00:21:00"), "hall")],
        2: [(at(2, "00:05:00"), "hall"), (at(2, "00:15:00"), "lab"), (at(2, "00:15:00"), "lab")],
        3: [(datetime(1970, 1, 1), "attic"), (at(2, "00:00:30"), "lab")],
    }
    rows = [("a", who, ts, ts, "t", who, i, room) for who, steps in path.items() for i, (ts, room) in enumerate(steps)]
    readings = spark.createDataFrame(rows, "tenant string, part_id long, event_ts timestamp, ingest_ts timestamp, topic string, partition int, offset long, room string")
    rooms = spark.createDataFrame([("a", "hall", 1), ("a", "lab", 1), ("a", "attic", 0), ("a", "cellar", 9)], "tenant string, room string, capacity int")
    inside = defaultdict(int)
    for steps in path.values():
        for (start, room), (end, _) in zip(steps, steps[1:]):
            ts = max(start, at(1, "00:00:00"))
            while ts < end:
                inside[room, ts] += 1
                ts += timedelta(seconds=1)
    expected = {}
    for room, capacity in (("hall", 1), ("lab", 1), ("attic", 0), ("cellar", 9)):
        for day in (1, 2, 3):
            people = [n for (r, ts), n in inside.items() if r == room and ts.day == day]
            expected[room, date(2026, 2, day)] = (len(people), 86_400 - len(people), sum(n > capacity for n in people), sum(people))
    found = space_use(readings, rooms, "2026-02-01", "2026-02-03").collect()
    assert {(r.room, r.event_date): tuple(r)[3:] for r in found} == expected and len(found) == 12


def test_person_seconds_are_those_of_the_dwell_profile(spark, small_dir):
    dwell = location.dwell_profile(spark, small_dir).groupBy("tenant", "room", "event_date").sum("seconds").collect()
    total = {tuple(r)[:3]: r[3] for r in dwell}
    found = location.space_use_report(spark, small_dir).collect()
    assert len(found) % 28 == 0 and any(r.crowded_seconds for r in found)
    for r in found:
        assert r.person_seconds == total.get((r.tenant, r.room, r.event_date), 0)
        assert 0 <= r.crowded_seconds <= r.used_seconds <= min(r.person_seconds, 86_400) and r.used_seconds + r.empty_seconds == 86_400
