"""Payload profiles and the erasure of a person, on hand-built rows."""

import datetime as dt
import os

from sitesense.operators.messages import payload_schema_profile
from sitesense.plans import streams
from sitesense.sources.stores import erase_person

MESSAGES = "topic string, partition int, offset long, timestamp timestamp, value binary"
T0 = dt.datetime(2026, 2, 10, 9, 0)


def test_payload_members_by_type(spark):
    # Payloads made up for the test.
    payloads = [
        ("01", '{"part_id": 1, "Room": "hall"}'),
        ("01", '{"R\\u006fom":"hall","part_id":1.0}'),
        ("02", '{"part_id": 123456789012345678901234567890, "x": {"deep": 1}, "y": [1], "z": null, "b": true}'),
        ("02", '{"part_id": 1e2, " x": "12"}'),
        ("02", '{"part_id": 1} trailing'),
        ("02", None),
        ("99", '{"part_id": 1}'),
    ]
    rows = [(t, 0, i, T0 + dt.timedelta(minutes=i), None if v is None else v.encode()) for i, (t, v) in enumerate(payloads)]
    messages = spark.createDataFrame([*rows, rows[0]], MESSAGES)
    sensors = spark.createDataFrame([("01", "a"), ("02", "a"), ("03", "b")], "topic string, tenant string")
    found = {(r.tenant, r.member, r.json_type): r for r in payload_schema_profile(messages, sensors).collect()}
    assert {k[1:]: (r.messages, r.topics) for k, r in found.items()} == {
        ("part_id", "integer"): (2, 2), ("part_id", "number"): (2, 2), ("Room", "string"): (2, 1), ("x", "object"): (1, 1),
        ("y", "array"): (1, 1), ("z", "null"): (1, 1), ("b", "boolean"): (1, 1), (" x", "string"): (1, 1),
    }
    whole = found["a", "part_id", "integer"]
    assert (whole.share, whole.first_seen, whole.last_seen) == (0.5, T0, T0 + dt.timedelta(minutes=2))


def test_erasure_rewrites_only_the_persons_dates(spark, tmp_path):
    day = lambda n: dt.date(2026, 2, n)
    rows = [("s_a", day(1), 1, "x"), ("s_a", day(1), 1, "x"), ("s_a", day(1), 2, "y"), ("s_a", day(1), None, "y"), ("s_a", day(2), 1, "x"), ("s_a", day(3), 2, "z"), ("s_b", day(1), 1, "x")]
    path = str(tmp_path / "stores")
    spark.createDataFrame(rows, "store string, event_date date, part_id long, room string").write.partitionBy("store", "event_date").parquet(path)
    untouched = {f: os.stat(f).st_mtime_ns for d in ("store=s_a/event_date=2026-02-03", "store=s_b/event_date=2026-02-01") for f in map(str, (tmp_path / "stores" / d).iterdir())}
    report = erase_person(spark, path, "s_a", 1, str(tmp_path / "first"))
    assert sorted(tuple(r) for r in report.collect()) == [("s_a", day(1), 4, 2, 2), ("s_a", day(2), 1, 1, 0)]
    left = {(r.store, r.event_date, r.part_id, r.room) for r in spark.read.parquet(path).collect()}
    assert left == {r for r in rows if r[0] == "s_b" or r[2] != 1}
    assert all(os.stat(f).st_mtime_ns == t for f, t in untouched.items())
    assert erase_person(spark, path, "s_a", 1, str(tmp_path / "second")).count() == 0


def test_erasure_from_both_stores(spark, small_dir):
    person = spark.read.parquet(os.path.join(small_dir, "sensors.parquet")).filter("part_id is not null and tenant = 'alder_house'").first()
    found = streams.person_erasure(spark, small_dir, person.tenant, person.part_id).collect()
    assert {r.store for r in found} <= {"stream_alder_house", "batch_alder_house"} and found
    assert all(r.rows_after == r.rows_before - r.removed and r.removed > 0 for r in found)


def test_profile_of_no_messages(spark):
    sensors = spark.createDataFrame([("01", "a")], "topic string, tenant string")
    assert payload_schema_profile(spark.createDataFrame([], MESSAGES), sensors).count() == 0
