"""Queries on a log of eight messages and three files, small enough to work out by hand."""

from datetime import date, datetime

import pytest

from sitesense.plans import batch, location, messages, monitoring, streams

DAY = date(2026, 2, 20)


def at(text):
    return datetime.fromisoformat(f"2026-02-20 {text}")


def event(person, time, place):
    return f'{{"part_id": {person}, "ts_date": "20260220", "ts_time": "{time}", {place}}}'.encode()


# Made-up readings: two people meet in the hall, which holds one; person 3 wears a position sensor.
MESSAGES = [
    ("t1", 0, 0, at("10:30:01"), None, event(1, "10:30:00", '"room": "hall"')),
    ("t2", 0, 0, at("10:30:11"), b"2", event(2, "10:30:10", '"room": " HALL"')),
    ("t1", 0, 1, at("10:30:31"), None, event(1, "10:30:30", '"room": "Laboratory"')),
    ("t1", 0, 1, at("10:30:31"), None, event(1, "10:30:30", '"room": "Laboratory"')),
    ("t2", 0, 1, at("10:31:01"), b"2", event(2, "10:31:00", '"room": "lab"')),
    ("t3", 0, 0, at("10:31:02.5"), None, event(3, "10:31:02", '"X": 1, "Y": 2, "Z": 3')),
    ("t1", 0, 2, at("10:31:05"), None, b"oops"),
    ("zz", 0, 0, at("09:00:00"), None, b"{}"),
    ("t1", 0, 3, at("13:00:00"), None, event(1, "08:00:00", '"room": "hall"')),
]
GOOD_FILE = b"part_id,ts_date,ts_time,room\n1,20260219,07:00:00,lab\n"
LONG_FILE = GOOD_FILE + b"2,20260219,07:00:00,hall\n"
FILES = [(f"landing/alpha/one/{name}", "alpha", len(data), at("01:00:00"), data) for name, data in (("a.csv", GOOD_FILE), ("b.csv", LONG_FILE), ("_c.csv", b""))]
TABLES = {
    "messages": (MESSAGES, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"),
    "sensors": (
        [("t1", "alpha", 1, "room", None), ("t2", "alpha", 2, "room", None), ("t3", "alpha", 3, "position", None)],
        "topic string, tenant string, part_id long, kind string, registered_at timestamp",
    ),
    "tenants": (
        [("alpha", "office", 2, 5, 60, 60, 2, 3)],
        "tenant string, kind string, window_hours int, max_files int, max_file_bytes long, report_period_s int, scale_out_below int, scale_in_at int",
    ),
    "rooms": ([("alpha", "hall", 1, False), ("alpha", "lab", 5, True)], "tenant string, room string, capacity int, watched boolean"),
    "room_aliases": ([("alpha", "laboratory", "lab")], "tenant string, alias string, room string"),
    "landing_files": (FILES, "path string, tenant string, size_bytes long, modified_at timestamp, content binary"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("small-log")
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


HALL, LAB, LATE = (1, at("10:30:00"), "hall"), (1, at("10:30:30"), "lab"), (1, at("08:00:00"), "hall")
HALL_2, LAB_2, GRID = (2, at("10:30:10"), "hall"), (2, at("10:31:00"), "lab"), (3, at("10:31:02"), None)
IN_WINDOW = [
    ("alpha", "t1", 0, 0, at("10:30:01"), *HALL),
    ("alpha", "t2", 0, 0, at("10:30:11"), *HALL_2),
    ("alpha", "t1", 0, 1, at("10:30:31"), *LAB),
    ("alpha", "t2", 0, 1, at("10:31:01"), *LAB_2),
    ("alpha", "t3", 0, 0, at("10:31:02.5"), *GRID),
]
A_CSV = "landing/alpha/one/a.csv"
FROM_FILE = (1, datetime(2026, 2, 19, 7), "lab")
NO_CELL = (None, None, None)


def clean(person, time, place):
    return ("clean_alpha", None, f'{{"part_id":{person},"ts_date":"20260220","ts_time":"{time}",{place}}}')


EXPECTED = {
    batch.file_manifest: [
        ("landing/alpha/one/_c.csv", "landing/alpha/one", "_c.csv", "alpha", 0, False),
        (A_CSV, "landing/alpha/one", "a.csv", "alpha", 53, True),
        ("landing/alpha/one/b.csv", "landing/alpha/one", "b.csv", "alpha", 78, True),
    ],
    batch.file_size_filter: [(A_CSV, "alpha", 53)],
    batch.tenant_route: [(A_CSV, 1, "alpha", "batch_alpha")],
    batch.bulk_append: [("batch_alpha", "alpha", date(2026, 2, 19), A_CSV, 1, *FROM_FILE, *NO_CELL)],
    batch.history_csv_export: [
        ("alpha", person, "20260220", f"{time:%H:%M:%S}", room) for person, time, room in (HALL, LAB, LATE, HALL_2, LAB_2)
    ],
    messages.topic_publish: [
        clean(1, "10:30:00", '"room":"hall"'),
        clean(2, "10:30:10", '"room":"hall"'),
        clean(1, "10:30:30", '"room":"lab"'),
        clean(2, "10:31:00", '"room":"lab"'),
        clean(3, "10:31:02", '"X":1,"Y":2,"Z":3'),
        clean(1, "08:00:00", '"room":"hall"'),
    ],
    messages.stream_preview: [
        (r[0], place, *r[1:]) for place, r in enumerate([*IN_WINDOW, ("alpha", "t1", 0, 3, at("13:00:00"), *LATE)], 1)
    ],
    messages.sliding_window: IN_WINDOW,
    messages.unknown_topic_report: [("zz", 1, at("09:00:00"), at("09:00:00"), 2)],
    messages.duplicate_delivery_audit: [("t1", 0, 5, 4, 1, 2), ("t2", 0, 2, 2, 0, 1), ("t3", 0, 1, 1, 0, 1), ("zz", 0, 1, 1, 0, 1)],
    location.room_alert: [("t1", 0, 1, "alpha", 1, "lab", LAB[1]), ("t2", 0, 1, "alpha", 2, "lab", LAB_2[1])],
    location.count_by_key: [("alpha", 1, 3), ("alpha", 2, 2), ("alpha", 3, 1)],
    location.daily_distinct_rooms: [("alpha", DAY, 1, 2), ("alpha", DAY, 2, 2)],
    location.room_hourly_usage: [("alpha", "hall", 8, 1, 1), ("alpha", "hall", 10, 2, 2), ("alpha", "lab", 10, 2, 2)],
    location.overcrowding_alert: [("alpha", "hall", at("10:30:10"), 2, 1)],
    location.approx_room_visitors: [("alpha", "hall", DAY, 2.0), ("alpha", "lab", DAY, 2.0)],
    location.position_heatmap: [("alpha", DAY, 1, 2, 3, 1, 1)],
    monitoring.ingest_message_count: [("alpha", at("10:30:00"), 3), ("alpha", at("10:31:00"), 3), ("alpha", at("13:00:00"), 1)],
    monitoring.ingest_avg_time: [
        ("alpha", at("10:30:00"), 20.0, 3 / 60),
        ("alpha", at("10:31:00"), 20.0, 3 / 60),
        ("alpha", at("13:00:00"), 60.0, 1 / 60),
    ],
    monitoring.load_advice: [
        ("alpha", at("10:30:00"), 3, "scale_in"),
        ("alpha", at("10:31:00"), 3, "scale_in"),
        ("alpha", at("13:00:00"), 1, "scale_out"),
    ],
    monitoring.event_latency: [("alpha", "t1", 3, 1.0, 18002 / 3, 18000.0), ("alpha", "t2", 2, 1.0, 1.0, 1.0), ("alpha", "t3", 1, 0.5, 0.5, 0.5)],
    monitoring.late_event_audit: [("alpha", DAY, 6, 1, 0, 18000.0)],
    streams.unify_batch_stream: [
        ("alpha", "batch", *FROM_FILE, *NO_CELL),
        *[("alpha", "stream", *r, *NO_CELL) for r in (HALL, LAB, LATE, HALL_2, LAB_2)],
        ("alpha", "stream", *GRID, 1, 2, 3),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_rows_worked_out_by_hand(spark, folder, query):
    assert sorted(map(tuple, query(spark, folder).collect()), key=str) == sorted(EXPECTED[query], key=str)


def test_rewriting_one_day_keeps_its_rows(spark, folder):
    found = streams.store_day_rewrite(spark, folder, "2026-02-20").select("part_id", "event_ts", "room").collect()
    assert sorted(map(tuple, found), key=str) == sorted((HALL, LAB, LATE, HALL_2, LAB_2, GRID), key=str)


def test_rows_of_unknown_tenants_are_counted(spark, tmp_path):
    scanned = spark.createDataFrame([("f", 1, "alpha"), ("g", 1, "beta"), ("g", 2, "beta")], "source_path string, line_no long, tenant string")
    routes, rejects = batch.run_tenant_route(spark, scanned, spark.createDataFrame([("alpha",)], "tenant string"), str(tmp_path))
    assert [tuple(r) for r in routes.collect()] == [("f", 1, "alpha", "batch_alpha")]
    assert [tuple(r) for r in rejects.collect()] == [("beta", 2)]
