"""File admission under the tenant quota and CSV parsing by header name."""

import datetime as dt

from sitesense.operators import files as Fi
from sitesense.operators.validate import room_lookup

TENANTS = "tenant string, max_files int, max_file_bytes long"


def landing(spark, files):
    rows = [(p, t, len(c), dt.datetime(2026, 2, 1), c) for p, t, c in files]
    return spark.createDataFrame(rows, "path string, tenant string, size_bytes long, modified_at timestamp, content binary")


def test_admission_counts_oversize_files_and_skips_the_rest(spark):
    header = b"part_id,ts_date,ts_time,room\n"
    files = [
        ("landing/A/d1/01.csv", "A", header + b"1,20260210,09:00:00,hall\n"),
        ("landing/A/d1/02.csv", "A", header + b"x" * 200),
        ("landing/A/d1/03.csv", "A", header),
        ("landing/A/d1/_04.csv", "A", header),
        ("landing/A/d1/readme.txt", "A", b"hello"),
        ("landing/Z/d1/01.csv", "Z", header),
    ]
    tenants = spark.createDataFrame([("A", 2, 100)], TENANTS)
    cands = Fi.known_candidates(landing(spark, files), tenants)
    log = {r.path: r.status for r in Fi.admission_log(cands).collect()}
    assert log == {"landing/A/d1/01.csv": "SUCCESS", "landing/A/d1/02.csv": "FAILED", "landing/A/d1/03.csv": "SKIPPED"}
    line = Fi.admission_log(cands).filter("status = 'SUCCESS'").first().line
    assert line.startswith("SUCCESS: ") and line.endswith(" landing/A/d1/01.csv 54 bytes")


def test_csv_scan_aligns_by_header_name(spark):
    files = [
        ("landing/A/d/1.csv", "A", b"part_id,ts_date,ts_time,room\r\n1,20260210,09:00:00,\"Dining, Room\"\r\n"),
        ("landing/A/d/2.csv", "A", "﻿room,part_id,ts_time,ts_date\n hall ,2,10:00:00,20260210\n\n".encode()),
        ("landing/A/d/3.csv", "A", b"part_id,ts_date,ts_time,X,Y,Z\n3,20260210,11:00:00,1,2\n"),
    ]
    df = landing(spark, files)
    admitted = df.select("path", "tenant")
    got = {(r.source_path[-5:], r.line_no): r for r in Fi.csv_scan(admitted, df).collect()}
    assert got[("1.csv", 1)].room == "Dining, Room"
    assert (got[("2.csv", 1)].part_id, got[("2.csv", 1)].room) == ("2", " hall ")
    assert (got[("3.csv", 1)].X, got[("3.csv", 1)].Z, got[("3.csv", 1)].room) == ("1", None, None)


def test_csv_validation_reasons(spark):
    rooms = spark.createDataFrame([("A", "dining room", 4, False), ("A", "hall", 2, False)], "tenant string, room string, capacity int, watched boolean")
    aliases = spark.createDataFrame([("A", "diningroom", "dining room")], "tenant string, alias string, room string")
    files = [(
        "landing/A/d/1.csv", "A",
        b"part_id,ts_date,ts_time,room,X,Y,Z\n"
        b"1,20260210,09:00:00,DiningRoom,,,\n"
        b",20260210,09:00:00,hall,,,\n"
        b"2,20260230,09:00:00,hall,,,\n"
        b"3,20260210,09:00:00,attic,,,\n"
        b"4,20260210,09:00:00,,1,2,3\n"
        b"5,20260210,09:00:00,,1,2,12\n",
    )]
    df = landing(spark, files)
    lines = Fi.validate_lines(Fi.csv_scan(df.select("path", "tenant"), df), room_lookup(rooms, aliases))
    got = {r.line_no: r.reason for r in lines.collect()}
    assert got == {1: None, 2: "bad_part_id", 3: "bad_time", 4: "bad_place", 5: None, 6: "bad_place"}
    rows = {r.line_no: r for r in Fi.batch_rows(lines).collect()}
    assert rows[1].room == "dining room" and rows[5].x == 1 and rows[5].room is None
