"""Room-name normalisation, CSV fields and event-time parsing."""

import datetime as dt

from pyspark.sql import functions as F

from sitesense.functions.text import csv_fields, file_lines, normalise_name
from sitesense.functions.time import date_text, parse_event_time, time_text


def test_normalise_name(spark):
    df = spark.createDataFrame([("  Dining\tRoom ",), ("ÉCOLE  Hall",), ("café",)], "s string")
    got = [r[0] for r in df.select(normalise_name(F.col("s"))).collect()]
    assert got == ["dining room", "école hall", "café"]


def test_csv_fields_follow_rfc4180(spark):
    df = spark.createDataFrame([('1,"a, b",,"say ""hi""",x',), ("",), ('"",z',)], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got[0] == ["1", "a, b", "", 'say "hi"', "x"]
    assert got[2] == ["", "z"]


def test_file_lines_drop_bom_crlf_and_blank_lines(spark):
    content = "﻿part_id,room\r\n1,hall\r\n\r\n2,kitchen\n".encode("utf-8")
    df = spark.createDataFrame([(content,)], "content binary")
    assert df.select(file_lines(F.col("content"))).first()[0] == ["part_id,room", "1,hall", "2,kitchen"]


def test_parse_event_time_rejects_bad_values(spark):
    rows = [("20260210", "09:05:00"), ("20260230", "10:00:00"), ("20260210", "25:10:00"), ("20260210", "9:05:00"),
            ("2026021", "09:05:00"), (None, "09:05:00"), ("19700101", "00:00:01")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("d"), F.col("t"))).collect()]
    assert got[0] == dt.datetime(2026, 2, 10, 9, 5, 0)
    assert got[1:6] == [None] * 5
    assert got[6] == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_format_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 3, 4, 5, 6),)], "ts timestamp")
    row = df.select(date_text(F.col("ts")).alias("d"), time_text(F.col("ts")).alias("t")).first()
    assert (row["d"], row["t"]) == ("20260203", "04:05:06")
    back = spark.createDataFrame([(row["d"], row["t"])], "d string, t string").select(parse_event_time(F.col("d"), F.col("t"))).first()[0]
    assert back == dt.datetime(2026, 2, 3, 4, 5, 6)
