"""Well-formedness and typed member access of sensor payloads."""

import pytest
from pyspark.sql import functions as F

from sitesense.functions import json as J
from sitesense.operators.messages import decoded_columns, with_payload

# Payload texts made up for the test: each is (text, expected well-formed).
CASES = [
    ('{"part_id":1}', True),
    ('  {"part_id": 1, "room": "hall"}\n', True),
    ('{"a":{"b":[1,{"c":"}"}]}}', True),
    ("{}", False),
    ("[]", False),
    ("[1]", False),
    ('"x"', False),
    ("5", False),
    ("null", False),
    ("", False),
    ("not json", False),
    ('{"part_id":1,}', False),
    ("{'part_id':1}", False),
    ('{"a":1,"a":2}', False),
    ('{"a":{"b":1,"b":2}}', False),
    ('{"a":NaN}', False),
    ('{"a":Infinity}', False),
    ('{"part_id":1} x', False),
    ('{"a":1}{"b":2}', False),
    ('{"a":1} {}', False),
    ('{"a":1}\x0b', False),
    ('﻿{"a":1}', False),
]


def test_well_formed_cases(spark):
    df = spark.createDataFrame([(t.encode("utf-8"), ok) for t, ok in CASES], "value binary, expected boolean")
    got = df.select(J.well_formed(F.col("value")).alias("ok"), "expected").collect()
    for (text, _), row in zip(CASES, got):
        assert row["ok"] == row["expected"], text


def test_null_and_invalid_utf8_are_not_well_formed(spark):
    df = spark.createDataFrame([(None,), (bytearray(b'{"a":"\xff"}'),)], "value binary")
    assert [r[0] for r in df.select(J.well_formed(F.col("value"))).collect()] == [False, False]


@pytest.mark.parametrize(
    "text,part_id,room,x",
    [
        ('{"part_id": 12, "room": "Hall"}', 12, "Hall", None),
        ('{"part_id": "12", "room": 5}', None, None, None),
        ('{"part_id": 1.0, "X": 3}', None, None, 3),
        ('{"part_id": 1e3, "X": 2147483648}', None, None, None),
        ('{"part_id": 9223372036854775807}', 9223372036854775807, None, None),
        ('{"part_id": 9223372036854775808}', None, None, None),
        ('{"Part_id": 1, "room": "k\\u00e9 x"}', None, "ké x", None),
    ],
)
def test_decoded_members(spark, text, part_id, room, x):
    df = spark.createDataFrame([(text.encode("utf-8"),)], "value binary")
    row = decoded_columns(with_payload(df)).select("part_id", "room", "x").first()
    assert (row["part_id"], row["room"], row["x"]) == (part_id, room, x)


def test_members_by_name_keep_their_types(spark):
    df = spark.createDataFrame([('{"a": "1", "A": 1, "c": null}',)], "text string")
    found = df.select(J.members_by_name(J.parse(F.col("text")), ["A", "a", "b", "c"]).alias("m"))
    assert tuple(found.select(*[F.schema_of_variant(f"m.{name}") for name in ("b", "c")]).first()) == (None, "VOID")
    # Names that differ in case only are different members.
    assert found.select(F.to_json("m")).first()[0] == '{"A":1,"a":"1","c":null}'
