"""Tenants' own code between source and store: results, failures and breakdowns."""

import re

import pyarrow as pa
import pytest

from sitesense.operators import tenant_code
from sitesense.operators.tenant_code import load_codes, run_tenant_code
from sitesense.plans import messages, streams

ECHO = "def transform(readings):\n    return [f'{r} of {t}' for r, t in zip(readings['room'].to_pylist(), readings['tenant'].to_pylist())]"
PICKY = "def transform(readings):\n    return [{'a': 'x', 'b': 'y'}[r] for r in readings['room'].to_pylist()]"
# Made-up code that ends or blocks its own process on some readings.
DEADLY = "import os, time\ndef transform(readings):\n    rooms = readings['room'].to_pylist()\n    if 'end' in rooms: os._exit(1)\n    if 'hang' in rooms: time.sleep(60)\n    return rooms"


@pytest.fixture(scope="module")
def readings(spark):
    rows = [("one", r) for r in ["a", "b", "c", None, "a"]] + [("two", r) for r in ["a", "end", "b"]] + [(None, "a"), ("three", "a")]
    return spark.createDataFrame(rows, "tenant string, room string").coalesce(1)


def results(df):
    return [(r.tenant, r.room, r.detail, r.code_error and r.code_error.split(":")[0]) for r in df.collect()]


def test_failures_stay_with_their_reading(readings):
    found = results(run_tenant_code(readings, {"one": PICKY, "two": ECHO}))
    assert found == [
        ("one", "a", "x", None), ("one", "b", "y", None), ("one", "c", None, "KeyError"), ("one", None, None, "KeyError"), ("one", "a", "x", None),
        ("two", "a", "a of two", None), ("two", "end", "end of two", None), ("two", "b", "b of two", None), (None, "a", None, None), ("three", "a", None, None),
    ]
    without = results(run_tenant_code(readings, {"two": ECHO}))
    assert [r for r in without if r[0] != "one"] == [r for r in found if r[0] != "one"]
    assert all(r[2:] == (None, None) for r in without if r[0] == "one")


def test_broken_code_fails_all_readings_of_its_tenant_only(readings):
    short = "def transform(readings):\n    return []"
    found = results(run_tenant_code(readings, {"one": "def transform(", "two": short, "three": ECHO}))
    assert {(r[0], r[3]) for r in found} == {("one", "SyntaxError"), ("two", "ValueError"), (None, None), ("three", None)}


def test_failing_readings_take_one_call():
    calls = "calls = 0\ndef transform(readings):\n    global calls\n    calls += 1\n    return [{'a': str(calls), 'b': None}.get(r, KeyError(r)) for r in readings['room'].to_pylist()]"
    code = tenant_code.CodeProcess(calls)
    batch = pa.RecordBatch.from_pydict({"room": ["a", "c", "b", "a"]})
    assert list(code.run(batch)) == [("1", None), (None, "KeyError: 'c'"), (None, "ValueError: returned no text for a reading"), ("1", None)]
    code.close()


def test_code_that_ends_or_blocks_its_process(monkeypatch):
    code = tenant_code.CodeProcess(DEADLY, seconds=2)
    batch = lambda rooms: pa.RecordBatch.from_pydict({"room": rooms})
    assert list(code.run(batch(["a", "end", "b"]))) == [("a", None), (None, "the code ended its process"), ("b", None)]
    assert list(code.run(batch(["hang"]))) == [(None, "no answer within 2 seconds")]
    assert list(code.run(batch(["a"]))) == [("a", None)]
    code.starts = tenant_code.MAX_RESTARTS + 1
    code.close()
    assert [text for text, _ in code.run(batch(["a", "b"]))] == [None, None]


def test_ingest_with_tenant_code(spark, small_dir, tmp_path):
    def expected(r):
        if r.tenant == "brightwell_offices":
            return (r.room or f"{r.x}-{r.y}-{r.z}", True)
        if r.tenant == "eastpier_depot":
            number = re.search("[0-9]+$", r.room or "")
            return (number and number[0], bool(number))
        return (None, True)

    valid = messages.require_fields(spark, small_dir).filter("reason is null").collect()
    want = sorted((r.tenant, r.topic, r.partition, r.offset, *expected(r)) for r in valid)
    found = streams.tenant_code_ingest(spark, small_dir)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:4]) == want
    assert {r[5] for r in want} == {True, False}

    # A new tenant's code is one more file.
    (tmp_path / "alder_house.py").write_text(ECHO)
    assert list(load_codes(tmp_path)) == ["alder_house"]
    found = streams.tenant_code_ingest(spark, small_dir, str(tmp_path))
    assert found.filter("detail is not null").select("tenant").distinct().collect() == [("alder_house",)]
