"""Logs of several files, messages that arrive late, and a work folder given as a URI."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from sitesense import config
from sitesense.functions.text import csv_fields
from sitesense.operators import files as Fi
from sitesense.plans import messages, streams

STREAMS = [
    streams.tenant_window_counts,
    streams.window_distinct_rooms,
    streams.results_store,
    streams.results_feed,
    streams.live_room_headcount,
    streams.location_state_upsert,
]


@pytest.fixture(scope="module")
def newest_first(spark, small_dir, tmp_path_factory):
    """The small tables, with the message log as four files of which the newest messages come first."""
    folder = tmp_path_factory.mktemp("split")
    for name in os.listdir(small_dir):
        if name != "messages.parquet":
            os.symlink(os.path.join(small_dir, name), folder / name)
    log = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
    cuts = log.select(F.percentile_approx(F.unix_micros("timestamp"), [0.25, 0.5, 0.75]).alias("c")).first()["c"]
    part = sum((F.unix_micros("timestamp") > c).cast("int") for c in cuts)
    path = str(folder / "messages.parquet")
    for k in (3, 2, 1, 0):
        log.filter(part == k).coalesce(1).write.mode("append").parquet(path)
    # File streams take the oldest file first.
    files = sorted((os.path.getmtime(f"{path}/{f}"), f) for f in os.listdir(path) if f.startswith("part-"))
    for at, (_, name) in enumerate(files):
        os.utime(f"{path}/{name}", (1_700_000_000 + at, 1_700_000_000 + at))
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query", STREAMS, ids=lambda q: q.__name__)
def test_late_messages_count(spark, small_dir, newest_first, monkeypatch, query):
    whole = rows(query(spark, small_dir))
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    assert rows(query(spark, newest_first)) == whole


@pytest.mark.parametrize("query", [streams.stream_append, streams.stream_ingest, streams.stream_analytics, messages.topic_subscribe, messages.multi_topic_stream], ids=lambda q: q.__name__)
def test_a_log_of_several_files_streams_alike(spark, small_dir, newest_first, query):
    assert rows(query(spark, newest_first)) == rows(query(spark, small_dir))


@pytest.mark.parametrize("shared", [True, False])
def test_work_folder_may_be_a_uri_or_unset(small_dir, tmp_path, shared):
    """In a session of its own, since a running one keeps its folder."""
    job = f"""
from pyspark.sql import SparkSession
from sitesense.plans import location, models
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
if {shared}:
    builder = builder.config("spark.checkpoint.dir", "file://{tmp_path}/shared")
spark = builder.getOrCreate()
assert location.room_visits(spark, {small_dir!r}).count() > 0
assert models.stationary_room_share(spark, {small_dir!r}).count() > 0
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(config.__file__)))
    done = subprocess.run([sys.executable, "-c", job], cwd=tmp_path, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.listdir(tmp_path) == ["shared"] * shared


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        (",20260212,17:11:45,chapel", ["", "20260212", "17:11:45", "chapel"]),
        ("1,,x", ["1", "", "x"]),
        ("1,x,", ["1", "x", ""]),
        ('"a, ""b""",2', ['a, "b"', "2"]),
        ("", [""]),
    ],
)
def test_csv_fields(spark, line, fields):
    assert spark.range(1).select(csv_fields(F.lit(line)).alias("f")).first()["f"] == fields


def test_empty_first_field_and_header_only_files(spark):
    schema = "path string, tenant string, size_bytes long, content binary"
    landing = spark.createDataFrame([("a", "A", 1, b"room,part_id\n,7\n"), ("b", "A", 1, b"part_id,battery\n")], schema)
    found = Fi.union_by_name(landing, landing)
    assert [r.asDict() for r in found.collect()] == [{"source_path": "a", "line_no": 1, "part_id": "7", "room": "", "battery": None}]


def test_file_contents_are_not_broadcast(spark, small_dir):
    landing = spark.read.parquet(os.path.join(small_dir, "landing_files.parquet"))
    plan = Fi.with_content(landing.select("path", "tenant"), landing)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("BroadcastExchange")[1]
