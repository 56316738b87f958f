"""Streaming jobs end where their batch definitions do, including after restarts and replays."""

from pyspark.sql import functions as F
from sitesense.plans import batch, location, monitoring, streams
from sitesense.plans.inputs import Inputs

KEY = ["topic", "partition", "offset"]


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_exactly_once_ingest_stores_each_valid_message_once(spark, small_dir):
    got = streams.exactly_once_ingest(spark, small_dir)
    assert got.count() == got.select(*KEY).distinct().count()
    want = Inputs(spark, small_dir).readings()
    cols = ["tenant", *KEY, "ingest_ts", "part_id", "event_ts", "room", "x", "y", "z"]
    assert rows(got, cols) == rows(want, cols)


def test_stream_reports_equal_batch_reports(spark, small_dir):
    cols = ["tenant", "period_start", "messages", "total_size", "period_bytes", "advice"]
    assert rows(streams.stream_ingest_reports(spark, small_dir), cols) == rows(monitoring.ingest_report(spark, small_dir), cols)


def test_location_state_equals_current_location(spark, small_dir):
    cols = ["tenant", "part_id", "room", "last_seen"]
    assert rows(streams.location_state_upsert(spark, small_dir), cols) == rows(location.current_location(spark, small_dir), cols)


def test_results_store_survives_a_replayed_batch(spark, small_dir):
    got = streams.results_store(spark, small_dir)
    want = (
        Inputs(spark, small_dir).room_readings()
        .groupBy("tenant", F.to_date("event_ts").alias("event_date"), "part_id", "room")
        .agg(F.count("*").alias("visits"))
    )
    cols = ["tenant", "event_date", "part_id", "room", "visits"]
    assert rows(got, cols) == rows(want, cols)


def test_paced_backfill_publishes_every_line(spark, small_dir):
    cols = ["topic", "source_path", "line_no", "value"]
    assert rows(batch.csv_backfill(spark, small_dir), cols) == rows(batch.backfill_lines(spark, small_dir), cols)
