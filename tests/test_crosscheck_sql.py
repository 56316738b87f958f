"""Each query against its independent DuckDB formulation, on the small tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from sitesense.plans import batch, duckdb_sql, location, messages, models, monitoring, streams

TABLES = ["messages", "sensors", "rooms", "room_aliases", "tenants", "landing_files", "store_receipts", "room_history"]

CASES = {
    "require_fields": (messages.require_fields, duckdb_sql.REQUIRE_FIELDS_SQL),
    "drop_malformed": (messages.drop_malformed, duckdb_sql.DROP_MALFORMED_SQL),
    "decode_events": (messages.decode_events, duckdb_sql.DECODE_EVENTS_SQL),
    "daily_room_matrix": (location.daily_room_matrix, duckdb_sql.DAILY_ROOM_MATRIX_SQL),
    "room_popularity": (location.room_popularity, duckdb_sql.ROOM_POPULARITY_SQL),
    "room_daily_trend": (location.room_daily_trend, duckdb_sql.ROOM_DAILY_TREND_SQL),
    "current_location": (location.current_location, duckdb_sql.CURRENT_LOCATION_SQL),
    "likely_room": (location.likely_room, duckdb_sql.LIKELY_ROOM_SQL),
    "routine_change": (location.routine_change, duckdb_sql.ROUTINE_CHANGE_SQL),
    "dwell_profile": (location.dwell_profile, duckdb_sql.DWELL_PROFILE_SQL),
    "room_transitions": (location.room_transitions, duckdb_sql.ROOM_TRANSITIONS_SQL),
    "room_visits": (location.room_visits, duckdb_sql.ROOM_VISITS_SQL),
    "room_occupancy": (location.room_occupancy, duckdb_sql.ROOM_OCCUPANCY_SQL),
    "room_peak_occupancy": (location.room_peak_occupancy, duckdb_sql.ROOM_PEAK_OCCUPANCY_SQL),
    "sensor_silence": (monitoring.sensor_silence, duckdb_sql.SENSOR_SILENCE_SQL),
    "ingest_report": (monitoring.ingest_report, duckdb_sql.INGEST_REPORT_SQL),
    "sensor_health": (monitoring.sensor_health, duckdb_sql.SENSOR_HEALTH_SQL),
    "tenant_daily_summary": (monitoring.tenant_daily_summary, duckdb_sql.TENANT_DAILY_SUMMARY_SQL),
    "record_reconciliation": (monitoring.record_reconciliation, duckdb_sql.RECORD_RECONCILIATION_SQL),
    "store_compaction": (monitoring.store_compaction, duckdb_sql.STORE_COMPACTION_SQL),
    "admission_summary": (batch.admission_summary, duckdb_sql.ADMISSION_SUMMARY_SQL),
    "file_count_quota": (batch.file_count_quota, duckdb_sql.FILE_COUNT_QUOTA_SQL),
    "room_transition_matrix": (models.room_transition_matrix, duckdb_sql.ROOM_TRANSITION_MATRIX_SQL),
    "message_quarantine": (messages.message_quarantine, duckdb_sql.MESSAGE_QUARANTINE_SQL),
    "project_sensor": (messages.project_sensor, duckdb_sql.PROJECT_SENSOR_SQL),
    "parse_event_time": (messages.parse_event_time, duckdb_sql.PARSE_EVENT_TIME_SQL),
    "format_event_time": (messages.format_event_time, duckdb_sql.FORMAT_EVENT_TIME_SQL),
    "tenant_transform": (messages.tenant_transform, duckdb_sql.TENANT_TRANSFORM_SQL),
    "keyed_split": (messages.keyed_split, duckdb_sql.KEYED_SPLIT_SQL),
    "malformed_per_topic": (messages.malformed_per_topic, duckdb_sql.COUNT_MALFORMED_PER_TOPIC_SQL),
    "ingest_total_size": (monitoring.ingest_total_size, duckdb_sql.INGEST_TOTAL_SIZE_SQL),
    "csv_scan": (batch.csv_scan, duckdb_sql.CSV_SCAN_SQL),
    "union_by_name": (batch.union_by_name, duckdb_sql.UNION_BY_NAME_SQL),
    "csv_reject_rows": (batch.csv_reject_rows, duckdb_sql.CSV_REJECT_ROWS_SQL),
    "batch_ingest": (batch.batch_ingest, duckdb_sql.BATCH_INGEST_SQL),
    "tenant_window_counts": (streams.tenant_window_counts, duckdb_sql.TENANT_WINDOW_COUNTS_SQL),
    "window_distinct_rooms": (streams.window_distinct_rooms, duckdb_sql.WINDOW_DISTINCT_ROOMS_SQL),
    "results_feed": (streams.results_feed, duckdb_sql.RESULTS_FEED_SQL),
    "stream_analytics": (streams.stream_analytics, duckdb_sql.STREAM_ANALYTICS_SQL),
}


def canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    try:
        f = float(v)
    except (TypeError, ValueError):
        return str(v)
    if math.isnan(f):
        return None
    return str(int(f)) if f.is_integer() and abs(f) < 2**53 else f"{f:.6g}"


def table(df):
    rows = [tuple(canon(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, x or "") for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small_dir, t)}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, small_dir, name):
    fn, sql = CASES[name]
    got = fn(spark, small_dir).toPandas()
    want = duck.execute(sql).fetchdf()[list(got.columns)]
    for c in got.columns:
        if pd.api.types.is_datetime64_any_dtype(got[c]):
            got[c] = got[c].astype(str)
        if pd.api.types.is_datetime64_any_dtype(want[c]):
            want[c] = want[c].astype(str)
    assert table(got) == table(want)
