"""Peaks of trailing windows and delay quantiles against plain recounts."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from sitesense.operators import latency_summaries as L
from sitesense.operators.panes import count_panes, peaks_per_day
from sitesense.plans import messages, monitoring
from sitesense.plans.inputs import Inputs

EPOCH = datetime(1970, 1, 1)


def refresh(ts, seconds=6):
    return EPOCH + timedelta(seconds=math.ceil((ts - EPOCH) / timedelta(seconds=seconds)) * seconds)


def plain_peaks(rows, hours):
    """``rows`` of (tenant, ingest_ts, part_id): the fullest refresh of each day, from the readings in every window."""
    found = {}
    for tenant, length in hours.items():
        own = sorted((ts, person) for t, ts, person in rows if t == tenant)
        times = [ts for ts, _ in own]
        width = timedelta(hours=length)
        turns = {refresh(ts) for ts in times} | {refresh(ts) + width for ts in times}
        turns |= {datetime(t.year, t.month, t.day) for t in turns}
        for at in sorted(turns):
            inside = own[bisect_right(times, at - width) : bisect_right(times, at)]
            if inside and len(inside) > found.get((tenant, at.date()), (0,))[0]:
                found[tenant, at.date()] = (len(inside), at, len({person for _, person in inside}))
    return found


def test_window_peaks_by_example(spark):
    times = ["2026-02-03 09:00:01", "2026-02-03 09:00:05", "2026-02-03 18:00:00", "2026-02-04 20:00:00", "2026-02-04 20:00:00.000001"]
    rows = [("a", datetime.fromisoformat(t), i % 2) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "tenant string, ingest_ts timestamp, part_id long")
    tenants = spark.createDataFrame([("a", 8), ("idle", 3)], "tenant string, window_hours int")
    found = {(r.tenant, r.window_date): (r.peak, r.peak_at, r.people) for r in peaks_per_day(count_panes(df, 6), tenants, 6).collect()}
    assert found == plain_peaks(rows, {"a": 8, "idle": 3})
    assert found["a", rows[0][1].date()] == (2, datetime(2026, 2, 3, 9, 0, 6), 2)
    assert peaks_per_day(count_panes(df.limit(0), 6), tenants, 6).count() == 0


def test_window_peaks_of_the_log(spark, small_dir):
    readings = messages.require_fields(spark, small_dir).filter("reason is null").select("tenant", "ingest_ts", "part_id")
    hours = {r.tenant: r.window_hours for r in Inputs(spark, small_dir).tenants.collect()}
    found = {(r.tenant, r.window_date): (r.peak, r.peak_at, r.people) for r in monitoring.window_peaks(spark, small_dir).collect()}
    assert found == plain_peaks([tuple(r) for r in readings.collect()], hours)


def assert_quantile(value, delays, q):
    low, high = bisect_left(delays, value) + 1, bisect_right(delays, value)
    assert low <= high, "not one of the delays"
    assert low - q * len(delays) <= 0.01 * len(delays) + 1 and q * len(delays) - high <= 0.01 * len(delays) + 1


def test_latency_trend_of_the_log(spark, small_dir):
    rows = messages.require_fields(spark, small_dir).filter("reason is null").select("tenant", "ingest_ts", "event_ts").collect()
    delays = defaultdict(list)
    for r in rows:
        delays[r.tenant, r.ingest_ts.date()].append(round((r.ingest_ts - r.event_ts) / timedelta(microseconds=1)) / 1e6)
    found = monitoring.latency_trend(spark, small_dir).collect()
    assert {(r.tenant, r.ingest_date) for r in found} == set(delays) and len(found) == len(delays)
    for r in found:
        span = sorted(d for back in range(7) for d in delays.get((r.tenant, r.ingest_date - timedelta(days=back)), []))
        assert r.n == len(span)
        for name, q in L.QUANTILES.items():
            assert_quantile(r[name], span, q)


def test_merged_sketches_keep_the_rank_bound(spark):
    df = spark.range(60_000).selectExpr(
        "'a' as tenant", "timestamp'2026-02-01' + make_interval(0, 0, 0, cast(id % 3 as int)) as ingest_ts", "(id * 7919) % 60000 as late"
    )
    days = L.summarise_days(df.selectExpr("tenant", "ingest_ts", "ingest_ts - make_interval(0, 0, 0, 0, 0, 0, late) as event_ts"))
    last = L.latency_over(days, 3).orderBy("ingest_date").collect()[-1]
    assert last.n == 60_000
    for name, q in L.QUANTILES.items():
        assert_quantile(last[name], [float(i) for i in range(60_000)], q)


@pytest.mark.parametrize("days", [1, 3])
def test_spans_need_no_readings_of_every_day(spark, tmp_path, days):
    row = lambda day, late: ("a", datetime(2026, 2, day, 12), datetime(2026, 2, day, 12) - timedelta(seconds=late))
    frame = lambda *rows: spark.createDataFrame(rows, "tenant string, ingest_ts timestamp, event_ts timestamp")
    path = str(tmp_path / "days")
    L.store_days(frame(row(1, 5), row(1, 7), row(4, 100)), path)
    L.store_days(frame(row(4, 9)), path)
    L.store_days(frame(row(3, -2)), path)
    found = [(r.ingest_date.day, r.n, r.p99) for r in L.latency_over(L.read_summaries(spark, path), days).orderBy("ingest_date").collect()]
    assert found == ([(1, 2, 7.0), (3, 1, -2.0), (4, 1, 9.0)] if days == 1 else [(1, 2, 7.0), (3, 3, 7.0), (4, 2, 9.0)])
