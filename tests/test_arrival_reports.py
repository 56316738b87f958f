"""Arrival-closed reports against a direct sequential reading of the rule."""

import datetime as dt
import random

import pytest

from sitesense.operators.arrival_reports import arrival_closed_reports

SCHEMA = "tenant string, topic string, partition int, offset long, ingest_ts timestamp, n_fields int"


def frame(spark, times, fields=5, topic="t1"):
    base = dt.datetime(2026, 2, 10, 23, 58, 0)
    rows = [("A", topic, 0, i, base + dt.timedelta(seconds=s), fields) for i, s in enumerate(times)]
    return spark.createDataFrame(rows, SCHEMA)


def tenants(spark, period=60):
    return spark.createDataFrame([("A", period)], "tenant string, report_period_s int")


def sequential(times, period, fields=5):
    out, start, count, total = [], None, 0, 0
    for t in times:
        total += fields
        if start is None:
            start, count = t, 1
            continue
        count += 1
        if t >= start + period:
            out.append((t, count, total, period / count))
            start, count = t, 0
    return out


def test_worked_example(spark):
    times = [0, 20, 60, 70, 200, 210]
    got = arrival_closed_reports(frame(spark, times), tenants(spark)).orderBy("report_no").collect()
    assert [(r.report_no, r.messages, r.total_size, r.average_ingestion_time) for r in got] == [(1, 3, 15, 20.0), (2, 2, 25, 30.0)]


def test_matches_sequential_rule_across_day_edges(spark):
    rnd = random.Random(5)
    t, times = 0.0, []
    for _ in range(400):
        t += rnd.choice([0, 1, 5, 30, 59, 60, 61, 400, 3000])
        times.append(t)
    got = arrival_closed_reports(frame(spark, times), tenants(spark)).orderBy("report_no").collect()
    base = dt.datetime(2026, 2, 10, 23, 58, 0)
    want = sequential(times, 60)
    assert len(got) == len(want)
    for r, (tt, count, total, avg) in zip(got, want):
        assert r.closed_at == base + dt.timedelta(seconds=tt)
        assert (r.messages, r.total_size) == (count, total)
        assert abs(r.average_ingestion_time - avg) < 1e-9


@pytest.mark.parametrize("max_chunk_rows", [5_000_000, 0])
def test_many_topics_equal_times_and_long_jumps(spark, max_chunk_rows):
    rnd = random.Random(9)
    base = dt.datetime(2026, 2, 10, 23, 58, 0)
    rows, expected = [], {}
    for k in range(4):
        t, times = 0.0, []
        for _ in range(300):
            t += rnd.choice([0, 0, 0.5, 1, 59.999, 60, 60.001, 120, 5000, 3 * 365 * 86400 if rnd.random() < 0.01 else 2])
            times.append(t)
        topic = f"0000{k}"
        rows += [("A", topic, 0, i, base + dt.timedelta(seconds=s), 3) for i, s in enumerate(times)]
        expected[topic] = sequential(times, 60, fields=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = arrival_closed_reports(df, tenants(spark), max_chunk_rows=max_chunk_rows).collect()
    for topic, want in expected.items():
        mine = sorted((r for r in got if r.topic == topic), key=lambda r: r.report_no)
        assert [(r.closed_at, r.messages, r.total_size) for r in mine] == [
            (base + dt.timedelta(seconds=tt), c, tot) for tt, c, tot, _ in want
        ]


def test_day_chunks_are_processed_many_at_a_time(spark):
    """The number of Python calls follows the messages, not the number of topics and days."""
    base = dt.datetime(2026, 2, 10)
    rows = [("A", f"t{k}", 0, i, base + dt.timedelta(hours=11 * i), 2) for k in range(300) for i in range(20)]
    reports = arrival_closed_reports(spark.createDataFrame(rows, SCHEMA), tenants(spark))
    plan = reports._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroups" not in plan
    assert reports.count() == 300 * 19
