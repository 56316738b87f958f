"""Queries whose result has no single exact form, checked by their defining properties."""

import json

import numpy as np
from pyspark.sql import functions as F

from sitesense.operators import monitoring as Mo
from sitesense.plans import batch, messages, models, monitoring
from sitesense.plans.inputs import Inputs


def test_latency_quantiles_respect_the_rank_bound(spark, small_dir):
    delays = Mo.delays(Inputs(spark, small_dir).readings()).withColumn("ingest_date", F.to_date("ingest_ts"))
    groups = {}
    for r in delays.select("tenant", "ingest_date", "delay").collect():
        groups.setdefault((r.tenant, r.ingest_date), []).append(r.delay)
    for r in monitoring.latency_quantiles(spark, small_dir).collect():
        values = sorted(groups[(r.tenant, r.ingest_date)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stationary_shares_solve_the_damped_equation(spark, small_dir):
    shares = models.stationary_room_share(spark, small_dir).toPandas()
    matrix = models.room_transition_matrix(spark, small_dir).toPandas()
    for tenant, g in shares.groupby("tenant"):
        rooms = sorted(g["room"])
        n = len(rooms)
        idx = {r: i for i, r in enumerate(rooms)}
        p = np.zeros((n, n))
        for _, m in matrix[matrix["tenant"] == tenant].iterrows():
            p[idx[m["from_room"]], idx[m["to_room"]]] = m["probability"]
        p[p.sum(axis=1) == 0] = 1.0 / n
        v = np.full(n, 1.0 / n)
        for _ in range(500):
            v = 0.15 / n + 0.85 * v @ p
        got = g.set_index("room").loc[rooms, "share"].to_numpy()
        assert np.allclose(got, v / v.sum(), atol=1e-9)
        assert (got > 0).all() and abs(got.sum() - 1) < 1e-9


def test_oversize_pieces_fit_and_reassemble(spark, small_dir):
    inp = Inputs(spark, small_dir)
    limits = {r.tenant: r.max_file_bytes for r in inp.tenants.collect()}
    pieces = batch.split_oversize(spark, small_dir).collect()
    tenant_of = {r.path: r.tenant for r in inp.landing_files.select("path", "tenant").collect()}
    by_file = {}
    for p in pieces:
        assert p.size_bytes <= limits[tenant_of[p.source_path]]
        by_file.setdefault(p.source_path, []).append(p)
    for path, ps in by_file.items():
        ps.sort(key=lambda p: p.piece_no)
        assert [p.piece_no for p in ps] == list(range(1, len(ps) + 1))
        assert ps[0].first_line == 1
        for a, b in zip(ps, ps[1:]):
            assert b.first_line == a.last_line + 1


def test_encoded_values_parse_back_to_the_readings(spark, small_dir):
    enc = {(r.topic, r.partition, r.offset): json.loads(r.value) for r in messages.encode_events(spark, small_dir).collect()}
    for r in Inputs(spark, small_dir).readings().collect():
        v = enc[(r.topic, r.partition, r.offset)]
        assert v["part_id"] == r.part_id
        assert v["ts_date"] == r.event_ts.strftime("%Y%m%d") and v["ts_time"] == r.event_ts.strftime("%H:%M:%S")
        if r.room is not None:
            assert v["room"] == r.room and "X" not in v
        else:
            assert (v["X"], v["Y"], v["Z"]) == (r.x, r.y, r.z) and "room" not in v


def test_published_reports_carry_strings(spark, small_dir):
    for r in monitoring.report_publish(spark, small_dir).limit(50).collect():
        v = json.loads(r.value)
        assert r.topic == "REPORT" and all(isinstance(x, str) for x in v.values())
        assert float(v["average_ingestion_time"]) > 0 and v["tenant"] == r.tenant
