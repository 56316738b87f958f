"""Ordered analytics on hand-built readings, checked against the definitions directly."""

import datetime as dt
import random

import pandas as pd
from sitesense.operators import sequences as S

SCHEMA = "tenant string, part_id long, event_ts timestamp, ingest_ts timestamp, topic string, partition int, offset long, room string"


def readings(spark, rows):
    out = []
    for i, (tenant, pid, ts, room) in enumerate(rows):
        out.append((tenant, pid, ts, ts + dt.timedelta(seconds=1), "t", 0, i, room))
    return spark.createDataFrame(out, SCHEMA)


def at(h, m, day=10):
    return dt.datetime(2026, 2, day, h, m)


WORKED = [
    ("A", 1, at(9, 0), "hall"),
    ("A", 1, at(9, 10), "kitchen"),
    ("A", 1, at(9, 20), "kitchen"),
    ("A", 1, at(9, 40), "hall"),
    ("A", 2, at(9, 15), "kitchen"),
    ("A", 2, at(9, 30), "bathroom"),
]


def test_dwell_profile_worked_example(spark):
    got = {(r.part_id, r.room): r.seconds for r in S.dwell_profile(readings(spark, WORKED)).collect()}
    assert got == {(1, "hall"): 600, (1, "kitchen"): 1800, (2, "kitchen"): 900}


def test_room_transitions_worked_example(spark):
    got = {(r.part_id, r.from_room, r.to_room): r.moves for r in S.room_transitions(readings(spark, WORKED)).collect()}
    assert got == {(1, "hall", "kitchen"): 1, (1, "kitchen", "hall"): 1, (2, "kitchen", "bathroom"): 1}


def test_room_occupancy_worked_example(spark):
    occ = S.room_occupancy(readings(spark, WORKED)).filter("room = 'kitchen'").orderBy("ts").collect()
    assert [(r.ts.strftime("%H:%M"), r.people) for r in occ] == [
        ("09:10", 1), ("09:15", 2), ("09:20", 2), ("09:30", 1), ("09:40", 0)
    ]


def test_stay_across_midnight_is_cut(spark):
    rows = [("A", 1, dt.datetime(2026, 2, 10, 23, 0), "lounge"), ("A", 1, dt.datetime(2026, 2, 11, 1, 30), "hall")]
    got = {(str(r.event_date), r.room): r.seconds for r in S.dwell_profile(readings(spark, rows)).collect()}
    assert got == {("2026-02-10", "lounge"): 3600, ("2026-02-11", "lounge"): 5400}


def brute_force(rows):
    df = pd.DataFrame(rows, columns=["tenant", "part_id", "event_ts", "room"])
    df["offset"] = range(len(df))
    df = df.sort_values(["tenant", "part_id", "event_ts", "offset"])
    df["next_ts"] = df.groupby(["tenant", "part_id"])["event_ts"].shift(-1)
    df["prev_room"] = df.groupby(["tenant", "part_id"])["room"].shift(1)
    df["start"] = (df["prev_room"].isna() | (df["prev_room"] != df["room"])).astype(int)
    df["visit_no"] = df.groupby(["tenant", "part_id"])["start"].cumsum()
    visits = df.groupby(["tenant", "part_id", "visit_no"]).agg(
        room=("room", "first"), entry_ts=("event_ts", "first"), exit_ts=("next_ts", lambda s: s.iloc[-1]), readings=("room", "size")
    )
    return df, visits


def test_sequences_match_brute_force_across_bucket_edges(spark):
    rnd = random.Random(11)
    rows = []
    base = dt.datetime(2026, 2, 10, 22, 0)
    for pid in range(1, 5):
        t = base
        for _ in range(60):
            t = t + dt.timedelta(seconds=rnd.choice([0, 1, 30, 600, 3599, 3600, 7300]))
            rows.append(("A", pid, t, rnd.choice(["hall", "kitchen", "lounge"])))
    df, visits = brute_force(rows)
    got = S.room_visits(readings(spark, rows)).toPandas().set_index(["tenant", "part_id", "visit_no"]).sort_index()
    want = visits.sort_index()
    assert len(got) == len(want)
    assert (got["room"].values == want["room"].values).all()
    assert (got["readings"].values == want["readings"].values).all()
    assert [None if pd.isna(v) else pd.Timestamp(v) for v in got["exit_ts"]] == [
        None if pd.isna(v) else pd.Timestamp(v) for v in want["exit_ts"]
    ]
    occ = S.room_occupancy(readings(spark, rows)).toPandas()
    assert (occ["people"] >= 0).all()
    for _, r in occ.sample(30, random_state=1).iterrows():
        inside = df[(df["room"] == r["room"]) & (df["event_ts"] <= r["ts"]) & (df["next_ts"].isna() | (df["next_ts"] > r["ts"]))]
        assert len(inside) == r["people"]


def test_narrow_buckets_give_the_same_answer(spark):
    rnd = random.Random(3)
    rows, t = [], dt.datetime(2026, 2, 10, 8, 0)
    for _ in range(200):
        t = t + dt.timedelta(seconds=rnd.choice([0, 1, 7, 45]))
        rows.append(("A", 1, t, rnd.choice(["hall", "kitchen"])))
    df = readings(spark, rows)
    assert S.bucket_width(df, ["tenant", "part_id"], max_rows=10) < 3600
    wide = S.with_neighbours(df, S.PERSON, S.ORDER, ["event_ts"], bucket_seconds=3600)
    narrow = S.with_neighbours(df, S.PERSON, S.ORDER, ["event_ts"], bucket_seconds=13)
    cols = ["offset", "prev_event_ts", "next_event_ts"]
    assert sorted(map(tuple, wide.select(*cols).collect())) == sorted(map(tuple, narrow.select(*cols).collect()))


def test_sensor_silence_gaps_and_tail(spark):
    t0 = dt.datetime(2026, 2, 1, 12, 0)
    times = [t0, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=30),
             t0 + dt.timedelta(hours=30, minutes=5)]
    rows = [("A", 7, t, t + dt.timedelta(seconds=1), "0001", 0, i, "hall") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.silent_from, r.silent_until, r.silent_seconds) for r in S.sensor_silence(df, 24 * 3600, "2026-02-05 00:00:00").collect())
    gap_end = t0 + dt.timedelta(hours=30)
    tail_from = t0 + dt.timedelta(hours=30, minutes=5)
    as_of = dt.datetime(2026, 2, 5)
    assert got == [
        (t0 + dt.timedelta(hours=1), gap_end, 29 * 3600),
        (tail_from, as_of, int((as_of - tail_from).total_seconds())),
    ]


def test_sensor_silence_needs_no_pass_of_its_own_over_readings(spark):
    df = readings(spark, [("A", 1, at(9, 0), "hall"), ("A", 1, at(9, 5), "hall"), ("A", 1, at(9, 20), "hall"), ("A", 1, at(11, 0), "hall")])
    spark.sparkContext.setJobGroup("silence", "plan only")
    found = S.sensor_silence(df, 600, "2026-02-10 11:10:00")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("silence")
    assert sorted((r.silent_from, r.silent_until, r.silent_seconds) for r in found.collect()) == [(at(9, 5), at(9, 20), 900), (at(9, 20), at(11, 0), 6000)]
