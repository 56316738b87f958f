"""Infections traced over shared rooms, against a plain replay of all meetings in order of time."""

import datetime as dt
import random

import pytest
from sitesense.operators.outbreaks import EXPOSURE_SECONDS, outbreak_spread

START, END = "2026-02-09 00:00:00", "2026-02-10 00:00:00"
ZERO = dt.datetime(2026, 2, 9)
VISIT = "part_id long, room string, entry_ts timestamp, exit_ts timestamp"


def minute(m):
    return None if m is None else ZERO + dt.timedelta(minutes=m)


def spread(spark, visits):
    rows = spark.createDataFrame([(p, room, minute(a), minute(b)) for p, room, a, b in visits], VISIT)
    return {r.part_id: (int((r.infected_at - ZERO).total_seconds() // 60), r.passes) for r in outbreak_spread(rows, 1, START, END).collect()}


def replay(visits, first=1, last=24 * 60):
    """Settle people in order of infection, as the next to be infected can't be infected earlier."""
    stay, settled, open_ = EXPOSURE_SECONDS // 60, {}, {first: (0, 0)}
    while open_:
        person = min(open_, key=lambda p: open_[p])
        at, passes = settled[person] = open_.pop(person)
        for p, room, a, b in visits:
            for q, other, c, d in visits if p == person and b is not None else ():
                if q in settled or other != room or d is None:
                    continue
                when = max(a, c, at) + stay
                if when <= min(b, d) and when < last:
                    open_[q] = min(open_.get(q, (when, passes + 1)), (when, passes + 1))
    return settled


def test_chain_through_a_lounge(spark):
    visits = [(1, "lounge", 540, 570), (2, "lounge", 550, 600), (3, "lounge", 560, 600), (4, "lounge", 590, None), (5, "hall", 540, 600)]
    assert spread(spark, visits) == {1: (0, 0), 2: (565, 1), 3: (580, 2)}
    visits[0] = (1, "lounge", 540, 575)
    assert spread(spark, visits) == {1: (0, 0), 2: (565, 1), 3: (575, 1)}


def test_person_without_visits(spark):
    assert spread(spark, []) == {1: (0, 0)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_visits(spark, seed):
    rng = random.Random(seed)
    visits = []
    for person in range(1, 26):
        now = rng.randrange(-120, 300)
        while now < 24 * 60:
            until = now + rng.choice([5, 15, 20, 45, 90])
            visits.append((person, rng.choice("abcdefgh"), now, until if rng.random() < 0.95 else None))
            now = until + rng.choice([0, 0, 60, 200])
    expected = replay(visits)
    assert len(expected) > 5 and max(p for _, p in expected.values()) > 1
    assert spread(spark, visits) == expected
