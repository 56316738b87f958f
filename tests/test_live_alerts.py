"""Live alerts against a plain replay of the message log, instant by instant."""

from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from sitesense.plans import messages, streams
from sitesense.plans.inputs import Inputs

DAY = timedelta(hours=24)


def replayed(spark, folder):
    inputs = Inputs(spark, folder)
    capacity = {(r.tenant, r.room): r.capacity for r in inputs.rooms.collect()}
    rows = sorted(messages.require_fields(spark, folder).collect(), key=lambda r: r.ingest_ts)
    end = inputs.messages("timestamp").agg({"timestamp": "max"}).first()[0]
    alerts, latest, heard, opened = set(), {}, {}, {}
    for now, instant in groupby(rows, lambda r: r.ingest_ts):
        for r in instant:
            last = heard.get(r.topic, now)
            if now - last > DAY:
                alerts.add((r.tenant, "silent", r.topic, last + DAY, now))
            heard[r.topic] = now
            if r.reason is None and r.room:
                new = (r.event_ts, r.ingest_ts, r.topic, r.partition, r.offset, r.room)
                latest[r.tenant, r.part_id] = max(new, latest.get((r.tenant, r.part_id), new))
        people = defaultdict(int)
        for (tenant, _), reading in latest.items():
            people[tenant, reading[-1]] += 1
        for room, most in capacity.items():
            if people[room] > most:
                opened.setdefault(room, now)
            elif room in opened:
                alerts.add((room[0], "crowded", room[1], opened.pop(room), now))
    alerts |= {(tenant, "crowded", room, at, None) for (tenant, room), at in opened.items()}
    owner = {r.topic: r.tenant for r in rows}
    return alerts | {(owner[t], "silent", t, last + DAY, None) for t, last in heard.items() if last + DAY <= end}


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_equal_a_replay_of_the_log(spark, small_dir, parts):
    found = [tuple(r) for r in streams.live_alerts(spark, small_dir, parts).collect()]
    expected = replayed(spark, small_dir)
    assert len(found) == len(set(found))
    assert set(found) == expected
    assert {a[1] for a in found} == {"crowded", "silent"}
