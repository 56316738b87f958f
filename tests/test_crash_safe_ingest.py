"""Stores, quarantine and reports that readers see change together or not at all."""

from collections import Counter
from datetime import timedelta

import pytest

from sitesense.plans import messages, streams
from sitesense.sources.commits import CommittedTables


def test_rows_appear_only_with_their_commit(spark, tmp_path):
    tables = CommittedTables(spark, str(tmp_path))
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "n long")
    read = lambda table: sorted(r.n for r in tables.read(table, "n long").collect())
    broken, whole = tables.begin(), tables.begin()
    broken.write("left", rows(1, 2))
    assert (read("left"), read("right")) == ([], [])
    whole.write("left", rows(1, 2))
    whole.write("right", rows(3))
    assert (read("left"), read("right")) == ([], [])
    whole.commit(0)
    again = tables.begin()
    again.write("left", rows(9))
    again.commit(0)
    assert (read("left"), read("right")) == ([1, 2], [3])
    later = tables.begin()
    later.write("left", rows(4))
    later.commit(1)
    assert (read("left"), read("right")) == ([1, 2, 4], [3])


def test_readers_see_whole_weeks(spark, small_dir):
    week = lambda ts: ts.date() - timedelta(days=ts.weekday())
    good, bad = Counter(), Counter()
    for r in messages.require_fields(spark, small_dir).collect():
        (bad if r.reason else good)[week(r.ingest_ts)] += 1
    expected, stored, quarantined = [], 0, 0
    for start in sorted(good | bad):
        expected.append((start, 1, stored, quarantined, stored + quarantined))
        stored, quarantined = stored + good[start], quarantined + bad[start]
        expected.append((start, 2, stored, quarantined, stored + quarantined))
    assert [tuple(r) for r in streams.crash_safe_ingest(spark, small_dir).collect()] == expected
    assert stored and quarantined


def test_other_errors_are_not_taken_for_a_drill(spark, small_dir, monkeypatch):
    def fail(*args):
        raise RuntimeError("no space")

    monkeypatch.setattr(streams, "ingest_together", fail)
    with pytest.raises(RuntimeError):
        streams.crash_safe_ingest(spark, small_dir)
