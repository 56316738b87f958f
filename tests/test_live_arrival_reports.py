"""Arrival-closed reports from a stream equal those over the whole log, wherever batches are cut."""

import pytest

from sitesense.plans import monitoring, streams


@pytest.mark.parametrize("parts", [1, 5])
def test_live_reports_equal_batch_reports(spark, small_dir, parts):
    rows = lambda df: sorted(map(tuple, df.collect()))
    found = rows(streams.arrival_closed_stream(spark, small_dir, parts))
    assert found == rows(monitoring.arrival_closed_report(spark, small_dir))
    assert len(found) > 20
