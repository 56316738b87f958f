"""Arrival-closed ingest reports, followed live with keyed streaming state.

Spark keeps a few numbers for each topic: when its clock started, what has come since,
and the last offset read of each partition. Messages come in the broker's order; where
micro-batches begin and end changes no report. Copies delivered again are skipped by
their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

REPORT_SCHEMA = "tenant string, topic string, report_no int, closed_at_us long, messages long, total_size long, average_ingestion_time double"
CLOCK_SCHEMA = "start_us long, pending long, total_size long, reports int, partitions array<int>, offsets array<long>"


def follow_topic(key: tuple[str, str, int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Reports that one topic's new messages close."""
    tenant, topic, period = key[0], key[1], int(key[2])
    start, pending, total, reports, partitions, offsets = state.get if state.exists else (None, 0, 0, 0, [], [])
    seen = dict(zip(partitions, offsets))
    # Most topics bring few messages at a time, for which plain arrays cost far less than data frames.
    parts = [[frame[column].to_numpy() for column in ("partition", "offset", "ingest_us", "n_fields")] for frame in frames]
    columns = np.array([np.concatenate(column) for column in zip(*parts)], dtype="int64")
    columns = columns[:, np.lexsort((columns[1], columns[0]))]
    is_copy = np.append(False, (np.diff(columns[:2]) == 0).all(axis=0))
    known, place = np.unique(columns[0], return_inverse=True)
    last_read = np.array([seen.get(partition, -1) for partition in known.tolist()])
    new = columns[:, ~is_copy & (columns[1] > last_read[place])]
    if not new.size:
        return
    # What is left is in order of partition and offset, which a stable sort keeps among equal times.
    seen |= dict(zip(new[0].tolist(), new[1].tolist()))
    new = new[:, np.argsort(new[2], kind="stable")]
    times, sizes = new[2], total + new[3].cumsum()
    start = int(times[0]) if start is None else start
    closes, done = [], 0
    while (at := int(np.searchsorted(times, start + period * 1_000_000))) < len(times):
        # Older messages of a later batch never close a report again.
        at = max(at, done)
        messages, reports = pending + at + 1 - done, reports + 1
        closes.append((tenant, topic, reports, int(times[at]), messages, int(sizes[at]), period / messages))
        start, pending, done = int(times[at]), 0, at + 1
    state.update((start, pending + len(times) - done, int(sizes[-1]), reports, list(map(int, seen)), list(map(int, seen.values()))))
    yield pd.DataFrame(closes, columns=[field.split()[0] for field in REPORT_SCHEMA.split(", ")])


def live_arrival_reports(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """A stream of the reports that a stream of messages closes (see ``arrival_closed_reports``).

    ``messages`` has ``tenant, topic, partition, offset, ingest_ts, n_fields``.
    """
    timed = messages.join(F.broadcast(tenants.select("tenant", "report_period_s")), "tenant")
    timed = timed.select("tenant", "topic", "report_period_s", "partition", "offset", F.unix_micros("ingest_ts").alias("ingest_us"), "n_fields")
    return timed.groupBy("tenant", "topic", "report_period_s").applyInPandasWithState(
        follow_topic, REPORT_SCHEMA, CLOCK_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
