"""Arrival-closed ingest reports: a period ends only when a message arrives late enough.

Per topic, messages are ordered by (broker time, partition, offset). The first
message starts the clock at its time s; the first later message with time at
least s + P closes a report that includes it, and the clock restarts at that
message's time. Each close depends on the one before, so the chain cannot be
expressed with windows.

To keep every task bounded, a topic is cut into day chunks, each a row that holds the
day's times in order. Within a chunk the chain is fully determined by the first close
inside it, and that close can only be a message less than P after the chunk start (or
the first message after that). ``day_exits`` computes, per chunk, the time at which the
chain leaves the chunk for each such entry; ``day_entries`` stitches a topic's chunks in
order; ``day_closes`` replays the chosen entry of each chunk and emits its closes. Counts
and field totals of earlier chunks are added at the end. All three work on columns of
arrays, so their cost follows the messages and not the number of topics and days.

When the busiest topic-day exceeds ``DAY_CHUNK_MAX_ROWS``, the boundaries come
instead from ``arrival_chain.arrival_closes``, which never holds more than a
few report periods of a topic in one task (at the price of many small groups).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesense.operators.arrival_chain import arrival_closes
from sitesense.operators.sequences import running_sum

CHUNK_US = 86_400 * 1_000_000
# Largest topic-day handled as one row; busier data uses the period-map fold.
DAY_CHUNK_MAX_ROWS = 5_000_000
LONGS = T.ArrayType(T.LongType())
_ORDER = ["ts_us", "partition", "offset"]


@F.pandas_udf(T.StructType().add("entries", LONGS).add("exits", LONGS))
def day_exits(times: pd.Series, chunk: pd.Series, period: pd.Series) -> pd.DataFrame:
    """Times at which a chunk's chain can begin, and the last close that follows from each."""
    entries, exits = [], []
    for day, start, p in zip(times, chunk * CHUNK_US, period):
        after = np.searchsorted(day, day + p)
        at = np.arange(min(np.searchsorted(day, start + p) + 1, len(day)))
        entries.append(day[at])
        while len(more := np.flatnonzero(after[at] < len(day))):
            at[more] = after[at[more]]
        exits.append(day[at])
    return pd.DataFrame({"entries": entries, "exits": exits})


@F.pandas_udf(LONGS)
def day_entries(entries: pd.Series, exits: pd.Series, period: pd.Series) -> pd.Series:
    """For each of a topic's chunks in order, the time of its first close, or null; in the first chunk, of the clock's start."""
    chosen = []
    for days, ends, p in zip(entries, exits, period):
        clock, first = None, []
        for day, end in zip(days, ends):
            i = 0 if clock is None else int(np.searchsorted(day, clock + p))
            first.append(int(day[i]) if i < len(day) else None)
            clock = int(end[i]) if i < len(day) else clock
        chosen.append(first)
    return pd.Series(chosen)


@F.pandas_udf(T.StructType().add("place", LONGS).add("ts_us", LONGS).add("fields", LONGS))
def day_closes(times: pd.Series, fields: pd.Series, entry: pd.Series, period: pd.Series) -> pd.DataFrame:
    """A chunk's closes from its first one on: their places from 1, times, and the fields of the day up to them."""
    closes = []
    for day, sizes, first, p in zip(times, fields, entry, period):
        after = np.searchsorted(day, day + p)
        at, places = int(np.searchsorted(day, first)), []
        while at < len(day):
            places.append(at)
            at = int(after[at])
        closes.append((np.array(places) + 1, day[places], np.cumsum(sizes, dtype="int64")[places]))
    return pd.DataFrame(closes, columns=["place", "ts_us", "fields"])


def arrival_closed_reports(
    messages: DataFrame, tenants: DataFrame, max_chunk_rows: int = DAY_CHUNK_MAX_ROWS
) -> DataFrame:
    """Reports per topic in arrival-closed periods of the tenant's ``report_period_s``.

    ``messages`` holds one row per distinct message of a registered topic with
    ``tenant, topic, partition, offset, ingest_ts, n_fields``.
    """
    df = messages.join(F.broadcast(tenants.select("tenant", "report_period_s")), ["tenant"])
    df = df.select(
        "tenant", "topic", "partition", "offset", "n_fields",
        F.unix_micros("ingest_ts").alias("ts_us"), "ingest_ts",
        (F.col("report_period_s").cast("long") * 1_000_000).alias("period_us"),
    )
    df = df.withColumn("chunk", F.floor(F.col("ts_us") / F.lit(CHUNK_US)).cast("long")).checkpoint(eager=True)
    busiest = df.groupBy("topic", "chunk").count().agg(F.max("count")).first()[0] or 0
    closes = _period_closes(df) if busiest > max_chunk_rows else _day_chunk_closes(df)
    owners = df.select("topic", "tenant", "period_us").distinct()
    w = Window.partitionBy("topic").orderBy("rank")
    rep = closes.join(owners, ["topic"]).select(
        "tenant",
        "topic",
        F.row_number().over(w).cast("int").alias("report_no"),
        F.timestamp_micros("ts_us").alias("closed_at"),
        (F.col("rank") - F.coalesce(F.lag("rank").over(w), F.lit(0))).cast("long").alias("messages"),
        F.col("cum_fields").alias("total_size"),
        "period_us",
    )
    return rep.select(
        "tenant", "topic", "report_no", "closed_at", "messages", "total_size",
        ((F.col("period_us") / 1_000_000.0) / F.col("messages")).alias("average_ingestion_time"),
    )


def _period_closes(df: DataFrame) -> DataFrame:
    """Closing messages from the fold over report periods, for topics too busy for day chunks."""
    df = running_sum(df.withColumn("one", F.lit(1)), ["topic"], _ORDER, "one", "rank", ts_col="ingest_ts")
    df = running_sum(df, ["topic"], _ORDER, "n_fields", "cum_fields", ts_col="ingest_ts").checkpoint(eager=True)
    ranks = arrival_closes(df.select("topic", "rank", "ts_us", "period_us"))
    return df.select("topic", "rank", "ts_us", "cum_fields").join(ranks, ["topic", "rank"])


def _day_chunk_closes(df: DataFrame) -> DataFrame:
    """Closing messages by day chunks: exits, stitch, closes (see the module notes)."""
    topic = ["topic", "period_us"]
    days = df.groupBy(*topic, "chunk").agg(F.sort_array(F.collect_list(F.struct(*_ORDER, "n_fields"))).alias("day"))
    days = days.select(*topic, "chunk", F.col("day.ts_us").alias("times"), F.col("day.n_fields").alias("fields")).checkpoint(eager=True)
    sizes = days.select(
        *topic, "chunk", day_exits("times", "chunk", "period_us").alias("way"), F.size("times").cast("long").alias("n"),
        F.aggregate("fields", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_fields"),
    )
    earlier = Window.partitionBy("topic").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *topic, "chunk", "way", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank_before"),
        F.coalesce(F.sum("n_fields").over(earlier), F.lit(0)).alias("fields_before"),
    )
    walk = sizes.groupBy(*topic).agg(F.sort_array(F.collect_list(F.struct("chunk", "rank_before", "fields_before", "way"))).alias("w"))
    entry = day_entries(F.col("w.way.entries"), F.col("w.way.exits"), F.col("period_us")).alias("entry")
    walk = walk.select("topic", F.col("w.chunk").alias("chunk"), F.col("w.rank_before").alias("rank_before"), F.col("w.fields_before").alias("fields_before"), entry)
    chosen = walk.select("topic", F.inline(F.arrays_zip("chunk", "rank_before", "fields_before", "entry"))).filter("entry is not null")
    found = days.join(chosen, ["topic", "chunk"]).withColumn("c", day_closes("times", "fields", "entry", "period_us"))
    closes = found.select("topic", "rank_before", "fields_before", F.inline(F.arrays_zip(*[F.col(f"c.{c}").alias(c) for c in ("place", "ts_us", "fields")])))
    ranked = closes.select("topic", (F.col("rank_before") + F.col("place")).alias("rank"), "ts_us", (F.col("fields_before") + F.col("fields")).alias("cum_fields"))
    # The first message starts the clock and closes nothing.
    return ranked.filter("rank > 1")
