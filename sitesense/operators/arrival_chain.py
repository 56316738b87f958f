"""Arrival-closed report boundaries with every task bounded by a few report periods.

Per topic, time is cut into units of one report period P (epoch-aligned). A
close is at least P after the previous one, so a unit holds at most one close.
For a block of consecutive units, the first close inside it depends only on
the previous close x (which lies before the block): it is the first message at
or after x + P, which is either a message of the block's first unit or the
block's first message after that unit. A block is therefore summarised by a
*map* from each such possible entry to the last close of the chain inside the
block. Maps of FANOUT neighbouring blocks fold into the map of their parent
block (bottom-up), up to one block per topic. Starting from each topic's first
message, entries are then resolved top-down, and a unit's entry is its close.

A group never holds more than FANOUT child maps, each at most one unit's
messages plus one, so no task sees more than FANOUT report periods of a topic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FANOUT = 16
MAP_SCHEMA = "topic string, blk long, key_t long, key_r long, exit_t long, exit_r long, has_f boolean, period_us long"
ENTRY_SCHEMA = "topic string, blk long, entry_r long"


def _child_maps(pdf: pd.DataFrame) -> list[pd.DataFrame]:
    pdf = pdf.sort_values(["blk", "key_r"])
    _, starts = np.unique(pdf["blk"].to_numpy(), return_index=True)
    return [pdf.iloc[i:j] for i, j in zip(starts, list(starts[1:]) + [len(pdf)])]


def _first_at_or_after(child: pd.DataFrame, threshold: int):
    """The child's entry row for a previous close ``threshold - P``: first key at or after threshold."""
    keys = child["key_t"].to_numpy()
    i = int(np.searchsorted(keys, threshold, side="left"))
    return None if i >= len(keys) else child.iloc[i]


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Bottom-up: fold the maps of the child blocks of one parent into the parent's map."""
    topic, parent = pdf["topic"].iloc[0], int(pdf["parent"].iloc[0])
    p = int(pdf["period_us"].iloc[0])
    children = _child_maps(pdf)
    first = children[0]
    cols = ["key_t", "key_r", "exit_t", "exit_r"]
    if int(first["blk"].iloc[0]) == parent * FANOUT:
        key_t, key_r, exit_t, exit_r = (first[c].to_numpy(copy=True) for c in cols)
        has_f = bool(first["has_f"].iloc[0])
    else:
        key_t, key_r, exit_t, exit_r = (first[c].to_numpy(copy=True)[:1] for c in cols)
        has_f = True
    for child in children[1:]:
        ck, cx, cr = (child[c].to_numpy() for c in ("key_t", "exit_t", "exit_r"))
        i = np.searchsorted(ck, exit_t + p, side="left")
        hit = i < len(ck)
        j = np.minimum(i, len(ck) - 1)
        exit_t = np.where(hit, cx[j], exit_t)
        exit_r = np.where(hit, cr[j], exit_r)
        if not has_f:
            key_t = np.append(key_t, ck[0])
            key_r = np.append(key_r, child["key_r"].to_numpy()[0])
            exit_t = np.append(exit_t, cx[0])
            exit_r = np.append(exit_r, cr[0])
            has_f = True
    return pd.DataFrame({
        "topic": topic, "blk": parent, "key_t": key_t, "key_r": key_r, "exit_t": exit_t, "exit_r": exit_r,
        "has_f": has_f, "period_us": p,
    })


def _descend(pdf: pd.DataFrame) -> pd.DataFrame:
    """Top-down: from a parent's entry, find the entry (or none) of each child block."""
    topic = pdf["topic"].iloc[0]
    p = int(pdf["period_us"].iloc[0])
    entry = pdf["entry_r"].iloc[0]
    children = _child_maps(pdf)
    out = []
    x = None
    for child in children:
        if x is None:
            hit = child[child["key_r"] == entry]
            if hit.empty:
                continue
            row = hit.iloc[0]
        else:
            row = _first_at_or_after(child, x + p)
            if row is None:
                continue
        out.append((topic, int(row.blk), int(row.key_r)))
        x = int(row.exit_t)
    return pd.DataFrame(out, columns=["topic", "blk", "entry_r"])


def arrival_closes(messages: DataFrame) -> DataFrame:
    """Closing messages per topic: ``topic, rank`` of every report-closing message.

    ``messages`` holds ``topic, rank, ts_us, period_us`` with ``rank`` the
    position of each distinct message in the topic's (time, partition, offset)
    order, from 1.
    """
    spark = messages.sparkSession
    unit = F.floor(F.col("ts_us") / F.col("period_us")).cast("long")
    level = messages.select(
        "topic", unit.alias("blk"), F.col("ts_us").alias("key_t"), F.col("rank").alias("key_r"),
        F.col("ts_us").alias("exit_t"), F.col("rank").alias("exit_r"), F.lit(False).alias("has_f"), "period_us",
    ).checkpoint(eager=True)
    levels = [level]
    while level.groupBy("topic").agg(F.countDistinct("blk").alias("n")).filter("n > 1").limit(1).count() > 0:
        parent = F.floor(F.col("blk") / F.lit(FANOUT)).cast("long")
        level = level.withColumn("parent", parent).groupBy("topic", "parent").applyInPandas(_fold, MAP_SCHEMA)
        level = level.checkpoint(eager=True)
        levels.append(level)
    starts = messages.filter(F.col("rank") == 1).select("topic", F.col("rank").alias("entry_r"))
    entries = levels[-1].select("topic", "blk").distinct().join(starts, ["topic"])
    for depth in range(len(levels) - 1, 0, -1):
        child_maps = levels[depth - 1].withColumn("parent", F.floor(F.col("blk") / F.lit(FANOUT)).cast("long"))
        joined = child_maps.join(
            entries.select("topic", F.col("blk").alias("parent"), "entry_r"), ["topic", "parent"]
        )
        entries = joined.groupBy("topic", "parent").applyInPandas(_descend, ENTRY_SCHEMA).checkpoint(eager=True)
    return entries.filter(F.col("entry_r") > 1).select("topic", F.col("entry_r").alias("rank"))
