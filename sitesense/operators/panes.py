"""Trailing windows that are refreshed at a steady pace, kept as counts of short panes.

A reading enters the window at the first refresh after it arrives and leaves it a
window's length later. Counting readings once for each person and refresh is therefore
enough to know the window at any refresh: panes that enter are added, panes that
expire are taken off, and no refresh reads the window again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.operators.sequences import running_sum


def count_panes(readings: DataFrame, pane_seconds: int) -> DataFrame:
    """Readings per tenant, person and refresh that first shows them: ``tenant, enters, part_id, n``."""
    micros = pane_seconds * 1_000_000
    enters = F.timestamp_micros(F.ceil(F.unix_micros("ingest_ts") / F.lit(micros)).cast("long") * micros)
    return readings.groupBy("tenant", enters.alias("enters"), "part_id").agg(F.count("*").alias("n"))


def peaks_per_day(panes: DataFrame, tenants: DataFrame, pane_seconds: int) -> DataFrame:
    """The fullest refresh of each tenant and UTC date on which the window holds a reading.

    ``peak_at`` is the first refresh with the most readings, ``people`` the number of
    different people in the window then. Windows must be whole numbers of panes long.
    """
    timed = panes.join(F.broadcast(tenants.select("tenant", F.make_interval(hours="window_hours").alias("length"))), "tenant")
    timed = timed.withColumn("leaves", F.col("enters") + F.col("length"))
    last = F.col("leaves") - F.make_interval(secs=F.lit(pane_seconds))
    timed = timed.select("tenant", "part_id", "n", "enters", "leaves", F.sequence(F.to_date("enters"), F.to_date(last)).alias("dates"))

    change = lambda at, n: F.struct(at.alias("at"), n.alias("n"))
    turns = timed.groupBy("tenant", "enters", "leaves", "dates").agg(F.sum("n").alias("n"))
    sides = F.array(change(F.col("enters"), F.col("n")), change(F.col("leaves"), -F.col("n")))
    # Each day starts with what the day before left in the window.
    starts = F.transform("dates", lambda date: change(date.cast("timestamp"), F.lit(0).cast("long")))
    changes = turns.select("tenant", F.inline(F.concat(sides, starts))).groupBy("tenant", "at").agg(F.sum("n").alias("n"))
    held = running_sum(changes, ["tenant"], ["at"], "n", "readings", ts_col="at")
    first_peak = F.max(F.struct("readings", -F.unix_micros("at"))).alias("best")
    best = held.groupBy("tenant", F.to_date("at").alias("window_date")).agg(first_peak).filter("best.readings > 0")
    best = best.select("tenant", "window_date", F.col("best.readings").alias("peak"), F.timestamp_micros(-F.col("best.col2")).alias("peak_at"))

    # One row for each tenant and day: as small as the tenants and the calendar.
    dated = timed.withColumn("window_date", F.explode("dates")).join(F.broadcast(best), ["tenant", "window_date"])
    inside = dated.filter("enters <= peak_at and leaves > peak_at")
    return inside.groupBy("tenant", "window_date", "peak", "peak_at").agg(F.count_distinct("part_id").alias("people"))
