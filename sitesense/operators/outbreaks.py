"""Trace an infection through chains of people who were in a room together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.operators.sequences import bucket_width, running_max

# Time together in a room after which an infected person has infected another.
EXPOSURE_SECONDS = 15 * 60


def _exposures(visits: DataFrame, carriers: DataFrame, width: int) -> DataFrame:
    """When each person of ``visits`` is first infected by one of ``carriers``: ``part_id, at``.

    Times are in seconds. Visits and the carriers' infectious stays pass by in order of
    their starts, so nobody is paired with everyone in a room. A visit is infected at its
    start by the earlier stay that lasts longest; otherwise by the next stay to begin.
    """
    since = F.greatest("entry", "at")
    stays = visits.join(carriers, "part_id").select("room", since.alias("entry"), "exit").filter(F.col("exit") - F.col("entry") >= EXPOSURE_SECONDS)
    both = stays.withColumns({"lasts": F.col("exit"), "part_id": F.lit(None).cast("long"), "back": -F.col("entry")}).unionByName(
        visits.select("room", "entry", "exit", "part_id"), allowMissingColumns=True
    )
    both = both.withColumns({"ts": F.timestamp_seconds("entry"), "ts_back": F.timestamp_seconds(-F.col("entry")), "is_visit": F.col("part_id").isNotNull()})
    both = running_max(both, ["room"], ["ts", "is_visit"], "lasts", "longest", ts_col="ts", bucket_seconds=width)
    both = running_max(both, ["room"], ["ts_back", "is_visit"], "back", "next", ts_col="ts_back", bucket_seconds=width)
    start = F.when(F.col("longest") - F.col("entry") >= EXPOSURE_SECONDS, F.col("entry")).otherwise(-F.col("next"))
    met = both.filter("is_visit").select("part_id", "exit", (start + EXPOSURE_SECONDS).alias("at"))
    return met.filter(F.col("at") <= F.col("exit")).groupBy("part_id").agg(F.min("at").alias("at"))


def outbreak_spread(visits: DataFrame, person: int, start: str, end: str) -> DataFrame:
    """Everyone infected before ``end`` if ``person`` is from ``start`` on: ``part_id, infected_at, passes``.

    ``visits`` are room visits of one tenant; those without an exit don't count.
    An infected person infects another once both have been in a room for
    EXPOSURE_SECONDS, within one visit of each. ``infected_at`` is the earliest possible
    moment, and ``passes`` the least number of people that the infection went through
    to reach the person at that moment.
    """
    low, high = (F.unix_seconds(F.to_timestamp(F.lit(t))) for t in (start, end))
    known = visits.select("part_id", "room", "entry_ts", F.unix_seconds("entry_ts").alias("entry"), F.unix_seconds("exit_ts").alias("exit"))
    known = known.filter((F.col("exit") - F.greatest("entry", low) >= EXPOSURE_SECONDS) & (F.col("entry") < high)).checkpoint()
    width = bucket_width(known, ["room"], "entry_ts")
    known = known.drop("entry_ts")

    # The earliest moments: whoever is infected earlier than known so far may infect others earlier.
    first = visits.sparkSession.range(1).select(F.lit(person).cast("long").alias("part_id"), low.alias("at"))
    infected = changed = first.checkpoint()
    while not changed.isEmpty():
        offers = _exposures(known, changed, width).filter(F.col("at") < high).withColumnRenamed("at", "offer")
        merged = infected.join(offers, "part_id", "full").select("part_id", F.least("at", "offer").alias("at"), F.coalesce(F.col("offer") < F.col("at"), F.col("at").isNull()).alias("earlier")).checkpoint()
        infected, changed = merged.drop("earlier"), merged.filter("earlier").drop("earlier")

    # The passes: people reached at just their moment by those of the pass before.
    carriers = first.withColumn("passes", F.lit(0)).checkpoint()
    reached, passes = carriers, 0
    while not carriers.isEmpty():
        passes += 1
        offers = _exposures(known, carriers.drop("passes"), width)
        carriers = infected.join(offers, ["part_id", "at"]).join(reached, "part_id", "left_anti").withColumn("passes", F.lit(passes)).checkpoint()
        reached = reached.unionByName(carriers)
    return reached.select("part_id", F.timestamp_seconds("at").alias("infected_at"), "passes")
