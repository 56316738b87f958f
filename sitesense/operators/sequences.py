"""Ordered per-person and per-room analytics: visits, stays, dwell time, moves, occupancy.

Spark sorts a window partition inside one task, so a window over a person's or
a room's whole history would put a chatty sensor's entire traffic in one task.
Every ordered computation here is therefore cut into epoch-aligned time buckets
(``ORDER_BUCKET_SECONDS``): the window runs per key *and bucket*, and the rows
just across a bucket edge are brought in as sentinel rows taken from per-bucket
first/last aggregates (one row per key and bucket). Running totals carry the
sums of earlier buckets the same way. A task then sorts at most one bucket of
one key, whatever the key's share of the data. The bucket width starts at one
hour and narrows (``bucket_width``) when the busiest key-hour holds more than
``ORDER_BUCKET_MAX_ROWS`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesense.config import ORDER_BUCKET_MAX_ROWS, ORDER_BUCKET_SECONDS
from sitesense.functions.time import epoch_bucket

ORDER = ["event_ts", "ingest_ts", "topic", "partition", "offset"]
PERSON = ["tenant", "part_id"]
_B = "_bucket"
_S = "_sentinel"


def bucket_width(
    df: DataFrame, keys: Sequence[str], ts_col: str = "event_ts", max_rows: int = ORDER_BUCKET_MAX_ROWS
) -> int:
    """Bucket width in seconds so that no key has more than ``max_rows`` rows in one bucket.

    Starts from ``ORDER_BUCKET_SECONDS`` and divides it by the busiest
    key-bucket's excess (one aggregate over the input, returning one number).
    """
    busiest = (
        df.groupBy(*keys, epoch_bucket(F.col(ts_col), ORDER_BUCKET_SECONDS).alias("_b"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    if not busiest or busiest <= max_rows:
        return ORDER_BUCKET_SECONDS
    factor = -(-busiest // max_rows)
    return max(1, ORDER_BUCKET_SECONDS // factor)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    *,
    ts_col: str = "event_ts",
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``carry``.

    They hold the values of the previous and the following row of the same
    ``keys`` in ``order`` (which must be a total order within a key), or null
    at the ends.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    bucket_seconds = bucket_seconds or bucket_width(df, keys, ts_col)
    fields = list(dict.fromkeys(order + carry))
    df = df.withColumn(_B, epoch_bucket(F.col(ts_col), bucket_seconds))
    edges = df.groupBy(*keys, _B).agg(
        F.min(F.struct(*fields)).alias("_first"), F.max(F.struct(*fields)).alias("_last")
    )
    w = Window.partitionBy(*keys).orderBy(_B)
    edges = edges.select(
        *keys,
        _B,
        "_first",
        "_last",
        F.lag(_B).over(w).alias("_prev_b"),
        F.lead(_B).over(w).alias("_next_b"),
    )
    # The first row of a bucket closes the previous bucket; the last row opens the next one.
    across = F.array(
        F.struct(F.col("_prev_b").alias(_B), F.col("_first").alias("_row")), F.struct(F.col("_next_b").alias(_B), F.col("_last").alias("_row"))
    )
    sentinels = edges.select(*keys, F.inline(across)).filter(F.col(_B).isNotNull()).select(
        *keys, _B, *[F.col(f"_row.{c}").alias(c) for c in fields if c not in keys], F.lit(True).alias(_S)
    )
    rows = df.withColumn(_S, F.lit(False))
    both = rows.unionByName(sentinels, allowMissingColumns=True)
    wb = Window.partitionBy(*keys, _B).orderBy(*order)
    out = both.select(
        "*",
        *[F.lag(c).over(wb).alias(f"prev_{c}") for c in carry],
        *[F.lead(c).over(wb).alias(f"next_{c}") for c in carry],
    )
    return out.filter(~F.col(_S)).drop(_S, _B)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    *,
    ts_col: str,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of the same keys up to and including this one."""
    keys, order = list(keys), list(order)
    bucket_seconds = bucket_seconds or bucket_width(df, keys, ts_col)
    df = df.withColumn(_B, epoch_bucket(F.col(ts_col), bucket_seconds))
    totals = df.groupBy(*keys, _B).agg(F.sum(value).alias("_t"))
    w = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, _B, F.coalesce(F.sum("_t").over(w), F.lit(0)).alias("_carried"))
    wb = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.sum(value).over(wb))
    joined = local.join(carried, keys + [_B], "inner")
    return joined.withColumn(out, (F.col("_carried") + F.col("_local")).cast("long")).drop(_B, "_carried", "_local")


def running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, *, ts_col: str, bucket_seconds: int | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the rows of the same keys up to and including this one."""
    keys = list(keys)
    df = df.withColumn(_B, epoch_bucket(F.col(ts_col), bucket_seconds or bucket_width(df, keys, ts_col)))
    greatest = df.groupBy(*keys, _B).agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = greatest.select(*keys, _B, F.max("_m").over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.withColumn("_local", F.max(value).over(within)).join(carried, keys + [_B])
    return joined.withColumn(out, F.greatest("_carried", "_local")).drop(_B, "_carried", "_local")


def stays(room_readings: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Room readings with ``left_ts``: the person's next room reading's event time (null for the last)."""
    df = with_neighbours(room_readings, PERSON, ORDER, ["event_ts", "room"], bucket_seconds=bucket_seconds)
    return df.withColumnRenamed("next_event_ts", "left_ts")


def room_visits(room_readings: DataFrame) -> DataFrame:
    """Maximal runs of a person's consecutive readings in one room, numbered from 1."""
    width = bucket_width(room_readings, PERSON)
    df = stays(room_readings, width)
    df = df.withColumn("_start", (F.col("prev_room").isNull() | (F.col("prev_room") != F.col("room"))).cast("long"))
    df = running_sum(df, PERSON, ORDER, "_start", "visit_no", ts_col="event_ts", bucket_seconds=width)
    return df.groupBy(*PERSON, "visit_no").agg(
        F.min(F.struct(*ORDER, "room")).alias("_f"),
        F.max(F.struct(*ORDER, "left_ts")).alias("_l"),
        F.count("*").alias("readings"),
    ).select(
        *PERSON,
        "visit_no",
        F.col("_f.room").alias("room"),
        F.col("_f.event_ts").alias("entry_ts"),
        F.col("_l.left_ts").alias("exit_ts"),
        "readings",
    )


def dwell_profile(room_readings: DataFrame) -> DataFrame:
    """Seconds each person spends in each room per UTC date; stays are cut at midnight."""
    closed = stays(room_readings).filter(F.col("left_ts").isNotNull())
    days = F.sequence(F.to_date("event_ts"), F.to_date("left_ts"))
    pieces = closed.select(*PERSON, "room", "event_ts", "left_ts", F.explode(days).alias("event_date"))
    day_start = F.to_timestamp(F.col("event_date"))
    day_end = F.to_timestamp(F.date_add("event_date", 1))
    start = F.greatest(F.col("event_ts"), day_start)
    end = F.least(F.col("left_ts"), day_end)
    secs = F.unix_seconds(end) - F.unix_seconds(start)
    totals = pieces.groupBy("tenant", "event_date", "part_id", "room").agg(F.sum(secs).cast("long").alias("seconds"))
    return totals.filter(F.col("seconds") > 0)


def room_transitions(room_readings: DataFrame) -> DataFrame:
    """Moves between rooms per person and UTC date; repeats are not moves, moves never span midnight."""
    df = room_readings.withColumn("event_date", F.to_date("event_ts"))
    df = with_neighbours(df, PERSON + ["event_date"], ORDER, ["room"])
    moves = df.filter(F.col("prev_room").isNotNull() & (F.col("prev_room") != F.col("room")))
    return moves.groupBy("tenant", "event_date", "part_id", F.col("prev_room").alias("from_room"), F.col("room").alias("to_room")).agg(
        F.count("*").alias("moves")
    )


def room_occupancy(room_readings: DataFrame) -> DataFrame:
    """People in each room at every instant a stay in it opens or exits."""
    sides = F.array(
        F.struct(F.col("event_ts").alias("ts"), F.lit(1).alias("delta")), F.struct(F.col("left_ts").alias("ts"), F.lit(-1).alias("delta"))
    )
    changes = stays(room_readings).select("tenant", "room", F.inline(sides)).filter(F.col("ts").isNotNull())
    # One row a second at most, so an hour of a room stays small however busy it is.
    net = changes.groupBy("tenant", "room", "ts").agg(F.sum("delta").cast("long").alias("net"))
    occ = running_sum(net, ["tenant", "room"], ["ts"], "net", "people", ts_col="ts", bucket_seconds=ORDER_BUCKET_SECONDS)
    return occ.select("tenant", "room", "ts", "people")


def overcrowding_alert(occupancy: DataFrame, rooms: DataFrame) -> DataFrame:
    """Occupancy rows above the room's capacity."""
    cap = rooms.select("tenant", "room", "capacity").dropDuplicates(["tenant", "room"])
    joined = occupancy.join(F.broadcast(cap), ["tenant", "room"])
    return joined.filter(F.col("people") > F.col("capacity")).select("tenant", "room", "ts", "people", "capacity")


def room_peak_occupancy(occupancy: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each room's daily peak headcount, when it was first reached, and whether it broke capacity."""
    peaks = occupancy.groupBy("tenant", "room", F.to_date("ts").alias("event_date")).agg(
        F.min(F.struct((-F.col("people")).alias("neg"), "ts")).alias("m")
    )
    cap = rooms.select("tenant", "room", "capacity").dropDuplicates(["tenant", "room"])
    out = peaks.join(F.broadcast(cap), ["tenant", "room"], "left").select(
        "tenant",
        "room",
        "event_date",
        (-F.col("m.neg")).alias("peak"),
        F.col("m.ts").alias("peak_at"),
        F.coalesce(-F.col("m.neg") > F.col("capacity"), F.lit(False)).alias("over_capacity"),
    )
    return out


def space_use(room_readings: DataFrame, rooms: DataFrame, first: str, last: str) -> DataFrame:
    """Seconds that each room is in use, empty and overfull on each date from ``first`` to ``last``.

    Stays without an end don't count. Event times are whole seconds, so a room has at
    most as many changes in a day as the day has seconds.
    """
    low, high = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    closed = stays(room_readings).filter(F.col("left_ts").isNotNull())
    start, end = F.greatest("event_ts", low.cast("timestamp")), F.least("left_ts", F.date_add(high, 1).cast("timestamp"))
    closed = closed.select("tenant", "room", start.alias("start"), end.alias("end"))
    pieces = closed.filter("start < end").select("*", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("event_date"))
    day = ["tenant", "room", "event_date"]
    sides = F.array(
        F.struct(F.greatest("start", F.col("event_date").cast("timestamp")).alias("ts"), F.lit(1).alias("net")),
        F.struct(F.least("end", F.date_add("event_date", 1).cast("timestamp")).alias("ts"), F.lit(-1).alias("net")),
    )
    changes = pieces.select(*day, F.inline(sides)).groupBy(*day, "ts").agg(F.sum("net").alias("net"))
    order = Window.partitionBy(*day).orderBy("ts")
    spans = changes.select(*day, F.sum("net").over(order).alias("people"), (F.unix_seconds(F.lead("ts").over(order)) - F.unix_seconds("ts")).alias("seconds"))
    capacity = rooms.groupBy("tenant", "room").agg(F.min("capacity").alias("capacity"))
    seconds = lambda where: F.coalesce(F.sum(F.when(where, F.col("seconds"))), F.lit(0))
    used = spans.join(F.broadcast(capacity), ["tenant", "room"]).groupBy(*day).agg(
        seconds(F.col("people") > 0).alias("used_seconds"),
        seconds(F.col("people") > F.col("capacity")).alias("crowded_seconds"),
        F.coalesce(F.sum(F.col("people") * F.col("seconds")), F.lit(0)).alias("person_seconds"),
    )
    every_day = capacity.select("tenant", "room", F.explode(F.sequence(low, high)).alias("event_date"))
    counted = every_day.join(used, day, "left").na.fill(0, ["used_seconds", "crowded_seconds", "person_seconds"])
    return counted.select(*day, "used_seconds", (86_400 - F.col("used_seconds")).alias("empty_seconds"), "crowded_seconds", "person_seconds")


def sensor_silence(readings: DataFrame, gap_seconds: int, as_of: str) -> DataFrame:
    """Periods longer than ``gap_seconds`` without a valid reading per topic, up to ``as_of``.

    Event times are whole seconds, so readings of one time bucket no wider than the gap are
    never that far apart: the first and last of each bucket show every silence.
    """
    topic = ["tenant", "topic"]
    width = min(ORDER_BUCKET_SECONDS, max(1, gap_seconds))
    heard = readings.groupBy(*topic, epoch_bucket(F.col("event_ts"), width).alias(_B)).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("silent_from")
    )
    # After the last reading the silence lasts until now.
    until = F.lead("first", 1).over(Window.partitionBy(*topic).orderBy(_B))
    spans = heard.select(*topic, "silent_from", F.coalesce(until, F.to_timestamp(F.lit(as_of))).alias("silent_until"))
    out = spans.filter(F.unix_micros("silent_until") - F.unix_micros("silent_from") > gap_seconds * 1_000_000)
    return out.withColumn("silent_seconds", (F.unix_seconds("silent_until") - F.unix_seconds("silent_from")).cast("long"))


def contact_trace(room_readings: DataFrame, tenant: str, person: int, start: str, end: str) -> DataFrame:
    """Everyone who was in a room together with ``person`` between ``start`` and ``end``.

    Stays are cut at full hours, and pieces meet by room and hour, so no task holds
    more than an hour of one room. Stays that never end don't count.
    """
    low, high = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    closed = stays(room_readings.filter(F.col("tenant") == tenant)).filter(F.col("left_ts").isNotNull())
    cut = closed.select("part_id", "room", F.greatest("event_ts", low).alias("a"), F.least("left_ts", high).alias("b")).filter(F.col("a") < F.col("b"))
    hour = F.explode(F.sequence(F.date_trunc("hour", "a"), F.date_trunc("hour", "b"), F.expr("interval 1 hour")))
    piece = cut.withColumn("hour", hour).withColumns({
        "a": F.greatest("a", "hour"),
        "b": F.least(F.col("b"), F.col("hour") + F.expr("interval 1 hour")),
    }).checkpoint()
    index = piece.filter(F.col("part_id") == person).select("room", "hour", F.col("a").alias("from"), F.col("b").alias("until"))
    met = piece.filter(F.col("part_id") != person).join(index, ["room", "hour"])
    met = met.select("part_id", "room", F.greatest("a", "from").alias("a"), F.least("b", "until").alias("b")).filter(F.col("a") < F.col("b"))
    return met.groupBy("part_id").agg(
        F.sum(F.unix_seconds("b") - F.unix_seconds("a")).cast("long").alias("seconds"),
        F.min("a").alias("first_ts"),
        F.max("b").alias("last_ts"),
        F.count_distinct("room").alias("rooms"),
    )
