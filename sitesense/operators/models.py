"""Movement and usage models learned from readings.

Counting happens in Spark over all readings; only per-tenant room-by-room
matrices (bounded by the fixed rooms table) are solved in pandas, one tenant
per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85


def room_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Moves summed over days and people, with the probability of each move out of a room."""
    moves = transitions.groupBy("tenant", "from_room", "to_room").agg(F.sum("moves").cast("long").alias("moves"))
    out_of = moves.groupBy("tenant", "from_room").agg(F.sum("moves").alias("_out"))
    return moves.join(out_of, ["tenant", "from_room"]).select(
        "tenant", "from_room", "to_room", "moves", (F.col("moves") / F.col("_out")).alias("probability")
    )


def _stationary(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve share = (1 - d)/n + d * share @ P for one tenant's rooms."""
    rooms = sorted(pdf.loc[pdf["kind"] == "room", "from_room"].unique())
    n = len(rooms)
    idx = {r: i for i, r in enumerate(rooms)}
    p = np.zeros((n, n))
    edges = pdf[pdf["kind"] == "edge"]
    for f, t, pr in zip(edges["from_room"], edges["to_room"], edges["probability"]):
        if f in idx and t in idx:
            p[idx[f], idx[t]] += pr
    dangling = p.sum(axis=1) == 0
    p[dangling, :] = 1.0 / n
    p = p / p.sum(axis=1, keepdims=True)
    a = np.eye(n) - DAMPING * p.T
    share = np.linalg.solve(a, np.full(n, (1 - DAMPING) / n))
    share = share / share.sum()
    return pd.DataFrame({"tenant": pdf["tenant"].iloc[0], "room": rooms, "share": share})


def stationary_room_share(matrix: DataFrame, rooms: DataFrame) -> DataFrame:
    """Long-run share of presence per room from the movement probabilities, with damping 0.85."""
    nodes = rooms.select(
        "tenant", F.lit("room").alias("kind"), F.col("room").alias("from_room"), F.lit(None).cast("string").alias("to_room"),
        F.lit(None).cast("double").alias("probability"),
    ).distinct()
    edges = matrix.select("tenant", F.lit("edge").alias("kind"), "from_room", "to_room", "probability")
    return nodes.unionByName(edges).groupBy("tenant").applyInPandas(_stationary, "tenant string, room string, share double")


def usage_profile(room_use: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each room's ``visits`` and how they spread over the hours of working days and of weekends.

    ``profile`` has 48 shares, 24 for Monday to Friday first; it is all zero for an unused room.
    """
    hour = F.hour("event_ts") + F.when(F.dayofweek("event_ts").isin(1, 7), 24).otherwise(0)
    per_hour = room_use.groupBy("tenant", "room", hour.alias("hour")).agg(F.count("*").alias("n"))
    used = per_hour.groupBy("tenant", "room").agg(F.sum("n").alias("visits"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    every = rooms.select("tenant", "room").distinct().join(used, ["tenant", "room"], "left")
    share = lambda h: F.coalesce(F.try_element_at("by_hour", h) / F.col("visits"), F.lit(0.0))
    return every.select("tenant", "room", F.coalesce("visits", F.lit(0)).alias("visits"), F.transform(F.sequence(F.lit(0), F.lit(47)), share).alias("profile"))


def room_usage_clusters(profiles: DataFrame, most: int = 6, seed: int = 7) -> DataFrame:
    """Group rooms whose use through the day and week looks alike (k-means on the profile).

    The number of groups, at most ``most``, is the one that separates the rooms best by
    silhouette. Clusters are numbered from 0; unused rooms have none. ``peak_hour`` is the
    busiest hour of the day.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector

    # One row for each room; every fit reads this copy instead of counting all readings again.
    known = profiles.checkpoint()
    used = known.filter("visits > 0").withColumn("features", array_to_vector("profile")).orderBy("tenant", "room").coalesce(1)
    different = used.select("profile").distinct().count()
    best, found = -2.0, used.select("tenant", "room", F.lit(0).alias("cluster"))
    for k in range(2, min(most, different - 1) + 1):
        grouped = KMeans(k=k, seed=seed, predictionCol="cluster").fit(used).transform(used)
        score = ClusteringEvaluator(predictionCol="cluster").evaluate(grouped)
        if score > best:
            best, found = score, grouped.select("tenant", "room", "cluster")
    by_hour = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.get("profile", h) + F.get("profile", h + 24))
    peak = F.when(F.col("visits") > 0, F.array_position(by_hour, F.array_max(by_hour)) - 1)
    return known.join(found, ["tenant", "room"], "left").select("tenant", "room", "cluster", "visits", peak.cast("int").alias("peak_hour"))


def conditional_mode(room_readings: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Most frequent room per key (ties to the smallest name) as column ``name``."""
    c = room_readings.groupBy(*keys, "room").agg(F.count("*").alias("c"))
    best = c.groupBy(*keys).agg(F.min(F.struct((-F.col("c")).alias("neg"), "room")).alias("m"))
    return best.select(*keys, F.col("m.room").alias(name))


def smoothed_mode(train: DataFrame, name: str, neighbour: float = 0.5, overall: float = 0.05) -> DataFrame:
    """Per person and hour, the room with the best smoothed score (ties to the smallest name).

    score = count in the hour + ``neighbour`` x counts in the two adjacent hours
    + ``overall`` x the person's count in that room over the whole day.
    """
    c = train.groupBy("tenant", "part_id", "hour", "room").agg(F.count("*").cast("double").alias("c"))
    spread = c.select(
        "tenant", "part_id", "room", "c",
        F.explode(F.array(
            F.struct(F.col("hour").alias("h"), F.lit(1.0).alias("w")),
            F.struct(F.pmod(F.col("hour") + 1, F.lit(24)).alias("h"), F.lit(neighbour).alias("w")),
            F.struct(F.pmod(F.col("hour") - 1, F.lit(24)).alias("h"), F.lit(neighbour).alias("w")),
        )).alias("e"),
    ).select("tenant", "part_id", "room", F.col("e.h").alias("hour"), (F.col("c") * F.col("e.w")).alias("s"))
    total = c.groupBy("tenant", "part_id", "room").agg((F.sum("c") * overall).alias("o"))
    hours = spread.groupBy("tenant", "part_id", "hour", "room").agg(F.sum("s").alias("s"))
    scored = hours.join(total, ["tenant", "part_id", "room"]).withColumn("score", F.col("s") + F.col("o"))
    best = scored.groupBy("tenant", "part_id", "hour").agg(F.min(F.struct((-F.col("score")).alias("neg"), "room")).alias("m"))
    return best.select("tenant", "part_id", "hour", F.col("m.room").alias(name))


def _accuracy(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per tenant accuracy of the hourly mode (baseline) and of the smoothed mode, trained on ``train``."""
    by_hour = conditional_mode(train, ["tenant", "part_id", "hour"], "by_hour")
    smooth = smoothed_mode(train, "smooth")
    overall = conditional_mode(train, ["tenant", "part_id"], "overall")
    scored = (
        test.join(by_hour, ["tenant", "part_id", "hour"], "left")
        .join(smooth, ["tenant", "part_id", "hour"], "left")
        .join(overall, ["tenant", "part_id"], "left")
    )
    base = F.coalesce("by_hour", "overall")
    model = F.coalesce("smooth", "overall")
    return scored.groupBy("tenant").agg(
        F.count("*").alias("test_readings"),
        F.avg((base == F.col("room")).cast("double")).alias("baseline_accuracy"),
        F.avg((model == F.col("room")).cast("double")).alias("smoothed_accuracy"),
    )


def whereabouts_scores(room_readings: DataFrame, split_day: str, validation_days: int = 7) -> DataFrame:
    """Train on readings before ``split_day``, score on later ones; per tenant accuracy.

    Two candidate models predict a person's room from the hour of the day: the
    hourly mode, and a smoothed mode that also weighs adjacent hours and the
    person's overall habits. Per tenant, the candidate that does better on the
    last ``validation_days`` of the training period is refitted on all
    training data and scored on the test days. The baseline is the hourly mode
    with the person's most frequent room when the hour is empty.
    """
    r = room_readings.withColumn("hour", F.hour("event_ts")).withColumn("day", F.to_date("event_ts"))
    split = F.to_date(F.lit(split_day))
    train = r.filter(F.col("day") < split)
    people = train.select("tenant", "part_id").distinct()
    test = r.filter(F.col("day") >= split).join(people, ["tenant", "part_id"], "left_semi")
    fit = train.filter(F.col("day") < F.date_sub(split, validation_days))
    val = train.filter(F.col("day") >= F.date_sub(split, validation_days)).join(
        fit.select("tenant", "part_id").distinct(), ["tenant", "part_id"], "left_semi"
    )
    choice = _accuracy(fit, val).select(
        "tenant", (F.col("smoothed_accuracy") > F.col("baseline_accuracy")).alias("use_smoothed")
    )
    scores = _accuracy(train, test).join(choice, ["tenant"], "left")
    return scores.select(
        "tenant",
        "test_readings",
        "baseline_accuracy",
        F.when(F.coalesce("use_smoothed", F.lit(False)), F.col("smoothed_accuracy"))
        .otherwise(F.col("baseline_accuracy"))
        .alias("accuracy"),
    )


def room_demand_forecast(room_readings: DataFrame, rooms: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Expected visits per room and hour for the days after the last reading.

    The mean of the same weekday and hour over all full days of history. A day
    counts for a tenant when any of its rooms was used; the last day, which may
    still be going on, doesn't.
    """
    used = room_readings.groupBy("tenant", "room", F.to_date("event_ts").alias("date"), F.hour("event_ts").alias("hour"))
    dated = used.agg(F.count("*").alias("visits")).withColumn("dow", F.dayofweek("date")).checkpoint()
    last = F.lit(dated.agg(F.max("date").alias("d")).first()["d"])
    history = dated.filter(F.col("date") < last)
    days = history.groupBy("tenant", "dow").agg(F.count_distinct("date").alias("days"))
    counts = history.groupBy("tenant", "room", "dow", "hour").agg(F.sum("visits").alias("visits"))
    rate = counts.join(days, ["tenant", "dow"]).withColumn("expected_visits", F.col("visits") / F.col("days")).drop("days")
    grid = (
        rooms.select("tenant", "room").distinct()
        .withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("dow", F.dayofweek("day"))
    )
    out = grid.join(rate.drop("visits"), ["tenant", "room", "dow", "hour"], "left")
    return out.select(
        "tenant",
        "room",
        (F.to_timestamp("day") + F.make_interval(hours=F.col("hour"))).alias("hour_start"),
        F.coalesce("expected_visits", F.lit(0.0)).alias("expected_visits"),
    )
