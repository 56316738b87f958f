"""Named streaming queries and store maintenance.

Each query reads the message log as a stream, runs a checkpointed query to the
end of the available data (``availableNow``), and returns what its sink holds.
The same code runs with a processing-time trigger against a live topic folder.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesense.config import BATCH_STORE_PREFIX, STREAM_STORE_PREFIX, run_folder
from sitesense.operators import validate as V
from sitesense.operators.joins import lookup_join
from sitesense.operators.messages import MESSAGE_KEY, may_be_dated
from sitesense.operators.tenant_code import load_codes
from sitesense.plans.inputs import Inputs
from sitesense.sources import stores, topics
from sitesense.sources.commits import CommittedTables
from sitesense.streaming import analytics as SA
from sitesense.streaming import ingest as SI
from sitesense.streaming.alerts import AlertWatch
from sitesense.streaming.arrivals import live_arrival_reports
from sitesense.streaming.atomic_ingest import QUARANTINE, REPORTS, SCHEMAS, STORES, ingest_together
from sitesense.streaming.state import read_latest, upsert_latest

# Event date rebuilt by ``store_day_rewrite`` when none is given.
REWRITE_DAY = "2026-02-10"
# Tenant and person that ``person_erasure`` erases when none is given.
ERASED_PERSON = ("alder_house", 1000001)
# Micro-batch trigger of the analytics stream and its partitions.
ANALYTICS_TRIGGER = "6 seconds"
ANALYTICS_PARTITIONS = 8
# Files of the log in one micro-batch of the result streams; none for all there are.
FILES_PER_BATCH: int | None = None
# Turns in which the log comes to streams that stop and start again between them.
RESTARTED_PARTS = 3
# Readings of each tenant's window that the analytics stream shows.
PREVIEW_ROWS = 10

STREAM_COLUMNS = ["tenant", "topic", "partition", "offset", "ingest_ts", "part_id", "event_ts", "room", "x", "y", "z"]


def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stream store: every well-formed tenant message, decoded, partitioned by ingest date."""
    inp = Inputs(spark, data_dir)
    paths = SI.IngestPaths(run_folder(spark, "stream-append"))
    _await(SI.start_stream_append(topics.subscribe_table(spark, data_dir, "messages"), inp.sensors, paths))
    return stores.read_store(spark, paths.raw).select(*SI.RAW_COLUMNS)


def run_stream_ingest(spark: SparkSession, data_dir: str, paths: SI.IngestPaths, source: DataFrame | None = None) -> None:
    inp = Inputs(spark, data_dir)
    src = source if source is not None else topics.subscribe_table(spark, data_dir, "messages")
    _await(SI.start_stream_ingest(src, inp.sensors, inp.lookup, paths, tenants=inp.tenants))


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-period reports the stream ingest job keeps (with advice), read back from its report table."""
    paths = SI.IngestPaths(run_folder(spark, "stream-ingest-reports"))
    run_stream_ingest(spark, data_dir, paths)
    return SI.read_reports(spark, paths)


def read_stream_store(spark: SparkSession, paths: SI.IngestPaths) -> DataFrame:
    return stores.read_store(spark, paths.store).select(*STREAM_COLUMNS)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated stream store of every tenant (quarantine and report ledger written alongside)."""
    paths = SI.IngestPaths(run_folder(spark, "stream-ingest"))
    run_stream_ingest(spark, data_dir, paths)
    return read_stream_store(spark, paths)


def tenant_code_ingest(spark: SparkSession, data_dir: str, codes: str | None = None) -> DataFrame:
    """Every reading with what its tenant's own code made of it, and whether it was stored.

    ``codes`` is a folder with a file ``<tenant>.py`` for each tenant that has code; a
    new file is all that a new code needs. The default are the codes in ``sitesense/tenant_code``.
    """
    inp = Inputs(spark, data_dir)
    paths = SI.IngestPaths(run_folder(spark, "tenant-code"))
    sources = load_codes(codes or os.path.join(os.path.dirname(os.path.dirname(__file__)), "tenant_code"))
    _await(SI.start_coded_ingest(topics.subscribe_table(spark, data_dir, "messages"), inp.sensors, inp.lookup, sources, paths))
    key = "tenant string, topic string, partition int, offset bigint"
    done = stores.read_store(spark, paths.coded, f"{key}, detail string").withColumn("stored", F.lit(True))
    failed = stores.read_store(spark, paths.failed_code, key).withColumns({"detail": F.lit(None).cast("string"), "stored": F.lit(False)})
    columns = ["tenant", *MESSAGE_KEY, "detail", "stored"]
    return done.select(*columns).unionByName(failed.select(*columns))


def live_alerts(spark: SparkSession, data_dir: str, parts: int = RESTARTED_PARTS) -> DataFrame:
    """Alerts on overfull rooms and silent sensors, each with when it opened and closed.

    The log comes in ``parts`` turns, and the watching stream stops and starts again
    from its checkpoint between them.
    """
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "live-alerts")
    log = os.path.join(root, "log")
    watch = AlertWatch(spark, root, inp.sensors, inp.rooms, inp.lookup)
    for _ in topics.publish_in_order(inp.messages(), log, parts):
        writer = topics.subscribe(spark, log).writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
        _await(writer.foreachBatch(watch.run_batch).trigger(availableNow=True).start())
    return watch.read_alerts()


def arrival_closed_stream(spark: SparkSession, data_dir: str, parts: int = RESTARTED_PARTS) -> DataFrame:
    """The arrival-closed reports of every topic, followed live while the log comes in ``parts`` turns.

    The stream stops and starts again between turns. Each report is written once, when it closes.
    """
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "arrival-closed")
    log, reports = os.path.join(root, "log"), os.path.join(root, "reports")
    for _ in topics.publish_in_order(inp.messages(), log, parts):
        counted = V.require_fields(topics.subscribe(spark, log), inp.sensors, inp.lookup, extra=("n_fields",))
        writer = live_arrival_reports(counted, inp.tenants).writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
        _await(writer.trigger(availableNow=True).start(reports))
    closed = spark.read.parquet(reports).withColumn("closed_at", F.timestamp_micros("closed_at_us"))
    return closed.select("tenant", "topic", "report_no", "closed_at", "messages", "total_size", "average_ingestion_time")


class _Stopped(Exception):
    """Stands for a crash in a drill."""


def crash_safe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers see while the log is ingested week by week and each week's first attempt breaks off.

    The first attempt stops after the stores are written and before anything else is;
    the second one completes. Numbers are those of rows that a reader finds after each.
    """
    inp = Inputs(spark, data_dir)
    tables = CommittedTables(spark, run_folder(spark, "crash-safe"))
    sensors = inp.sensors.join(F.broadcast(inp.tenants.select("tenant")), "tenant", "left_semi")
    week = F.date_trunc("week", "timestamp")
    sent = lookup_join(inp.messages("topic", "timestamp"), sensors.select("topic").distinct(), ["topic"], "left_semi")

    def stop() -> None:
        raise _Stopped

    seen = []
    for number, start in enumerate(sorted(r.week for r in sent.select(week.alias("week")).distinct().collect())):
        messages = inp.messages().filter((F.col("timestamp") >= start) & (F.col("timestamp") < start + timedelta(weeks=1)))
        for attempt in (1, 2):
            try:
                ingest_together(messages, sensors, inp.lookup, inp.tenants, tables, number, stop if attempt == 1 else lambda: None)
            except _Stopped:
                pass
            stored, quarantined, reports = (tables.read(name, SCHEMAS[name]) for name in (STORES, QUARANTINE, REPORTS))
            reported = reports.agg(F.coalesce(F.sum("messages"), F.lit(0))).first()[0]
            seen.append((start.date(), attempt, stored.count(), quarantined.count(), reported))
    return spark.createDataFrame(seen, "week_start date, attempt int, stored long, quarantined long, reported long")


def exactly_once_ingest(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Stream ingest stopped midway, restarted from its checkpoint with its last batch replayed.

    The message log is laid out as ``files`` files (rows unchanged; by default as
    many as the log is read in, four at least) and the
    first half is published; the query runs, its last commit is withdrawn as if
    it had crashed before committing, the rest of the log is published and the
    query restarts from the checkpoint. The store must hold every valid message
    exactly once.
    """
    from sitesense.streaming.recovery import replay_last_batch

    root = run_folder(spark, "exactly-once")
    log_dir = os.path.join(root, "log")
    paths = SI.IngestPaths(os.path.join(root, "ingest"))
    msgs = Inputs(spark, data_dir).messages()
    files = files or max(4, msgs.rdd.getNumPartitions())
    cut = msgs.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5).alias("m")).first()["m"]
    first = msgs.filter(F.unix_micros("timestamp") <= cut)
    rest = msgs.filter(F.unix_micros("timestamp") > cut)
    topics.publish_log(first, os.path.join(log_dir, "part=1"), max(1, files // 2))

    def source():
        return topics.subscribe(spark, log_dir, max_files_per_trigger=max(1, files // 4))

    run_stream_ingest(spark, data_dir, paths, source())
    replay_last_batch(spark, paths.checkpoint("ingest"))
    topics.publish_log(rest, os.path.join(log_dir, "part=2"), max(1, files - files // 2))
    run_stream_ingest(spark, data_dir, paths, source())
    return read_stream_store(spark, paths)


def stream_analytics(
    spark: SparkSession,
    data_dir: str,
    tenants: list[str] | None = None,
    trigger: str | None = ANALYTICS_TRIGGER,
    partitions: int = ANALYTICS_PARTITIONS,
) -> DataFrame:
    """Each tenant's readings received within its trailing window (by ingestion time) at the end of the stream.

    Per micro-batch the readings are stored, the first ten readings of each
    tenant's window are printed, and window counts are published to
    ``results-<tenant>``. The stream is dealt to ``partitions`` tasks. ``trigger``
    is the pace of the micro-batches, none for one right after the other; either
    way the stream stops when it has read what is there.
    """
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "stream-analytics")
    store = os.path.join(root, "readings")
    latest = os.path.join(root, "latest")
    topic_dir = os.path.join(root, "topics")
    tenant_cfg = inp.tenants if tenants is None else inp.tenants.filter(F.col("tenant").isin(tenants))
    owners = inp.sensors.join(F.broadcast(tenant_cfg.select("tenant")), ["tenant"], "left_semi")
    src = topics.subscribe_table(spark, data_dir, "messages").repartition(partitions)
    lookup = inp.lookup

    def batch(df: DataFrame, batch_id: int) -> None:
        v = V.require_fields(df, owners, lookup).persist()
        try:
            seen = v.groupBy("tenant").agg(F.max("ingest_ts").alias("t"))
            _keep_max(spark, seen, latest, batch_id)
            good = V.readings(v).withColumn("ingest_date", F.to_date("ingest_ts"))
            stores.append_new(good.select(*STREAM_COLUMNS, "ingest_date"), store, MESSAGE_KEY, ["tenant", "ingest_date"], distinct=True)
            window = _window_rows(spark, store, latest, tenant_cfg)
            order = Window.partitionBy("tenant").orderBy("ingest_ts", "topic", "partition", "offset")
            first = window.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PREVIEW_ROWS)
            for row in first.orderBy("tenant", "place").collect():
                print(f"[{batch_id}] {row['tenant']} {row['ingest_ts']} {row['part_id']} {row['room']}")
            counts = SA.window_counts(window.select("tenant", "event_ts"), tenant_cfg)
            SA.publish_updates(counts, topic_dir, batch_id)
        finally:
            v.unpersist()

    writer = src.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(batch)
    if trigger:
        query = writer.trigger(processingTime=trigger).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        _await(writer.trigger(availableNow=True).start())
    return _window_rows(spark, store, latest, tenant_cfg).select(*STREAM_COLUMNS)


def _keep_max(spark: SparkSession, seen: DataFrame, path: str, batch_id: int) -> None:
    """Keep the latest broker time seen per tenant, as a new version for each micro-batch."""
    earlier = [v for v in stores.versions(spark, path) if v < batch_id]
    if earlier:
        old = spark.read.parquet(stores.versioned_path(path, earlier[-1]))
        seen = seen.unionByName(old).groupBy("tenant").agg(F.max("t").alias("t"))
    seen.write.mode("overwrite").parquet(stores.versioned_path(path, batch_id))


def _window_rows(spark: SparkSession, store: str, latest: str, tenant_cfg: DataFrame) -> DataFrame:
    rows = stores.read_store(spark, store)
    seen = spark.read.parquet(stores.versioned_path(latest, stores.latest_version(spark, latest)))
    t = seen.join(F.broadcast(tenant_cfg.select("tenant", "window_hours")), ["tenant"])
    t = t.withColumn("start", F.col("t") - F.make_interval(hours=F.col("window_hours")))
    earliest = t.agg(F.to_date(F.min("start")).alias("day")).first()["day"]
    j = rows.filter(F.col("ingest_date") >= F.lit(earliest)).join(F.broadcast(t), ["tenant"])
    return j.filter((F.col("ingest_ts") > F.col("start")) & (F.col("ingest_ts") <= F.col("t")))


def _run_batches(spark: SparkSession, data_dir: str, root: str, batch, *, replay: bool = False) -> None:
    """Give every micro-batch of the log to ``batch``; with ``replay``, the last one twice."""
    from sitesense.streaming.recovery import replay_last_batch

    checkpoint = os.path.join(root, "checkpoint")

    def run() -> None:
        source = topics.subscribe_table(spark, data_dir, "messages", max_files_per_trigger=FILES_PER_BATCH)
        writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
        _await(writer.trigger(availableNow=True).start())

    run()
    if replay:
        replay_last_batch(spark, checkpoint)
        run()


def _keep_counts(
    spark: SparkSession, data_dir: str, name: str, rows_of, key: list[str], count: Column, *, replay: bool = False
) -> DataFrame:
    """A result table of counts by ``key``, kept up to date by every micro-batch.

    ``rows_of`` takes readings and gives the rows to count, with the key and a ``day``.
    """
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, name)
    table = os.path.join(root, "table")

    def batch(df: DataFrame, _id: int) -> None:
        readings = V.readings(V.require_fields(df, inp.sensors, inp.lookup))
        rows = rows_of(readings, inp.tenants).persist()
        try:
            # The merge goes over the counts several times.
            updates = SA.recount(rows, os.path.join(root, "rows"), key, count).checkpoint()
            SA.merge_keyed(spark, updates, table, key, ["day"])
        finally:
            rows.unpersist()

    _run_batches(spark, data_dir, root, batch, replay=replay)
    return spark.read.parquet(table).drop("day")


def _windowed(readings: DataFrame, tenants: DataFrame) -> DataFrame:
    rows = SA.in_windows(readings, tenants).withColumn("day", F.to_date("window_start"))
    return rows.select(*MESSAGE_KEY, "tenant", "window_start", "window_end", "part_id", "room", "day")


def tenant_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per tenant and event-time window of the tenant's length, computed as a stream."""
    key = ["tenant", "window_start", "window_end"]
    return _keep_counts(spark, data_dir, "window-counts", _windowed, key, F.count("*").alias("events"))


def window_distinct_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms each person used in each of the tenant's event-time windows, computed as a stream."""
    rows_of = lambda readings, tenants: _windowed(readings.filter(F.col("room").isNotNull()), tenants)
    key = ["tenant", "window_start", "part_id"]
    return _keep_counts(spark, data_dir, "window-rooms", rows_of, key, F.count_distinct("room").alias("n_rooms"))


def results_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per person, room and day kept in a result table by idempotent per-batch merges."""

    def rows_of(readings: DataFrame, _tenants: DataFrame) -> DataFrame:
        day = F.to_date("event_ts")
        return readings.filter(F.col("room").isNotNull()).select(*MESSAGE_KEY, "tenant", day.alias("event_date"), "part_id", "room", day.alias("day"))

    key = ["tenant", "event_date", "part_id", "room"]
    return _keep_counts(spark, data_dir, "results-store", rows_of, key, F.count("*").alias("visits"), replay=True)


def results_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts published to each tenant's results topic, as the subscriber reads them back."""
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "results-feed")
    key = ["tenant", "window_start", "window_end"]

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = _windowed(V.readings(V.require_fields(df, inp.sensors, inp.lookup)), inp.tenants).persist()
        try:
            updates = SA.recount(rows, os.path.join(root, "rows"), key, F.count("*").alias("events"))
            SA.publish_updates(updates, os.path.join(root, "topics"), batch_id)
        finally:
            rows.unpersist()

    _run_batches(spark, data_dir, root, batch)
    return SA.read_results_feed(spark, os.path.join(root, "topics"))


def live_room_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per room from each person's latest reading, kept live by every micro-batch."""
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "headcount")
    state, table = os.path.join(root, "state"), os.path.join(root, "headcount")
    rooms = inp.rooms.select("tenant", "room").distinct()

    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, V.room_readings(V.require_fields(df, inp.sensors, inp.lookup)), state, batch_id)
        counts = read_latest(spark, state).groupBy("tenant", "room").agg(F.count("*").alias("people"))
        out = rooms.join(counts, ["tenant", "room"], "left").withColumn("people", F.coalesce("people", F.lit(0)))
        out.write.mode("overwrite").parquet(table)

    _run_batches(spark, data_dir, root, batch)
    return spark.read.parquet(table).select("tenant", "room", F.col("people").cast("long").alias("people"))


def location_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-location table upserted from each micro-batch's latest readings per person."""
    inp = Inputs(spark, data_dir)
    root = run_folder(spark, "location-state")
    state = os.path.join(root, "state")

    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, V.room_readings(V.require_fields(df, inp.sensors, inp.lookup)), state, batch_id)

    _run_batches(spark, data_dir, root, batch, replay=True)
    return read_latest(spark, state)


def store_day_rewrite(spark: SparkSession, data_dir: str, day: str = REWRITE_DAY) -> DataFrame:
    """Rebuild one event date of every tenant's stream store from the message log (run twice: idempotent)."""
    inp = Inputs(spark, data_dir)
    paths = SI.IngestPaths(run_folder(spark, "day-rewrite"))
    run_stream_ingest(spark, data_dir, paths)
    for _ in range(2):
        dated = inp.messages().filter(may_be_dated(F.col("value"), day))
        rows = V.readings(V.require_fields(dated, inp.sensors, inp.lookup)).filter(F.to_date("event_ts") == F.to_date(F.lit(day)))
        rows = rows.select(
            F.concat(F.lit(STREAM_STORE_PREFIX), F.col("tenant")).alias("store"),
            F.to_date("event_ts").alias("event_date"),
            *[c for c in SI.STORE_COLUMNS if c not in ("store", "event_date")],
        ).checkpoint(eager=True)
        stores.overwrite_partitions(rows, paths.store, ["store", "event_date"])
    out = stores.read_store(spark, paths.store).filter(F.col("event_date") == F.to_date(F.lit(day)))
    return out.select("tenant", "event_date", *[c for c in STREAM_COLUMNS if c != "tenant"])


def person_erasure(spark: SparkSession, data_dir: str, tenant: str = ERASED_PERSON[0], part_id: int = ERASED_PERSON[1]) -> DataFrame:
    """Erase a person's readings from a tenant's stream and batch stores, and report what was removed.

    Both ingest jobs fill the stores of all tenants first; other tenants' stores stay as they are.
    """
    from sitesense.plans.batch import run_batch_ingest

    root = run_folder(spark, "person-erasure")
    stream_paths = SI.IngestPaths(os.path.join(root, "stream"))
    run_stream_ingest(spark, data_dir, stream_paths)
    batch_store = run_batch_ingest(spark, data_dir, os.path.join(root, "batch"))["store"]
    reports = [
        stores.erase_person(spark, path, prefix + tenant, part_id, run_folder(spark, "erasure"))
        for path, prefix in ((stream_paths.store, STREAM_STORE_PREFIX), (batch_store, BATCH_STORE_PREFIX))
    ]
    return reports[0].unionByName(reports[1])


def unify_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from file ingest and from stream ingest in one dataset with their origin."""
    from sitesense.plans.batch import run_batch_ingest

    root = run_folder(spark, "unify")
    batch_paths = run_batch_ingest(spark, data_dir, os.path.join(root, "batch"))
    stream_paths = SI.IngestPaths(os.path.join(root, "stream"))
    run_stream_ingest(spark, data_dir, stream_paths)
    cols = ["tenant", "origin", "part_id", "event_ts", "room", "x", "y", "z"]
    b = spark.read.parquet(batch_paths["store"]).withColumn("origin", F.lit("batch")).select(*cols)
    s = stores.read_store(spark, stream_paths.store).withColumn("origin", F.lit("stream")).select(*cols)
    return b.unionByName(s)
