"""A stream over a topic's offsets goes on where it stopped, in every partition."""

import json
import os
from datetime import datetime, timedelta

from sitesense.config import ship_package
from sitesense.plans import messages
from sitesense.sources.offset_log import OffsetLog
from sitesense.sources.tables import MESSAGE_SCHEMA


def test_restart_resumes_at_the_stored_offset_of_each_partition(spark, tmp_path):
    ship_package(spark)
    spark.dataSource.register(OffsetLog)
    log, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))
    start = datetime(2026, 2, 1)

    def publish(job, *spans):
        rows = [("007", p, o, start + timedelta(seconds=o, microseconds=p), None if o % 3 else b"k", b"v%d" % o) for p, low, high in spans for o in range(low, high)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(2).write.partitionBy("partition").parquet(f"{log}/{job}")
        return rows

    def run():
        stream = spark.readStream.format("offset_log").load(log)
        query = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        query.awaitTermination()
        return spark.read.schema(MESSAGE_SCHEMA).parquet(out).collect()

    def offsets():
        last = max(int(name) for name in os.listdir(f"{checkpoint}/offsets") if name.isdigit())
        with open(f"{checkpoint}/offsets/{last}") as file:
            return json.loads(file.read().splitlines()[-1])

    plain = lambda rows: sorted(map(tuple, rows), key=lambda r: r[1:3])
    first = publish("first", (0, 0, 10), (3, 0, 4))
    assert plain(run()) == plain(first) and offsets() == {"0": 10, "3": 4}
    # A broken-off job's files are not read.
    publish("broken", (0, 10, 99))
    os.rename(f"{log}/broken/_SUCCESS", f"{log}/broken/_LOST")
    # Copies delivered again lie before the stored offsets.
    second = publish("second", (0, 8, 12), (1, 0, 2), (3, 4, 5))
    new = [r for r in second if (r[1], r[2]) not in {(0, 8), (0, 9)}]
    assert plain(run()) == plain(first + new) and offsets() == {"0": 12, "1": 2, "3": 5}
    assert len(run()) == len(first + new)


def test_subscribed_topic_is_copied_once(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
    quiet = log.groupBy("topic").count().orderBy("count", "topic").first()["topic"]
    for topic in (None, quiet):
        found = messages.topic_subscribe(spark, small_dir, topic, parts=3).collect()
        name = found[0]["topic"]
        assert topic in (None, name)
        want = log.filter(log.topic == name).dropDuplicates(["partition", "offset"]).collect()
        assert sorted(map(str, found)) == sorted(map(str, want))
