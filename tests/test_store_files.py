"""How stores and published files are laid out."""

import datetime as dt
import glob
import os

from sitesense.config import run_folder
from sitesense.plans.batch import backfill_lines, csv_backfill
from sitesense.plans import messages
from sitesense.sources import stores, topics
from sitesense.sources.commits import CommittedTables


def dated(spark):
    rows = [(i, dt.date(2026, 2, 1 + i % 10)) for i in range(400)]
    return spark.createDataFrame(rows, "id long, day date").repartition(8)


def files_per_day(path):
    return {len(glob.glob(f"{day}/*.parquet")) for day in glob.glob(f"{path}/day=*")}


def test_a_partition_gets_one_file_and_not_one_from_every_task(spark):
    path = os.path.join(run_folder(spark, "few-files"), "store")
    stores.append_new(dated(spark), path, ["id"], ["day"], distinct=True)
    assert files_per_day(path) == {1}
    stores.overwrite_partitions(dated(spark), path, ["day"])
    assert files_per_day(path) == {1}
    assert spark.read.parquet(path).count() == 400


def test_tables_that_change_together_get_few_files(spark):
    tables = CommittedTables(spark, run_folder(spark, "few-committed-files"))
    attempt = tables.begin()
    attempt.write("dated", dated(spark), ("day",))
    attempt.commit(0)
    assert files_per_day(tables.folders("dated")[0]) == {1}
    assert tables.read("dated", "id long, day date").count() == 400


def test_several_streams_load_dropped_files_one_at_a_time(spark, tmp_path):
    # Files made up for the test.
    files = [(f"landing/A/d/{n}.csv", "A", f"part_id,room\n{n},hall\n{n},attic\n".encode()) for n in range(6)]
    rows = [(path, tenant, len(content), dt.datetime(2026, 2, 1), content) for path, tenant, content in files]
    landing = spark.createDataFrame(rows, "path string, tenant string, size_bytes long, modified_at timestamp, content binary")
    landing.write.parquet(str(tmp_path / "landing_files.parquet"))
    spark.createDataFrame([("A", 1, 10)], "tenant string, max_files int, max_file_bytes long").write.parquet(str(tmp_path / "tenants.parquet"))
    loaded = csv_backfill(spark, str(tmp_path), streams=3)
    columns = ["topic", "source_path", "line_no", "value"]
    want = backfill_lines(spark, str(tmp_path)).select(*columns)
    assert sorted(map(tuple, loaded.select(*columns).collect())) == sorted(map(tuple, want.collect()))
    batches = {os.path.dirname(os.path.dirname(f)) for f in loaded.inputFiles()}
    assert len(batches) == 6
    assert len({os.path.dirname(b) for b in batches}) > 1


def test_a_published_topic_gets_one_file_and_not_one_from_every_task(spark):
    path = run_folder(spark, "few-topic-files")
    topics.publish(dated(spark), path, ["day"])
    assert files_per_day(path) == {1}


def test_topics_of_people_get_one_file_a_folder(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = messages.keyed_split(spark, small_dir).inputFiles()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({os.path.dirname(file) for file in files}) == len(files)
