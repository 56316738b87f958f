"""Event-to-ingest delays kept as one mergeable sketch for each tenant and day.

Any span of days is answered from the stored summaries, and a new day is added
without reading messages of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.sources.stores import overwrite_partitions

# Items that a KLL sketch keeps on its widest level. The rank of a quantile is off by more
# than 0.3% of the number of delays once in a hundred times, and practically never by 1%.
SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
SUMMARY_SCHEMA = "tenant string, n long, delays binary, ingest_date date"


def summarise_days(readings: DataFrame) -> DataFrame:
    """Number and sketch of delays, in microseconds, per tenant and ingestion day."""
    delay = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    sketch = F.kll_sketch_agg_bigint(delay, SKETCH_SIZE)
    return readings.groupBy("tenant", F.to_date("ingest_ts").alias("ingest_date")).agg(F.count("*").alias("n"), sketch.alias("delays"))


def store_days(readings: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``readings``, which must hold those days in full, in place of earlier ones."""
    overwrite_partitions(summarise_days(readings), path, ["ingest_date"])


def latency_over(summaries: DataFrame, days: int) -> DataFrame:
    """Delay quantiles in seconds over the ``days`` dates that end with each date of a tenant that has readings."""
    ends = summaries.select("tenant", F.col("ingest_date").alias("end"))
    counted_until = F.sequence("ingest_date", F.date_add("ingest_date", days - 1))
    spread = summaries.withColumn("end", F.explode(counted_until))
    merged = spread.join(ends, ["tenant", "end"]).groupBy("tenant", "end").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("delays").alias("delays"))
    at = {name: (F.kll_sketch_get_quantile_bigint("delays", F.lit(q)) / 1e6).alias(name) for name, q in QUANTILES.items()}
    return merged.select("tenant", F.col("end").alias("ingest_date"), "n", *at.values())


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
