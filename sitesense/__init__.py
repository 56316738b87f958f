"""sitesense: multi-tenant IoT ingestion and indoor-location analytics on Spark.

The package turns a broker log of sensor messages and a folder of dropped CSV
files into validated readings, tenant stores and location analytics (visits,
occupancy, dwell time, alerts, movement and whereabouts models).

Layout:

- ``functions``: column expressions (JSON checks, text normalisation, times, CSV fields).
- ``sources``: readers and writers (parquet tables, file-backed topics, stores).
- ``operators``: DataFrame-to-DataFrame building blocks shared by batch and streaming.
- ``plans``: named queries, each a function of ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming jobs (ingest, analytics, result sinks).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
