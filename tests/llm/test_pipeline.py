"""The corpus pipeline on small tables."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_act(spark, docs, no_docs, small_dir):
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for table in (documents, docs.withColumn("n_chars", F.length("text").cast("long"))):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            before, kept = kept, stage(spark, kept, small_dir).checkpoint()
            assert kept.columns == table.columns and kept.count() <= before.count()
        assert 0 < kept.count() < table.count()
    assert corpus_pipeline.run(spark, small_dir).count() > 0


def test_empty_table(spark, no_docs, small_dir):
    kept = no_docs.withColumn("n_chars", F.lit(0).cast("long"))
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, small_dir)
    assert kept.count() == 0
