"""Prepare a table of documents for training a language model.

Each stage reads what the one before it kept and wrote. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.config import run_folder, work_root
from sitesense.llm import decontamination, language, mixing, similarity_join, surrogates
from sitesense.llm.queries import cycling_weights, surrogate_key
from sitesense.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the labelled ones among them teach it."""
    learned = language.learn_dictionaries(docs)
    return language.identify_language(docs, learned).filter("lang_accepted").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that are near copies of one with a smaller id.

    Rows without an id stay; rows that share an id stay or go together.
    """
    copies = similarity_join.group_near_duplicates(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = surrogates.replace_personal_data(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of text in the proportions that the weights of the sources ask for."""
    return mixing.mix_sources(docs, cycling_weights(docs))


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_documents),
    ("personal data", replace_personal_data),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made of the documents under ``sf_dir``.

    Every stage writes its result to the shared work folder, so a lost executor
    costs no more than part of one stage.
    """
    work_root(spark)
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
