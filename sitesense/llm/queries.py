"""Queries that apply the text operators to whole tables under one folder."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesense.config import work_root
from sitesense.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    language,
    licenses,
    mixing,
    repeated_bytes,
    repeated_phrases,
    similarity_join,
    surrogates,
    toxicity,
    url_filters,
    vector_codes,
)
from sitesense.llm.expressions import let
from sitesense.llm.neighbours import with_next
from sitesense.operators.joins import lookup_join
from sitesense.sources.tables import read_table

# Session setting with the secret key that surrogates of personal data follow.
SURROGATE_KEY = "spark.sitesense.surrogateKey"
# Keys of applications that set none.
_OWN_KEYS: dict[str, str] = {}


def _fold(column: str, folds: int) -> Column:
    """A stable fold number of a row, from its id as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def surrogate_key(spark: SparkSession) -> str:
    """The key that the session sets, else a random one that nobody can know after the application ends."""
    return spark.conf.get(SURROGATE_KEY, None) or _OWN_KEYS.setdefault(spark.sparkContext.applicationId, secrets.token_hex(32))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    learned = language.learn_dictionaries(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), learned)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
        F.col("lang_margin").alias("margin"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document holds, and how many of its words are theirs."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    items = read_table(spark, data_dir, "benchmark", "item_id", "text")
    return decontamination.find_items(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    work_root(spark)
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = toxicity.learn_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxic_score").alias("score"),
        F.col("toxic_predicted").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and how they hold when a quarter of its text changes.

    The changed text ends with the start of the next document instead of its own end.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    printed = fingerprints.add_fingerprints(docs, name="own")
    paired = with_next(printed, "doc_id", ["text", "own"]).withColumn("n_chars", F.length("text").cast("long"))
    edited = paired.withColumn(
        "edited", F.expr("concat(left(text, cast(n_chars - n_chars div 4 as int)), left(next_text, cast(n_chars div 4 as int)))")
    )
    prints = edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "own",
        fingerprints.fingerprint(F.col("edited")).alias("changed"),
        "next_own",
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"),
        fingerprints.positions(F.col("own")).alias("positions"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where it names them."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = licenses.find_licenses(docs)
    named = F.filter("licenses", lambda m: m["is_phrase"] & (F.size(m["places"]) > 0))
    quoted = F.filter("licenses", lambda m: ~m["is_phrase"] | (F.size(m["places"]) > 0))
    places = F.flatten(F.transform(named, lambda m: m["places"]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(quoted).alias("labels"),
        F.coalesce(F.array_max(F.transform(quoted, lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = surrogates.replace_personal_data(docs, surrogate_key(spark))
    return found.select("doc_id", "text", F.size("entities").alias("n_entities"), F.array_distinct("entities.kind").alias("kinds"), "distinct")


def cycling_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """A weight for each source: the given ones in turn, sources in order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", F.get(F.lit(list(weights)), place % len(weights)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    work_root(spark)
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    sources, pieces = mixing.plan_mix(docs, cycling_weights(docs))
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    both = sized.withColumn("taken", F.lit(0).cast("long")).unionByName(
        pieces.select("doc_id", "source", F.lit(0).cast("long").alias("size"), F.col("words").alias("taken"))
    )
    taken = both.groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    named = sources.select(F.col("source").alias("named"), F.col("size").alias("source_size"), "target")
    return taken.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("named")), "left").select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return repeated_phrases.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long strings that occur more than once."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    kept = repeated_bytes.remove_repeated_bytes(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    work_root(spark)
    return similarity_join.group_near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding, and how much of it, and of all with its label, the code loses."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    coded, books = vector_codes.compress_vectors(vectors)
    # A struct around the label lets null labels meet.
    coded = coded.withColumn("alike", F.struct("label")).checkpoint()
    errors = coded.groupBy("alike").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return lookup_join(coded, errors, ["alike"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters on documents share their work, in each language and for every order they could run in.

    A document fails A with under 200 words, B if less than half of its words differ, C
    if more than 3% of its characters are capital letters from A to Z, D with one of the symbols
    ``#$%&*|``, and E if a document with a smaller id has the same text.
    """
    work_root(spark)
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    counts = let(words, lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("different")))
    read = read_table(spark, data_dir, "documents", "doc_id", "text", "lang").select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        counts.alias("counts"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    )
    # The only pass over the texts; what follows reads a few short columns.
    docs = read.withColumns({"A": F.expr("counts.words < 200"), "B": F.expr("100L * counts.different < 50L * counts.words")}).drop("counts").checkpoint()
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic").filter("doc_id is not null")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    compared = filter_audit.repeats_smaller_id(docs, "content", "doc_id", "E").drop("content")
    marked = compared.filter("doc_id is not null").join(marks, "doc_id", "left")
    marked = marked.unionByName(compared.filter("doc_id is null"), allowMissingColumns=True)
    return filter_audit.audit_filters(marked, "part", ["A", "B", "C", "D", "E"], ["good", "toxic"])


# Host, path and verdict; a longer rule overrides shorter ones.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed, and by which rule."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return url_filters.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
