"""Judge URLs by rules for hosts and paths.

A URL is expanded into the expressions a rule could be written as: each suffix of its
host with each prefix of its path. Expressions meet rules on the first digits of
their hashes, so the join carries short keys; whole hashes then confirm each match,
and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.operators.joins import lookup_join

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Hexadecimal digits of a hash that the join compares.
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with lower-case ASCII letters, and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def _with_hash(df: DataFrame, text: str) -> DataFrame:
    digest = F.sha2(text, 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring(digest, 1, PREFIX_DIGITS))


def _expressions(host: Column, path: Column, labels: Sequence[int], lengths: Sequence[int]) -> Column:
    """Host suffixes of ``labels`` labels, each with path prefixes of ``lengths`` characters."""
    numbers = lambda values: F.array(*[F.lit(v) for v in sorted(values)]).cast("array<int>")
    suffixes = F.transform(F.filter(numbers(labels), lambda k: k <= _labels(host)), lambda k: F.call_function("substring_index", host, F.lit("."), -k))
    prefixes = F.transform(F.filter(numbers(lengths), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    both = F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(F.length(s).alias("host_length"), F.concat(s, p).alias("text"))))
    return F.when(host != "", F.flatten(both))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: Sequence[str] = ("page_id",), default: str = "allow") -> DataFrame:
    """The ``keep`` columns of every page with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains of it, where the URL's path starts with the rule's. The rule of most
    characters decides, of equally long ones that with the longer host, and of equal
    rules the verdict that sorts last (block before allow). URLs that no rule fits get a
    null ``rule`` and the ``default`` verdict; so do null URLs and those without
    ``://``. Rules without a host fit nothing; a rule without a path fits any path.
    Repeated rows stay, each with its own result.
    """
    listed = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), F.col("verdict").alias("said"))
    listed = _with_hash(listed.filter("host != ''").withColumn("rule", F.concat("host", "path")), "rule")
    # As many numbers as rules differ in length, however many rules there are.
    shape = listed.agg(F.collect_set(_labels(F.col("host"))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()

    host, path = host_and_path(F.coalesce(url, F.lit("")))
    rows = pages.select(F.struct(*keep).alias("kept"), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    spread = rows.select("*", F.explode_outer(_expressions(F.col("host"), F.col("path"), shape.labels, shape.lengths)).alias("expression"))
    hashed = _with_hash(spread, "expression.text").withColumnRenamed("digest", "found")
    met = lookup_join(hashed, listed.select("short", "digest", "said"), ["short"], "left")
    fits = F.when(F.col("found") == F.col("digest"), F.struct(F.length("expression.text"), "expression.host_length", "said", "expression.text"))
    judged = met.groupBy("row", "kept", "host", "path").agg(F.max(fits).alias("best"))
    return judged.select("kept.*", "host", "path", F.col("best.text").alias("rule"), F.coalesce("best.said", F.lit(default)).alias("verdict"))
