"""How the filters of a cleaning job interact, for every order they could run in.

The filters applied so far are a state of a lattice of subsets; applying one more is an
edge. Which documents an edge removes depends only on its state, so each edge is
counted once, from the number of documents that fail each set of filters. Counting the
orders that reach a state (forward) and that leave it (backward) gives each edge its
weight in the Shapley value of its filter; the steps of one order are the edges of its path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesense.operators.joins import lookup_join


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(state before, filter, orders through the edge)``; a filter is one bit, a state the bits of those applied."""
    full = (1 << filters) - 1
    free = lambda state: [1 << f for f in range(filters) if not state >> f & 1]
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    for state in range(full + 1):
        for own in free(state):
            reaching[state | own] += reaching[state]
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | own] for own in free(state))
    return [(state, own, reaching[state] * leaving[state | own]) for state in range(full + 1) for own in free(state)]


def order_steps(names: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """``(order, step, state before, filter)`` of each step of every order."""
    paths = permutations(range(len(names)))
    return [("".join(names[f] for f in path), i + 1, sum(1 << f for f in path[:i]), 1 << path[i]) for path in paths for i in range(len(path))]


def repeats_smaller_id(docs: DataFrame, content: str, doc_id: str, name: str) -> DataFrame:
    """``docs`` with a boolean ``name``: does a row with a smaller id have equal ``content``?

    Rows without an id are neither repeats nor what others repeat.
    """
    first = docs.groupBy(content).agg(F.min(doc_id).alias("__first"), F.max(doc_id).alias("__last"))
    repeated = first.filter("__first < __last").drop("__last")
    return lookup_join(docs, repeated, [content], "left").withColumn(name, F.coalesce(F.col(doc_id) > F.col("__first"), F.lit(False))).drop("__first")


def audit_filters(docs: DataFrame, part: str, failures: Sequence[str], flags: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of every order, for each value of ``part``.

    ``failures`` name boolean columns, one for each filter, true where a document
    fails it (null: passes); an order is written as their names in a row. Counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter but removed earlier) and ``unique_fails`` (failing its filter only).
    ``<flag>_lost`` counts removed documents whose boolean column ``flag`` is true.
    ``shapley`` sums what the filter removes over all orders. Steps that remove nothing
    have their row; a table without documents has no parts and gives no rows. There
    are n! orders of n filters: meant for up to eight.
    """
    spark = docs.sparkSession
    failed = sum((F.when(F.col(name), 1 << f).otherwise(0) for f, name in enumerate(failures)), F.lit(0))
    cells = docs.groupBy(part, failed.alias("failed")).agg(F.count("*").alias("docs"), *[F.count_if(flag).alias(flag) for flag in flags])

    edges = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("before", "filter", "orders"), edge)]) for edge in lattice_edges(len(failures))])
    on_edge = cells.select("*", F.inline(edges))
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda count, where: F.sum(F.when(where, F.col(count)).otherwise(0))
    counted = on_edge.groupBy(part, "before", "filter", "orders").agg(
        total("docs", ~fails & ~gone).alias("kept"),
        total("docs", fails & ~gone).alias("removed"),
        total("docs", fails & gone).alias("redundant"),
        total("docs", F.col("failed") == F.col("filter")).alias("unique_fails"),
        *[total(flag, fails & ~gone).alias(f"{flag}_lost") for flag in flags],
    )
    valued = counted.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy(part, "filter")))
    steps = F.broadcast(spark.createDataFrame(order_steps(failures), "filter_order string, step int, before int, filter int"))
    lost = [f"{flag}_lost" for flag in flags]
    return valued.join(steps, ["before", "filter"]).select(
        part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"
    )
