"""Connected components of a graph of links, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``label`` for every node of the links; connected nodes share a label.

    The label is the smallest node. Each pass gives a node the smallest label among
    its neighbours and then that label's own label, so a chain takes about as many
    passes as its length has digits in binary. Links with a null end are ignored.
    """
    ends = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = ends.select(F.col(a).alias("node"), F.col(b).alias("other")).union(ends.select(F.col(b), F.col(a))).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        offered = edges.join(labels.select(F.col("node").alias("other"), F.col("label").alias("offer")), "other").select("node", "offer")
        nearest = labels.select("node", F.col("label").alias("offer")).union(offered).groupBy("node").agg(F.min("offer").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        known = labels.select("node", F.col("label").alias("old"))
        moved = nearest.join(further, "near", "left").join(known, "node").select("node", F.least("near", "far").alias("label"), "old").checkpoint()
        labels = moved.select("node", "label")
        if moved.filter("label != old").isEmpty():
            return labels
