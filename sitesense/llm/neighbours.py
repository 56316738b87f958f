"""Pair each row with the row that follows it in the order of an integer id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window holds on average, and windows at most.
ROWS_PER_RANGE = 256
MAX_RANGES = 10_000


def _range_of(value: Column, starts: list[int]) -> Column:
    """Index of the last start that is not above ``value``, by bisection; 0 before all."""
    bounds = F.lit(starts)
    halves = [1 << k for k in reversed(range(len(starts).bit_length()))]
    step = lambda at, half: F.when(F.get(bounds, at + half) <= value, at + half).otherwise(at)
    return F.coalesce(F.aggregate(F.lit(halves), F.lit(0), step), F.lit(0))


def with_next(docs: DataFrame, doc_id: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next larger ``doc_id``.

    The row with the largest id is followed by the one with the smallest, so a
    single row follows itself. Rows are dealt to ranges of ids; the first row of
    each range also goes to the range before it, which makes every range complete
    without sorting the table in one task. Rows that share an id follow each
    other in the order of ``columns``. Rows without an id come before all others.
    """
    rows = docs.filter(F.col(doc_id).isNotNull()).count()
    ranges = max(1, min(MAX_RANGES, rows // ROWS_PER_RANGE))
    cuts = docs.agg(F.percentile_approx(doc_id, [k / ranges for k in range(ranges)], 10 * ranges).alias("at"), F.min(doc_id).alias("low")).first()
    starts = sorted({cuts["low"], *cuts["at"]}) if rows else [0]
    own = _range_of(F.col(doc_id), starts)
    # (range, lap): the row's own place, and for a first row its place after the range before it.
    last = len(starts) - 1
    guest = F.when(own == 0, F.struct(F.lit(last).alias("range"), F.lit(1).alias("lap"))).otherwise(F.struct((own - 1).alias("range"), F.lit(1).alias("lap")))
    home = F.struct(own.alias("range"), F.lit(0).alias("lap"))
    is_first = F.coalesce(F.get(F.lit(starts), own) == F.col(doc_id), F.lit(False))
    places = F.when(is_first, F.array(home, guest)).otherwise(F.array(home))
    placed = docs.withColumn("place of row", F.explode(places))
    order = Window.partitionBy("place of row.range").orderBy("place of row.lap", F.col(doc_id).asc_nulls_first(), *columns)
    following = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.filter("`place of row`.lap = 0").drop("place of row")
