"""Lookup joins whose broadcast side has a checked size.

A lookup side is broadcast only after counting it against a row bound. Beyond
the bound the join is a shuffle join whose probe side is salted, so one hot key
(for example a chatty sensor's topic) is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.config import BROADCAST_MAX_ROWS, JOIN_SALT_BUCKETS


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    probe: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = JOIN_SALT_BUCKETS,
    fixed: bool = False,
) -> DataFrame:
    """Join ``probe`` with a lookup table on equal ``on`` columns.

    ``fixed=True`` marks a lookup whose size does not grow with the data (tenant
    configuration); it is broadcast without counting. Otherwise the lookup is
    counted first; if it is too large the join is salted on the probe side.
    Supported ``how``: inner, left, left_semi, left_anti.
    """
    on = list(on)
    if fixed or fits_broadcast(lookup, max_rows):
        return probe.join(F.broadcast(lookup), on, how)
    salt = "__salt"
    salted_probe = probe.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in probe.columns]), F.lit(salt_buckets)).cast("int")
    )
    salted_lookup = lookup.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_probe.join(salted_lookup, on + [salt], how).drop(salt)
