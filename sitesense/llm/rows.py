"""Add columns to documents with a function over Arrow batches of bounded text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sitesense.config import ship_package
from sitesense.llm.textscan import text_of

# Text given to a function at once, in bytes; a single longer text comes alone.
PIECE_BYTES = 4 << 20


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each."""
    ends = text_of(column).offsets
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield at, min(stop, len(column))
        at = min(stop, len(column))


def add_scanned_columns(
    docs: DataFrame, text: str, fields: list[T.StructField], scan: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``docs`` with ``fields`` computed from its ``text`` column.

    ``scan`` takes an Arrow array of texts and returns one array per field. Rows
    keep their other columns; a column that has the name of a new field is replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(*(f.name for f in fields))
    at = kept.columns.index(text)
    schema = T.StructType(kept.schema.fields + fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(at)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, *scan(part.column(at))], names)

    return kept.mapInArrow(run, schema)
