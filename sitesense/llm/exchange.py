"""Compare hashes of all documents without bringing the documents together.

Documents are dealt to chunks of bounded size. A chunk sends the different hashes it
holds, packed into one blob for each part of the hash range; a part sees every
occurrence of its hashes and replies to the chunks. A hash that many documents share
is sent once by each chunk, so no part grows with the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.config import ship_package

# Documents and bytes of text in a chunk on average, at most, and chunks for each part of the hash range.
CHUNK_DOCUMENTS = 500
CHUNK_BYTES = 4 << 20
CHUNKS_PER_PART = 4

# Packed hashes with a number for each, between a chunk and a part.
MESSAGE = "chunk int, part int, keys binary, values binary"


class Packed:
    """Messages of one group: all keys and values, and which message each came in."""

    def __init__(self, table: pa.Table):
        self.chunks = table.column("chunk").to_numpy()
        self.part = table.column("part")[0].as_py() if len(table) else 0
        keys, values = ([x for x in table.column(c).to_pylist()] for c in ("keys", "values"))
        self.keys = np.frombuffer(b"".join(keys), np.uint64)
        self.values = np.frombuffer(b"".join(values), np.int64)
        self.ends = np.cumsum([0, *(len(k) // 8 for k in keys)])

    def reply(self, chosen: np.ndarray, values: np.ndarray, keys: np.ndarray | None = None) -> pa.Table:
        """Send the chosen keys, or others in their place, back to the chunks they came from, with new values."""
        keys = self.keys if keys is None else keys
        counts = np.add.reduceat(np.append(chosen, False), self.ends[:-1]) if len(self.chunks) else np.zeros(0, int)
        return _messages(self.chunks, np.full(len(self.chunks), self.part), keys[chosen], values[chosen], counts)


def _blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts * 8)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _messages(chunks: np.ndarray, parts: np.ndarray, keys: np.ndarray, values: np.ndarray, counts: np.ndarray) -> pa.Table:
    columns = [pa.array(chunks, pa.int32()), pa.array(parts, pa.int32()), _blobs(keys, counts), _blobs(values.astype(np.int64), counts)]
    table = pa.table(columns, ["chunk", "part", "keys", "values"])
    return table.filter(pa.array(counts > 0))


def send(chunk: int, keys: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """Messages of one chunk: its keys by part, with a number for each."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    filled, counts = np.unique(part, return_counts=True)
    return _messages(np.full(len(filled), chunk), filled, keys[order], values[order], counts)


def keep_for_later(chunk: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """A message that the chunk gets back unchanged, beside the replies."""
    return _messages(np.array([chunk]), np.array([-1 - chunk]), keys, values, np.array([len(keys)]))


class Chunks:
    """Documents in chunks, ready for rounds of questions and replies."""

    def __init__(self, docs: DataFrame, doc_id: str, text: str = "text"):
        ship_package(docs.sparkSession)
        size = docs.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).first()
        self.count = max(1, -(-size.documents // CHUNK_DOCUMENTS), -(-size.bytes // CHUNK_BYTES))
        self.parts = max(1, self.count // CHUNKS_PER_PART)
        # Rows without an id are dealt by their text.
        by_text = F.pmod(F.xxhash64(text), F.lit(self.count)).cast("int")
        self.docs = docs.withColumn("chunk", F.when(F.col(doc_id).isNull(), by_text).otherwise(self.chunk_of(doc_id)))

    def chunk_of(self, doc_id: str) -> Column:
        """The chunk that a document is in."""
        return F.pmod(F.xxhash64(doc_id), F.lit(self.count)).cast("int")

    def ask(self, question: Callable[[int, pa.Table, int], pa.Table]) -> DataFrame:
        """Messages that ``question`` makes of each chunk's documents."""
        parts = self.parts
        return self.docs.groupBy("chunk").applyInArrow(lambda t: question(t.column("chunk")[0].as_py(), t, parts), MESSAGE)

    def reply(self, messages: DataFrame, answer: Callable[[Packed], pa.Table]) -> DataFrame:
        """What each part replies to the chunks."""

        def run(table: pa.Table) -> pa.Table:
            return table if table.column("part")[0].as_py() < 0 else answer(Packed(table))

        return messages.groupBy("part").applyInArrow(run, MESSAGE)

    def then(self, replies: DataFrame, use: Callable[[pa.Table, pa.Table, int], pa.Table], schema: str) -> DataFrame:
        """What ``use`` makes of each chunk's documents and the replies to it."""
        parts = self.parts
        return self.docs.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(lambda d, r: use(d, r, parts), schema)
