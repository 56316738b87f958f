"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Codebooks are learned with Lloyd's algorithm over members that stay where they are.
Every part of every vector is a member of the entry it is nearest to, and lives in the
partition that owns its (position, entry, salt). Owners sum up the members they hold;
when the entries have moved, they look for members that are now nearer to another
entry, and only those travel in the next shuffle. The salt spreads an entry that most
vectors share over many owners. What reaches Spark's driver is one sum for each entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.rdd import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.config import ship_package, work_root

# Members for each partition on average, and those compared with a codebook at once.
PARTITION_MEMBERS = 1_000_000
BATCH_MEMBERS = 16_384

CODE_SCHEMA = "row long, position int, entry int, error long"


class Members(NamedTuple):
    """Parts of vectors: which row and position each is from, the entry it belongs to, and its distance to that entry."""

    row: np.ndarray
    position: np.ndarray
    entry: np.ndarray
    error: np.ndarray
    part: np.ndarray

    def pick(self, chosen: np.ndarray) -> Members:
        return Members(*(column[chosen] for column in self))


def _merged(blocks: list[Members]) -> Members:
    return Members(*(np.concatenate(columns) for columns in zip(*blocks)))


def _in_batches(blocks: Iterator[Members]) -> Iterator[Members]:
    """The same members in fewer and larger blocks."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block.row)
        if size >= BATCH_MEMBERS:
            yield _merged(held)
            held, size = [], 0
    if held:
        yield _merged(held)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``parts``, the first of equally near ones, and the squared distance."""
    reach = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    # Whole numbers in floating point are exact up to 2**53 and much faster to multiply.
    kind = np.float64 if 4 * reach * reach * parts.shape[1] < 2**53 else np.int64
    x, c = parts.astype(kind), book.astype(kind)
    beyond = (c * c).sum(1) - 2 * (x @ c.T)
    entry = beyond.argmin(1)
    return entry, (beyond[np.arange(len(x)), entry] + (x * x).sum(1)).astype(np.int64)


def assign(members: Members, books: np.ndarray) -> Members:
    """The members with the entry of their position's codebook that each is nearest to."""
    entry, error = np.empty_like(members.entry), np.empty_like(members.error)
    for position in np.unique(members.position):
        own = members.position == position
        entry[own], error[own] = nearest(members.part[own], books[position])
    return members._replace(entry=entry, error=error)


def _owners(members: Members, partitions: int, positions: int) -> np.ndarray:
    """The partition that owns each member, from its position, entry and salt."""
    salt = members.row % max(1, partitions // positions)
    key = (members.position * 256 + members.entry).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt.astype(np.uint64)
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((key ^ (key >> np.uint64(29))) % np.uint64(partitions)).astype(np.int64)


def _to_owners(blocks: RDD, partitions: int, positions: int) -> RDD:
    """Send members, given in blocks, to the partitions that own them."""

    def deal(part: Iterator[Members]) -> Iterator[tuple[int, Members]]:
        for block in _in_batches(part):
            owner = _owners(block, partitions, positions)
            order = np.argsort(owner, kind="stable")
            ends = np.flatnonzero(np.diff(owner[order])) + 1
            for chosen in np.split(order, ends):
                yield int(owner[chosen[0]]), block.pick(chosen)

    return blocks.mapPartitions(deal).partitionBy(partitions, int)


def _move_entries(members: RDD, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of its members, rounded down; entries without members stay."""

    def add_up(part: Iterator[tuple[int, Members]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for _, block in part:
            np.add.at(sums, (block.position, block.entry), np.column_stack([block.part, np.ones_like(block.row)]))
        for position, entry in np.argwhere(sums[:, :, -1]):
            # Python's whole numbers have no upper limit, however many partitions add to them.
            yield (int(position), int(entry)), sums[position, entry].astype(object)

    moved = books.copy()
    for (position, entry), total in members.mapPartitions(add_up).reduceByKey(lambda a, b: a + b).collect():
        moved[position, entry] = [value // total[-1] for value in total[:-1]]
    return moved


def _settle(members: RDD, books: np.ndarray, partitions: int) -> tuple[RDD, RDD]:
    """Members at their nearest entries; those that change their entry go to its owner, all others stay in place.

    The second RDD is the stored result that the first one reads.
    """

    def decide(part: Iterator[tuple[int, Members]]) -> Iterator[tuple[int, tuple[Members, Members]]]:
        for block in _in_batches(block for _, block in part):
            now = assign(block, books)
            stays = now.entry == block.entry
            yield -1, (now.pick(stays), now.pick(~stays))

    decided = members.mapPartitions(decide, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    staying = decided.mapValues(lambda pair: pair[0])
    leaving = decided.values().map(lambda pair: pair[1]).filter(lambda block: len(block.row) > 0)
    return staying.union(_to_owners(leaving, partitions, len(books))), decided


def learn_codebooks(members: RDD, books: np.ndarray, rounds: int, partitions: int) -> tuple[RDD, np.ndarray]:
    """Members where they live after the last round, and the codebooks that follow from them."""
    held, stored = members, None
    for round_number in range(rounds):
        if round_number:
            held, now = _settle(held, books, partitions)
        books = _move_entries(held, books)
        if round_number:
            if stored:
                stored.unpersist()
            stored = now
    return held, books


def _usable(vectors: DataFrame, vector: str, vector_id: str) -> tuple[DataFrame, int]:
    """Rows with a vector of finite components, as long as that of the smallest id, and this length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(finite & (F.size(vector) > 0))
    first = whole.agg(F.min(F.struct(F.col(vector_id).isNull(), vector_id, F.size(vector).alias("length"))).alias("first")).first().first
    length = first.length if first else 0
    # Largest component for which squared distances surely fit into 64 bits.
    reach = (2.0**61 / max(length, 1)) ** 0.5 / 1024 - 1
    return whole.filter((F.size(vector) == length) & F.forall(vector, lambda x: F.abs(x) < reach)), length


def _first_books(kept: DataFrame, vector: str, vector_id: str, parts: int, entries: int, scale: int) -> np.ndarray:
    """Codebooks of the vectors with the smallest ids, in their order."""
    ids = kept.select(vector_id).distinct().orderBy(F.col(vector_id).asc_nulls_last()).limit(entries)
    chosen = kept.join(F.broadcast(ids.withColumnRenamed(vector_id, "__id")), F.col(vector_id).eqNullSafe(F.col("__id")))
    first = chosen.groupBy(vector_id).agg(F.min(vector).alias("v")).orderBy(F.col(vector_id).asc_nulls_last())
    whole = np.floor(np.array([r.v for r in first.select("v").collect()], np.float64) * scale).astype(np.int64)
    return np.ascontiguousarray(whole.reshape(len(whole), parts, -1).swapaxes(0, 1))


def compress_vectors(
    vectors: DataFrame, vector: str = "embedding", vector_id: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Rows of ``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    Components become whole numbers, floor(``scale`` * x). Codebooks (by part, entry
    and component) start as the vectors of the smallest ids, each id once, and change
    ``rounds`` times. ``code`` has two hexadecimal digits for each part, ``error`` is
    the squared distance between the vector and what its code stands for.

    Left out are rows whose vector is null, empty, holds a null or a component that
    isn't finite, has another length than that of the smallest id, or is so large that
    squared distances might not fit into 64 bits. Repeated rows stay. A table without
    usable rows gives no rows and empty codebooks. ``parts`` must divide the length.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256: codes have two digits for each part")
    spark = vectors.sparkSession
    work_root(spark)
    ship_package(spark)
    usable, length = _usable(vectors, vector, vector_id)
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    # Rows are known by number from here on, so their numbers must not change when a task runs again.
    kept = usable.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    size = kept.count()
    rest = kept.drop(vector)
    if not size:
        return rest.drop("__row").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    books = _first_books(kept, vector, vector_id, parts, entries, scale)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size * parts // PARTITION_MEMBERS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, values = (batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes()]), pa.array([values.astype(np.float64).tobytes()])], ["row", "values"])

    def members(packed: tuple[bytes, bytes]) -> Members:
        row = np.frombuffer(packed[0], np.int64)
        part = np.floor(np.frombuffer(packed[1], np.float64) * scale).astype(np.int64).reshape(len(row) * parts, -1)
        none = np.zeros(len(part), np.int64)
        return assign(Members(np.repeat(row, parts), np.tile(np.arange(parts), len(row)), none, none, part), first_books)

    packed = kept.select("__row", vector).mapInArrow(pack, "row binary, values binary")
    first_books = books
    held, books = learn_codebooks(_to_owners(packed.rdd.map(tuple).map(members), partitions, parts), first_books, rounds, partitions)

    def code(part: Iterator[tuple[int, Members]]) -> Iterator[tuple[bytes, ...]]:
        for block in _in_batches(block for _, block in part):
            yield tuple(column.tobytes() for column in assign(block, books)[:4])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.frombuffer(b"".join(column.to_pylist()), np.int64) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64()))], ["row", "position", "entry", "error"])

    coded = spark.createDataFrame(held.mapPartitions(code), "row binary, position binary, entry binary, error binary").mapInArrow(rows, CODE_SCHEMA)
    digits = F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda m: F.lower(F.lpad(F.hex(m["entry"]), 2, "0")))
    codes = coded.groupBy(F.col("row").alias("__row")).agg(F.array_join(digits, "").alias("code"), F.sum("error").alias("error"))
    return rest.drop("code", "error").join(codes, "__row").drop("__row"), books
