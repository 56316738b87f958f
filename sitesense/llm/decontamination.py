"""Benchmark decontamination with the multi-pattern search of Wu and Manber.

Test items become windows of consecutive words. All windows of one length form a
pattern set: a shift table over blocks of words says how far the search may jump
without missing a window, a bucket per window ending names the windows that may
end at a place, and the words themselves are compared before a hit counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesense.llm.rows import add_scanned_columns
from sitesense.llm.textscan import NOT_ALPHANUMERIC, covered, split_words, text_of, window_hashes

# Words in a window, 255 at most.
WINDOW_WORDS = 10

# Words in a block of the shift table.
BLOCK_WORDS = 3

# Slots of the shift table; blocks that share a slot keep the smaller shift.
SHIFT_SLOTS = 1 << 20

# Bytes of item text searched for in one pass over the documents. More items take
# more passes, so that no task holds more than this share of them.
ITEM_BYTES_PER_PASS = 32 << 20


class Patterns(NamedTuple):
    """All windows of one length: shift table, and for each ending its windows and items."""

    length: int
    block: int
    shifts: np.ndarray
    endings: dict[int, dict[bytes, list[int]]]


def _normal(raw: bytes, start: np.ndarray, end: np.ndarray) -> bytes:
    """A run of words as bytes: A-Z in lower case, one space between words."""
    return b" ".join(raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)).lower()


@lru_cache(maxsize=4)
def build_patterns(items: tuple[str, ...], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Pattern sets of the items' windows, one for each window length.

    An item shorter than ``window`` words is one window; an item without words has none.
    """
    text = text_of(pa.array(items, pa.large_string()))
    words = split_words(text, NOT_ALPHANUMERIC, lowercase=True)
    raw = text.data.tobytes()
    by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True)):
        if size := min(window, b - a):
            by_length[size] += [(at, item) for at in range(a, b - size + 1)]
    out = []
    for size, places in sorted(by_length.items()):
        block = min(BLOCK_WORDS, size)
        blocks = window_hashes(words.hash, block)
        shifts = np.full(SHIFT_SLOTS, size - block + 1, np.uint8)
        endings: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        starts = np.array([at for at, _ in places])
        for k in range(size - block + 1):
            np.minimum.at(shifts, (blocks[starts + k] % SHIFT_SLOTS).astype(np.int64), size - block - k)
        for at, item in places:
            found = endings[int(blocks[at + size - block])][_normal(raw, words.start[at : at + size], words.end[at : at + size])]
            if item not in found:
                found.append(item)
        out.append(Patterns(size, block, shifts, {k: dict(v) for k, v in endings.items()}))
    return out


def _search(patterns: Patterns, shifts: bytes, blocks: np.ndarray, first: int, last: int) -> Iterator[int]:
    """Starts of the windows in words first..last whose ending is that of a pattern."""
    tail = patterns.length - patterns.block  # words of a window before its last block
    at = first + tail
    while at <= last - patterns.block:
        if jump := shifts[at]:
            at += jump
        else:
            if int(blocks[at]) in patterns.endings:
                yield at - tail
            at += 1


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the benchmark items that occur in them.

    Adds ``n_words``, ``hit_words`` (places of the words inside any occurrence,
    from 0) and ``items`` (ids of the items with occurring windows, as text, sorted).
    Words are runs of letters, digits and non-ASCII characters; the case of A-Z
    doesn't count. A null or empty text has no words and no hits, and neither has
    an item. Items without an id don't count; items that repeat an id count as one.
    Rows are judged one by one, so repeated rows get equal results.
    """
    wanted = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("id is not null and text is not null")
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // ITEM_BYTES_PER_PASS + 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_words", T.ArrayType(T.LongType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
    out = docs.drop("n_words", "hit_words", "items")
    for k in range(passes):
        some = wanted.filter(part == k).collect() if passes > 1 else wanted.collect()
        some.sort(key=lambda r: (r["id"], r["text"]))
        out = _one_pass(out, text, [r["id"] for r in some], tuple(r["text"] for r in some), fields, window, first=k == 0)
    return out


def _one_pass(docs: DataFrame, text: str, ids: list[str], texts: tuple[str, ...], fields: list[T.StructField], window: int, first: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

    def scan(column: pa.Array) -> list[pa.Array]:
        ids, texts = shared.value
        source = text_of(column)
        words = split_words(source, NOT_ALPHANUMERIC, lowercase=True)
        borders = words.rows.tolist()
        hits: dict[int, set[int]] = defaultdict(set)
        items: dict[int, set[int]] = defaultdict(set)
        for patterns in build_patterns(texts, window):
            blocks = window_hashes(words.hash, patterns.block)
            shifts = patterns.shifts[(blocks % SHIFT_SLOTS).astype(np.int64)].tobytes()
            for row in range(len(column)):
                for at in _search(patterns, shifts, blocks, borders[row], borders[row + 1]):
                    stop = at + patterns.length
                    bucket = patterns.endings[int(blocks[stop - patterns.block])]
                    low, high = words.start[at], words.end[stop - 1]
                    found = bucket.get(_normal(source.data[low:high].tobytes(), words.start[at:stop] - low, words.end[at:stop] - low))
                    if found:
                        items[row].update(found)
                        hits[row].update(range(at - borders[row], stop - borders[row]))
        return [
            pa.array(np.diff(words.rows)),
            pa.array([sorted(hits[r]) if r in hits else [] for r in range(len(column))], pa.list_(pa.int64())),
            pa.array([sorted({ids[i] for i in items[r]}) if r in items else [] for r in range(len(column))], pa.list_(pa.string())),
        ]

    if first:
        return add_scanned_columns(docs, text, fields, scan)
    # A later pass adds its hits to those of the passes before it.
    earlier = docs.withColumnsRenamed({"hit_words": "earlier hits", "items": "earlier items"})
    both = add_scanned_columns(earlier, text, fields, scan)
    return both.withColumns({
        "hit_words": F.array_sort(F.array_union("hit_words", "earlier hits")),
        "items": F.array_sort(F.array_union("items", "earlier items")),
    }).drop("earlier hits", "earlier items")


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their own columns."""
    return find_items(docs, items, text, **options).filter(F.size("items") == 0).select(*docs.columns)
