"""Word splitting and hashing over the UTF-8 bytes of whole Arrow text columns.

Splitting works on bytes: every separator used here is an ASCII character, so a
byte above 0x7F always belongs to a word. Words and word runs get 64-bit
polynomial hashes, computed for a whole column at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; temporary arrays take about 40 times as much.
BLOCK_BYTES = 1 << 20

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


class Text(NamedTuple):
    """A text column as one run of bytes; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in reading order: byte range, hash, and the range of words of each row."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray  # words of row i are rows[i]:rows[i + 1]


def text_of(column: pa.Array | pa.ChunkedArray) -> Text:
    """The bytes of a text column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return Text(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return Text(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (an invertible finalizer)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=8)
def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse."""
    return _powers(np.uint64(base), size), _powers(np.uint64(pow(base, -1, 1 << 64)), size)


def _range_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives polynomial hashes of ``values[start:end]`` for many ranges at once."""
    up, down = _power_tables(int(_BYTE_BASE), 1 << max(10, (len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def range_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes ``data[start:end]`` for many ranges at once."""
    return _range_hashes(_byte_values(False)[data])


@lru_cache(maxsize=4)
def _byte_values(lowercase: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lowercase:
        values = values.copy()
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _blocks(text: Text, in_word: np.ndarray, breaks: np.ndarray):
    """Cut the bytes into blocks of about BLOCK_BYTES that never cut a word."""
    at, n = 0, len(text.data)
    while at < n:
        stop = min(n, at + BLOCK_BYTES)
        while stop < n and in_word[stop] and in_word[stop - 1] and not breaks[stop]:
            ahead = in_word[stop : stop + BLOCK_BYTES] & ~breaks[stop : min(n, stop + BLOCK_BYTES)]
            stop += int(np.argmin(ahead)) if not ahead.all() else len(ahead)
        yield at, stop
        at = stop


def _stem_ends(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: int) -> np.ndarray:
    """Where the first ``letters`` characters of each word end."""
    first = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(letters, len(data)))
    return np.minimum(end, first[np.searchsorted(first[:-letters], start) + letters])


def split_words(text: Text, separators: bytes, lowercase: bool = False, stem: int = 0) -> Words:
    """Words between ``separators`` with hashes.

    ``lowercase`` ignores the case of A-Z; ``stem`` hashes only so many first characters.
    """
    n = len(text.data)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    in_word = is_word[text.data]
    breaks = np.zeros(n + 1, bool)
    breaks[text.offsets] = True
    starts, ends, hashes = [], [], []
    values = _byte_values(lowercase)
    for a, b in _blocks(text, in_word, breaks):
        here, cut = in_word[a:b], breaks[a:b]
        first = here.copy()
        first[1:] &= ~here[:-1] | cut[1:]
        last = here.copy()
        last[:-1] &= ~here[1:] | cut[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashed_end = _stem_ends(text.data[a:b], start, end, stem) if stem else end
        hashes.append(_range_hashes(values[text.data[a:b]])(start, hashed_end))
        starts.append(start + a)
        ends.append(end + a)
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return Words(start, end, hashed, np.searchsorted(start, text.offsets))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (row borders are ignored)."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _WORD_BASE + values[k : k + count]
    return mix(total)


def window_rows(rows: np.ndarray, size: int, count: int) -> np.ndarray:
    """Row of every window start, or -1 where a window would cross into the next row."""
    row = np.full(count, -1, np.int64)
    lengths = np.maximum(np.diff(rows) - size + 1, 0)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    first = np.repeat(rows[:-1], lengths)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row[first + within] = owner
    return row


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of ``size`` consecutive values, by doubling."""
    width, out = 1, values
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def covered(count: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``count`` places lie in ``[start, start + size)`` of any start."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, count), -1)
    return np.cumsum(steps[:-1]) > 0
