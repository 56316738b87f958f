"""Remove every long string of bytes that occurs more than once in the corpus.

Windows of WINDOW_BYTES bytes are never compared one by one where a whole stretch
repeats. Consecutive windows that share the gram of smallest hash form a run, and
runs are compared as wholes: a run that occurs twice repeats throughout. Only at the
ends of repeats, where runs hold the same gram but differ, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.llm.exchange import MESSAGE, Chunks, Packed, keep_for_later, send
from sitesense.llm.textscan import covered, range_hasher, sliding_min, text_of

WINDOW_BYTES = 400
GRAM_BYTES = 200

# Windows looked at together; temporary arrays take about 80 bytes for each.
BLOCK_WINDOWS = 1 << 20
_PLACE = np.uint64(2 * BLOCK_WINDOWS - 1)

# What a part says about a run: all of it repeats; only its gram does; or all of it
# does, and other runs with that gram may share some windows.
REPEATS, SHARES_GRAM, REPEATS_AND_SHARES = 1, 2, 3

# What a chunk says about a window: seen once here, several times, or known to repeat.
ONCE, SEVERAL, KNOWN = 0, 1, 2


class Runs(NamedTuple):
    """Runs of windows in one block: places in the chunk, gram, hash of the whole run."""

    start: np.ndarray
    end: np.ndarray  # place of the last window
    gram: np.ndarray
    whole: np.ndarray
    hashes: object  # hashes of the windows at given places of the chunk


def _runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[Runs]:
    """Runs of all windows that lie within one document."""
    count = len(data) - WINDOW_BYTES + 1
    for a in range(0, count, BLOCK_WINDOWS):
        b = min(count, a + BLOCK_WINDOWS)
        hash_of = range_hasher(data[a : b + WINDOW_BYTES - 1])
        place = np.arange(b - a + WINDOW_BYTES - GRAM_BYTES)
        grams = hash_of(place, place + GRAM_BYTES)
        # The place in the low bits makes the leftmost of equal grams the smallest.
        smallest = sliding_min(grams & ~_PLACE | place.astype(np.uint64), WINDOW_BYTES - GRAM_BYTES + 1) & _PLACE
        # The last windows before the end of a document reach into the next one.
        inside = np.ones(b - a, bool)
        for end in offsets[(offsets > a) & (offsets < b + WINDOW_BYTES - 1)].tolist():
            inside[max(0, end - a - WINDOW_BYTES + 1) : end - a] = False
        edge = np.append(True, (smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1]))
        start = np.flatnonzero(edge)
        end = np.append(start[1:], b - a) - 1
        start, end = start[inside[start]], end[inside[start]]
        yield Runs(start + a, end + a, grams[smallest[start].astype(np.int64)], hash_of(start, end + WINDOW_BYTES), lambda at, a=a, h=hash_of: h(at - a, at - a + WINDOW_BYTES))


def _runs_of(chunk: int, docs: pa.Table, parts: int) -> pa.Table:
    """The chunk's runs by gram; a run that occurs several times is sent twice."""
    source = text_of(docs.column("text"))
    runs = list(_runs(source.data, source.offsets))
    gram = np.concatenate([r.gram for r in runs]) if runs else np.zeros(0, np.uint64)
    whole = np.concatenate([r.whole for r in runs]) if runs else np.zeros(0, np.uint64)
    _, first, counts = np.unique(whole, return_index=True, return_counts=True)
    chosen = np.repeat(first, np.minimum(counts, 2))
    return send(chunk, gram[chosen], whole[chosen].view(np.int64), parts)


def _compare_runs(sent: Packed) -> pa.Table:
    """What each run has in common with the others that hold its gram."""
    whole = sent.values.view(np.uint64)
    different, first, which, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    _, gram, runs = np.unique(sent.keys[first], return_inverse=True, return_counts=True)
    alone = runs[gram][which] == 1
    repeats = times[which] > 1
    status = np.where(alone, REPEATS, np.where(repeats, REPEATS_AND_SHARES, SHARES_GRAM))
    return sent.reply(~alone | repeats, status, whole)


def _status(runs: Runs, known: np.ndarray, status: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(runs.whole), np.int64)
    at = np.minimum(np.searchsorted(known, runs.whole), len(known) - 1)
    return np.where(known[at] == runs.whole, status[at], 0)


def _replies(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, each with its value."""
    if not len(table):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    packed = Packed(table)
    keys, first = np.unique(packed.keys, return_index=True)
    return keys, packed.values[first]


def _places(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places of the ranges start..end, both included."""
    lengths = end - start + 1
    return np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _windows_of(docs: pa.Table, replies: pa.Table, parts: int) -> pa.Table:
    """Single windows of the runs that share only their gram with others."""
    known, status = _replies(replies)
    if not len(docs) or not len(known):
        return send(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), parts)
    source, chunk = text_of(docs.column("text")), docs.column("chunk")[0].as_py()
    keys, values, seen = [], [], np.zeros(0, np.uint64)
    for runs in _runs(source.data, source.offsets):
        found = _status(runs, known, status)
        asked = found == SHARES_GRAM
        at = runs.hashes(_places(runs.start[asked], runs.end[asked]))
        # Of equal runs that repeat, one is enough for others to compare with.
        shown, first = np.unique(runs.whole[found == REPEATS_AND_SHARES], return_index=True)
        first = np.flatnonzero(found == REPEATS_AND_SHARES)[first[~np.isin(shown, seen)]]
        seen = np.union1d(seen, shown)
        offered = runs.hashes(_places(runs.start[first], runs.end[first]))
        keys += [at, offered]
        values += [np.full(len(at), ONCE), np.full(len(offered), KNOWN)]
    keys, values = np.concatenate(keys), np.concatenate(values)
    different, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    offered = np.bincount(which, weights=values == KNOWN, minlength=len(different)) > 0
    asked = np.bincount(which, weights=values == ONCE, minlength=len(different)) > 0
    state = np.where(~asked, KNOWN, np.where(offered | (counts > 1), SEVERAL, ONCE))
    return pa.concat_tables([send(chunk, different, state, parts), keep_for_later(chunk, known, status)])


def _compare_windows(sent: Packed) -> pa.Table:
    """Windows that occur more than once, to the chunks that asked."""
    _, which, counts = np.unique(sent.keys, return_inverse=True, return_counts=True)
    repeats = (counts > 1) | (np.bincount(which, weights=sent.values, minlength=len(counts)) > 0)
    return sent.reply(repeats[which] & (sent.values != KNOWN), sent.values)


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _remove(docs: pa.Table, replies: pa.Table, parts: int) -> pa.Table:
    """Each document without the bytes of repeated windows."""
    if not len(docs):
        return _RESULT.empty_table()
    source = text_of(docs.column("text"))
    own = replies.column("part").to_numpy() < 0
    known, status = _replies(replies.filter(pa.array(own)))
    repeated, _ = _replies(replies.filter(pa.array(~own)))
    gone = np.zeros(len(source.data), bool)
    for runs in _runs(source.data, source.offsets) if len(known) else ():
        found = _status(runs, known, status)
        whole = (found == REPEATS) | (found == REPEATS_AND_SHARES)
        for a, b in zip(runs.start[whole].tolist(), runs.end[whole].tolist(), strict=True):
            gone[a : b + WINDOW_BYTES] = True
        single = _places(runs.start[found == SHARES_GRAM], runs.end[found == SHARES_GRAM])
        single = single[np.isin(runs.hashes(single), repeated)]
        if len(single):
            low = single.min()
            high = single.max() + WINDOW_BYTES
            gone[low:high] |= covered(high - low, single - low, WINDOW_BYTES)
    edges = gone & ~np.append(False, gone[:-1])
    firsts = source.offsets[:-1][np.diff(source.offsets) > 0]
    edges[firsts] = gone[firsts]
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[source.offsets])
    kept = [source.data[a:b][~gone[a:b]].tobytes() for a, b in zip(source.offsets[:-1], source.offsets[1:], strict=True)]
    columns = [docs.column("doc_id"), np.diff(source.offsets), total(gone), total(edges), pa.array(kept, pa.binary())]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], schema=_RESULT)


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` bytes.

    A byte of the UTF-8 text goes when it stands in a string of WINDOW_BYTES bytes that
    also starts anywhere else, in the same document or another; all occurrences go.
    Strings are judged on the texts as they came. ``n_spans`` counts the removed
    stretches. A null text is empty; rows that repeat count as separate texts. Other
    columns are left out. What is kept may end within a character, so it is binary.
    """
    chunks = Chunks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "doc_id")
    runs = chunks.reply(chunks.ask(_runs_of), _compare_runs)
    windows = chunks.reply(chunks.then(runs, _windows_of, MESSAGE), _compare_windows)
    return chunks.then(windows, _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
