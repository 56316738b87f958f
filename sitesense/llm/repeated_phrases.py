"""Remove passages that an earlier document already has.

Passages of WINDOW_WORDS words recur only where shorter phrases recur. Each chunk of
documents learns which of its phrases other documents hold as well, compiles them
into an Aho-Corasick automaton and streams its documents through it. Only windows
around the phrases found are compared, each against its first document anywhere.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.llm.exchange import Chunks, Packed, send
from sitesense.llm.textscan import WHITESPACE, Words, covered, sliding_min, split_words, text_of, window_hashes, window_rows

WINDOW_WORDS = 13

# Words of a phrase; every window holds at least one phrase that stands for it.
PHRASE_WORDS = 5

# Phrases compiled into one automaton, and characters that tell their words apart.
AUTOMATON_PHRASES = 200_000
LETTERS = 4

_NO_ID = np.iinfo(np.int64).max


def _scan(docs: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a chunk, the row of each window, and each window's phrase of smallest hash."""
    words = split_words(text_of(docs.column("text")), WHITESPACE)
    phrases = window_hashes(words.hash, PHRASE_WORDS)
    span = WINDOW_WORDS - PHRASE_WORDS + 1
    smallest = sliding_min(phrases, span) if len(phrases) >= span else phrases[:0]
    return words, window_rows(words.rows, WINDOW_WORDS, len(smallest)), smallest


def _ids(docs: pa.Table) -> np.ndarray:
    return docs.column("doc_id").combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _first_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, the smallest and the largest value of each."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    last = np.append(first[1:], len(keys))[: len(first)] - 1
    return keys[first], values[first], values[last]


def _phrases_of(chunk: int, docs: pa.Table, parts: int) -> pa.Table:
    """The chunk's phrases; the value says whether several of its documents hold one."""
    _, row, smallest = _scan(docs)
    inside = row >= 0
    keys, first, last = _first_by_key(smallest[inside], _ids(docs)[row[inside]])
    return send(chunk, keys, first != last, parts)


def _recurring(sent: Packed) -> pa.Table:
    """Phrases that several documents hold, to each chunk that has them."""
    _, which, counts = np.unique(sent.keys, return_inverse=True, return_counts=True)
    several = np.bincount(which, weights=sent.values, minlength=len(counts)) > 0
    return sent.reply(((counts > 1) | several)[which], sent.values)


def _spell(codes: np.ndarray) -> str:
    """Each code as LETTERS characters, each from an alphabet of its own.

    An automaton searches the branches of a node one by one, so few must leave it.
    """
    digits = (codes[:, None] >> (5 * np.arange(LETTERS))) & 31
    return (digits + 32 * np.arange(1, LETTERS + 1)).astype("<u4").tobytes().decode("utf-32-le")


def _locate(words: Words, phrases: np.ndarray) -> np.ndarray:
    """Every place where one of the phrases starts; ``phrases`` has their word hashes in rows."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(phrases), AUTOMATON_PHRASES):
        known, codes = np.unique(phrases[at : at + AUTOMATON_PHRASES], return_inverse=True)
        patterns = _spell(codes.ravel() + 1)
        size = LETTERS * PHRASE_WORDS
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for i in range(0, len(patterns), size):
            automaton.add_word(patterns[i : i + size])
        automaton.make_automaton()
        slot = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        code = np.where(known[slot] == words.hash, slot + 1, 0)
        # Of words that no phrase has, one in a row is enough to keep its neighbours apart.
        read = np.flatnonzero((code > 0) | np.append(True, code[:-1] > 0))
        ends = np.fromiter((end for end, _ in automaton.iter(_spell(code[read]))), np.int64)
        found.append(read[ends // LETTERS] - (PHRASE_WORDS - 1))
    return np.concatenate(found)


def _windows_of(docs: pa.Table, replies: pa.Table, parts: int) -> pa.Table:
    """Windows that hold a recurring phrase, each with its first document in the chunk."""
    if not len(docs) or not len(replies):
        return send(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), parts)
    words, row, smallest = _scan(docs)
    # The words of each recurring phrase, from one place; the automaton finds all others.
    phrases, place = np.unique(window_hashes(words.hash, PHRASE_WORDS), return_index=True)
    at = place[np.searchsorted(phrases, np.unique(Packed(replies).keys))]
    starts = _locate(words, words.hash[at[:, None] + np.arange(PHRASE_WORDS)])
    # A window holds the phrase if it starts at most so many words before it.
    before = WINDOW_WORDS - PHRASE_WORDS
    near = covered(len(row) + before, starts[starts < len(row) + before], before + 1)[before:] if len(starts) else np.zeros(len(row), bool)
    chosen = near & (row >= 0)
    keys, first, _ = _first_by_key(window_hashes(words.hash, WINDOW_WORDS)[chosen], _ids(docs)[row[chosen]])
    return send(docs.column("chunk")[0].as_py(), keys, first, parts)


def _earlier(sent: Packed) -> pa.Table:
    """The first document of each window, to the chunks whose own first is later."""
    different, which = np.unique(sent.keys, return_inverse=True)
    first = np.full(len(different), _NO_ID)
    np.minimum.at(first, which, sent.values)
    return sent.reply(first[which] < sent.values, first[which])


def _remove(docs: pa.Table, replies: pa.Table, parts: int) -> pa.Table:
    """Each document without the words of windows that an earlier document has."""
    if not len(docs):
        return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})
    source = text_of(docs.column("text"))
    words, row, _ = _scan(docs)
    ids = _ids(docs)
    inside = np.flatnonzero(row >= 0)
    hashes = window_hashes(words.hash, WINDOW_WORDS)[inside]
    keys, first, _ = _first_by_key(hashes, ids[row[inside]])
    if len(replies):
        sent = Packed(replies)
        first[np.searchsorted(keys, sent.keys)] = sent.values
    repeated = inside[first[np.searchsorted(keys, hashes)] < ids[row[inside]]] if len(keys) else inside
    gone = covered(len(words.hash), repeated, WINDOW_WORDS)
    raw, kept = source.data.tobytes(), []
    for a, b in zip(words.rows[:-1], words.rows[1:], strict=True):
        stay = a + np.flatnonzero(~gone[a:b])
        kept.append(b" ".join([raw[s:e] for s, e in zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)]))
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.rows])
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(np.diff(words.rows)), "n_removed": pa.array(removed), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` text.

    A word goes when it stands in a run of WINDOW_WORDS words that also starts in a
    document with a smaller id. Runs are judged on the texts as they came. Words are
    separated by white space; kept words are joined by single spaces. A null text has
    no words; rows without an id come after all others, and rows that share an id
    don't count as earlier than each other. Other columns are left out.
    """
    chunks = Chunks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "doc_id")
    recurring = chunks.reply(chunks.ask(_phrases_of), _recurring)
    earlier = chunks.reply(chunks.then(recurring, _windows_of, "chunk int, part int, keys binary, values binary"), _earlier)
    return chunks.then(earlier, _remove, "doc_id long, n_words long, n_removed long, kept string")
