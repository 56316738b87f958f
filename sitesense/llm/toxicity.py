"""Toxic passages as maximum-scoring segments of a document.

Words get log-odds between toxic and other labelled texts, with a Dirichlet
prior taken from all documents. One linear scan over a document finds every
maximal segment of such scores; extreme-value statistics say how likely a segment
of that score is in a clean text of the same length, and the document's best
passages together give its score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesense.llm.rows import add_scanned_columns
from sitesense.llm.textscan import NOT_ALPHANUMERIC, split_words, text_of

# Labelled rows a model is learned from, at most; chosen by a hash of their id.
LABELLED_ROWS = 200_000

# Besides itself, a word counts by its first letters ("threat*"), so that the forms
# of a word count together; the higher score of the two holds.
STEM_LETTERS = 6

# Strength of the corpus prior, in words.
PRIOR_WORDS = 1_000.0

# What a word's log-likelihood ratio must have beyond the best that chance gives.
SAFETY = 4.0

# What every other word takes from a segment's score.
NEUTRAL_COST = 0.25

# Chance at which a passage is reported as toxic.
MAX_CHANCE = 0.01

PREDICTED_FROM = 0.7


class ToxicityModel(NamedTuple):
    """Word scores, base rate of the label, and the two extreme-value parameters."""

    words: dict[str, float]
    base_rate: float
    decay: float
    scale: float


def _decay(scores: np.ndarray, rates: np.ndarray) -> float:
    """The positive root of E[exp(x * score)] = 1 for the score of a clean word."""
    low, high = 0.0, 64.0 / max(scores.max(), NEUTRAL_COST)
    rest = 1 - rates.sum()
    for _ in range(80):
        x = (low + high) / 2
        if (rates * np.exp(x * scores)).sum() + rest * np.exp(-x * NEUTRAL_COST) > 1:
            high = x
        else:
            low = x
    return low


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn word scores from labelled documents.

    Uses at most LABELLED_ROWS labelled rows; texts that repeat count once, and a
    word counts once a text. The prior comes from the texts of all ``docs``. Null
    texts, ids and labels don't count. Without toxic and clean examples the model
    knows no words.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
        .filter("id is not null and toxic is not null")
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(LABELLED_ROWS)
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.lower(text).alias("text")).filter("text is not null")
    # One row for each different labelled text: as bounded as the labelled rows.
    first = texts.join(F.broadcast(chosen), "id").groupBy(F.xxhash64("text").alias("copy")).agg(F.min("id").alias("id"), F.max("toxic").alias("toxic")).drop("copy")
    sizes = first.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in sizes}
    if not n.get(1) or not n.get(0):
        return ToxicityModel({}, 0.0, 1.0, 1.0)
    separators = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
    words = F.split("text", separators)
    stems = F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*")))
    counted = (
        texts.join(F.broadcast(first), "id", "left")
        .select("toxic", F.explode(F.array_distinct(F.concat(words, stems))).alias("word"))
        .filter("word not in ('', '*')")
        .groupBy("word")
        .agg(F.count("*").alias("seen"), F.count(F.when(F.col("toxic") == 1, 1)).alias("bad"), F.count(F.when(F.col("toxic") == 0, 1)).alias("good"))
    )
    counted = counted.filter("bad + good > 0").checkpoint()
    total = counted.agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count(F.when(F.col("bad") > 1, 1)).alias("words")).first()
    prior = 0.5 + F.col("seen") * (PRIOR_WORDS / total["seen"])
    tried = total["words"]
    odds = lambda count, of: F.log((F.col(count) + prior) / (of + PRIOR_WORDS - F.col(count) - prior))
    # Log-likelihood ratio of a word's split against the split of all words; it must
    # exceed what chance gives the best of as many words as were tried.
    share = total["bad"] / (total["bad"] + total["good"])
    both = F.col("bad") + F.col("good")
    part = lambda count, expected: F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (both * expected))).otherwise(0.0)
    ratio = 2 * (part("bad", share) + part("good", 1 - share))
    kept = (
        counted.filter("bad > 1")
        .withColumn("score", odds("bad", total["bad"]) - odds("good", total["good"]))
        .withColumn("ratio", ratio)
        .filter((F.col("score") > 0) & (F.col("ratio") > 2 * np.log(max(tried, 1)) + SAFETY))
        .orderBy(F.desc("ratio"), "word")
        .collect()
    )
    if not kept:
        return ToxicityModel({}, n[1] / (n[0] + n[1]), 1.0, 1.0)
    scores = np.array([r["score"] for r in kept])
    rates = np.array([(r["good"] + 0.5) / (total["good"] + 1) for r in kept])
    decay = _decay(scores, rates)
    # Chance that a segment starts at a word: that word is toxic and what follows can't undo it.
    scale = float(rates.sum() * np.exp(decay * scores.min()))
    return ToxicityModel({r["word"]: r["score"] for r in kept}, n[1] / (n[0] + n[1]), decay, scale)


def maximal_segments(places: list[int], scores: list[float], cost: float = NEUTRAL_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first place, last place, score).

    ``places`` hold the positive ``scores``; every place between costs ``cost``.
    Linear in the number of scores (the algorithm of Ruzzo and Tompa).
    """
    # Each candidate: first place, last place, total before it, total after it.
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, None
    for place, score in zip(places, scores, strict=True):
        total -= cost * (place - last - 1) if last is not None else 0.0
        start, before, after = place, total, total + score
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j -= 1
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
        found.append((start, place, before, after))
        total, last = after, place
    return [(a, b, after - before) for a, b, before, after in found]


def _table(scores: dict[str, float], stems: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the model's words, or of its stems, with their scores."""
    kept = sorted(w for w in scores if w.endswith("*") == stems)
    hashes = split_words(text_of(pa.array(kept, pa.string())), NOT_ALPHANUMERIC).hash
    order = np.argsort(hashes)
    return hashes[order], np.array([scores[w] for w in kept])[order]


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    known, scores = table
    if not len(known):
        return np.zeros(len(hashes))
    slot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[slot] == hashes, scores[slot], 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1), ``toxic_predicted`` and ``toxic_passages``.

    A passage has its first word and its end (places from 0, end excluded), its
    score, and the chance of such a passage in a clean text of that length. A
    null or empty text has no passages and the score of a text without evidence.
    Whole texts are scanned, however long.
    """
    passage = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("chance", T.DoubleType())])
    fields = [T.StructField("toxic_score", T.DoubleType()), T.StructField("toxic_predicted", T.IntegerType()), T.StructField("toxic_passages", T.ArrayType(passage))]
    arrow_passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("chance", pa.float64())])
    tables = [_table(model.words, stems) for stems in (False, True)]
    base, decay, scale = model.base_rate, model.decay, model.scale

    def scan(texts: pa.Array) -> list[pa.Array]:
        source = text_of(pc.utf8_lower(texts))
        words = split_words(source, NOT_ALPHANUMERIC)
        values = _look_up(tables[0], words.hash)
        if len(tables[1][0]):
            values = np.maximum(values, _look_up(tables[1], split_words(source, NOT_ALPHANUMERIC, stem=STEM_LETTERS).hash))
        passages: list[list[dict]] = [[] for _ in range(len(texts))]
        chance = np.ones(len(texts))
        at = np.flatnonzero(values)
        if len(at):
            borders = np.searchsorted(at, words.rows)
            for row in np.flatnonzero(np.diff(borders)):
                here = at[borders[row] : borders[row + 1]]
                n = int(words.rows[row + 1] - words.rows[row])
                segments = maximal_segments((here - words.rows[row]).tolist(), values[here].tolist())
                chances = [-np.expm1(-scale * n * np.exp(-decay * s)) for _, _, s in segments]
                passages[row] = [{"start": a, "end": b + 1, "score": s, "chance": p} for (a, b, s), p in zip(segments, chances, strict=True) if p <= MAX_CHANCE]
                # Several passages together are as unlikely as the product of their chances.
                chance[row] = max(1e-300, min(chances) * np.prod([p for p in sorted(chances)[1:] if p <= MAX_CHANCE]))
        # The least odds for "clean" that such a chance can leave, times the base rates.
        bound = np.where(chance < np.exp(-1), -np.e * chance * np.log(chance), 1.0)
        score = base / (base + (1 - base) * bound) if base else np.zeros(len(texts))
        return [pa.array(score), pa.array((score >= PREDICTED_FROM).astype(np.int32)), pa.array(passages, pa.list_(arrow_passage))]

    return add_scanned_columns(docs, text, fields, scan)
