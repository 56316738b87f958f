"""Language identification by compression.

A text compresses best with the dictionary of the language it is written in:
each language has a zstandard raw-content dictionary made of sample texts, and
the language whose dictionary gives the smallest output wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesense.llm.rows import add_scanned_columns

UNDETERMINED = "und"

# The labelled sample a dictionary is made of: texts a language, and characters of each.
SAMPLE_TEXTS = 400
SAMPLE_TEXT_CHARS = 1_000

COMPRESSION_LEVEL = 3

# Texts are compressed in pieces of this many bytes, so that a text which repeats
# itself is still measured against the dictionary and not against its own start.
PIECE_BYTES = 1_024

# A text is rejected when the runner-up needs less than this share more bytes.
MIN_MARGIN = 0.002


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A raw-content dictionary for each language of the labelled rows, most frequent first.

    The sample has SAMPLE_TEXTS different texts of each language, or all if there are
    fewer: those with the smallest hashes. They give at most SAMPLE_TEXT_CHARS characters each from their middle.
    Rows without a text or a language don't count. The same rows give the same dictionaries.
    """
    rows = labelled.select(F.lower(text).alias("text"), F.col(lang).alias("lang")).filter("lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    hashed = rows.withColumn("rank", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    chosen = hashed.select("lang", "rank").distinct().withColumn("place", place).filter(F.col("place") <= SAMPLE_TEXTS).drop("place")
    sample = (
        hashed.join(F.broadcast(chosen), ["lang", "rank"])
        .groupBy("lang", "rank")
        .agg(F.min("text").alias("text"))
        .withColumn("text", F.expr(f"substring(text, greatest(1, cast(length(text) / 2 as int) - {SAMPLE_TEXT_CHARS // 2}), {SAMPLE_TEXT_CHARS})"))
    )
    texts: dict[str, list[tuple[int, str]]] = {k: [] for k in counts}
    for r in sample.collect():
        texts[r["lang"]].append((r["rank"], r["text"]))
    by_frequency = sorted(texts, key=lambda k: (-counts[k], k))
    return {k: "\n".join(t for _, t in sorted(texts[k])).encode() for k in by_frequency}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(level=COMPRESSION_LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=made, write_content_size=False, write_checksum=False, write_dict_id=False))
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_margin``, ``lang_score`` and ``lang_accepted``.

    ``lang_margin`` is the share of bytes that the second-best dictionary costs
    more than the best; ``lang_score`` maps it to 0..1. A text is accepted when
    its margin reaches ``min_margin``. A null text, a text without a letter, and
    any text when there are no dictionaries is ``und`` with score 0, not accepted.
    Equal sizes go to the more frequent language, with margin 0. Whole texts are
    compressed in lower case, however long.
    """
    names, contents = list(dictionaries), tuple(dictionaries.values())
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("lang_margin", T.DoubleType()),
        T.StructField("lang_score", T.DoubleType()),
        T.StructField("lang_accepted", T.BooleanType()),
    ]

    def scan(texts: pa.Array) -> list[pa.Array]:
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        known = known & bool(names)
        sizes = np.ones((len(texts), max(2, len(names))))
        if len(names) > 0:
            raw = pc.utf8_lower(texts).cast(pa.binary())
            compressors = _compressors(contents)
            for i in np.flatnonzero(known):
                content = memoryview(raw[int(i)].as_buffer())
                parts = [content[a : a + PIECE_BYTES] for a in range(0, len(content), PIECE_BYTES)]
                sizes[i, : len(names)] = [sum(len(c.compress(p)) for p in parts) for c in compressors]
        best = np.argmin(sizes[:, : max(1, len(names))], axis=1)
        ordered = np.sort(sizes[:, : max(2, len(names))], axis=1)
        margin = np.where(known, 1 - ordered[:, 0] / ordered[:, 1], 0.0) if len(names) > 1 else known.astype(float)
        label = [names[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return [pa.array(label, pa.string()), pa.array(margin), pa.array(1 - np.exp(-40 * margin)), pa.array(known & (margin >= min_margin))]

    return add_scanned_columns(docs, text, fields, scan)
