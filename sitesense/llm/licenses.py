"""License texts found by an exact set-similarity join.

Texts are cut into overlapping blocks of words; a block matches a license template
when it holds at least a given share of the template's different words. Words are
ordered by how many blocks of the corpus hold them, rarest first. A match must then
hold one of the first few words of its template (prefix filter), be long enough
(length filter), and have enough of the template's words left behind the shared one
(positional filter); what passes is compared in full.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.llm.expressions import indexes, let

# License notices and their labels. A match may hold a template's words in any order.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "creative-commons",
    "licensed under a creative commons attribution license": "creative-commons",
}

# Phrases that name a license wherever their words stand one after the other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

MIN_CONTAINMENT = 0.8

# New words of a block; a block also holds the first words of the next one, as many
# as the longest template or phrase has.
BLOCK_WORDS = 24

_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Template(NamedTuple):
    """A template or phrase: words rarest first, words a match needs, and their order if it counts."""

    label: str
    words: list[str]
    needed: int
    phrase: list[str]


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), lambda w: w != "")


def _strings(values: list[str]) -> Column:
    return F.lit(values) if values else F.array().cast("array<string>")


def order_templates(docs: DataFrame, text: str, templates: dict[str, str], phrases: dict[str, str], containment: float) -> list[Template]:
    """Templates with their words ordered by the number of texts in ``docs`` that hold them."""
    wanted = sorted({w for t in (*templates, *phrases) for w in t.split()})
    found = F.explode(F.array_intersect(words_of(F.col(text)), _strings(wanted))).alias("word")
    counts = {r["word"]: r["count"] for r in docs.select(found).groupBy("word").count().collect()}
    rank = lambda w: (counts.get(w, 0), w)
    out = []
    for line, label in templates.items():
        words = sorted(set(line.split()), key=rank)
        out.append(Template(label, words, -int(-containment * len(words) // 1), []))
    for line, label in phrases.items():
        words = sorted(set(line.split()), key=rank)
        out.append(Template(label, words, len(words), line.split()))
    return out


def _places(words: Column, phrase: list[str], until: Column) -> Column:
    """Starts, below ``until``, of the phrase in an array of words."""
    follows = lambda i: [F.coalesce(F.get(words, i + k) == word, F.lit(False)) for k, word in enumerate(phrase)]
    return F.filter(indexes(until), lambda i: reduce(and_, follows(i)))


def _match(block: Column, own: Column, start: Column, template: Template) -> Column:
    """The match of one block with one template, or null.

    ``own`` is the number of words that are not the next block's as well.
    """
    size = len(template.words)
    # Any block with enough of the words holds one of these, the rarest.
    prefix = template.words[: size - template.needed + 1]
    shared = F.size(F.array_intersect(block, _strings(template.words)))
    # Behind the first shared word there must be enough others left.
    first = F.coalesce(*(F.when(F.array_contains(block, w), F.lit(k)) for k, w in enumerate(prefix)))
    possible = (F.size(block) >= template.needed) & (size - first >= template.needed)
    places = _places(block, template.phrase, own) if template.phrase else F.array().cast("array<int>")
    result = F.struct(
        F.lit(template.label).alias("label"),
        (shared / F.lit(float(size))).alias("containment"),
        F.lit(bool(template.phrase)).alias("is_phrase"),
        F.transform(places, lambda i: i + start).alias("places"),
    )
    return F.when(possible & (shared >= template.needed), result)


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: dict[str, str] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, the matching templates and phrases.

    Each match has its ``label``, its ``containment`` (share of the template's words in
    the block), ``is_phrase``, and for phrases all ``places`` they start at, counted in
    words from 0. A template that matches several blocks is listed for each. A null or
    empty text has no words and no matches. Columns named like the new ones are replaced.
    """
    ordered = order_templates(docs, text, templates, phrases, containment)
    overlap = max((len(t.phrase) or len(t.words) for t in ordered), default=1)
    rarest = _strings(sorted({w for t in ordered for w in t.words[: len(t.words) - t.needed + 1]}))

    def matches(words: Column) -> Column:
        starts = F.transform(indexes(F.ceil(F.size(words) / BLOCK_WORDS).cast("int")), lambda b: b * BLOCK_WORDS)

        def in_block(start: Column) -> Column:
            block = F.slice(words, start + 1, BLOCK_WORDS + overlap)
            own = F.least(F.size(words) - start, F.lit(BLOCK_WORDS))
            found = let(block, lambda b: F.when(F.arrays_overlap(b, rarest), F.filter(F.array(*(_match(b, own, start, t) for t in ordered)), lambda m: m.isNotNull())))
            return F.coalesce(found, F.array().cast("array<struct<label:string,containment:double,is_phrase:boolean,places:array<int>>>"))

        return F.flatten(F.transform(starts, in_block))

    found = let(words_of(F.col(text)), lambda words: F.struct(F.size(words).cast("long").alias("n_words"), matches(words).alias("licenses")))
    return docs.withColumn("license scan", found).withColumns({"n_words": F.col("license scan.n_words"), "licenses": F.col("license scan.licenses")}).drop("license scan")
