"""Mix documents of several sources to target weights.

The words of each source, laid end to end, are packed into blocks of one length.
The mix is a row of slots, cut into shards; every shard draws how many of its slots
each source fills, and the n-th slot of a source takes the block that a keyed
permutation of the source's blocks puts at n. Slots and blocks meet in one join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesense.llm.expressions import let

# Words in a block, blocks in a shard.
BLOCK_WORDS = 256
SHARD_SLOTS = 1_024

# A source is repeated this often at most.
MAX_REPEATS = 2

# Documents that are laid end to end by one task, on average.
ROWS_PER_STRETCH = 256

# Rounds of the permutation; each swaps about half of the places.
ROUNDS = 24

WORD = "[^\\x20\\x09-\\x0D]+"


def count_words(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(doc_id: str, source: str, text: str) -> Column:
    """What tells rows apart, with or without an id. Only rows that are alike in all three share a key."""
    return F.struct(*(F.xxhash64(F.lit(k), F.col(doc_id).isNull(), doc_id, F.col(source).isNull(), source, text).alias(f"k{k}") for k in range(2)))


def share_targets(sources: DataFrame, total: Column, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, size, weight) with the ``target`` of each in words.

    ``total`` words are shared by weight. No source gets more than ``max_repeats`` times
    its size; what it can't take goes to the others by weight. The table has one row for
    each source of the mix.
    """
    # Sources reach their limit in this order, so the limited ones come first.
    order = Window.orderBy(F.col("size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("size") * F.lit(float(max_repeats))
    rate = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rated = sources.withColumn("rate", rate).withColumn("free", F.col("rate") * F.col("weight") < limit)
    everyone = Window.partitionBy(F.lit(0))
    shared = F.max(F.when(F.col("free"), F.col("rate"))).over(everyone)
    return rated.withColumn("target", F.when(F.col("free"), shared * F.col("weight")).otherwise(limit)).drop("rate", "free")


def place_documents(docs: DataFrame, doc_id: str, source: str, size: str, row: str, seed: int) -> DataFrame:
    """Where each document starts in the words of its source, as ``first``.

    A source of any share of the rows is laid out by many tasks: documents go to
    stretches by a hash of their id, or of their ``row`` key without one, and stretches
    follow each other.
    """
    stretches = max(1, docs.count() // ROWS_PER_STRETCH)
    dealt = docs.withColumn("stretch", F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col(doc_id), F.col(row)["k0"])), F.lit(stretches)))
    within = Window.partitionBy(source, "stretch").orderBy(doc_id, size, row).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy(source).orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = dealt.groupBy(source, "stretch").agg(F.sum(size).alias("words")).withColumn("before", F.sum("words").over(across) - F.col("words")).drop("words")
    placed = dealt.withColumn("upto", F.sum(size).over(within)).join(
        starts.withColumnsRenamed({source: "start source", "stretch": "start stretch"}),
        F.col(source).eqNullSafe(F.col("start source")) & (F.col("stretch") == F.col("start stretch")),
    )
    return placed.withColumn("first", F.col("before") + F.col("upto") - F.col(size)).drop("stretch", "upto", "before", "start source", "start stretch")


def draw_shards(slots: list[int], seed: int, shard_slots: int = SHARD_SLOTS) -> list[tuple[int, int, int, int]]:
    """(shard, source, first slot, slots): how many slots each source fills in each shard.

    Multinomial draws without replacement, so that over all shards each source
    fills exactly its ``slots``. The result has one row for a source and shard.
    """
    left, used, out = np.array(slots, np.int64), np.zeros(len(slots), np.int64), []
    rng = np.random.default_rng(seed)
    shard = 0
    while left.sum():
        drawn = rng.multivariate_hypergeometric(left, min(shard_slots, int(left.sum())), method="marginals")
        out += [(shard, i, int(used[i]), int(drawn[i])) for i in np.flatnonzero(drawn).tolist()]
        left, used, shard = left - drawn, used + drawn, shard + 1
    return out


def permuted(index: Column, count: Column, key: Column) -> Column:
    """A keyed permutation of 0 to count - 1 (swap-or-not shuffle).

    Each round pairs the places up and swaps a pair or leaves it, by a hash of the pair.
    """
    def swap(x: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, number), count) - x, count)
        return F.when(F.xxhash64(key, number, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def plan_mix(docs: DataFrame, weights: DataFrame, epochs: float = 1.5, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Which words of which document fill each slot of the mix.

    ``weights`` has a ``source`` and a ``weight`` for each source; the mix has ``epochs``
    times the words of all documents. Returns the sources with size and target, and
    the pieces of the mix: ``shard``, ``slot`` (of the source), ``source``, ``doc_id``,
    ``row`` (see ``row_key``), ``first_word`` in the document and ``words``. Every source gives as many words as its
    target says; for that, the last slot of a source may be shorter than a block.
    A document is repeated at most MAX_REPEATS times. A null source is a source like
    others; documents without words take no part. Rows that repeat an id are separate
    rows with that id. The same input and seed give the same mix.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), row_key(doc_id, source, text).alias("row")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"))
    known = weights.select(F.col("source").alias("weighted"), F.col("weight").cast("double").alias("weight"))
    whole = sized.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()["size"]
    joined = totals.join(known, F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted")
    sources = share_targets(joined, F.lit(float(whole) * epochs)).checkpoint()
    # One row for each source of the mix, as its weights have.
    rows = sources.select("source", "size", F.round("target").cast("long").alias("words")).orderBy(F.col("source").asc_nulls_last()).collect()
    slots, table = [], []
    for i, r in enumerate(rows):
        blocks = -(-r["size"] // BLOCK_WORDS)
        repeats, rest = divmod(r["words"], r["size"]) if r["size"] else (0, 0)
        slots.append(repeats * blocks + -(-rest // BLOCK_WORDS))
        table.append((i, r["source"], r["size"], r["words"], blocks))
    spark = docs.sparkSession
    mix = spark.createDataFrame(table, "number int, source string, size long, wanted long, blocks long")
    draws = spark.createDataFrame(draw_shards(slots, seed), "shard int, number int, first long, count long")
    slot = draws.withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))).join(F.broadcast(mix), "number")
    # Full blocks change places; a shorter last one stays the last of each repeat.
    full = F.floor(F.col("size") / BLOCK_WORDS)
    repeat, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    block = F.when(place < full, permuted(place, full, F.xxhash64(F.lit(seed), F.col("number"), repeat))).otherwise(place)
    taken = repeat * F.col("size") + place * BLOCK_WORDS
    slot = slot.select("shard", "slot", "number", block.alias("block"), F.least(F.lit(BLOCK_WORDS), F.col("wanted") - taken).alias("most"))

    placed = place_documents(sized.filter("size > 0"), "doc_id", "source", "size", "row", seed)
    last = F.col("first") + F.col("size") - 1
    numbered = placed.join(F.broadcast(mix.select("number", F.col("source").alias("named"))), F.col("source").eqNullSafe(F.col("named")))
    held = numbered.select("number", "source", "doc_id", "row", "first", last.alias("last"), F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))).alias("block"))
    start = F.greatest(F.col("first"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("last") + 1, F.col("block") * BLOCK_WORDS + F.col("most"))
    pieces = slot.join(held, ["number", "block"]).select("shard", "slot", "source", "doc_id", "row", (start - F.col("first")).alias("first_word"), (end - start).alias("words"))
    return sources, pieces.filter("words > 0")


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.5, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The blocks of the mix with their texts: ``shard``, ``slot``, ``source``, ``doc_ids``, ``words`` and ``text``.

    See ``plan_mix``. A block's words are joined by single spaces. Rows without an
    id and rows that share one give their own words.
    """
    _, pieces = plan_mix(docs, weights, epochs, doc_id, text, source, seed)
    # Rows that share a key have the same text, so one of them serves the pieces of all.
    keyed = docs.select(row_key(doc_id, source, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = keyed.groupBy("row").agg(F.any_value("doc_id").alias("doc_id"), F.any_value("text").alias("text"))
    whole = pieces.groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "source", "first_word", "words")).alias("pieces"))

    def cut(words: Column) -> Column:
        part = lambda p: F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), " ")
        return F.transform("pieces", lambda p: p.withField("text", part(p)))

    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    part = texts.join(whole, "row").select("doc_id", F.explode(let(words, cut)).alias("piece")).select("doc_id", "piece.*")
    parts = F.array_sort(F.collect_list(F.struct(F.col("first_word") > 0, "doc_id", "first_word", "words", "text")))
    blocks = part.groupBy("shard", "source", "slot").agg(parts.alias("parts"))
    return blocks.select(
        "shard", "slot", "source",
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.words", F.lit(0).cast("long"), lambda a, b: a + b).alias("words"),
        F.array_join("parts.text", " ").alias("text"),
    )
