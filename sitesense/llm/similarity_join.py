"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its runs of SHINGLE_WORDS words. In every run of the join,
sets go to the bucket of one sampled shingle, the same for sets that share it and
sample alike; buckets that are still large split again by a further sample. Small
buckets are compared in full. Sets of buckets that stay large, such as pages that share a
long form text, are grouped by their rarest shingles instead: similar sets have one of
those in common, pages with only the form in common don't. Two sets of similarity s meet in a run with chance s to
the power of the depth, so sets whose buckets split go through more runs than others:
as many as find a pair at the threshold with a chance of TARGET_RECALL.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesense.llm.components import connected_components
from sitesense.llm.exchange import Chunks, Packed, send
from sitesense.llm.rows import add_scanned_columns
from sitesense.llm.textscan import NOT_ALPHANUMERIC, mix, split_words, text_of, window_hashes, window_rows

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

TARGET_RECALL = 0.999
MAX_DEPTH = 3


def runs_for(recall: float, similarity: float, depth: int) -> tuple[int, int]:
    """How many runs all sets take part in, and how many those do whose buckets split.

    A pair is missed for one of two reasons. Either one of its sets never was in a bucket
    that split, and the two never shared a first sample in the runs of all sets; or both
    take part in every run, and never shared the samples of all ``depth`` splits.
    """
    allowed = 1 - recall
    first = 1
    while (1 - similarity) ** first >= allowed / 2:
        first += 1
    every = first
    while (1 - similarity) ** first + (1 - similarity**depth) ** every > allowed:
        every += 1
    return first, every


FIRST_RUNS, RUNS = runs_for(TARGET_RECALL, MIN_SIMILARITY, MAX_DEPTH)

# Sets that are compared in full.
BUCKET_SETS = 200

# Sets that are still compared in full after the last split. Of a larger bucket, those that
# share rare shingles are cut into blocks of this many, and every two blocks are compared.
BLOCK_SETS = 1_000

# Columns of the table of sets and shingles that is multiplied at once.
SHINGLES_AT_ONCE = 8_192


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text, row after row, and where each row starts.

    A text of fewer than SHINGLE_WORDS words is one shingle.
    """
    words = split_words(text_of(texts), NOT_ALPHANUMERIC, lowercase=True)
    hashes = window_hashes(words.hash, SHINGLE_WORDS)
    row = window_rows(words.rows, SHINGLE_WORDS, len(hashes))
    lengths = np.diff(words.rows)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    whole = [window_hashes(words.hash[words.rows[i] : words.rows[i + 1]], int(lengths[i]))[0] for i in short]
    rows = np.append(row[row >= 0], short)
    hashes = np.append(hashes[row >= 0], np.array(whole, np.uint64))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[: len(rows)]
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def _sample_sets(texts: pa.Array) -> list[pa.Array]:
    """A digest of each text's set, and the shingle that each split of each run samples."""
    hashes, starts = _shingles(texts)
    full = np.flatnonzero(np.diff(starts))
    digests, samples = [None] * len(texts), [None] * len(texts)
    if len(full):
        low, high = (np.add.reduceat(mix(hashes + np.uint64(k)), starts[full]) for k in (1, 2))
        chosen = [np.minimum.reduceat((hashes ^ mix(np.uint64([k]))) * np.uint64(0x9E3779B97F4A7C15), starts[full]) for k in range(RUNS * MAX_DEPTH)]
        together = np.stack([low, high], 1)
        for i, digest, sample in zip(full.tolist(), together, np.stack(chosen, 1).view(np.int64).tolist(), strict=True):
            digests[i], samples[i] = digest.tobytes(), sample
    return [pa.array(digests, pa.binary()), pa.array(samples, pa.list_(pa.int64()))]


def _split(sets: DataFrame, first: int, end: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The buckets of sets in the runs from ``first`` to before ``end``.

    Also the sets whose first bucket was split, and those whose last bucket is still too large.
    """
    runs = F.explode(F.transform(F.sequence(F.lit(first), F.lit(end - 1)), lambda r: F.struct(r.alias("run"), F.slice("samples", r * MAX_DEPTH + 1, MAX_DEPTH).alias("path"))))
    rest = sets.select("node", "doc_id", runs.alias("at")).select("node", "doc_id", "at.*").withColumn("bucket", F.xxhash64("run", F.col("path")[0]))
    done, split = [], None
    for depth in range(1, MAX_DEPTH + 1):
        sizes = rest.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        sized = rest.join(sizes, "bucket")
        if depth == MAX_DEPTH:
            done.append(sized.filter(F.col("size") <= BLOCK_SETS))
            crowded = sized.filter(F.col("size") > BLOCK_SETS).select("node", "doc_id").distinct()
        else:
            done.append(sized.filter(F.col("size") <= BUCKET_SETS))
            # Written out, as each further split and the later runs start from it.
            rest = sized.filter(F.col("size") > BUCKET_SETS).drop("size").checkpoint()
            split = rest if split is None else split
            rest = rest.withColumn("bucket", F.xxhash64("bucket", F.col("path")[depth]))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out, split, crowded


def _count_shingles(chunk: int, docs: pa.Table, parts: int) -> pa.Table:
    keys, counts = np.unique(_shingles(docs.column("text"))[0], return_counts=True)
    return send(chunk, keys, counts, parts)


def _shared_shingles(sent: Packed) -> pa.Table:
    """How many sets hold each shingle, for those that several hold."""
    _, which = np.unique(sent.keys, return_inverse=True)
    totals = np.bincount(which, weights=sent.values).astype(np.int64)[which]
    return sent.reply(totals > 1, totals)


_RARE = pa.schema([("doc_id", pa.int64()), ("hub", pa.int64()), ("shingle", pa.int64())])


def rarest(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which shingles are among the rarest of their set, so many that similar sets share one.

    A set of n shingles has at least MIN_SIMILARITY * n in common with a similar one, so
    the first to be shared, from the rarest on, comes no later than after all others.
    """
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, counts, row))
    needed = sizes - np.ceil(MIN_SIMILARITY * sizes - 1e-6).astype(np.int64) + 1
    chosen = np.zeros(len(hashes), bool)
    chosen[order] = np.arange(len(hashes)) - starts[:-1][row] < needed[row]
    return chosen


def _link_by_rare(docs: pa.Table, replies: pa.Table, parts: int) -> pa.Table:
    """Links within a chunk between sets that share a rare shingle, and a holder of each such shingle."""
    if not len(docs) or not len(replies):
        return _RARE.empty_table()
    shared = Packed(replies)
    order = np.argsort(shared.keys)
    keys, totals = shared.keys[order], shared.values[order]
    hashes, starts = _shingles(docs.column("text"))
    slot = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    counts = np.where(keys[slot] == hashes, totals[slot], 1)
    chosen = rarest(hashes, starts, counts) & (counts > 1)
    owner = np.repeat(docs.column("doc_id").to_numpy(), np.diff(starts))[chosen]
    shingle, holder, which = np.unique(hashes[chosen], return_index=True, return_inverse=True)
    local = np.unique(np.stack([owner, owner[holder][which]], 1), axis=0)
    within = pa.table([pa.array(local[:, 0]), pa.array(local[:, 1]), pa.nulls(len(local), pa.int64())], schema=_RARE)
    holders = pa.table([pa.array(owner[holder]), pa.nulls(len(holder), pa.int64()), pa.array(shingle.view(np.int64))], schema=_RARE)
    return pa.concat_tables([within, holders])


def _group_by_rare(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """Sets in groups that hold all their similar sets: ``node, doc_id, bucket, size``."""
    chunks = Chunks(texts.join(crowded, "doc_id", "left_semi").checkpoint(), "doc_id")
    shared = chunks.reply(chunks.ask(_count_shingles), _shared_shingles)
    rare = chunks.then(shared, _link_by_rare, "doc_id long, hub long, shingle long").checkpoint()
    holders = rare.filter("shingle is not null").select("doc_id", "shingle")
    first = holders.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    links = rare.filter("shingle is null").select("doc_id", "hub").union(holders.join(first, "shingle").select("doc_id", "hub"))
    groups = connected_components(links, "doc_id", "hub").select(F.col("node").alias("doc_id"), F.col("label").alias("bucket"))
    sizes = groups.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return crowded.join(groups, "doc_id").join(sizes, "bucket")


def _buckets(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """A row for each set and comparison that it takes part in: ``node, doc_id, bucket, run, block, blocks, met``.

    A bucket is compared at once or by pairs of its blocks; ``bucket`` is one such
    comparison and ``block`` the set's own block. ``met`` has the set's whole bucket in
    every run, so two sets tell by themselves whether an earlier run has compared them.
    Groups by rare shingles come after all runs.
    """
    found, split, crowded = _split(sets, 0, FIRST_RUNS)
    again, _, more = _split(sets.join(split.select("node").distinct(), "node", "left_semi"), FIRST_RUNS, RUNS)
    out = found.unionByName(again).select("node", "doc_id", "run", "bucket", "size")
    crowded = crowded.union(more).distinct().checkpoint()
    if not crowded.isEmpty():
        out = out.unionByName(_group_by_rare(crowded, texts).withColumn("run", F.lit(RUNS)))
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    spot = F.struct("run", "bucket", F.pmod(F.xxhash64("bucket", "node"), blocks).cast("int").alias("block"), blocks.alias("blocks"))
    spots = out.groupBy("node", "doc_id").agg(*[F.max(F.when(F.col("run") == r, spot)).alias(f"in_{r}") for r in range(RUNS + 1)])
    met = F.array(*[F.coalesce(F.col(f"in_{r}.bucket"), F.xxhash64("node", F.lit(r))) for r in range(RUNS)])
    each = spots.select("node", "doc_id", met.alias("met"), F.explode(F.array_compact(F.array(*[f"in_{r}" for r in range(RUNS + 1)]))).alias("at"))
    paired = each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
    comparison = F.xxhash64("at.bucket", F.least("at.block", "other"), F.greatest("at.block", "other"))
    return paired.select("node", "doc_id", comparison.alias("bucket"), "at.run", "at.block", "at.blocks", "met")


_MEMBER = pa.schema(
    [("part", pa.int64()), ("bucket", pa.int64()), ("run", pa.int32()), ("block", pa.int32()), ("node", pa.binary()), ("met", pa.binary()), ("shingles", pa.binary())]
)


def _with_shingles(docs: pa.Table, members: pa.Table, parts: int) -> pa.Table:
    """The bucket members of a chunk with their sets, as sorted 32-bit hashes."""
    if not len(docs) or not len(members):
        return _MEMBER.empty_table()
    ids = docs.column("doc_id").to_pylist()
    wanted = set(members.column("doc_id").to_pylist())
    chosen = {ids[i]: i for i in range(len(ids)) if ids[i] in wanted}
    texts = docs.column("text").take(pa.array(list(chosen.values()), pa.int64()))
    hashes, starts = _shingles(texts)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    sets = {doc: small[a:b].tobytes() for doc, a, b in zip(chosen, starts[:-1], starts[1:], strict=True)}
    met = pc.list_flatten(members.column("met")).to_numpy().reshape(-1, RUNS)
    packed = [pa.array([row.tobytes() for row in met], pa.binary()), pa.array([sets[d] for d in members.column("doc_id").to_pylist()], pa.binary())]
    return pa.table([*(members.column(c) for c in ("part", "bucket", "run", "block", "node")), *packed], schema=_MEMBER)


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """A square table: which of the sets have at least that Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    kept = several[place]
    owner, column = np.repeat(np.arange(len(sets)), sizes)[kept], (np.cumsum(several) - 1)[place[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(several.sum()), SHINGLES_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + SHINGLES_AT_ONCE])
        holds = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    # ``common`` leaves out what only one set has, which matters for a set and itself alone.
    np.fill_diagonal(common, sizes)
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _first_meetings(met: np.ndarray, block: np.ndarray, run: int) -> np.ndarray:
    """A square table: which members of a comparison no earlier run and no other comparison brings together."""
    # Two sets of one block meet where that block is compared with itself.
    new = block[:, None] != block[None, :] if (block != block[0]).any() else ~np.eye(len(block), dtype=bool)
    for r in range(run):
        new &= met[:, None, r] != met[None, :, r]
    return new


_LINK = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("links", pa.int64())])


def _compare(members: pa.Table) -> pa.Table:
    """Each member that is similar to others, with the first of them it is connected to and how many are new to it."""
    members = members.sort_by([("bucket", "ascending"), ("node", "ascending")])
    bucket, nodes = members.column("bucket").to_numpy(), members.column("node").to_pylist()
    sets = [np.unique(np.frombuffer(s, np.uint32)) for s in members.column("shingles").to_pylist()]
    met = np.frombuffer(b"".join(members.column("met").to_pylist()), np.int64).reshape(-1, RUNS)
    run, block = members.column("run").to_numpy(), members.column("block").to_numpy()
    edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    a, b, links = [], [], []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - start < 2:
            continue
        similar = similar_pairs(sets[start:end], MIN_SIMILARITY)
        label, before = np.arange(end - start), None
        while before is None or (label != before).any():
            before, label = label, np.where(similar, label, end).min(1)
        new = similar & _first_meetings(met[start:end], block[start:end], int(run[start]))
        for i in np.flatnonzero(similar.sum(1) > 1).tolist():
            a.append(nodes[start + i])
            b.append(nodes[start + int(label[i])])
            links.append(int(new[i].sum()))
    return pa.table([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(links, pa.int64())], schema=_LINK)


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``class_id`` and ``n_links``.

    Documents of one class are connected by pairs of at least MIN_SIMILARITY. The
    class id is its smallest document id. ``n_links`` counts the different texts that
    the join found to be similar to the document, each once, and is 0 when there is none.
    Texts that differ only in case, punctuation or repeated passages are one text.
    A text without words, null ones included, is a class of its own. Other columns are left out.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    fields = [T.StructField("node", T.BinaryType()), T.StructField("samples", T.ArrayType(T.LongType()))]
    described = add_scanned_columns(texts, "text", fields, _sample_sets).drop("text").checkpoint()
    sets = described.filter("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("samples").alias("samples"))
    chunks = Chunks(texts, "doc_id")
    parts = chunks.count
    # Comparisons of blocks are large enough to come alone.
    part = F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(parts)))
    members = _buckets(sets, texts).select(chunks.chunk_of("doc_id").alias("chunk"), "doc_id", "node", "bucket", "run", "block", "met", part.alias("part"))
    filled = chunks.then(members, _with_shingles, "part long, bucket long, run int, block int, node binary, met binary, shingles binary")
    links = filled.groupBy("part").applyInArrow(_compare, "a binary, b binary, links long").checkpoint()
    labels = connected_components(links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = sets.select("node", "doc_id").join(labels.join(counts, "node", "left"), "node", "left").withColumn("class", F.coalesce("label", "node"))
    # Written out, so that Spark can split the joins where a class or a text has very many documents.
    first = named.groupBy("class").agg(F.min("doc_id").alias("class_id")).checkpoint()
    classes = named.join(first, "class").select("node", "class_id", "links").checkpoint()
    return described.join(classes, "node", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
