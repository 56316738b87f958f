"""Repeated passages and byte strings, and near duplicates, against plain rereadings of their rules."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from sitesense.llm import similarity_join
from sitesense.llm.components import connected_components
from sitesense.llm.exchange import CHUNK_BYTES, Chunks
from sitesense.llm.repeated_bytes import remove_repeated_bytes
from sitesense.llm.repeated_phrases import remove_repeated_passages
from sitesense.llm.similarity_join import group_near_duplicates, similar_pairs


def by_id(result, *columns):
    found = defaultdict(list)
    for r in result.collect():
        found[r.doc_id].append(tuple(r[c] for c in columns))
    return {k: sorted(v) for k, v in found.items()}


def cover(length, starts, size):
    gone = [False] * length
    for a in starts:
        gone[a : a + size] = [True] * size
    return gone


def test_passages_of_earlier_documents_go(docs, rows):
    last = float("inf")
    split = [(last if r[0] is None else r[0], r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    first = {}
    for order, _, w in split:
        for a in range(len(w) - 12):
            key = tuple(w[a : a + 13])
            first[key] = min(order, first.get(key, last))
    want = defaultdict(list)
    for order, doc, w in split:
        gone = cover(len(w), [a for a in range(len(w) - 12) if first[tuple(w[a : a + 13])] < order], 13)
        want[doc].append((len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = by_id(remove_repeated_passages(docs), "n_words", "n_removed", "kept")
    assert got == {k: sorted(v) for k, v in want.items()}
    assert sum(n for v in want.values() for _, n, _ in v) >= 4 * 90


def test_every_occurrence_of_a_long_string_goes(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(hash(t[a : a + 400]) for _, t in texts for a in range(len(t) - 399))
    want = defaultdict(list)
    for doc, t in texts:
        gone = bytes(cover(len(t), [a for a in range(len(t) - 399) if seen[hash(t[a : a + 400])] > 1], 400))
        want[doc].append((len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(t, gone) if not g)))
    got = by_id(remove_repeated_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept")
    assert {k: [(*x[:3], bytes(x[3])) for x in v] for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_near_copies_share_a_class(spark, docs, rows):
    long = next(w for r in rows if len(w := (r[1] or "").split()) == 200)
    changed = [(900 + i, " ".join([*long[: 10 * i], "other", *long[10 * i + 1 :]])) for i in range(1, 8)]
    base = [(900, " ".join(long).upper() + "!")]
    found = {r.doc_id: r for r in group_near_duplicates(docs.select("doc_id", "text").union(spark.createDataFrame(changed + base, "doc_id long, text string"))).collect()}
    assert len({found[900 + i].class_id for i in range(8)}) == 1
    texts = {900: " ".join(long), **dict(changed)}
    runs = {i: {tuple(w[a : a + 5]) for a in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    for i, own in runs.items():
        assert found[i].n_links == sum(len(own & other) >= 0.8 * len(own | other) for k, other in runs.items() if k != i)
    assert {found[200 + i].class_id for i in range(4)} == {3}
    assert [(found[i].class_id, found[i].n_links) for i in (300, 301, 302)] == [(300, 0), (301, 0), (302, 0)]


def test_sets_of_unlike_size_are_similar_both_ways():
    similar = similar_pairs([np.arange(94, dtype=np.uint32), np.arange(14, 99, dtype=np.uint32), np.arange(200, 230, dtype=np.uint32)], 0.8)
    assert similar.tolist() == [[True, True, False], [True, True, False], [False, False, True]]


def test_more_near_copies_than_a_bucket_holds(spark):
    words = [f"w{i}" for i in range(120)]
    texts = [(i, " ".join([*words[: i % 119], f"x{i}", *words[i % 119 + 1 :]])) for i in range(900)]
    found = group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.filter("class_id = 0").count() == 900
    assert found.filter("n_links > 899").count() == 0


def test_copies_that_only_resemble_one_page(spark):
    # Each copy replaces two passages of its own choice: 0.82 like the page, less like other copies.
    rng = random.Random(4)
    page = [f"w{i}" for i in range(204)]
    texts = [(0, " ".join(page))]
    for i in range(1, 3001):
        copy = list(page)
        for at in (rng.randrange(5, 90), rng.randrange(105, 190)):
            copy[at : at + 6] = [f"x{i}n{at + k}" for k in range(6)]
        texts.append((i, " ".join(copy)))
    found = group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(8))
    assert found.filter("doc_id = 0").first().n_links >= 0.998 * 3000
    assert found.filter("class_id = 0").count() >= 0.998 * 3001


def test_runs_reach_the_recall():
    first, every = similarity_join.runs_for(0.999, 0.8, 3)
    assert 0.2**first + (1 - 0.8**3) ** every <= 0.001 < 0.2**first + (1 - 0.8**3) ** (every - 1)
    assert (similarity_join.FIRST_RUNS, similarity_join.RUNS) == (first, every)


def test_links_are_counted_once_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 70)
    words = [f"w{i}" for i in range(300)]
    texts = [(i, " ".join([*words[:i], f"x{i}", *words[i + 1 :]])) for i in range(290)]
    found = group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r.class_id, r.n_links) for r in found.collect()} == {(0, 289)}


def test_pages_that_share_a_form(spark, monkeypatch):
    # Three fifths of every page are one form text; some pages have a near copy or two.
    monkeypatch.setattr(similarity_join, "BUCKET_SETS", 20)
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 40)
    compared = []
    group = similarity_join._group_by_rare
    monkeypatch.setattr(similarity_join, "_group_by_rare", lambda *a: compared.append(group(*a).checkpoint()) or compared[-1])
    form = [f"form{i}" for i in range(120)]
    texts, copies = [], 0
    for i in range(1500):
        own = [f"page{i}n{k}" for k in range(80)]
        texts.append((10 * i, " ".join(form + own)))
        for k in range(1, 1 + (i % 5 == 0) + (i % 10 == 0)):
            copies += 1
            texts.append((10 * i + k, " ".join([*form, *own[: 20 * k], "changed", *own[20 * k + 1 :]])))
    found = group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.class_id // 10 == r.doc_id // 10 for r in found)
    assert sum(r.class_id != r.doc_id for r in found) >= 0.998 * copies
    expected = {0: 2, 5: 1}
    assert sum(r.n_links != expected.get(r.doc_id // 10 % 10, 0) for r in found) <= 0.004 * copies
    # Pages with nothing but the form in common were never compared in full.
    assert compared and compared[0].count() > 0 and compared[0].filter("size > 3").isEmpty()


def test_rarest_shingles_of_similar_sets_meet():
    rng = random.Random(2)
    for _ in range(200):
        base = rng.sample(range(1000), rng.randint(1, 60))
        other = [*rng.sample(base, len(base) - len(base) // 10), *rng.sample(range(1000, 2000), len(base) // 10)]
        hashes, starts = np.array(sorted(base) + sorted(other), np.uint64), np.array([0, len(base), 2 * len(base)])
        counts = (hashes * np.uint64(7)) % np.uint64(11)
        chosen = similarity_join.rarest(hashes, starts, counts)
        similar = len(set(base) & set(other)) >= 0.8 * len(set(base) | set(other))
        assert not similar or set(hashes[: len(base)][chosen[: len(base)]]) & set(hashes[len(base) :][chosen[len(base) :]])


def test_chunks_are_bounded_by_bytes_and_spread_rows_without_id(spark):
    long = spark.range(60).selectExpr("id as doc_id", "repeat('long text ', 100000) as text")
    sizes = Chunks(long, "doc_id").docs.groupBy("chunk").count().collect()
    assert len(sizes) > 5 and Chunks(long, "doc_id").count == -(-60 * 1_000_000 // CHUNK_BYTES)
    unnamed = spark.range(5000).selectExpr("cast(null as long) as doc_id", "concat('text ', id) as text")
    assert [r["count"] < 700 for r in Chunks(unnamed, "doc_id").docs.groupBy("chunk").count().collect()] == [True] * 10


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, None)], "a long, b long")
    assert {r.node: r.label for r in connected_components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_empty_tables(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    assert remove_repeated_bytes(no_docs).count() == 0
    assert group_near_duplicates(no_docs).count() == 0
