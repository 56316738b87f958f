"""Vector codes, URL rules and the filter audit against plain rereadings of their rules."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from sitesense.config import ship_package
from sitesense.llm import filter_audit, url_filters, vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's algorithm in one place: codes and errors by row, and the codebooks."""
    whole = np.floor(np.array([v for _, v in vectors]) * 1024).astype(int).reshape(len(vectors), parts, -1)
    first = {}
    for i, (vec_id, _) in enumerate(vectors):
        first.setdefault(vec_id, i)
    books = whole[[first[v] for v in sorted(first)[:entries]]].swapaxes(0, 1).copy()
    near = lambda: np.stack([((whole[:, p, None] - books[p][None]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        chosen = near()
        for p in range(parts):
            for e in range(books.shape[1]):
                members = whole[chosen[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(0) // len(members)
    chosen = near()
    errors = sum(((whole[:, p] - books[p][chosen[:, p]]) ** 2).sum(1) for p in range(parts))
    codes = ["".join(f"{e:02x}" for e in row) for row in chosen]
    return Counter(zip([v for v, _ in vectors], codes, errors.tolist())), books


@pytest.mark.parametrize("parts,entries,rounds", [(4, 16, 4), (2, 256, 1), (1, 1, 2)])
def test_vector_codes(spark, parts, entries, rounds):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(i % 5, 1) for _ in range(8)]) for i in range(300)]
    # A third of all rows share one vector; some rows repeat whole.
    vectors += [(1000 + i, [0.25] * 8) for i in range(150)] + vectors[:4]
    odd = [(-5, None), (-4, []), (-3, [1.0] * 7 + [None]), (-2, [1.0] * 7 + [math.nan]), (-1, [math.inf] * 8), (2000, [1.0] * 12), (2001, [1e30] * 8)]
    rows = [(v, x, "kept", None) for v, x in vectors + odd]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, label int").repartition(5)
    coded, books = vector_codes.compress_vectors(df, parts=parts, entries=entries, rounds=rounds)
    expected, expected_books = plain_codes(vectors, parts, entries, rounds)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert Counter((r.vec_id, r.code, r.error) for r in coded.collect()) == expected
    assert np.array_equal(books, expected_books)


def test_no_vectors_to_compress(spark):
    for rows in ([], [(1, None), (None, [math.nan])]):
        coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert (coded.columns, coded.count(), books.size) == (["vec_id", "code", "error"], 0, 0)


def test_vectors_must_have_equal_parts(spark):
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>"))


def test_members_near_their_entry_stay_in_place(spark):
    ship_package(spark)
    rng = np.random.default_rng(5)
    parts = rng.integers(0, 1000, (600, 3))
    books = np.stack([parts[:8], parts[100:108]])
    zero = np.zeros(600, np.int64)
    members = vector_codes.assign(vector_codes.Members(np.arange(600) // 2, np.arange(600) % 2, zero, zero, parts), books)
    held = vector_codes._to_owners(spark.sparkContext.parallelize([members], 3), 7, 2)
    where = lambda rdd: {
        (int(r), int(p)): (i, int(e))
        for i, blocks in enumerate(rdd.glom().collect())
        for _, b in blocks
        for r, p, e in zip(b.row, b.position, b.entry)
    }
    moved = books + 120
    settled, _ = vector_codes._settle(held, moved, 7)
    before, after = where(held), where(settled)
    assert settled.getNumPartitions() == 7 and len(after) == 600
    stays = [m for m in before if before[m][1] == after[m][1]]
    assert 0 < len(stays) < 600 and all(before[m] == after[m] for m in stays)
    # Members of one owner share a partition, wherever they came from.
    owners = {}
    for (row, position), (partition, entry) in after.items():
        assert owners.setdefault((position, entry, row % 3), partition) == partition


URLS = [
    "http://com/", "HTTP://A.Example.COM/en/x?q#f", "https://example.com/en", "https://example.com/en/", "x://www.example.com/en/a/b",
    "http://www.example.com", "http://example.com?x=/en/", "ftp://net/es/1", "http://a.b.net/fr/", "http://internet/fr/", "http://a.net/de/",
    "no scheme/en/", "", None, "://", "http:///en/", "a://b.com/://c.net/es/", "http://ü.Net/fr/É", "http://a..com/", "http://x.com:80/", "http://x.com/" + "long/" * 3000,
    "http://" + "a." * 500 + "com/en/",
]
RULES = [
    ("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr", "block"),
    ("b.net", "/fr/", "allow"), ("b.net", "/fr/", "block"), (None, "/x", "block"), ("", "/", "block"), ("b.com", None, "block"),
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    rules = [(h.lower(), p or "", v) for h, p, v in RULES if h]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "unknown"


@pytest.mark.parametrize("digits", [8, 1])
def test_url_verdicts(spark, digits, monkeypatch):
    # Short hash prefixes collide, so whole hashes have to tell rules apart.
    monkeypatch.setattr(url_filters, "PREFIX_DIGITS", digits)
    rows = [(i, url, "clash") for i, url in enumerate(URLS)] + [(3, URLS[3], "clash"), (None, URLS[1], "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string").repartition(3)
    found = url_filters.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), default="unknown")
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert Counter(map(tuple, found.collect())) == Counter((i, *plain_verdict(url)) for i, url, _ in rows)


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in url_filters.judge_urls(pages, none).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_filters.judge_urls(pages.limit(0), none).count() == 0


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(11)
    maybe = lambda: rng.choice([True, False, False, None])
    rows = [(rng.choice(["x", "y", None]), *(maybe() for _ in range(5))) for _ in range(200)] + [("only", False, False, None, None, True)]
    names = ["p", "q", "r", "s"]
    df = spark.createDataFrame(rows, "part string, p boolean, q boolean, r boolean, s boolean, good boolean").repartition(4)
    expected, removed_by = {}, Counter()
    for part in {r[0] for r in rows}:
        docs = [({n for n, f in zip(names, r[1:5]) if f}, bool(r[5])) for r in rows if r[0] == part]
        for order in permutations(names):
            left, gone = docs, []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                redundant = sum(name in d[0] for d in gone)
                left, gone = [d for d in left if name not in d[0]], gone + removed
                removed_by[part, name] += len(removed)
                alone = sum(d[0] == {name} for d in docs)
                expected[part, "".join(order), step] = (len(left), len(removed), redundant, alone, sum(good for _, good in removed))
    found = filter_audit.audit_filters(df, "part", names, ["good"]).collect()
    assert len(found) == len(expected) == 4 * 24 * 4
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_filters(df.limit(0), "part", names).count() == 0


def test_repeats_of_a_smaller_id(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, "b"), (None, "a"), (None, "c"), (5, None), (6, None)]
    found = filter_audit.repeats_smaller_id(spark.createDataFrame(rows, "doc_id long, content string"), "content", "doc_id", "again")
    assert Counter((r.doc_id, r.content) for r in found.collect() if r.again) == Counter({(2, "a"): 2})
