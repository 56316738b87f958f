"""Fingerprints, surrogates and mixing."""

import random
import re

from pyspark.sql import functions as F

from sitesense.llm import fingerprints, mixing, surrogates
from sitesense.llm.neighbours import with_next


def test_shared_runs_share_a_fingerprint(docs, no_docs):
    printed = fingerprints.add_fingerprints(docs).withColumn("at", fingerprints.positions(F.col("fingerprint"))).withColumn("hashes", fingerprints.hashes(F.col("fingerprint")))
    found = {r.doc_id: r for r in printed.collect()}
    # 90 shared words hold many runs of ten.
    assert len(set(found[100].hashes) & set(found[101].hashes)) > 10
    assert found[3].fingerprint == found[200].fingerprint
    assert [found[i].fingerprint for i in (300, 301, 302)] == [[], [], []]
    for r in found.values():
        words = len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", r.text or ""))
        # A window spans ten words, so no two kept places are further apart than eight.
        places = [-1, *r.at, max(words - 2, 0)]
        assert all(0 < b - a <= 8 or b == a for a, b in zip(places, places[1:])) or words < 11
    assert fingerprints.add_fingerprints(no_docs).count() == 0


def test_likeness_of_short_texts_and_of_scripts_without_spaces(spark):
    words = [f"w{i}" for i in range(60)]
    # Invented text: characters in no order.
    signs = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(300))
    pairs = [
        (" ".join(words[:10]), " ".join([*words[:8], "other", "end"]), 0.7),
        (signs, signs[:150] + "中" + signs[151:], 0.8),
        (" ".join(words[:33]), " ".join(words[:36]), 0.6),
        ("one", "two", 0.0),
    ]
    made = spark.createDataFrame(pairs, "a string, b string, least double")
    found = made.withColumn("like", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))))
    assert [(r.least, r.like) for r in found.collect() if r.like < r.least] == []


def test_next_row_wraps_around(spark, no_docs):
    ids = [*range(0, 6000, 2), 10**12, -5]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(7)
    order = sorted(ids)
    want = {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    assert {r.doc_id: r.next_text for r in with_next(rows, "doc_id", ["text"]).collect()} == want
    one = with_next(rows.filter("doc_id = 0"), "doc_id", ["text"]).collect()
    assert [r.next_text for r in one] == ["t0"]
    assert with_next(no_docs, "doc_id", ["text"]).count() == 0


def test_surrogates_keep_kind_form_and_identity(spark, docs):
    # Invented personal data.
    texts = [
        (1, "Write to Jo.7@mail.example.com or jo.7@MAIL.example.com, not jo.8@mail.example.com."),
        (2, "Call +1 (017) 555-7713, that is +10175557713. Card 9807915762804490, host 97.51.17.173."),
        (3, "Mr. John Smith and Mrs. Anna Smith; Frau Elena Ivanova"),
        (4, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'),
        (5, "Version 2.0 of 2026-01-10, 12345 rooms"),
        (6, None),
        (7, ""),
    ]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(made, "k").collect()}
    a, b, c = (e.text for e in found[1].entities)
    assert a.lower() == b.lower() != c.lower() and a.endswith(".com")
    digits = [re.sub(r"\D", "", e.text) for e in found[2].entities]
    assert digits[0] == digits[1] != "10175557713" and len(digits[2]) == 16
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4}, that is \+1\d{10}\. Card \d{16}, host (\d{1,3}\.){3}\d{1,3}\.", found[2].text)
    first, second, third = (e.text.split() for e in found[3].entities)
    assert first[1] in surrogates.MALE_NAMES and second[1] in surrogates.FEMALE_NAMES and third[0] == "Frau"
    assert first[2] == second[2] != "Smith"
    assert re.fullmatch('token = "[0-9a-f]{40}"', found[4].text) and found[4].text != texts[3][1]
    assert [found[i].text for i in (5, 6, 7)] == [texts[4][1], None, ""]
    assert all(r.distinct for r in found.values())
    clean = surrogates.replace_personal_data(docs, "k")
    assert clean.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0


def test_long_secrets_go_as_a_whole(spark):
    # Invented keys; the third has the form of a signed web token.
    rng = random.Random(2)
    draw = lambda n, letters="ABCDEFGHabcdefgh0123456789_-": "".join(rng.choices(letters, k=n - 1)) + "x"
    keys = [draw(129), draw(2000), f"{draw(36)}.{draw(150)}.{draw(43)}", draw(201, "0123456789abcdef")[:-1]]
    texts = [(i, f"{'' if i == 3 else 'token='}{k} stays. So does this.") for i, k in enumerate(keys)]
    found = surrogates.replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "k")
    for r in found.collect():
        (entity,), key = r.entities, keys[r.doc_id]
        assert r.text == texts[r.doc_id][1].replace(key, entity.text) and len(entity.text) == len(key)
        assert all(entity.text[a : a + 20] != key[a : a + 20] for a in range(0, len(key) - 20, 20))


def test_national_phones_addresses_and_untitled_names(spark):
    # Invented personal data.
    wanted = {
        "phone": ["555.123.4567", "555 123 4567", "06 12 34 56 78", "0612345678", "030 1234567", "(030) 1234567", "0171/2345678", "612 345 678", "612 34 56 78"],
        "ip": ["2001:db8:0:1:1:1:1:7", "2001:db8::ff00:42:8329", "fe80::1", "dead:beef::cafe"],
        "name": ["Anna Schmidt", "Pierre Dupont", "Ольга Петрова"],
    }
    items = [(kind, value) for kind, values in wanted.items() for value in values]
    plain = ["on 2026-01-10 at 12:30:45", "std::vector and a::b", "Anna went home", "from 10 000 000 to 1 612 345 678 rows", "version 1.555.123.4567"]
    texts = [(i, f"Here: {value}, and more.") for i, (_, value) in enumerate(items)] + [(100 + i, p) for i, p in enumerate(plain)]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect()}
    for i, (kind, value) in enumerate(items):
        assert [e.kind for e in found[i].entities] == [kind] and value not in found[i].text, value
        assert found[i].text == f"Here: {found[i].entities[0].text}, and more."
    assert [found[100 + i].text for i in range(len(plain))] == plain


def test_long_names_and_domains_and_later_mentions_of_a_name(spark):
    # Invented personal data.
    long_name, long_domain = "Wolfe" + "schlegel" * 8, ".".join(["mail"] * 30) + ".example.org"
    texts = [
        f"Mr. {long_name} came.",
        f"Write to jo@{long_domain} now.",
        "Anna Schmidt spoke. Then Schmidt left, and Frau Schmidt with her friend Schmidtke stayed with Mary Smith; Smith slept.",
    ]
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k")
    named, mailed, spoken = (r.text for r in found.orderBy("doc_id").collect())
    assert long_name[-20:] not in named and re.fullmatch(r"Mr\. \w+ came\.", named)
    assert "mail" not in mailed and mailed.endswith(".org now.") and mailed.count(".") == texts[1].count(".")
    form = r"\w+ (\w+) spoke\. Then (\w+) left, and Frau (\w+) with her friend Schmidtke stayed with \w+ (\w+); (\w+) slept\."
    first, then, frau, other, again = re.fullmatch(form, spoken).groups()
    assert first == then == frau != "Schmidt" and other == again != "Smith" and first != other


def test_surrogates_of_one_form_never_meet(spark):
    ids = spark.range(0, 10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("v"))
    assert ids.select(surrogates._permute(F.col("v"), "k").alias("s")).distinct().count() == 10_000


def test_mix_meets_its_targets(spark, docs, rows, no_docs):
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), ("s2", 1.0), ("s3", 5.0), (None, 2.0)], "source string, weight double")
    sources, pieces = mixing.plan_mix(docs, weights)
    taken = {r.source: r.words for r in pieces.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    for r in sources.collect():
        assert abs(taken[r.source] - r.target) <= 1 and r.target <= 2 * r.size
    sizes = {}
    for r in rows:
        sizes[r[0]] = sizes.get(r[0], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    for r in pieces.groupBy("doc_id").agg(F.sum("words").alias("words")).collect():
        assert r.words <= 2 * sizes[r.doc_id]
    again = mixing.plan_mix(docs.repartition(3), weights)[1]
    assert pieces.exceptAll(again).count() == 0
    assert mixing.plan_mix(no_docs, weights)[1].count() == 0


def test_blocks_hold_the_words_of_their_documents(spark):
    made = spark.createDataFrame([(i, " ".join(f"d{i}w{k}" for k in range(97)), f"s{i % 2}") for i in range(40)], "doc_id long, text string, source string")
    blocks = mixing.mix_sources(made, spark.createDataFrame([("s0", 3.0), ("s1", 1.0)], "source string, weight double"), epochs=1.0).collect()
    assert sum(b.words for b in blocks) == 97 * 40
    assert all(len(b.text.split()) == b.words <= mixing.BLOCK_WORDS for b in blocks)
    assert max(b.words for b in blocks) == mixing.BLOCK_WORDS


def test_rows_without_their_own_id_keep_their_words(spark):
    text = lambda i: " ".join(f"d{i}w{k}" for k in range(97))
    ids = [None] * 10 + [7] * 10 + list(range(100, 110))
    rows = [(doc, text(i), "s") for i, doc in enumerate(ids)] + [(None, text(0), "s")]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blocks = mixing.mix_sources(made, spark.createDataFrame([("s", 1.0)], "source string, weight double"), epochs=1.0).collect()
    assert sorted(w for b in blocks for w in b.text.split()) == sorted(w for r in rows for w in r[1].split())
    assert all(len(b.text.split()) == b.words for b in blocks)


def test_permutation(spark):
    for n in (1, 2, 7, 1000):
        places = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(9)).alias("p"))
        assert sorted(r.p for r in places.collect()) == list(range(n))
