"""Benchmark passages, licenses, languages and toxic passages."""

import random
import re

import pytest

from sitesense.llm import decontamination, language, licenses, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("per_pass", [32 << 20, 300])
def test_benchmark_passages(spark, docs, rows, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", per_pass)
    texts = {r[0]: r[1] for r in rows}
    items = [("a", " ".join(texts[100].split()[35:60]).upper()), ("b", "dan dest"), ("c", None), ("d", ""), (None, "x"), ("b", "dan dest"), ("e", texts[305][200:700])]
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id string, text string"))
    windows = []
    for item, text in items:
        words = WORD.findall(lower(text))
        size = min(10, len(words))
        windows += [(item, words[a : a + size]) for a in range(len(words) - size + 1) if size and item]
    for r in found.collect():
        words = WORD.findall(lower(r.text))
        hits = [(i, a, len(w)) for i, w in windows for a in range(len(words) - len(w) + 1) if words[a] == w[0] and words[a : a + len(w)] == w]
        assert (r.n_words, r["items"]) == (len(words), sorted({i for i, _, _ in hits}))
        assert r.hit_words == sorted({a + k for _, a, n in hits for k in range(n)})
    assert found.filter("size(items) > 0").count() >= 6


def test_no_benchmark_and_no_documents(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.remove_contaminated(docs, none).count() == docs.count()
    assert decontamination.find_items(no_docs, none).count() == 0


def test_licenses_by_phrase_and_by_template(spark, docs, no_docs):
    far = "word " * 22
    texts = [
        (1, f"{far}the MIT\nLicense and the mit license."),
        (2, "Version 2.0, apache: under the license, licensed!"),
        (3, "GNU General Public-License"),
        (4, "mit einer license"),
        (5, None),
    ]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    phrases = lambda r: sorted((m.label, p) for m in r.licenses if m.is_phrase for p in m.places)
    assert phrases(found[1]) == [("mit", 23), ("mit", 27)]
    assert [m.label for m in found[2].licenses if not m.is_phrase] == ["apache"] and phrases(found[2]) == []
    assert phrases(found[3]) == [("gpl", 1)]
    assert [phrases(found[i]) for i in (4, 5)] == [[], []] and found[5].n_words == 0
    assert licenses.find_licenses(docs).filter("size(licenses) > 0").count() == 0
    assert licenses.find_licenses(no_docs).count() == 0


def test_language_of_held_out_texts(spark, docs, no_docs):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "un", "ber"], "cc": ["eau", "oir", "ent", "que"]}
    invent = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(invent(k, 60), k) for k in syllables for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    learned = language.learn_dictionaries(labelled)
    held_out = spark.createDataFrame([(i, invent(k, n), k) for k in syllables for i, n in enumerate([4, 30, 400])], "doc_id int, text string, lang string")
    assert language.identify_language(held_out, learned).filter("lang_pred != lang or not lang_accepted").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",)], "text string")
    assert {(r.lang_pred, r.lang_score, r.lang_accepted) for r in language.identify_language(odd, learned).collect()} == {("und", 0.0, False)}
    assert language.identify_language(docs, learned).count() == docs.count()
    assert language.identify_language(docs, {}).filter("lang_pred != 'und'").count() == 0
    assert language.learn_dictionaries(no_docs) == {}


def test_language_sample_is_full_among_many_copies(spark):
    texts = [(f"only text {i} ends", "aa") for i in range(1000)] + [("a copy ends", "aa")] * 9000
    learned = language.learn_dictionaries(spark.createDataFrame(texts, "text string, lang string"))
    assert len(set(learned["aa"].decode().split("\n"))) == language.SAMPLE_TEXTS


def test_maximal_segments_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        length = rng.randint(1, 14)
        places = sorted(rng.sample(range(length), rng.randint(1, length)))
        scores = [rng.choice([0.4, 1.0, 2.0]) for _ in places]
        value = [-0.7] * length
        for p, s in zip(places, scores):
            value[p] = s
        # The best segment, shortest first, then the best ones on either side of it.
        def best(a, b):
            found = max(((sum(value[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if round(found[0], 9) <= 0:
                return []
            return [*best(a, found[3]), round(found[0], 6), *best(found[4], b)]

        got = [round(s, 6) for _, _, s in toxicity.maximal_segments(places, scores, 0.7)]
        assert sum(got) == pytest.approx(sum(best(0, length))) and max(got) == max(best(0, length))


def test_toxic_texts_score_higher(spark, docs, no_docs):
    # Invented texts; the insults stand for what the labels mark.
    rng = random.Random(5)
    neutral, insults = [f"word{i}" for i in range(300)], ["idiot", "scum", "moron"]

    def text(toxic):
        words = rng.choices(neutral, k=80)
        for at in rng.sample(range(80), 3 if toxic else 0):
            words[at] = rng.choice(insults)
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(made.drop("toxic"), made.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(made, model).filter("doc_id >= 400")
    assert scored.filter("toxic_predicted != toxic").count() == 0
    assert scored.filter("toxic = 1 and size(toxic_passages) = 0").count() == 0
    assert toxicity.score_toxicity(docs, model).filter("toxic_predicted = 1 or toxic_score is null").count() == 0
    unknown = toxicity.learn_toxicity(no_docs, made.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs, unknown).count() == docs.count()
