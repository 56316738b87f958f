import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, `n_words` string"


def sentence(rng, words, length):
    return " ".join(rng.choice(words) for _ in range(length))


@pytest.fixture(scope="session")
def rows():
    """Small invented documents: copies, shared passages, null, empty and very long texts, repeated rows."""
    rng = random.Random(7)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "st", "rm", "")]
    shared = sentence(rng, words, 90)
    out = [(i, sentence(rng, words, rng.choice([1, 5, 14, 60, 200])), "xx", f"s{i % 4}") for i in range(60)]
    out += [(100 + i, f"{sentence(rng, words, 30)} {shared} {sentence(rng, words, 20)}", "xx", None) for i in range(5)]
    out += [(200 + i, out[3][1], "xx", "s1") for i in range(4)]
    out += [(300, None, None, None), (301, "", "xx", "s1"), (302, " \n\t", "xx", "s1"), (303, "ab ab " * 400, "xx", "s2"), (304, "é" * 500, None, "s2")]
    out += [(305, sentence(rng, words, 30_000), "xx", "s0"), (306, "x" * 50_000, "xx", "s0"), out[5], (None, "lost its id " * 9, "xx", "s3")]
    return [(*r, 0.5, "kept") for r in out]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
