"""Fingerprints against the exact generalised Jaccard similarity of word pairs."""

import random
from collections import Counter

from clinicflow.llm.fingerprints import likeness, with_fingerprints


def exact(a, b):
    pairs = lambda t: Counter(zip(t.split(), t.split()[1:]))
    a, b = pairs(a), pairs(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_estimates_similarity(spark):
    rng = random.Random(5)  # made-up texts with repeated phrases, so that weights differ
    rows = []
    for k in range(300):  # each with words of its own, so that errors don't repeat
        phrases = [" ".join(f"{w}{k}" for w in rng.choices("abcdefghijklmnop", k=6)) for _ in range(80)]
        a = rng.choices(phrases, k=60)
        b = a[: rng.randint(0, 60)] + rng.choices(phrases, k=20)
        rows.append((k, " ".join(a), " ".join(b)))
    df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    found = {r["doc_id"]: r["near"] for r in with_fingerprints(df, {"a": "x", "b": "y"}).select("doc_id", likeness("x", "y").alias("near")).collect()}
    errors = [found[k] - exact(a, b) for k, a, b in rows]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.3


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "one", "two", "a b", "z " * 30000, "z " * 30000]
    df = with_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"text": "fingerprint"})
    f = {r["doc_id"]: r["fingerprint"] for r in df.collect()}
    assert f[0] == f[1] == f[2] and f[3] == f[4] != f[5] and f[7] == f[8]
    assert {len(x) for x in f.values()} == {256}
    assert with_fingerprints(df.limit(0), {"text": "other"}).count() == 0
    near = spark.createDataFrame([(0, f[0], f[1]), (1, f[3], f[5]), (2, None, f[5])], "k int, a string, b string")
    assert {r["k"]: r["n"] for r in near.select("k", likeness("a", "b").alias("n")).collect()} == {0: 1.0, 1: 0.0, 2: None}
