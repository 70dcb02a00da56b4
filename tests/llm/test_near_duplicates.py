"""Near-duplicate components against an all-pairs comparison of shingle sets."""

import random
import re

import pytest

from clinicflow.llm import near_duplicates as nd

# Made-up words for generated texts.
VOCABULARY = [f"w{k}" for k in range(4000)]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                ra, rb = sorted((find(a), find(b)))
                parent[rb] = ra
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def edited(words, share, rng):
    return [rng.choice(VOCABULARY) if rng.random() < share else w for w in words]


def result(df, **options):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in nd.near_duplicates(df, **options).collect()}


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCS", 40)  # several blocks for the large group
    rng = random.Random(7)
    base = rng.choices(VOCABULARY, k=200)
    texts = [" ".join(edited(base, rng.choice([0, 0.005, 0.01, 0.02, 0.04]), rng)) for _ in range(150)]
    texts += [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 80))) for _ in range(40)]
    texts += [t.upper() + "\n" for t in texts[:10]]
    texts += [None, "", " \t\n", "one", "One", "a b c d", "a b c d e", "a b c d e f", "x " * 5000, "x " * 6000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'z' AS digest", "1 AS rep")
    assert result(df) == brute_force(rows)


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert result(spark.createDataFrame([], schema)) == {}
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "q r"), (2, "A b")], schema)
    found = sorted(map(tuple, nd.near_duplicates(rows).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, None, True)]


def test_every_text_of_a_repeated_id_links(spark):
    one, two = ([f"{c}{k}" for k in range(100)] for c in "ab")
    texts = [(5, one), (5, two), (6, [*one, "x"]), (7, [*two, "y"]), (8, [*two, "z"]), (9, ["other"])]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in texts], "doc_id long, text string")
    found = sorted((r["doc_id"], r["component_id"], r["kept"]) for r in nd.near_duplicates(rows).collect())
    assert found == [(5, 5, True), (5, 5, True), (6, 5, False), (7, 5, False), (8, 5, False), (9, 9, True)]


@pytest.mark.parametrize("percent", [70, 80, 85, 95, 100])
def test_bands_reach_pairs_at_the_threshold(percent):
    assert (1 - (percent / 100) ** nd.ROWS) ** nd.bands_for(percent) <= 3e-6


@pytest.mark.parametrize("compared", [32, 256])
def test_pruning_keeps_pairs_at_the_threshold(compared):
    fewest = nd.fewest_matches(compared, 0.85, 1e-6)
    assert 0 < fewest < 0.85 * compared
