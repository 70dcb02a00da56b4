"""Mixing: word targets by weight, whole copies near them, same result on every run."""

import random

from clinicflow.llm.mixing import mix_sources


def expected_targets(sizes, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    total, target, stopped = sum(sizes.values()), {}, set()
    while True:
        left = total - sum(3 * sizes[s] for s in stopped)
        open_ = [s for s in names if s not in stopped]
        share = sum(weight[s] for s in open_)
        target = {s: 3 * sizes[s] for s in stopped} | {s: left * weight[s] / share for s in open_}
        above = {s for s in open_ if target[s] > 3 * sizes[s]}
        if not above:
            return target
        stopped |= above


def test_targets_copies_and_reruns(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "d", "e", "Z", "é", None]
    rows = [(k, "w " * rng.choice([0, 1, 5, 40, 300, rng.randint(1, 2000)]), rng.choice(names + ["a"] * 8)) for k in range(3000)]
    rows += [(3000, None, "b"), (3001, "x", "tiny"), (3002, "", "empty"), (3003, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS target", "3 AS documents")
    found = {r["doc_id"]: r for r in mix_sources(df).collect()}
    size = {i: len((t or "").split()) for i, t, _ in rows}
    sizes = {}
    for i, _, s in rows:
        sizes[s] = sizes.get(s, 0) + size[i]
    want = expected_targets(sizes)
    assert len(found) == len(rows)
    taken, largest = dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    for i, _, s in rows:
        r = found[i]
        assert (r["size"], r["source_size"]) == (size[i], sizes[s]) and abs(r["target"] - want[s]) < 1e-6 * max(1, want[s])
        assert r["taken"] == r["copies"] * size[i] <= 3 * size[i]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], size[i])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s], s
    again = {r["doc_id"]: r for r in mix_sources(df.repartition(5)).collect()}
    assert again == found


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, "a b", "s")] * 6 + [(None, "c", None)], schema)
    assert mix_sources(same).count() == 7
