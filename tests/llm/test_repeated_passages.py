"""Removal of repeated passages against a listing of every 20-word run."""

import random
import re

from clinicflow.llm.repeated_passages import remove_repeated_passages


def brute_force(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first, removed = {}, {i: set() for i in words}
    for i in sorted(words):
        for k in range(len(words[i]) - 19):
            run = tuple(words[i][k : k + 20])
            if run in first:
                removed[i].update(range(k, k + 20))
            else:
                first[run] = (i, k)
    return {i: (len(w), len(removed[i]), " ".join(x for k, x in enumerate(w) if k not in removed[i])) for i, w in words.items()}


def result(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], " ".join((r["text"] or "").split())) for r in remove_repeated_passages(df).collect()}


def test_matches_every_run_listed(spark):
    rng = random.Random(11)  # made-up texts: shared passages, edits, loops
    words = [f"w{k}" for k in range(3000)]
    passages = [rng.choices(words, k=rng.randint(18, 90)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            parts += rng.choices(words, k=rng.randint(0, 60))
            part = list(rng.choice(passages))
            if part and rng.random() < 0.5:
                part[rng.randrange(len(part))] = rng.choice(words)
            parts += part
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [texts[3], texts[3], None, "", " ", "a " * 70, "a b " * 50, "a b c " * 25 + "d", " ".join(f"q{k % 31}" for k in range(200))]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans", "0 AS n_words", "'k' AS key")
    assert result(df) == brute_force(rows)


def test_blanks_survive_and_empty_input(spark):
    text = " ".join(f"p{k}" for k in range(25))
    schema = "doc_id long, text string, lang string"
    rows = [(1, text, "en"), (2, f"\tkeep  this\n{text} and\tthat ", None), (None, "x  y", "de")]
    found = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()}
    assert found[1]["text"] == text and found[None]["text"] == "x  y"
    assert found[2]["text"] == "keep  this and\tthat" and found[2]["n_removed"] == 25
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    long, short = " ".join(f"p{k}" for k in range(60)), "only a few words"
    rows = [(1, long), (5, short), (5, f"before {long}"), (5, short), (None, f"{long} after"), (None, None), (None, "x")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["text"], r["n_removed"]) for r in found), key=str) == sorted(
        [(1, "", 60), (5, short, 0), (5, "before", 60), (5, short, 0), (None, f"{long} after", 0), (None, None, 0), (None, "x", 0)], key=str
    )


def test_filter_rows_stay_out_of_the_driver(spark, monkeypatch):
    import numpy as np
    from clinicflow.llm import repeated_passages as rp

    monkeypatch.setattr(type(spark.range(1)), "toPandas", None)
    # Made-up minimizers, enough for several blocks; every third one branches.
    rows = spark.range(100_000).selectExpr("shiftright(xxhash64(id), 20) & 17592186044415 AS minimizer", "id % 3 = 0 AS branches")
    repeats, branches = rp._bit_tables(rows)
    assert len(repeats) > 2 * rp.BLOCK
    hashes = [[r[0] for r in rows.where(kind).collect()] for kind in ("branches", "NOT branches")]
    branching, others = (np.array(found, np.uint64) for found in hashes)
    assert rp._hit(repeats, branching).all() and rp._hit(repeats, others).all()
    assert rp._hit(branches, branching).all() and rp._hit(branches, others).mean() < 0.1
