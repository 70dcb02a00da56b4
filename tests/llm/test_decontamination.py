"""Test items planted in training texts, whole, edited and in part; alignment by brute force."""

import random

import numpy as np

from clinicflow.llm import decontamination as dc

WORDS = [f"w{k}" for k in range(3000)] + ["the", "of", "and", "to"] * 300  # made-up vocabulary


def slow_alignment(a, b):
    score = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            score[i, j] = max(0, score[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), score[i - 1, j] - 1, score[i, j - 1] - 1)
    return score.max()


def test_alignment_matches_full_table():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = rng.integers(1, 6, rng.integers(1, 25)), rng.integers(0, 6, rng.integers(1, 40))
        assert dc.align(a, b)[0] == slow_alignment(a, b)


def test_planted_items_are_found(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_WORDS", 400)  # several blocks
    monkeypatch.setattr(dc, "HITS", 20)
    rng = random.Random(2)
    items = [(k, " ".join(rng.choices(WORDS, k=rng.randint(12, 70)))) for k in range(30)] + [(90, None), (91, "two words"), (92, "")]
    rows, planted = [(0, None), (1, ""), (2, "the of and to " * 4000)], {}
    for k in range(3, 400):
        text = rng.choices(WORDS, k=rng.randint(0, 300))
        if k % 3 == 0:
            item, body = items[k % 5] if k % 2 else items[k % 30]  # some items are very common
            body = body.split()
            kind = rng.choice(["whole", "edited", "gaps"])
            if kind == "edited":
                body = [rng.choice(WORDS) if n % 6 == 5 else w for n, w in enumerate(body)]
            if kind == "gaps":
                body = [w for n, w in enumerate(body) if n % 8 != 7]
            at = rng.randint(0, len(text))
            text = text[:at] + [w.upper() + rng.choice([",", ""]) for w in body] + text[at:]
            planted[k] = (item, at, at + len(body))
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS score")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in dc.benchmark_matches(docs, benchmark).collect()}
    assert {k: r["item_id"] for k, r in found.items()} == {k: item for k, (item, *_) in planted.items()}
    for k, (_, start, end) in planted.items():
        assert abs(found[k]["start_word"] - start) < 12 and abs(found[k]["end_word"] - end) < 12
    kept = dc.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, _ in rows} - set(planted)


def test_parts_of_items_copied_often(spark):
    """Made-up texts: one half of an item in many documents, the other half in none, and an
    edited copy in many documents beside one faithful copy."""
    rng = random.Random(3)
    items = [[f"i{k}x{n}" for n in range(60)] for k in range(2)]
    changed = ["changed" if n % 4 == 3 else w for n, w in enumerate(items[1])]
    bodies = [items[0][:25]] * 12 + [items[1]] + [changed] * 12
    rows = [(k, " ".join(rng.choices(WORDS, k=50) + body + rng.choices(WORDS, k=50))) for k, body in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in dc.benchmark_matches(docs, benchmark).collect()}
    assert found == {(k, int(k >= 12)) for k in range(25)}


def test_any_script_and_short_items(spark):
    """Made-up sentences in several scripts, and items of few words."""
    items = [
        (1, "Старый доктор каждый вечер медленно шёл домой через тёмный парк"),
        (2, "ο γιατρός πήγε σήμερα το πρωί στο μεγάλο νοσοκομείο της πόλης"),
        (3, "医生今天早上去了城里的大医院"),
        (4, "หมอไปโรงพยาบาลใหญ่ในเมืองเมื่อเช้านี้"),
        (5, "ذهب الطبيب هذا الصباح إلى المستشفى الكبير في وسط المدينة"),
        (6, "Which bone is longest?"),
        (7, "name three vitamins"),
        (8, "yes"),
    ]
    rows = [(k, f"yes, before {text.upper()} after") for k, text in items]
    rows += [(20, "他说医生今天早上去了城里的大医院然后回家"), (21, "which bone is the longest, name two vitamins"), (22, "医院")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = dc.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(1, 8)} | {(20, 3)}
    assert [(r["score"], r["start_word"], r["end_word"]) for r in found if r["item_id"] == 6] == [(1.0, 2, 6)]


def test_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.benchmark_matches(docs, none).count() == 0
    assert dc.without_benchmark(docs, none).count() == 1
    assert dc.benchmark_matches(docs.limit(0), spark.createDataFrame([(1, "a b c d e f g h i")], none.schema)).count() == 0
