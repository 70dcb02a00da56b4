"""Toxicity scores on texts with made-up insults."""

import random


from clinicflow.llm import toxicity as tx


def test_features():
    f = tx.features("You are a d0lt, DOLT!", tx.Lexicon({"dolt ": 1.0}))
    assert f[0] == 2 and f[5] > 0 and f[7] == 1 and f[9] > 0
    assert set(tx.features(None, tx.Lexicon({}))) == {0.0} == set(tx.features("", tx.Lexicon({})))


def test_made_up_insults(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for k in range(3000):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randint(5, 60))]
        toxic = k % 7 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["blorp", "zonker", "fnarg"]))
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    rows += [(5000, None), (5001, ""), (None, "blorp")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS toxic", "2 AS features")
    model = tx.train_toxicity(docs, spark.createDataFrame([r for r in labels if r[0] < 2000] + [(0, 0), (1, None), (None, 1)], "doc_id long, toxic int"))
    assert {"blorp ", "zonker ", "fnarg "} <= set(model.lexicon)
    found = {r["doc_id"]: r["score"] for r in tx.score_toxicity(docs, model).collect()}
    assert len(found) == len(rows) and found[None] > 0.5 > 0.3 > found[5000] == found[5001]
    wrong = sum((found[k] >= 0.3) != toxic for k, toxic in labels if k >= 2000)
    assert wrong < 10


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for rows in ([], [(1, 0)]):
        model = tx.train_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert [r["score"] for r in tx.score_toxicity(docs, model).collect()] == [0.0]


def test_a_document_with_both_labels_counts_as_toxic(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = tx.train_toxicity(docs, spark.createDataFrame([(1, 0), (1, 1), (1, 0)], "doc_id long, toxic int"))
    assert model.usual == 1.0
