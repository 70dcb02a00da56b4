"""Language models: probabilities that add up, and held-out accuracy on given documents."""

import numpy as np
from pyspark.sql import functions as F

from clinicflow.llm import languages as lid


def test_probabilities_sum_to_one():
    texts = {"aa": "the cat sat on the mat with the hat", "bb": "der hund und die katze im haus"}
    models = lid.LanguageModels.of({k: np.unique(lid.sequences(t), return_counts=True) for k, t in texts.items()})
    for context in ("the", " th", "zzz", "der"):
        head = sum(ord(c) << (48 - 16 * k) for k, c in enumerate(context))
        grams = np.uint64(head) | np.arange(2**16, dtype=np.uint64)
        assert np.allclose(np.exp(models.log_probabilities(grams).astype(float)).sum(axis=0), 1, atol=1e-3)


def test_sequences_fold_case_and_blanks():
    assert (lid.sequences("The  CAT!") == lid.sequences("the cat")).all()
    assert len(lid.sequences(None)) == len(lid.sequences("")) == len(lid.sequences("1 2,3")) == 0


def test_held_out_accuracy_and_rejection(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = lid.train_language_models(docs.where(~held_out))
    judged = docs.where(held_out).select("doc_id", "lang").join(lid.identify_languages(docs, models), "doc_id").toPandas()
    known = judged[judged["lang"].notna() & (judged["lang_pred"] != "und")]
    assert (known["lang"] == known["lang_pred"]).mean() > 0.97
    assert known["rejected"].mean() < 0.01 and known["score"].between(0, 1).all()
    # Single made-up sentences in languages that the models don't know, and in one that they do.
    unknown = ["De kat zit op de mat en kijkt naar buiten terwijl het regent.", "Kissa istuu matolla ja katsoo ulos samalla kun sataa vettä."]
    sentences = [*enumerate(unknown), (2, "The cat sits on the mat and looks out while it rains.")]
    judged = lid.identify_languages(spark.createDataFrame(sentences, "doc_id long, text string"), models).collect()
    assert {r["doc_id"]: r["rejected"] for r in judged} == {0: True, 1: True, 2: False}
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "жизнь как она есть и была всегда " * 5), (5, "the " * 200_000), (6, "😀"), (None, "of the and to")]
    rows = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "'x' AS score")
    found = {r["doc_id"]: r for r in lid.identify_languages(rows, models).collect()}
    assert [found[k]["lang_pred"] for k in (1, 2, 3, 6)] == ["und"] * 4
    assert found[4]["rejected"] and found[5]["lang_pred"] == "en"
    assert {r["doc_id"] for r in lid.in_known_languages(rows, models).collect()} & {1, 2, 3, 4, 6} == set()


def test_texts_are_judged_as_if_left_out():
    texts = ["the cat sat on the mat", "the dog and the cat", "zebras graze", "the hat"]
    levels = lid.levels_of(*np.unique(np.concatenate([lid.sequences(t) for t in texts]), return_counts=True))
    for text in texts:
        others = np.concatenate([lid.sequences(t) for t in texts if t != text])
        models = lid.LanguageModels.of({"en": np.unique(others, return_counts=True)})
        assert np.isclose(lid.nats_without(levels, *np.unique(lid.sequences(text), return_counts=True)), models.nats(lid.sequences(text))[0], atol=1e-4)


def test_every_text_counts_for_models_and_limits(spark):
    words = ["cat", "dog", "mat", "hat", "sun", "tree"]
    texts = [f"the {a} and the {b} saw a {c}" for a in words for b in words for c in words]
    texts[100] = "quixotic jackdaws vex my big sphinx of quartz"
    rows = [(k, text, "en") for k, text in enumerate(texts)]
    models = lid.train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    grams = [lid.sequences(text) for text in texts]
    expected = lid.LanguageModels.of({"en": np.unique(np.concatenate(grams), return_counts=True)})
    assert (models.keys[lid.ORDER] == expected.keys[lid.ORDER]).all()
    levels = lid.levels_of(*np.unique(np.concatenate(grams), return_counts=True))
    nats = np.array([lid.nats_without(levels, *np.unique(found, return_counts=True)) for found in grams])
    excess = (nats - np.median(nats)) / lid.spread(np.array([len(found) for found in grams]))
    assert np.isclose(models.usual[0], np.median(nats), atol=0.001)
    assert np.isclose(models.limit[0], max(lid.LEAST_LIMIT, 1.5 * np.quantile(excess, 0.999)), atol=0.1)


def test_rare_sequences_of_large_languages_count(spark):
    rows = [(k, "the cat " * 150_000 + "zebra", "en") for k in range(2)]
    models = lid.train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert np.isin(lid.sequences("the cat zebra")[3:], models.keys[lid.ORDER]).all()


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in lid.identify_languages(none, lid.train_language_models(none)).collect()] == ["und"]
