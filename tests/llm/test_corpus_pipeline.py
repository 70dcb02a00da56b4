"""The whole corpus pipeline on the small tables and on odd ones."""

import os

import pytest

import corpus_pipeline as cp


def test_texts_more_than_80_percent_alike_are_near_duplicates(spark):
    words = [f"w{k}" for k in range(104)]  # made-up text of 100 shingles; two changes leave 90 of 110
    rows = [(1, " ".join(words)), (2, " ".join("new" if k in (30, 60) else w for k, w in enumerate(words)))]
    rows += [(3, " ".join("other" if k in (20, 50, 80) else w for k, w in enumerate(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in cp.one_of_near_duplicates(spark, docs, "").collect()} == {1, 3}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for title, stage in cp.STAGES[:-1]:
        kept = cp.saved(stage(spark, docs, tables), "test")
        assert kept.columns == docs.columns
        assert 0.6 * docs.count() < kept.count() <= docs.count(), title
        docs = kept
    mixed = cp.STAGES[-1][1](spark, docs, tables)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.count() > 0
    assert mixed.selectExpr("max(copy)").first()[0] <= 3
    assert cp.saved(cp.weighted_mix(spark, docs.limit(0), tables), "test").count() == 0


def test_missing_and_repeated_ids_neither_lose_nor_multiply_rows(spark):
    # Made-up texts, all different; most have no id or share one.
    rows = [(None if k % 3 else 7, f"text number {k} " + " ".join(f"w{k}x{j}" for j in range(30)), "en", "s", 1) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (cp.one_of_near_duplicates, cp.without_repeated_passages):
        kept = stage(spark, docs, "").select("doc_id", "text")
        assert sorted(map(str, kept.collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    mixed = cp.weighted_mix(spark, docs, "")
    assert mixed.count() == 30 and mixed.select("text").distinct().count() == 30
