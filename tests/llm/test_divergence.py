import os
import random
from pathlib import Path

import duckdb
import pytest

import clinicflow.llm
from clinicflow.llm.divergence import Trees, source_divergence

SQL = (Path(clinicflow.llm.__file__).parent / "sql" / "source_divergence.sql").read_text()
SCHEMA = "doc_id long, lang string, source string, text string, term string, at int"


def by_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.sql(SQL).fetchall())


def test_matches_sql_on_odd_rows(spark):
    # Made-up documents: words of all frequencies, null columns, an empty source, a source without
    # known words, a language without any, capitals beyond ASCII and digits inside words.
    draw = random.Random(5)
    pool = ["The", "the", "Été", "été", "naïve", "x1y", "don't"] + [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = [
        (i, draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None, ""]),
         " ".join(draw.choices(pool, [1 / (k + 1) for k in range(len(pool))], k=draw.randrange(60))), None, 1)
        for i in range(400)
    ]
    rows += [(1000, "en", "silent", None, None, 1), (1001, "fr", "p", "unique", None, 1), (1002, "fr", "q", "", None, 1)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    pandas = spark.createDataFrame(rows, SCHEMA).select("doc_id", "lang", "source", "text").toPandas()
    assert sorted(map(tuple, got.collect())) == by_sql(pandas)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_on_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
    got = source_divergence(spark.read.parquet(path))
    assert sorted(map(tuple, got.collect())) == by_sql(duckdb.read_parquet(path).arrow())


def test_equal_subtrees_are_one_node():
    import numpy as np

    trees = Trees(np.array([[1, 2] * 8, [3, 3] * 8]))
    assert [len(first) for first, _ in trees.children] == [2, 2, 2, 2]
    left, right, times = trees.leaf_pairs(0, 1)
    assert trees.counts[left].tolist() == [1, 2] and trees.counts[right].tolist() == [3, 3] and times.tolist() == [8, 8]
