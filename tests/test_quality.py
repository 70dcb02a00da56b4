"""Check semantics, the one-pass report, and gates."""

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import quality as q


def test_check_violation_counts(spark):
    text = spark.createDataFrame([("a",), ("",), (None,)], "v string")
    assert q.report(text, [q.no_nulls("v")]).first()["violations"] == 1
    nums = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,), (float("nan"),)], "v double")
    assert q.report(nums, [q.positive("v")]).first()["violations"] == 2
    keys = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "v int")
    assert q.report(keys, [q.unique("v")]).first()["violations"] == 3
    labels = spark.createDataFrame([("a",), ("A",), (None,)], "v string")
    assert q.report(labels, [q.allowed_values("v", ["a"])]).first()["violations"] == 1


def test_empty_table_fails_only_not_empty(spark):
    empty = spark.createDataFrame([], "k string, v double")
    rows = {r["check"]: r["passed"] for r in q.report(
        empty, [q.not_empty(), q.no_nulls("k"), q.positive("v"), q.unique("k")]).collect()}
    assert rows == {"not_empty": False, "no_nulls": True, "positive": True, "unique": True}


def test_gate_raises_naming_table(spark):
    df = spark.createDataFrame([("x", 1.0), (None, -2.0)], "k string, v double")
    with pytest.raises(q.QualityGateError, match="silver"):
        q.gate(df, [q.not_empty(), q.no_nulls("k"), q.positive("v")], "silver")
    assert len(q.gate(df.where(F.col("k").isNotNull()), [q.no_nulls("k")], "silver")) == 1
