"""Ranks with gaps, computed in buckets, equal a plain window rank."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from clinicflow.operators.ranking import rank_desc, tier


def test_tier_boundaries(spark):
    revenue = [120, 110, 100, 100, 80, 70, 60, 50, 40, 30, 30, 10]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(revenue)], "id int, revenue double")
    out = rank_desc(df, "revenue").withColumn("tier", tier("rank", (("Gold", 3), ("Silver", 10)), "Bronze"))
    got = [(r["rank"], r["tier"]) for r in out.orderBy("id").collect()]
    assert [g[0] for g in got] == [1, 2, 3, 3, 5, 6, 7, 8, 9, 10, 10, 12]
    assert [g[1] for g in got] == ["Gold"] * 4 + ["Silver"] * 7 + ["Bronze"]


def test_bucketed_rank_equals_window_rank(spark):
    # Many ties and NULLs across bucket boundaries.
    df = spark.range(5000).select(
        F.col("id"), F.when(F.col("id") % 97 == 0, None).otherwise((F.col("id") * 7919 % 301).cast("double")).alias("v")
    )
    got = rank_desc(df, "v", "r", buckets=16).select("id", "r")
    want = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
