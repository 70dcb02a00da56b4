"""Ranks with gaps (``RANK``), in parallel.

A rank within groups is a partitioned window. A rank over a whole table would, as a
plain window, move every row into one task. Here the distinct values are counted (a value
many rows share becomes one row), cut into buckets at approximate quantiles and ranked per
bucket in parallel; each bucket's offset (the rows in all higher buckets, a table of at
most ``buckets + 1`` rows) is added, and ranks are joined back on the value. Ties keep
one rank and leave a gap. The ranked input is checkpointed first, so it is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.storage import ensure_checkpoint_dir


#: Distinct values per bucket that is ranked in one task.
BUCKET_VALUES = 200_000


def rank_desc(
    df: DataFrame,
    value_col: str,
    out_col: str = "rank",
    within: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """``out_col`` = 1 + number of rows (in the same ``within`` group) with a strictly
    greater ``value_col``. NULL values rank last and tie with each other."""
    order = F.col(value_col).desc_nulls_last()
    if within:
        return df.withColumn(out_col, F.rank().over(Window.partitionBy(*within).orderBy(order)))

    spark = df.sparkSession
    # The input is read twice (value counts, then the join back). Checkpointing it to the
    # shared checkpoint folder computes it once, e.g. the per-doctor aggregate over the
    # whole silver table, and cuts the lineage both readers would otherwise repeat.
    ensure_checkpoint_dir(spark)
    df = df.checkpoint(eager=True)
    v = F.col(value_col)
    # A rank depends only on the value, so distinct values are ranked with their counts:
    # a value shared by a large share of rows becomes one row here.
    values = df.groupBy(v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    n = buckets or max(1, -(-values.count() // BUCKET_VALUES))
    probs = [i / n for i in range(1, n)]
    key = F.col("__v")
    if probs:
        cuts = values.select(F.percentile_approx(key, F.array(*[F.lit(p) for p in probs]), 1000).alias("q")).scalar()
        # Position of the value among the sorted cut points = number of cuts strictly below it.
        below = F.array_position(F.sort_array(F.concat(F.coalesce(cuts, F.array()), F.array(key))), key) - 1
    else:
        below = F.lit(0)
    # Higher buckets hold larger values; NULL goes to the lowest bucket (ranked last).
    bucketed = values.withColumn("__bucket", F.when(key.isNull(), F.lit(-1)).otherwise(below.cast("int")))
    sizes = bucketed.groupBy("__bucket").agg(F.sum("__n").alias("__rows"))
    offsets = sizes.select(
        "__bucket",
        F.coalesce(
            F.sum("__rows").over(Window.orderBy(F.col("__bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    within_bucket = Window.partitionBy("__bucket").orderBy(key.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    greater = bucketed.withColumn("__greater", F.coalesce(F.sum("__n").over(within_bucket), F.lit(0)))
    # ``offsets`` holds one row per bucket, at most n + 1 rows whatever the data size.
    ranks = greater.join(F.broadcast(offsets), "__bucket").select(
        "__v", (F.col("__offset") + F.col("__greater") + 1).cast("int").alias("__rank")
    )
    joined = df.join(ranks, v.eqNullSafe(F.col("__v")))
    return joined.withColumn(out_col, F.col("__rank")).drop("__v", "__rank")


def tier(rank_col: str, tiers: Sequence[tuple[str, int]], bottom: str):
    """Label by rank thresholds, e.g. rank <= 3 Gold, <= 10 Silver, else Bronze."""
    r = F.col(rank_col)
    expr = None
    for label, upto in tiers:
        expr = F.when(r <= upto, label) if expr is None else expr.when(r <= upto, label)
    return expr.otherwise(bottom)
