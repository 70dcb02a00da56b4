"""New, returning and lost patients between periods, from one small sketch per month.

A theta sketch estimates how many distinct patients a month had. Sketches can be united,
intersected and subtracted, so any two sets of months are compared without reading appointments
again. With ``2 ** SKETCH_BITS`` entries the standard error is below 1% of the patients in either.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.layers import LayerStore
from clinicflow.storage import exists

MONTHS_TABLE = "patient_months"
SKETCH_BITS = 14


def add_months(store: LayerStore, silver: DataFrame) -> None:
    """Store a sketch for each month of ``silver`` that has none yet; stored ones stay as they are.
    Appointments without patient or date don't count."""
    month = F.trunc("event_date", "month")
    seen = silver.where(F.col("patient_id").isNotNull() & F.col("event_date").isNotNull()).withColumn("month", month)
    if exists(store.spark, store.location("gold", MONTHS_TABLE)):
        seen = seen.join(store.read("gold", MONTHS_TABLE).select("month"), "month", "left_anti")
    sketches = seen.groupBy("month").agg(F.theta_sketch_agg("patient_id", SKETCH_BITS).alias("patients"))
    store.write(sketches, "gold", MONTHS_TABLE, mode="append")


def _united(months: DataFrame, period: Column) -> DataFrame:
    return months.groupBy(period.alias("period")).agg(F.theta_union_agg("patients", SKETCH_BITS).alias("patients"))


def _compared(pairs: DataFrame) -> DataFrame:
    """Estimates for pairs of sketches ``a`` (earlier) and ``b`` (later)."""
    size = F.theta_sketch_estimate
    return pairs.select(
        "earlier",
        "later",
        size("a").cast("double").alias("earlier_patients"),
        size("b").cast("double").alias("later_patients"),
        size(F.theta_intersection("a", "b")).cast("double").alias("returning_patients"),
        size(F.theta_difference("a", "b")).cast("double").alias("lost_patients"),
        size(F.theta_difference("b", "a")).cast("double").alias("new_patients"),
    )


def flow_between(store: LayerStore, earlier: Sequence[date], later: Sequence[date]) -> DataFrame:
    """One row that compares two sets of months, each named by its first day; no row if one of the
    sets has no patients."""
    months = store.read("gold", MONTHS_TABLE)
    a = _united(months.where(F.col("month").isin(list(earlier))), F.lit(min(earlier)))
    b = _united(months.where(F.col("month").isin(list(later))), F.lit(min(later)))
    sides = a.select(F.lit(1).alias("_"), F.col("period").alias("earlier"), F.col("patients").alias("a"))
    return _compared(sides.join(b.select(F.lit(1).alias("_"), F.col("period").alias("later"), F.col("patients").alias("b")), "_"))


def quarterly_flow(store: LayerStore) -> DataFrame:
    """Every pair of calendar quarters that have patients, the earlier one first."""
    quarters = _united(store.read("gold", MONTHS_TABLE), F.trunc("month", "quarter"))
    a = quarters.select(F.col("period").alias("earlier"), F.col("patients").alias("a"))
    b = quarters.select(F.col("period").alias("later"), F.col("patients").alias("b"))
    return _compared(a.join(b, F.col("earlier") < F.col("later")))
