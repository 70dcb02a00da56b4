"""Monthly loads of raw appointments compared with the load before.

A load leaves a small profile behind, so that later loads are judged without its rows. Medians are
compared, because a few wild values don't move them, while amounts delivered in cents do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.plans.appointments import typed_rows
from clinicflow.sources.layers import LayerStore
from clinicflow.storage import exists

PROFILE_TABLE, REPORT_TABLE = "load_profiles", "load_drift"
PROFILED = ("bill_amount", "rating", "age", "wait_time_mins")
#: Medians of two loads may differ by this factor.
MOST_CHANGE = 2.0
#: One over the error of a median, as a share of the values.
MEDIAN_ACCURACY = 10_000


class LoadDriftError(RuntimeError):
    """Raised when loads have drifted; ``drifted`` names each (load, column)."""

    def __init__(self, drifted: list[tuple[str, str]]):
        self.drifted = drifted
        super().__init__("loads that differ from the one before: " + ", ".join(f"{c} of {load}" for load, c in drifted))


def load_profiles(raw: DataFrame, arrival_col: str = "received_at") -> DataFrame:
    """Rows, missing values and median per month of arrival and numeric column, in one pass."""
    typed = typed_rows(raw).withColumn("load", F.trunc(arrival_col, "month"))
    values = {}
    for c in PROFILED:
        number = F.col(c).cast("double")
        values[c] = F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)
    rows = F.count(F.lit(1))

    def profile(c: str) -> Column:
        median = F.percentile_approx(c, 0.5, MEDIAN_ACCURACY)
        return F.struct((rows - F.count(c)).alias("missing"), median.alias("median")).alias(c)

    loads = typed.select("load", *[value.alias(c) for c, value in values.items()]).groupBy("load")
    measured = loads.agg(rows.alias("rows"), *map(profile, PROFILED))
    each = [F.struct(F.lit(c).alias("column_name"), "rows", f"{c}.missing", f"{c}.median") for c in PROFILED]
    return measured.select("load", F.inline(F.array(*each)))


def load_drift_report(raw: DataFrame, store: LayerStore, most_change: float = MOST_CHANGE) -> DataFrame:
    """Add profiles of the loads in ``raw`` that have none yet, write the report over all stored
    loads, and return it. Rows without arrival time form no load."""
    new = load_profiles(raw).where(F.col("load").isNotNull())
    if exists(store.spark, store.location("gold", PROFILE_TABLE)):
        new = new.join(store.read("gold", PROFILE_TABLE), ["load", "column_name"], "left_anti")
    store.write(new, "gold", PROFILE_TABLE, mode="append")
    # A few rows per load.
    before = F.lag("median").over(Window.partitionBy("column_name").orderBy("load"))
    report = store.read("gold", PROFILE_TABLE).withColumn("previous_median", before)
    now, then = F.abs("median"), F.abs("previous_median")
    moved = F.greatest(now, then) > most_change * F.least(now, then)
    drifted = then.isNotNull() & (now.isNull() | moved)
    store.write(report.withColumn("drifted", F.coalesce(drifted, F.lit(False))), "gold", REPORT_TABLE)
    return store.read("gold", REPORT_TABLE).select(
        "load", "column_name", "rows", "missing", "median", "previous_median", "drifted"
    )


def enforce_load_drift(raw: DataFrame, store: LayerStore, most_change: float = MOST_CHANGE) -> DataFrame:
    """Like :func:`load_drift_report`, but raises naming every load and column that drifted."""
    report = load_drift_report(raw, store, most_change)
    found = report.where("drifted").select(F.col("load").cast("string"), "column_name").orderBy("load", "column_name").collect()
    if found:
        raise LoadDriftError([tuple(row) for row in found])
    return report
