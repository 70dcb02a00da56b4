"""Running totals, previous observed value and up/down/same trend over ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trend_label(value: str, prev: str):
    v, p = F.col(value), F.col(prev)
    return F.when(v > p, "Up").when(v < p, "Down").otherwise("Same")


def add_trend(
    df: DataFrame,
    order_col: str,
    value_col: str,
    within: Sequence[str] = (),
    running_col: str = "running_total",
    prev_col: str = "prev",
    trend_col: str = "trend",
    places: int = 2,
) -> DataFrame:
    """Order by ``order_col`` ascending, NULL first (per ``within`` group): running sum of
    the (already rounded) values rounded again, the previous row's value (the previous
    observed key, not the previous calendar step), and a trend label; the first row is
    'Same'. Meant for aggregated rows, e.g. one per day, so a group stays small."""
    w = Window.partitionBy(*within).orderBy(F.col(order_col).asc_nulls_first())
    running = F.sum(F.col(value_col).cast("decimal(38,4)")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = df.withColumns(
        {
            running_col: F.round(running, places).cast("double"),
            prev_col: F.lag(value_col, 1).over(w),
        }
    )
    return out.withColumn(trend_col, trend_label(value_col, prev_col))
