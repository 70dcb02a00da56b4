"""Derived time and age features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.calendar import NIGHT, SENIOR, age_band, day_part, is_weekend


def add_time_features(df: DataFrame, ts_col: str, missing: str = NIGHT) -> DataFrame:
    """``event_hour``, ``event_month``, ``event_date``, ``is_weekend`` and ``time_of_day``
    from a timestamp. A NULL timestamp gives NULL parts and the day part ``missing``."""
    ts = F.col(ts_col)
    hour = F.hour(ts)
    return df.withColumns(
        {
            "event_hour": hour,
            "event_month": F.month(ts),
            "event_date": F.to_date(ts),
            "is_weekend": is_weekend(ts),
            "time_of_day": day_part(hour, missing),
        }
    )


def add_age_band(df: DataFrame, age_col: str, out_col: str = "age_group", missing: str = SENIOR) -> DataFrame:
    """``Child`` below 18, ``Adult`` below 60, ``Senior`` otherwise; ``missing`` for a NULL age."""
    return df.withColumn(out_col, age_band(age_col, missing))


def add_derived(df: DataFrame, ts_col: str, age_col: str | None = None) -> DataFrame:
    out = add_time_features(df, ts_col)
    return add_age_band(out, age_col) if age_col else out
