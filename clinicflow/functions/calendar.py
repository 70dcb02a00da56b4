"""Calendar parts, day parts and bands derived from timestamps and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by hour of day; any other hour is night, and so is NULL unless labelled.
DAY_PARTS = (("Morning", 6, 11), ("Afternoon", 12, 16), ("Evening", 17, 20))
NIGHT = "Night"
# Age bands: below 18 child, below 60 adult, anything else senior, NULL too unless labelled.
AGE_BANDS = (("Child", 18), ("Adult", 60))
SENIOR = "Senior"

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_part(hour_col: Column, missing: str = NIGHT) -> Column:
    """Morning, Afternoon, Evening or Night; ``missing`` labels a NULL hour."""
    expr = F.when(hour_col.isNull(), missing)
    for label, lo, hi in DAY_PARTS:
        expr = expr.when(hour_col.between(lo, hi), label)
    return expr.otherwise(NIGHT)


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday; NULL for a NULL timestamp."""
    return F.dayofweek(_c(ts)).isin(1, 7)


def age_band(age: Column | str, missing: str = SENIOR) -> Column:
    """Child, Adult or Senior; ``missing`` labels a NULL age."""
    a = _c(age)
    expr = F.when(a.isNull(), missing)
    for label, upper in AGE_BANDS:
        expr = expr.when(a < upper, label)
    return expr.otherwise(SENIOR)


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in days as a fraction, microsecond precision, on the wall clock."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / MICROS_PER_DAY
