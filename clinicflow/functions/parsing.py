"""Lenient typing of text columns.

Raw feeds carry numbers and timestamps as text with junk in them. These helpers never
fail on bad text, whatever the session's ANSI setting: anything that is not plainly a
number (or the literal ``NaN``) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, or a bare fraction.
# Anchored with \A and \z: '$' would also accept a trailing line break.
DECIMAL_TEXT = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# The only non-decimal spelling accepted as a number.
NAN_TEXT = "NaN"
# Visit timestamps must be exactly this shape, two-digit fields throughout.
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def lenient_double(col: Column | str, source_type: str = "string") -> Column:
    """Text to double: decimal text with surrounding spaces, or ``NaN``; else NULL.

    Numeric inputs are cast directly.
    """
    c = F.col(col) if isinstance(col, str) else col
    if source_type != "string":
        return c.try_cast("double")
    t = F.trim(c)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(t == F.lit(NAN_TEXT), F.lit(float("nan")))
    )


def lenient_int(col: Column | str, source_type: str = "string") -> Column:
    """Text to int, truncating toward zero ('34.7' is 34); NaN, junk or overflow give NULL."""
    d = lenient_double(col, source_type)
    return F.when(~F.isnan(d), d.try_cast("int"))


def strict_timestamp(col: Column | str, source_type: str = "string") -> Column:
    """Text of exactly ``yyyy-MM-dd HH:mm:ss`` to a timestamp (wall clock in the session zone).

    Date-only, slash-separated, unpadded or fractional text gives NULL, as do impossible
    dates. Date and timestamp inputs convert directly.
    """
    c = F.col(col) if isinstance(col, str) else col
    if source_type in ("timestamp", "timestamp_ntz", "date"):
        return c.cast("timestamp")
    return F.when(c.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def positive_finite(col: Column | str) -> Column:
    """True for a number above zero that is neither NaN nor infinite; NULL counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((c > 0) & ~F.isnan(c) & (c < F.lit(float("inf"))), F.lit(False))
