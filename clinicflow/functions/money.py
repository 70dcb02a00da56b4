"""Exact decimal aggregation with half-away-from-zero rounding.

Summing doubles gives results that depend on the order of addition, so two runs (or two
engines) can disagree in the last kept digit. Money and ratings are therefore accumulated
as DECIMAL and rounded once, at the end, with HALF_UP (away from zero), then returned as
double. Inputs are taken at their shortest decimal spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts that are added and subtracted within a row: 10 fractional digits, below 10**18.
MONEY_TYPE = "decimal(28,10)"
# Amounts that are summed over rows, and their sums: below 10**28.
SUM_TYPE = "decimal(38,10)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_money(col: Column | str, kind: str = MONEY_TYPE) -> Column:
    """The exact decimal, or NULL when the value is too large for it."""
    return _c(col).try_cast(kind)


def exact_sum(col: Column | str) -> Column:
    """Aggregate: exact decimal sum (NULL inputs ignored, NULL when none). Placeholder amounts such
    as a row of nines don't fail: from 10**28 they are left out, and a sum beyond it is NULL."""
    return F.try_sum(as_money(col, SUM_TYPE))


def exact_count(col: Column | str) -> Column:
    return F.count(_c(col))


def rounded(value: Column, places: int) -> Column:
    """Round a decimal half away from zero and return it as double."""
    return F.round(value, places).cast("double")


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Count / count, exact, rounded half away from zero; NULL when the denominator is 0.

    Both sides are DECIMAL(20,0), so Spark keeps 18 fractional digits in the quotient and
    the final rounding is not preceded by a coarser one."""
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return F.when(den != 0, rounded(num / den, places))


def mean_of(sum_col: Column, count_col: Column, places: int) -> Column:
    """Mean from an exact sum and a count, rounded; NULL for an empty group. A DECIMAL(38,10)
    sum over a DECIMAL(20,0) count keeps 10 fractional digits before the rounding."""
    return F.when(count_col > 0, rounded(sum_col / count_col.cast("decimal(20,0)"), places))


def exact_mean(col: Column | str, places: int) -> Column:
    """Aggregate: mean of non-NULL values in exact decimal, rounded."""
    return mean_of(exact_sum(col), exact_count(col), places)


def rounded_sum(col: Column | str, places: int) -> Column:
    """Aggregate: exact sum rounded to ``places`` as double."""
    return rounded(exact_sum(col), places)
