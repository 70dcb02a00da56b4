"""Data-quality checks compiled into one aggregation, a report, and a gate.

A suite of checks over one table runs as a single Spark job: every check becomes one
aggregate expression of the same ``agg``, and the one-row result is turned into a report
with one row per check (``check``, ``column``, ``violations``, ``passed``). The gate reads
that small report and raises naming the table when any check failed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "check string, column string, violations long, passed boolean"


class QualityGateError(RuntimeError):
    """Raised by a gate whose report holds a failed check."""

    def __init__(self, table: str, failed: list[tuple[str, str | None, int]], total: int):
        self.table = table
        self.failed = failed
        detail = ", ".join(f"{c}({col or '*'})={v}" for c, col, v in failed)
        super().__init__(
            f"Quality gate failed for {table}: {len(failed)} of {total} checks failed [{detail}]"
        )


@dataclass(frozen=True)
class Check:
    name: str
    column: str | None
    violations: Column  # aggregate expression returning the violation count


def not_empty() -> Check:
    """0 violations when the table has rows, else 1."""
    return Check("not_empty", None, F.when(F.count(F.lit(1)) > 0, F.lit(0)).otherwise(F.lit(1)))


def no_nulls(column: str) -> Check:
    """Rows whose value is NULL; empty strings and NaN are values."""
    return Check("no_nulls", column, F.count_if(F.col(column).isNull()))


def positive(column: str) -> Check:
    """Rows whose value is at most zero; NULL, NaN and infinity pass."""
    c = F.col(column)
    return Check("positive", column, F.count_if(F.coalesce((c <= 0) & ~F.isnan(c), F.lit(False))))


def unique(column: str) -> Check:
    """Surplus rows: rows minus distinct values, NULL counting as one value."""
    c = F.col(column)
    distinct = F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
    return Check("unique", column, F.count(F.lit(1)) - F.coalesce(distinct, F.lit(0)))


def allowed_values(column: str, values: Sequence[str]) -> Check:
    """Non-NULL values outside the list, compared exactly; NULL passes."""
    c = F.col(column)
    return Check("allowed_values", column, F.count_if(c.isNotNull() & ~c.isin(list(values))))


def report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check, evaluated by a single aggregation over ``df``."""
    aggs = [c.violations.cast("long").alias(f"v{i}") for i, c in enumerate(checks)]
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check"),
                F.lit(c.column).cast("string").alias("column"),
                F.col(f"v{i}").alias("violations"),
                (F.col(f"v{i}") == 0).alias("passed"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def enforce(report_rows: list, table: str) -> list:
    """Raise :class:`QualityGateError` if any collected report row failed."""
    failed = [(r["check"], r["column"], int(r["violations"])) for r in report_rows if not r["passed"]]
    if failed:
        raise QualityGateError(table, failed, len(report_rows))
    return report_rows


def gate(df: DataFrame, checks: Sequence[Check], table: str) -> list:
    """Run the suite as one job and raise naming ``table`` when a check fails.

    Returns the collected report rows (one per check) when every check passed.
    """
    return enforce(report(df, checks).collect(), table)
