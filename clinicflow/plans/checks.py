"""Quality reports over the landed hospital tables and the layers built from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.operators import quality as q
from clinicflow.settings import APPOINTMENTS, PipelineSettings
from clinicflow.sources.layers import LayerStore

# Identifying column(s) checked for uniqueness, per table.
UNIQUE_COLUMNS = (
    ("raw_appointments", "_ingest_seq"),
    ("raw_appointments", "appointment_id"),
    ("doctors", "doctor_id"),
    ("doctors", "doctor_code"),
    ("patients", "patient_id"),
    ("admissions", "admission_id"),
    ("invoices", "invoice_id"),
    ("appointment_changes", "change_id"),
)

# Money columns checked for positive values, per table.
MONEY_COLUMNS = (
    ("raw_appointments", "bill_amount"),
    ("invoices", "amount"),
    ("invoices", "insurer_paid"),
    ("invoices", "patient_paid"),
    ("doctors", "consult_fee"),
)

# References checked for orphans: (table, column, target table, target column).
REFERENCES = (
    ("raw_appointments", "doctor_id", "doctors", "doctor_id"),
    ("admissions", "doctor_id", "doctors", "doctor_id"),
    ("raw_appointments", "patient_id", "patients", "patient_id"),
    ("admissions", "patient_id", "patients", "patient_id"),
    ("invoices", "patient_id", "patients", "patient_id"),
    ("invoices", "admission_id", "admissions", "admission_id"),
    ("invoices", "appointment_id", "raw_appointments", "appointment_id"),
    ("appointment_changes", "appointment_id", "raw_appointments", "appointment_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def bronze_checks(settings: PipelineSettings = APPOINTMENTS) -> list[q.Check]:
    return [q.not_empty(), q.no_nulls(settings.key)]


def silver_checks(settings: PipelineSettings = APPOINTMENTS) -> list[q.Check]:
    s = settings
    return [
        q.not_empty(),
        q.no_nulls(s.key),
        q.positive(s.measure),
        q.unique(s.key),
        q.allowed_values(s.status, s.allowed_status),
    ]


def bronze_quality_report(bronze: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    return q.report(bronze, bronze_checks(settings))


def silver_quality_report(silver: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    return q.report(silver, silver_checks(settings))


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and pass flag per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", (F.col("rows") > 0).alias("passed")
            )
            for name, df in tables.items()
        ]
    )


def _by_column(columns: list[tuple[str, DataFrame, str]], measure: Callable[[str], list[Column]]) -> DataFrame:
    """One row of aggregates per ``table.column``. Columns of one table share one scan."""
    tables: dict[str, tuple[DataFrame, list[Column]]] = {}
    for table, df, column in columns:
        row = F.struct(F.lit(f"{table}.{column}").alias("column"), *measure(column))
        tables.setdefault(table, (df, []))[1].append(row)
    return _union([df.agg(F.array(*rows).alias("rows")).select(F.inline("rows")) for df, rows in tables.values()])


def check_positive(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Values at most zero per ``table.column``; NULL, NaN and infinity pass."""
    found = _by_column(columns, lambda column: [q.positive(column).violations.cast("long").alias("violations")])
    return found.withColumn("passed", F.col("violations") == 0)


def check_unique_key(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows, distinct values (NULL as one) and surplus rows per ``table.column``."""

    def measure(column: str) -> list[Column]:
        c = F.col(column)
        distinct = F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))
        return [F.count(F.lit(1)).alias("rows"), distinct.alias("distinct_values")]

    surplus = F.col("rows") - F.col("distinct_values")
    return _by_column(columns, measure).withColumns({"violations": surplus, "passed": surplus == 0})


def check_allowed_values(df: DataFrame, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Each distinct raw value with its row count and whether it is allowed (NULL is)."""
    c = F.col(column)
    return df.groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("rows")).select(
        column, "rows", (c.isNull() | c.isin(list(allowed))).alias("allowed")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column (empty text, 'N/A', NaN are values), all in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    )
    out = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs).select("total_rows", F.inline(rows))
    return out.select("column_name", "null_count", "total_rows", (F.col("null_count") == 0).alias("passed"))


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """References that match no row of their target, per ``table.column``.

    Every table is read once. Its rows name the keys that they define and those that they refer
    to; both are counted per value in one aggregation, so a hot value is one row per task before
    the shuffle. A value that nothing defines is an orphan of each reference that names it."""
    keys = sorted({(target, column) for *_, target, column in REFERENCES})

    def named(key: tuple[str, str], column: str, reference: int | None) -> Column:
        return F.struct(
            F.lit(keys.index(key)).alias("key"),
            F.col(column).cast("string").alias("value"),
            F.lit(reference).cast("int").alias("reference"),
        )

    mentions = []
    for table, df in tables.items():
        defined = [named(key, key[1], None) for key in keys if key[0] == table]
        referred = [named((to, key), column, i) for i, (source, column, to, key) in enumerate(REFERENCES) if source == table]
        if defined or referred:
            mentions.append(df.select(F.inline(F.array(*defined, *referred))))
    values = _union(mentions).where("value IS NOT NULL").groupBy("key", "value").agg(
        F.bool_or(F.col("reference").isNull()).alias("found"),
        *[F.count_if(F.col("reference") == i).alias(f"n{i}") for i in range(len(REFERENCES))],
    )
    rows = []
    for i, (table, column, *_) in enumerate(REFERENCES):
        n, orphan = F.col(f"n{i}"), ~F.col("found")
        rows.append(
            F.struct(
                F.lit(f"{table}.{column}").alias("reference"),
                F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("checked_rows"),
                F.coalesce(F.sum(F.when(orphan, n)), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan & (n > 0)).alias("orphan_values"),
            )
        )
    return values.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def gold_consistency(store: LayerStore) -> DataFrame:
    """One row: completed appointments in stored silver, the record totals of the three gold
    tables, and whether all four are equal."""
    s = store.settings
    done = store.read_current("silver", s.silver_table).where(F.col(s.status) == s.completed_value)
    totals = {"completed_silver": done.agg(F.count(F.lit(1)))}
    for name, table, records in (
        ("entity_records", s.entity_table, "total_records"),
        ("category_records", s.category_table, "total_records"),
        ("daily_records", s.daily_table, "daily_records"),
    ):
        totals[name] = store.read("gold", table).agg(F.coalesce(F.sum(records), F.lit(0)))
    rows = _union([df.toDF("n").withColumn("name", F.lit(name)) for name, df in totals.items()])
    one = rows.agg(*[F.max(F.when(F.col("name") == name, F.col("n"))).alias(name) for name in totals])
    return one.withColumn("consistent", F.array_min(F.array(*totals)) == F.array_max(F.array(*totals)))
