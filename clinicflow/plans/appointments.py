"""Bronze and silver plans for the appointments feed.

Silver applies, in this order: lenient typing, the validity filter, imputation,
latest-version deduplication by key, label standardisation, and time and age features.
Invalid rows are removed before deduplication, so an older valid version of a key beats
a newer invalid one. Nothing here runs a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.parsing import lenient_double, positive_finite
from clinicflow.operators.cleaning import (
    coerce_types,
    drop_invalid,
    fill_defaults,
    latest_per_key,
    standardize_text,
    validity,
)
from clinicflow.operators.features import add_derived
from clinicflow.run import RunContext
from clinicflow.settings import APPOINTMENTS, PipelineSettings

LINEAGE_COLUMNS = ("_loaded_at", "_source", "_layer", "_batch_id")


def add_lineage(df: DataFrame, source: str, run: RunContext, layer: str = "bronze") -> DataFrame:
    """Stamp lineage columns, replacing input columns of the same names: ``_loaded_at``
    (the run's start, equal on every row), ``_source``, ``_layer`` and ``_batch_id``
    (the same instant as ``yyyyMMdd_HHmmss`` in the session time zone)."""
    loaded_at = F.lit(run.started).cast("timestamp")
    return df.withColumns(
        {
            "_loaded_at": loaded_at,
            "_source": F.lit(source),
            "_layer": F.lit(layer),
            "_batch_id": F.date_format(loaded_at, "yyyyMMdd_HHmmss"),
        }
    )


def bronze_rows(raw: DataFrame, settings: PipelineSettings = APPOINTMENTS, run: RunContext | None = None) -> DataFrame:
    """Every raw row unchanged, copies included, plus lineage columns."""
    return add_lineage(raw, settings.source_label, run or RunContext())


def typed_rows(df: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    return coerce_types(df, settings.double_cols, settings.int_cols, settings.ts_cols)


def valid_rows(typed: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    return drop_invalid(typed, settings.required_cols, settings.positive_cols)


def silver_rows(bronze: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Clean bronze rows into silver: one row per key.

    Only the columns the validity rule needs are typed before deduplication; typing the
    other columns, imputation, standardisation and features are row-local, so they run
    after the deduplication shuffle, on kept rows only and spread over its partitions.
    The result equals applying every step in the order above.
    """
    s = settings
    rule_cols = set(s.required_cols) | set(s.positive_cols)
    first = coerce_types(
        bronze,
        [c for c in s.double_cols if c in rule_cols],
        [c for c in s.int_cols if c in rule_cols],
        [c for c in s.ts_cols if c in rule_cols],
    )
    valid = valid_rows(first, s)
    latest = latest_per_key(valid, s.key, s.version_col)
    typed = coerce_types(
        latest,
        [c for c in s.double_cols if c not in rule_cols],
        [c for c in s.int_cols if c not in rule_cols],
        [c for c in s.ts_cols if c not in rule_cols],
    )
    filled = fill_defaults(typed, s.fill_values)
    standard = standardize_text(filled, s.title_cols, s.lower_cols)
    return add_derived(standard, s.event_ts, s.age)


def silver_from_raw(raw: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Silver computed straight from raw rows (lineage columns are not needed by marts)."""
    return silver_rows(raw, settings)


def completed(silver: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Silver rows with the completed status; NULL status is excluded."""
    return silver.where(F.col(settings.status) == settings.completed_value)


def rejection_reason(settings: PipelineSettings = APPOINTMENTS):
    """First validity rule a typed row breaks, or NULL for a valid row."""
    key, entity = settings.required_cols[0], settings.required_cols[1]
    expr = F.when(F.col(key).isNull(), "missing_key").when(F.col(entity).isNull(), "missing_doctor")
    for c in settings.positive_cols:
        expr = expr.when(~positive_finite(c), "bad_amount")
    return expr


def quarantine_rows(bronze: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Bronze rows silver does not keep, one output row per rejected bronze row, with the
    first reason it was rejected: missing_key, missing_doctor, bad_amount, or superseded
    (a valid row of the same key with a higher sequence exists, or it is an extra copy of
    the kept row).

    Valid rows are first counted per (key, sequence): rows sharing both are exact copies,
    so a large group of copies collapses map-side into one counted row. Each version is
    compared with its key's latest version through a per-key maximum joined back, and the
    superseded copies are emitted from the counts. No window ever holds a key's rows.
    """
    s = settings
    amount = lenient_double(F.col(s.measure))
    reason = rejection_reason(s.with_(positive_cols=("__amount",)))
    needed = list(dict.fromkeys([s.version_col, s.key, s.measure, *s.required_cols]))
    checked = bronze.select(*needed, amount.alias("__amount")).withColumn("reason", reason)
    invalid = checked.where(F.col("reason").isNotNull()).select(s.version_col, s.key, s.measure, "reason")
    versions = (
        checked.where(F.col("reason").isNull())
        .groupBy(s.key, s.version_col, s.measure)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    latest = versions.groupBy(s.key).agg(F.max(s.version_col).alias("__latest"))
    surplus = F.when(F.col(s.version_col) == F.col("__latest"), F.col("__n") - 1).otherwise(F.col("__n"))
    superseded = (
        versions.join(latest, s.key)
        .withColumn("__surplus", surplus)
        .where(F.col("__surplus") > 0)
        .select(
            s.version_col,
            s.key,
            s.measure,
            F.explode(F.sequence(F.lit(1), F.col("__surplus").cast("int"))).alias("__copy"),
        )
        .select(s.version_col, s.key, s.measure, F.lit("superseded").alias("reason"))
    )
    return invalid.unionByName(superseded)


def cleaning_funnel(bronze: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """One row: rows entering silver cleaning, removed as invalid, removed as duplicates,
    and kept. One pass: invalid rows are counted by predicate and kept rows are the
    distinct keys among valid rows, so no row-level window is needed."""
    s = settings
    typed = typed_rows(bronze, s)
    ok = F.col("__valid")
    flagged = typed.withColumn("__valid", F.coalesce(validity(s.required_cols, s.positive_cols), F.lit(False)))
    agg = flagged.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~ok).alias("invalid_rows"),
        F.count_if(ok).alias("__valid_rows"),
        F.count_distinct(F.when(ok, F.col(s.key))).alias("silver_rows"),
    )
    return agg.select(
        "bronze_rows",
        "invalid_rows",
        (F.col("__valid_rows") - F.col("silver_rows")).alias("duplicate_rows"),
        "silver_rows",
    )
