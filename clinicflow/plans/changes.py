"""Applying the appointment change feed to silver.

Changes are reduced per appointment to a summary of three "latest" values, each the
value of the change that is last by (changed_at, change_id): the last change of any
kind, the last update carrying a status, and the last update carrying a valid amount.
Taking a maximum is commutative, associative and idempotent, so the summary is the same
whatever order changes arrive in and however often one is re-delivered; no separate
deduplication is needed. The same summary drives the batch merge and the streaming
merge (:mod:`clinicflow.streaming.live`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.parsing import lenient_double, positive_finite
from clinicflow.functions.text import lower_trim, upper_trim

#: What a change can touch, with the columns that identify the appointment.
MERGED_COLUMNS = ("appointment_id", "doctor_id", "status", "bill_amount", "last_change_at")


def change_summary(changes: DataFrame) -> DataFrame:
    """Per appointment_id: ``last_change`` (op, changed_at), ``last_status`` (normalised
    status of the last update with one) and ``last_amount`` (parsed amount of the last
    update with a finite positive one), each a struct with its ordering key."""
    order = F.struct(F.col("changed_at").alias("at"), F.col("change_id").alias("id"))
    op = upper_trim("op")
    is_update = op == "U"
    status = lower_trim("new_status")
    amount = lenient_double(F.col("new_bill_amount"))

    def last(value, when=None):
        ordered = order if when is None else F.when(when, order)
        return F.max_by(F.struct(ordered.alias("o"), value.alias("v")), ordered)

    return changes.groupBy("appointment_id").agg(
        last(F.struct(op.alias("op"), F.col("changed_at").alias("changed_at"))).alias("last_change"),
        last(status, is_update & status.isNotNull()).alias("last_status"),
        last(amount, is_update & positive_finite(amount)).alias("last_amount"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine several summaries of the same keys (e.g. one per micro-batch) into one."""
    def latest(col):
        return F.max_by(F.col(col), F.col(f"{col}.o"))

    return summaries.groupBy("appointment_id").agg(
        latest("last_change").alias("last_change"),
        latest("last_status").alias("last_status"),
        latest("last_amount").alias("last_amount"),
    )


def apply_changes(silver: DataFrame, summary: DataFrame) -> DataFrame:
    """Silver rows with their changes applied: deleted appointments removed, status and
    amount updated, and the time of the last change in ``last_change_at``. Other columns stay.
    Changes for unknown appointments are ignored, and applying the same ones again changes
    nothing. Both sides hold one row per key, so the join has no hot keys."""
    if "last_change_at" not in silver.columns:
        silver = silver.withColumn("last_change_at", F.lit(None))
    joined = silver.join(summary, "appointment_id", "left")
    deleted = F.coalesce(F.col("last_change.v.op") == "D", F.lit(False))
    changed = {
        "status": F.coalesce("last_status.v", "status"),
        "bill_amount": F.coalesce("last_amount.v", "bill_amount"),
        "last_change_at": F.coalesce("last_change.v.changed_at", "last_change_at"),
    }
    return joined.where(~deleted).withColumns(changed).select(silver.columns)
