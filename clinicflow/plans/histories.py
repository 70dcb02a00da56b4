"""Appointments and patients over time: revenue as it stood at month end, and one history
per patient across appointments, stays and invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.calendar import days_between, month_start
from clinicflow.functions.money import SUM_TYPE, as_money, rounded
from clinicflow.functions.text import lower_trim, title_words
from clinicflow.plans.appointments import typed_rows, valid_rows
from clinicflow.plans.billing import live_invoices


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Completed appointments and revenue per visit month, at its close and now.

    The close sees only records received before the next month began. For every appointment
    and month that any of its versions falls in, the newest version is taken twice: among the
    records at the close, and among all. Both are maxima that tasks combine before the
    shuffle, so an appointment with very many versions is no burden."""
    rows = valid_rows(typed_rows(raw)).select(
        "appointment_id",
        "_ingest_seq",
        "received_at",
        F.struct(
            month_start("visit_date").alias("month"),
            (lower_trim("status") == "completed").alias("completed"),
            as_money("bill_amount", SUM_TYPE).alias("amount"),
        ).alias("version"),
    )
    months = rows.where("version.month IS NOT NULL").select("appointment_id", "version.month").distinct()
    in_time = F.col("received_at") < F.add_months("month", 1).cast("timestamp_ntz")
    newest = rows.join(months, "appointment_id").groupBy("appointment_id", "month").agg(
        F.max_by("version", "_ingest_seq").alias("now"),
        F.max_by("version", F.when(in_time, F.col("_ingest_seq"))).alias("close"),
    )

    def counts(state: str) -> Column:
        return F.coalesce(F.col(f"{state}.completed") & (F.col(f"{state}.month") == F.col("month")), F.lit(False))

    def revenue(state: str) -> Column:
        return F.coalesce(F.sum(F.when(counts(state), F.col(f"{state}.amount"))), F.lit(0))

    return (
        newest.where(counts("now") | counts("close"))
        .groupBy("month")
        .agg(
            F.count_if(counts("close")).alias("records_at_close"),
            F.count_if(counts("now")).alias("records_now"),
            rounded(revenue("close"), 2).alias("revenue_at_close"),
            rounded(revenue("now"), 2).alias("revenue_now"),
            rounded(F.round(revenue("now"), 2) - F.round(revenue("close"), 2), 2).alias("restated"),
        )
    )


def patient_timeline(silver: DataFrame, admissions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Appointments, admissions, discharges and invoices of each patient in order.

    Discharges before their admission, undated appointments and void invoices are left out.
    Events are ordered within each patient's day; what earlier days add comes from one row
    per patient and day. A patient id that stands for many people is thereby split by day."""

    def events(rows: DataFrame, event: str, at: str, source: str, department: Column, amount: Column) -> DataFrame:
        return rows.where(F.col("patient_id").isNotNull() & F.col(at).isNotNull()).select(
            "patient_id",
            F.col(at).cast("timestamp_ntz").alias("event_at"),
            F.lit(event).alias("event"),
            F.col(source).cast("string").alias("source_id"),
            department.cast("string").alias("department"),
            amount.cast("double").alias("amount"),
        )

    none, ward = F.lit(None), title_words("department")
    ended = admissions.where("discharged_at >= admitted_at")
    found = (
        events(silver, "appointment", "visit_date", "appointment_id", F.col("department"), F.col("bill_amount"))
        .unionByName(events(admissions, "admission", "admitted_at", "admission_id", ward, none))
        .unionByName(events(ended, "discharge", "discharged_at", "admission_id", ward, none))
        .unionByName(events(live_invoices(invoices), "invoice", "issued_at", "invoice_id", none, F.col("amount")))
        .withColumn("day", F.to_date("event_at"))
    )
    earlier = Window.partitionBy("patient_id").orderBy("day")
    days = found.groupBy("patient_id", "day").agg(F.count(F.lit(1)).alias("n"), F.max("event_at").alias("last")).select(
        "patient_id", "day", (F.sum("n").over(earlier) - F.col("n")).alias("before"), F.lag("last").over(earlier).alias("day_before")
    )
    in_day = Window.partitionBy("patient_id", "day").orderBy("event_at", "event", "source_id")
    placed = found.withColumns({"place": F.row_number().over(in_day), "previous": F.lag("event_at").over(in_day)})
    return placed.join(days, ["patient_id", "day"]).select(
        "patient_id",
        (F.col("before") + F.col("place")).alias("position"),
        "event_at",
        "event",
        "source_id",
        days_between(F.coalesce("previous", "day_before"), "event_at").alias("gap_days"),
        "department",
        "amount",
    )
