"""Invoices: monthly billing, patient balances and reconciliation with appointments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.calendar import MICROS_PER_DAY, days_between, month_start
from clinicflow.functions.money import as_money, exact_sum, rounded
from clinicflow.functions.text import lower_trim, upper_trim
from clinicflow.plans.admissions import finished_stay


def live_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices whose normalised status is not 'void'."""
    return invoices.where(~F.coalesce(lower_trim("status") == "void", F.lit(False)))


def billing_analysis(invoices: DataFrame) -> DataFrame:
    """Per month, payment method and currency: invoices, billed, credit notes and the
    amounts paid by insurers and patients (exact sums, 2 places)."""
    live = live_invoices(invoices)
    return live.groupBy(
        month_start("issued_at").alias("month"),
        lower_trim("payment_method").alias("payment_method"),
        upper_trim("currency").alias("currency"),
    ).agg(
        F.count(F.lit(1)).alias("invoices"),
        rounded(exact_sum("amount"), 2).alias("billed"),
        F.count_if(F.col("amount") < 0).alias("credit_notes"),
        rounded(F.coalesce(exact_sum("insurer_paid"), F.lit(0)), 2).alias("insurer_paid"),
        rounded(F.coalesce(exact_sum("patient_paid"), F.lit(0)), 2).alias("patient_paid"),
    )


def outstanding_balance_by_patient(invoices: DataFrame) -> DataFrame:
    """Per patient and currency: billed, paid and outstanding balance, and open invoices."""
    live = live_invoices(invoices)
    paid = F.coalesce(as_money("insurer_paid"), F.lit(0)) + F.coalesce(as_money("patient_paid"), F.lit(0))
    agg = live.groupBy("patient_id", upper_trim("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(exact_sum("amount"), F.lit(0)).alias("__billed"),
        F.sum(paid).alias("__paid"),
        F.count_if(lower_trim("status").isin("open", "partially_paid")).alias("open_invoices"),
    )
    return agg.select(
        "patient_id",
        "currency",
        "invoices",
        rounded(F.col("__billed"), 2).alias("billed"),
        rounded(F.col("__paid"), 2).alias("paid"),
        rounded(F.col("__billed") - F.col("__paid"), 2).alias("balance"),
        "open_invoices",
    )


def appointment_invoice_reconciliation(silver: DataFrame, invoices: DataFrame) -> DataFrame:
    """Completed appointments and every appointment billed by a live invoice, with the
    invoiced total and a state: no_appointment, not_completed, missing_invoice, matched
    or mismatch. Invoices are aggregated per appointment before the join, and both sides
    then hold one row per key."""
    billed = (
        live_invoices(invoices)
        .where(F.col("appointment_id").isNotNull())
        .groupBy("appointment_id")
        .agg(exact_sum("amount").alias("__invoiced"), F.count(F.lit(1)).alias("invoice_count"))
    )
    appts = silver.select("appointment_id", "status", "bill_amount", F.lit(True).alias("__in_silver"))
    joined = appts.join(billed, "appointment_id", "full_outer")
    keep = (F.col("status") == "completed") | F.col("__invoiced").isNotNull() | F.col("invoice_count").isNotNull()
    invoiced = F.round(F.col("__invoiced"), 2)
    state = (
        F.when(F.col("__in_silver").isNull(), "no_appointment")
        .when(~F.coalesce(F.col("status") == "completed", F.lit(False)), "not_completed")
        .when(F.col("__invoiced").isNull() & F.col("invoice_count").isNull(), "missing_invoice")
        .when(invoiced == F.round(as_money("bill_amount"), 2), "matched")
        .otherwise("mismatch")
    )
    return joined.where(keep).select(
        "appointment_id",
        "bill_amount",
        invoiced.cast("double").alias("invoiced"),
        F.coalesce(F.col("invoice_count"), F.lit(0)).alias("invoice_count"),
        state.alias("state"),
    )


# Age buckets of open balances, in days since issue: label, lowest day, highest day.
AGING_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90))
AGING_OLDEST = "over_90"


def invoice_aging(invoices: DataFrame) -> DataFrame:
    """Open and partially paid balances per currency and age bucket, aged from the latest
    issue date in the data (so the report is reproducible for a given snapshot)."""
    live = live_invoices(invoices)
    as_of = live.select(F.max(F.to_date("issued_at"))).scalar()
    open_rows = live.where(lower_trim("status").isin("open", "partially_paid"))
    age = F.datediff(as_of, F.to_date("issued_at"))
    bucket = None
    for label, lo, hi in AGING_BUCKETS:
        cond = age.between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = bucket.otherwise(AGING_OLDEST)
    outstanding = as_money("amount") - F.coalesce(as_money("insurer_paid"), F.lit(0)) - F.coalesce(
        as_money("patient_paid"), F.lit(0)
    )
    return open_rows.groupBy(upper_trim("currency").alias("currency"), bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("invoices"),
        rounded(F.sum(outstanding), 2).alias("outstanding"),
        F.max(age).alias("oldest_days"),
    )


def _finite(column: str) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    c = F.col(column)
    return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c)


def invoices_silver(invoices: DataFrame) -> DataFrame:
    """Every invoice with standardised labels, amount paid, balance and time to payment.

    Missing, NaN and infinite payments count as 0. A payment dated before its invoice is
    flagged and has no time to payment."""
    paid = sum((F.coalesce(as_money(_finite(c)), F.lit(0)) for c in ("insurer_paid", "patient_paid")), F.lit(0))
    invalid = F.coalesce(F.col("paid_at") < F.col("issued_at"), F.lit(False))
    return invoices.select(
        "invoice_id",
        "patient_id",
        "appointment_id",
        "admission_id",
        "issued_at",
        "paid_at",
        "amount",
        rounded(paid, 2).alias("paid"),
        rounded(as_money(_finite("amount")) - paid, 2).alias("balance"),
        upper_trim("currency").alias("currency"),
        lower_trim("payment_method").alias("payment_method"),
        lower_trim("status").alias("status"),
        (F.col("amount") < 0).alias("is_credit_note"),
        invalid.alias("invalid_payment"),
        F.when(~invalid, days_between("issued_at", "paid_at")).alias("days_to_pay"),
    )


def stay_cost_by_diagnosis(admissions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Amounts invoiced for hospital stays per diagnosis and currency, per stay and per day.

    Invoices are summed per stay before they meet the stays, so that a stay with several
    invoices counts once. Stays without a valid end count in ``per_stay`` but not ``per_day``."""
    bills = (
        live_invoices(invoices)
        .where(_finite("amount").isNotNull())
        .groupBy("admission_id", upper_trim("currency").alias("currency"))
        .agg(exact_sum("amount").alias("billed"))
    )
    micros = finished_stay(F.timestamp_diff("MICROSECOND", "admitted_at", "discharged_at"))
    stays = admissions.select("admission_id", "diagnosis_code", micros.alias("micros"))
    costs = stays.join(bills, "admission_id").groupBy("diagnosis_code", "currency").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("billed").alias("billed"),
        F.sum(F.when(F.col("micros").isNotNull(), F.col("billed"))).cast("double").alias("billed_with_days"),
        (F.sum("micros") / MICROS_PER_DAY).alias("days"),
    )
    all_stays = stays.groupBy(F.col("diagnosis_code").alias("diagnosis")).agg(F.count(F.lit(1)).alias("all_stays"))
    return costs.join(all_stays, F.col("diagnosis_code").eqNullSafe(F.col("diagnosis"))).select(
        "diagnosis_code",
        "currency",
        "all_stays",
        "stays",
        rounded(F.col("billed"), 2).alias("invoiced"),
        (F.col("billed").cast("double") / F.col("stays")).alias("per_stay"),
        F.try_divide("billed_with_days", "days").alias("per_day"),
    )
