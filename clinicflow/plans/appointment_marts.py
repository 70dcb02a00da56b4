"""Marts and reports over appointments: per patient, doctor, department, month and day.

Every mart aggregates first, so a hot key (one doctor or department holding a large share
of rows) is reduced map-side before any shuffle; windows only ever run over aggregated
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.calendar import month_start
from clinicflow.functions.money import as_money, exact_mean, exact_sum, ratio, rounded, rounded_sum
from clinicflow.functions.text import lower_trim, title_words
from clinicflow.operators.features import add_age_band, add_time_features
from clinicflow.operators.trends import add_trend
from clinicflow.plans.gold import daily_totals

# Department columns of the city matrix: output column name and standardised department.
MATRIX_DEPARTMENTS = (
    ("cardiology", "Cardiology"),
    ("ent", "Ent"),
    ("ob_gyn", "Ob-gyn"),
    ("general_medicine", "General Medicine"),
    ("neurology", "Neurology"),
    ("orthopedics", "Orthopedics"),
    ("pediatrics", "Pediatrics"),
    ("oncology", "Oncology"),
    ("dermatology", "Dermatology"),
    ("emergency", "Emergency"),
)


def _status_is(value: str):
    return F.col("status") == value


def patient_visit_summary(silver: DataFrame) -> DataFrame:
    """Per patient: visits, completed visits, first and last visit, billed total over
    completed visits (0.0 when none) and distinct doctors seen."""
    done = _status_is("completed")
    return (
        silver.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(done).alias("completed"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.coalesce(rounded(exact_sum(F.when(done, F.col("bill_amount"))), 2), F.lit(0.0)).alias("total_billed"),
            F.count_distinct("doctor_id").alias("doctors"),
        )
    )


def patient_demographics(completed: DataFrame) -> DataFrame:
    """Completed appointments, distinct patients and mean bill by age group and gender."""
    return completed.groupBy("age_group", lower_trim("gender").alias("gender")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_distinct("patient_id").alias("patients"),
        exact_mean("bill_amount", 2).alias("avg_bill"),
    )


def city_department_matrix(completed: DataFrame) -> DataFrame:
    """One row per city, one count column per known department, plus other and total.

    Written as conditional counts rather than ``pivot`` so the column set is fixed and no
    extra job is needed to discover pivot values."""
    dept = F.col("department")
    known = [name for _, name in MATRIX_DEPARTMENTS]
    counts = [F.count_if(dept == name).alias(col) for col, name in MATRIX_DEPARTMENTS]
    other = F.count_if(dept.isNull() | ~dept.isin(known)).alias("other")
    return completed.groupBy("city").agg(*counts, other, F.count(F.lit(1)).alias("total"))


def doctor_rating_trend(completed: DataFrame) -> DataFrame:
    """Monthly mean rating per doctor and the change from the doctor's previous observed
    month. The window runs over (doctor, month) aggregates only."""
    monthly = (
        completed.where(F.col("event_date").isNotNull())
        .groupBy("doctor_id", month_start("event_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("records"), exact_mean("rating", 2).alias("avg_rating"))
    )
    w = Window.partitionBy("doctor_id").orderBy("month")
    out = monthly.withColumn("prev_rating", F.lag("avg_rating").over(w))
    change = F.round(as_money("avg_rating") - as_money("prev_rating"), 2).cast("double")
    return out.withColumn("change", change).select(
        "doctor_id", "month", "records", "avg_rating", "prev_rating", "change"
    )


def patient_cohort_retention(completed: DataFrame) -> DataFrame:
    """Of patients first seen in a month, how many have an appointment k months later."""
    active = (
        completed.where(F.col("patient_id").isNotNull() & F.col("event_date").isNotNull())
        .select("patient_id", month_start("event_date").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
    per_offset = with_cohort.groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    out = per_offset.withColumn("cohort_size", size)
    return out.select(
        "cohort",
        "month_offset",
        "cohort_size",
        "active",
        ratio(F.col("active"), F.col("cohort_size"), 4).alias("retention"),
    )


def doctor_daily_workload(silver: DataFrame) -> DataFrame:
    """Per doctor and day: appointments, completed, mean and longest wait. The partial
    aggregation collapses the hot doctor map-side before the shuffle."""
    return silver.groupBy("doctor_id", "event_date").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(_status_is("completed")).alias("completed"),
        exact_mean("wait_time_mins", 2).alias("avg_wait_mins"),
        F.max("wait_time_mins").alias("max_wait_mins"),
    )


def no_show_rate_by_department(silver: DataFrame) -> DataFrame:
    """Monthly no-show and cancellation rates per department."""
    agg = silver.groupBy("department", month_start("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(_status_is("no_show")).alias("no_shows"),
        F.count_if(_status_is("cancelled")).alias("cancellations"),
    )
    return agg.withColumns(
        {
            "no_show_rate": ratio(F.col("no_shows"), F.col("appointments"), 4),
            "cancel_rate": ratio(F.col("cancellations"), F.col("appointments"), 4),
        }
    )


def wait_time_by_department(silver: DataFrame) -> DataFrame:
    """Exact wait statistics per department, departments without values included.

    The exact median keeps one counter per distinct wait value (not per row) and merges
    partial counters, so a department holding most rows does not load one task."""
    w = F.col("wait_time_mins")
    return silver.groupBy("department").agg(
        F.count(w).alias("waits"),
        F.min(w).alias("min_wait"),
        F.max(w).alias("max_wait"),
        exact_mean(w, 2).alias("avg_wait"),
        F.percentile(w, F.lit(0.5)).cast("double").alias("median_wait"),
    )


def wait_time_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of waits per department (values that occur in the
    group, rank error about 1/accuracy)."""
    w = F.col("wait_time_mins")
    q = F.percentile_approx(w, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    agg = silver.where(w.isNotNull()).groupBy("department").agg(F.count(w).alias("waits"), q.alias("q"))
    return agg.select(
        "department",
        "waits",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def top_doctors_per_department(completed: DataFrame, top: int = 3) -> DataFrame:
    """The highest-earning doctors per department by rounded revenue, ties kept."""
    per = completed.groupBy("department", "doctor_id").agg(
        F.count(F.lit(1)).alias("records"), rounded_sum("bill_amount", 2).alias("revenue")
    )
    w = Window.partitionBy("department").orderBy(F.col("revenue").desc())
    return per.withColumn("dept_rank", F.rank().over(w)).where(F.col("dept_rank") <= top)


def late_arrivals_report(typed: DataFrame) -> DataFrame:
    """Per visit month: rows, rows arriving over 24 hours after the visit, their share,
    the longest delay in days and rows received before the visit."""
    visit = F.col("visit_date").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", visit, F.col("received_at").cast("timestamp_ntz"))
    rows = typed.where(F.col("visit_date").isNotNull()).select(month_start("visit_date").alias("month"), delay.alias("d"))
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("d") > 86_400_000_000).alias("late_rows"),
        (F.max("d").cast("double") / 86_400_000_000).alias("max_delay_days"),
        F.count_if(F.col("d") < 0).alias("early_rows"),
    )
    return agg.select(
        "month", "rows", "late_rows", ratio(F.col("late_rows"), F.col("rows"), 4).alias("late_share"),
        "max_delay_days", "early_rows",
    )


def monthly_department_revenue(completed: DataFrame) -> DataFrame:
    return completed.groupBy("department", month_start("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        rounded_sum("bill_amount", 2).alias("revenue"),
        exact_mean("bill_amount", 2).alias("avg_amount"),
    )


def revenue_rollup(completed: DataFrame) -> DataFrame:
    """Revenue by department and treatment with department subtotals and a grand total.

    Detail groups are aggregated first with exact sums; subtotals and the total add up those
    few rows. Without appointments the total row alone remains, with zeros."""
    detail = completed.groupBy("department", title_words("treatment").alias("treatment")).agg(
        F.count(F.lit(1)).alias("records"), exact_sum("bill_amount").alias("revenue_exact")
    )
    rows = (F.sum("records").alias("records"), F.sum("revenue_exact").alias("revenue_exact"))
    none = F.lit(None).cast("string")
    levels = (
        ("detail", detail),
        ("department", detail.groupBy("department").agg(*rows).withColumn("treatment", none)),
        ("total", detail.agg(*rows).withColumns({"department": none, "treatment": none})),
    )
    frames = [
        df.select(
            F.lit(level).alias("level"),
            "department",
            "treatment",
            F.coalesce("records", F.lit(0)).alias("records"),
            rounded(F.coalesce("revenue_exact", F.lit(0)), 2).alias("revenue"),
        )
        for level, df in levels
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def treatment_trends(completed: DataFrame) -> DataFrame:
    """Daily trend per standardised treatment (running total, previous observed day's
    revenue and Up/Down/Same), each treatment ordered by date with NULL first."""
    base = completed.withColumn("treatment", title_words("treatment"))
    daily = daily_totals(base, within=("treatment",))
    out = add_trend(daily, "event_date", "daily_revenue", within=("treatment",))
    return out.select("treatment", "event_date", "daily_records", "daily_revenue", "running_total", "prev", "trend")


def approx_total_patients(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct patients overall and per department, with exact record counts.

    Each department has a HyperLogLog sketch of 2 ** ``precision`` registers (an error of
    about 1%); the overall count merges the sketches. Its row is there without appointments too."""
    parts = silver.groupBy("department").agg(
        F.hll_sketch_agg("patient_id", precision).alias("sketch"), F.count(F.lit(1)).alias("records")
    )
    total = parts.agg(F.hll_union_agg("sketch").alias("sketch"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    every = parts.withColumn("scope", F.lit("department")).unionByName(
        total.withColumns({"scope": F.lit("all"), "department": F.lit(None).cast("string")})
    )
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    return every.select("scope", "department", estimate.alias("approx_patients"), "records")


def visit_load_profile(silver: DataFrame, missing: str = "Unknown") -> DataFrame:
    """Appointments, no-shows and mean wait per department, weekend, part of day and age group.

    Unlike silver, visits without a time and patients without an age are labelled ``missing``."""
    labelled = add_age_band(add_time_features(silver, "visit_date", missing), "age", missing=missing)
    return labelled.groupBy("department", "is_weekend", "time_of_day", "age_group").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(_status_is("completed")).alias("completed"),
        F.count_if(_status_is("no_show")).alias("no_shows"),
        exact_mean("wait_time_mins", 2).alias("avg_wait_mins"),
    )


def duplicate_versions_report(raw: DataFrame) -> DataFrame:
    """Keys delivered more than once: rows, distinct versions, exact copies, first and
    last sequence, and whether the normalised status changed between versions."""
    status = lower_trim("status")
    agg = raw.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_ingest_seq").alias("versions"),
        F.min("_ingest_seq").alias("first_seq"),
        F.max("_ingest_seq").alias("last_seq"),
        # A second distinct count would make copies of every row.
        F.coalesce(F.min(status) < F.max(status), F.lit(False)).alias("status_changed"),
    )
    return agg.where(F.col("rows") > 1).select(
        "appointment_id", "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_copies"),
        "first_seq", "last_seq", "status_changed",
    )


def distinct_key_count(raw: DataFrame, key: str = "appointment_id") -> DataFrame:
    k = F.col(key)
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count_distinct(k) + F.coalesce(F.max(F.when(k.isNull(), 1).otherwise(0)), F.lit(0))).alias("distinct_keys"),
    )
    return agg.select("total_rows", "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_rows"))


def total_patients(patients: DataFrame, silver: DataFrame) -> DataFrame:
    """Registered patients, patients seen in any appointment, and with a completed one."""
    registered = patients.select(F.count_distinct("patient_id")).scalar()
    seen = silver.agg(
        F.count_distinct("patient_id").alias("patients_seen"),
        F.count_distinct(F.when(_status_is("completed"), F.col("patient_id"))).alias("patients_completed"),
    )
    return seen.select(registered.alias("registered_patients"), "patients_seen", "patients_completed")



def doctor_patient_continuity(completed: DataFrame) -> DataFrame:
    """Per patient: completed visits, the doctor seen most often (smallest id on a tie),
    visits with that doctor, and their share of all completed visits (4 places). Two
    aggregations, no window, so a patient with a very long history collapses map-side."""
    per_pair = (
        completed.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "doctor_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max_by(F.struct("n", "doctor_id"), F.struct(F.col("n"), -F.col("doctor_id")))
    per_patient = per_pair.groupBy("patient_id").agg(
        F.sum("n").cast("long").alias("visits"), F.count(F.lit(1)).alias("doctors"), best.alias("best")
    )
    return per_patient.select(
        "patient_id",
        "visits",
        "doctors",
        F.col("best.doctor_id").alias("main_doctor_id"),
        F.col("best.n").alias("main_doctor_visits"),
        ratio(F.col("best.n"), F.col("visits"), 4).alias("continuity"),
    )
