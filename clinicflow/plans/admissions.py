"""Hospital stays: cleaned admissions, stay lengths, daily census, readmissions and
department and diagnosis summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.calendar import MICROS_PER_DAY, days_between, month_start
from clinicflow.functions.text import lower_trim, title_words

READMISSION_WINDOW_HOURS = 720
CENSUS_THROUGH = dt.date(2024, 12, 31)


def finished_stay(value: Column) -> Column:
    """``value`` for a stay that ended no earlier than it began, else NULL."""
    return F.when(F.col("discharged_at") >= F.col("admitted_at"), value)


def admissions_silver(admissions: DataFrame) -> DataFrame:
    """Standardised labels, open and impossible-stay flags, and stay length in days
    (NULL while open or when discharge precedes admission)."""
    adm, dis = F.col("admitted_at"), F.col("discharged_at")
    invalid = F.coalesce(dis < adm, F.lit(False))
    return admissions.select(
        "admission_id",
        "patient_id",
        "doctor_id",
        title_words("department").alias("department"),
        "ward",
        lower_trim("admission_type").alias("admission_type"),
        "admitted_at",
        "discharged_at",
        dis.isNull().alias("is_open"),
        invalid.alias("invalid_stay"),
        finished_stay(days_between(adm, dis)).alias("stay_days"),
    )


def length_of_stay_by_department(clean: DataFrame) -> DataFrame:
    """Per department: admissions, open and impossible stays, mean stay (exact over
    microseconds, 2 places) and longest stay."""
    stay_us = F.when(F.col("stay_days").isNotNull(), F.timestamp_diff("MICROSECOND", "admitted_at", "discharged_at"))
    agg = clean.groupBy("department").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if("is_open").alias("open_stays"),
        F.count_if("invalid_stay").alias("invalid_stays"),
        F.sum(stay_us.cast("decimal(38,0)")).alias("__us"),
        F.count(stay_us).alias("__n"),
        F.max("stay_days").alias("max_stay_days"),
    )
    # Mean days to 2 places, half up, in exact integer arithmetic (stays are never
    # negative): (200 * us + n * D) div (2 * n * D) hundredths of a day, D = micros per day.
    hundredths = F.expr(
        f"(__us * 200 + CAST(__n AS DECIMAL(38,0)) * {MICROS_PER_DAY}) div (CAST(__n AS DECIMAL(38,0)) * {2 * MICROS_PER_DAY})"
    )
    avg = F.when(F.col("__n") > 0, hundredths.cast("double") / 100)
    return agg.select("department", "admissions", "open_stays", "invalid_stays", avg.alias("avg_stay_days"), "max_stay_days")


def daily_bed_census(admissions: DataFrame, through: dt.date = CENSUS_THROUGH) -> DataFrame:
    """Per calendar day from the first admission through ``through``: admissions and
    discharges that day and patients in hospital at the end of the day.

    Admissions and discharges are counted per day first; the census is then a running
    difference over the day calendar, which is bounded by the covered dates rather
    than the number of stays."""
    valid = admissions.where(~F.coalesce(F.col("discharged_at") < F.col("admitted_at"), F.lit(False)))
    events = valid.select(F.to_date("admitted_at").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d")).unionByName(
        valid.where(F.col("discharged_at").isNotNull()).select(
            F.to_date("discharged_at").alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d")
        )
    )
    per_day = events.groupBy("day").agg(F.sum("a").cast("long").alias("admitted"), F.sum("d").cast("long").alias("discharged"))
    calendar = valid.agg(F.min(F.to_date("admitted_at")).alias("first")).where(F.col("first") <= F.lit(through)).select(
        F.explode(F.sequence(F.col("first"), F.lit(through))).alias("day")
    )
    joined = calendar.join(per_day, "day", "left").fillna(0, ["admitted", "discharged"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Discharges are counted only when they fall inside the calendar, which starts at the
    # first admission, so every counted discharge has its admission counted too.
    return joined.select(
        "day",
        "admitted",
        "discharged",
        (F.sum("admitted").over(w) - F.sum("discharged").over(w)).cast("long").alias("in_hospital"),
    )


def readmissions_30d(admissions: DataFrame, window_hours: int = READMISSION_WINDOW_HOURS) -> DataFrame:
    """For each completed stay, the patient's next admission within the window.

    Admissions and discharges are merged into one time-ordered stream; the next admission
    after a discharge is the nearest admission ahead of it, found by a running
    ``last(..., ignorenulls)`` over the reversed stream. The stream is cut into buckets of
    one window length per patient: a discharge in bucket b can only be followed, within
    the window, by an admission in bucket b or b + 1, so each admission is placed in its
    own bucket and the one before it. Work per window partition is then bounded by two
    buckets of one patient's history, however many stays that patient has, and no stay
    is ever paired with every other stay of the patient.
    """
    width = window_hours * 3600 * 1_000_000
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")

    def bucket_of(ts):
        # Wall-clock microseconds since 1970, so buckets do not move with the session zone.
        return F.floor(F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz")) / width).cast("long")

    adm = admissions.select(
        "patient_id",
        F.col("admitted_at").alias("t"),
        F.lit(0).alias("kind"),
        F.col("admission_id").alias("aid"),
        F.explode(F.array(bucket_of(F.col("admitted_at")), bucket_of(F.col("admitted_at")) - 1)).alias("bucket"),
    )
    index = admissions.where(F.col("discharged_at").isNotNull() & (F.col("discharged_at") >= F.col("admitted_at")))
    q = index.select(
        "patient_id",
        F.col("discharged_at").alias("t"),
        F.lit(1).alias("kind"),
        F.col("admission_id").alias("aid"),
        bucket_of(F.col("discharged_at")).alias("bucket"),
    )
    stream = adm.unionByName(q)
    # Reverse of ascending (t, kind, aid): an admission at the discharge instant sorts
    # before the discharge ascending, so it is not 'after' it.
    w = (
        Window.partitionBy("patient_id", "bucket")
        .orderBy(F.col("t").desc(), F.col("kind").desc(), F.col("aid").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nxt = F.last(F.when(F.col("kind") == 0, F.struct(F.col("t").alias("t"), F.col("aid").alias("aid"))), ignorenulls=True).over(w)
    found = stream.withColumn("nxt", nxt).where(F.col("kind") == 1)
    within = F.col("nxt").isNotNull() & (
        F.col("nxt.t") <= F.col("t") + F.expr(f"INTERVAL {window_hours} HOURS")
    )
    return found.select(
        F.col("aid").alias("admission_id"),
        "patient_id",
        within.alias("readmitted"),
        F.when(within, F.col("nxt.aid")).alias("next_admission_id"),
        F.when(within, days_between(F.col("t"), F.col("nxt.t"))).alias("gap_days"),
    )


def department_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions, distinct patients and still-open stays per department, admission type
    and month."""
    return admissions.groupBy(
        title_words("department").alias("department"),
        lower_trim("admission_type").alias("admission_type"),
        month_start("admitted_at").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if(F.col("discharged_at").isNull()).alias("still_open"),
    )


def diagnosis_top_k(admissions: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent diagnosis codes per department (ties by code)."""
    per = (
        admissions.where(F.col("diagnosis_code").isNotNull())
        .groupBy(title_words("department").alias("department"), "diagnosis_code")
        .agg(F.count(F.lit(1)).alias("admissions"))
    )
    w = Window.partitionBy("department").orderBy(F.col("admissions").desc(), F.col("diagnosis_code").asc())
    return (
        per.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("department", "position", "diagnosis_code", "admissions")
    )


def ward_occupancy(admissions: DataFrame) -> DataFrame:
    """Per ward and calendar day, from the ward's first admission through the latest admission
    or discharge anywhere: admissions, discharges and patients in the ward at the end of the day. Each ward gets
    its own calendar (no ward-by-day cross product), and the running difference runs per
    ward over days only."""
    valid = admissions.where(~F.coalesce(F.col("discharged_at") < F.col("admitted_at"), F.lit(False)))
    events = valid.select("ward", F.to_date("admitted_at").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d")).unionByName(
        valid.where(F.col("discharged_at").isNotNull()).select(
            "ward", F.to_date("discharged_at").alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d")
        )
    )
    per_day = events.groupBy("ward", "day").agg(
        F.sum("a").cast("long").alias("admitted"), F.sum("d").cast("long").alias("discharged")
    )
    wards = valid.groupBy("ward").agg(
        F.min(F.to_date("admitted_at")).alias("first"), F.max(F.to_date(F.greatest("admitted_at", "discharged_at"))).alias("latest")
    )
    calendar = wards.withColumn("last", F.max("latest").over(Window.partitionBy())).select(
        "ward", F.explode(F.sequence("first", "last")).alias("day")
    )
    joined = calendar.join(per_day, ["ward", "day"], "left").fillna(0, ["admitted", "discharged"])
    w = Window.partitionBy("ward").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "ward",
        "day",
        "admitted",
        "discharged",
        (F.sum("admitted").over(w) - F.sum("discharged").over(w)).cast("long").alias("occupied"),
    )
