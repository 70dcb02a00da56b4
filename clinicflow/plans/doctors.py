"""Doctor register joined to appointment activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.money import exact_mean, exact_sum, ratio, rounded
from clinicflow.functions.text import title_words
from clinicflow.storage import ensure_checkpoint_dir


def doctor_dimension(doctors: DataFrame, silver: DataFrame) -> DataFrame:
    """Every register row with standardised department and city and its number of silver
    appointments (0 when none). Appointments are counted per doctor before the join, so
    a doctor with a large share of appointments adds one row, not a hot join key."""
    counts = silver.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("appointments"))
    joined = doctors.join(counts, "doctor_id", "left")
    return joined.select(
        "doctor_id",
        "doctor_code",
        "full_name",
        title_words("department").alias("department"),
        "specialty",
        title_words("city").alias("city"),
        "hired_on",
        "is_active",
        F.coalesce(F.col("appointments"), F.lit(0)).alias("appointments"),
    )


def doctor_performance(silver: DataFrame, doctors: DataFrame) -> DataFrame:
    """Per doctor seen in silver: outcomes, completion rate, completed revenue and mean
    rating, with the register name."""
    done = F.col("status") == "completed"
    agg = silver.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "no_show").alias("no_show"),
        exact_sum(F.when(done, F.col("bill_amount"))).alias("__revenue"),
        exact_mean(F.when(done, F.col("rating")), 2).alias("avg_rating"),
    )
    names = doctors.select("doctor_id", "full_name")
    joined = agg.join(names, "doctor_id", "left")
    return joined.select(
        "doctor_id",
        "full_name",
        "appointments",
        "completed",
        "cancelled",
        "no_show",
        ratio(F.col("completed"), F.col("appointments"), 4).alias("completion_rate"),
        F.coalesce(rounded(F.col("__revenue"), 2), F.lit(0.0)).alias("revenue"),
        "avg_rating",
    )


def doctor_utilisation(completed: DataFrame, doctors: DataFrame) -> DataFrame:
    """Completed appointments per working day of every active doctor in the register.

    Working days are the weekdays on which anyone has a completed appointment. ``load`` is the
    doctor's share of what the average active doctor completes: 1 is average, 0 is idle.
    Appointments are counted per doctor and day first, so a busy doctor adds a row a day. The
    counts are kept in the checkpoint folder, as three figures are taken from them."""
    ensure_checkpoint_dir(completed.sparkSession)
    per_day = (
        completed.where(F.weekday("event_date") < 5)
        .groupBy("doctor_id", "event_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    per_doctor = per_day.groupBy("doctor_id").agg(
        F.sum("n").alias("completed"), F.count(F.lit(1)).alias("days_worked"), F.max("n").alias("busiest_day")
    )
    active = doctors.where("is_active").select("doctor_id", "full_name").join(per_doctor, "doctor_id", "left")
    active = active.fillna(0, ["completed", "days_worked", "busiest_day"])
    average = active.agg(F.avg("completed")).scalar()
    return active.withColumn("working_days", per_day.agg(F.count_distinct("event_date")).scalar()).select(
        "doctor_id",
        "full_name",
        "completed",
        "days_worked",
        "busiest_day",
        F.coalesce("working_days", F.lit(0)).alias("working_days"),
        F.try_divide("completed", "working_days").alias("per_working_day"),
        F.try_divide(F.col("completed"), average).alias("load"),
    )
