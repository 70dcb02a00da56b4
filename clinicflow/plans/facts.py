"""Appointment fact table: silver appointments with doctor, patient and person attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.joins import lookup

DOCTOR_SALT_BUCKETS = 16


def appointment_fact(silver: DataFrame, doctors: DataFrame, patient_dim: DataFrame, linkage: DataFrame) -> DataFrame:
    """One row per silver appointment. Doctor names are joined with salting because one
    doctor may hold a large share of appointments; patient attributes and person ids
    come from one row per patient."""
    names = doctors.select("doctor_id", F.col("full_name").alias("doctor_name"))
    with_doctor = lookup(silver, names, "doctor_id", salt_by=("appointment_id",), salt_buckets=DOCTOR_SALT_BUCKETS)
    patients = patient_dim.select(
        "patient_id", F.col("city").alias("patient_city"), "insurance_plan"
    ).join(linkage.select("patient_id", "person_id"), "patient_id", "full_outer")
    joined = lookup(with_doctor, patients, "patient_id")
    return joined.select(
        "appointment_id",
        "doctor_id",
        "doctor_name",
        "patient_id",
        "person_id",
        "patient_city",
        "insurance_plan",
        "department",
        "status",
        "bill_amount",
        "event_date",
    )
