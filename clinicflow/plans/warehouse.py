"""The refresh of the whole store: six raw tables through bronze and silver to one scorecard."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.money import exact_sum, rounded
from clinicflow.plans import appointments as appt
from clinicflow.plans.admissions import admissions_silver
from clinicflow.plans.billing import invoices_silver
from clinicflow.plans.changes import change_summary
from clinicflow.plans.doctors import doctor_dimension
from clinicflow.plans.patients import patient_dimension
from clinicflow.plans.refresh import audited, land_bronze
from clinicflow.plans.upserts import upsert
from clinicflow.run import RunContext, micros
from clinicflow.sources.layers import BATCH, LayerStore

SCORECARD_TABLE = "department_scorecard"


def warehouse_refresh(tables: Mapping[str, DataFrame], store: LayerStore, run: RunContext | None = None) -> None:
    """Land the six raw tables, clean each into silver, and publish the department scorecard.

    ``tables`` holds them by name, whatever they were read from. Silver appointments have their
    changes applied. Appointments are gated in bronze and silver as in a full refresh, and one
    audit row is appended, also on failure.
    """
    run, s = run or RunContext(), store.settings
    with audited(store, run) as counts:
        counts.bronze = land_bronze(tables[s.raw_table], store, run)
        others = [name for name in tables if name != s.raw_table]
        for name in others:
            store.write(appt.add_lineage(tables[name], s.source_label, run), "bronze", name)
        bronze = {name: store.read("bronze", name).drop(*appt.LINEAGE_COLUMNS) for name in others}

        rows = appt.silver_rows(store.read("bronze", s.bronze_table).drop(BATCH), s)
        changes = change_summary(bronze["appointment_changes"])
        counts.silver = upsert(store, run, rows, changes, replace=True, gated=True, merged_until=micros(run))
        appointments = store.read_current("silver", s.silver_table)
        store.write(patient_dimension(bronze["patients"]), "silver", "patients")
        store.write(doctor_dimension(bronze["doctors"], appointments), "silver", "doctors")
        store.write(admissions_silver(bronze["admissions"]), "silver", "admissions")
        store.write(invoices_silver(bronze["invoices"]), "silver", "invoices")
        counts.silver_done, counts.dropped = True, counts.bronze - counts.silver

        stored = {name: store.read("silver", name) for name in ("doctors", "admissions", "invoices")}
        card = department_scorecard(appointments, **stored)
        counts.gold = store.write(card, "gold", SCORECARD_TABLE)["rows"]


def department_scorecard(appointments: DataFrame, doctors: DataFrame, admissions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per department (NULL its own row, always present): active doctors, completed appointments and
    their revenue, stays, patients seen, and invoices.

    An invoice counts for the department of its appointment, or else of its stay. Every measure is
    added up by department on its own, and only those few rows are put together.
    """
    done = appointments.where("status = 'completed'")
    by = "department"
    seen = done.select(by, "patient_id").unionByName(admissions.select(by, "patient_id"))

    # Invoices that name neither collapse into one row before the joins.
    live = invoices.where("status <> 'void'").groupBy("appointment_id", "admission_id").agg(F.count(F.lit(1)).alias("invoices"))
    visits = appointments.select("appointment_id", F.struct(by).alias("visit"))
    stays = admissions.select("admission_id", F.col(by).alias("stay_department"))
    billed = live.join(visits, "appointment_id", "left").join(stays, "admission_id", "left")
    place = F.when(F.col("visit").isNotNull(), F.col(f"visit.{by}")).otherwise(F.col("stay_department"))

    measures = [
        appointments.sparkSession.createDataFrame([(None,)], f"{by} string"),
        appointments.select(by).distinct(),
        doctors.groupBy(by).agg(F.count_if("is_active").alias("active_doctors")),
        done.groupBy(by).agg(F.count(F.lit(1)).alias("completed"), exact_sum("bill_amount").alias("revenue")),
        admissions.groupBy(by).agg(F.count(F.lit(1)).alias("admissions")),
        seen.groupBy(by).agg(F.count_distinct("patient_id").alias("patients")),
        billed.groupBy(place.alias(by)).agg(F.sum("invoices").alias("invoices")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures)
    counts = ("active_doctors", "completed", "revenue", "admissions", "patients", "invoices")
    card = together.groupBy(by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return card.withColumn("revenue", rounded(F.col("revenue"), 2))
