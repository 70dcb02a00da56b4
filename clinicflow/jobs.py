"""Runnable jobs.

Each job takes a SparkSession and the folder holding the hospital tables (one
``<name>.parquet`` per table) and returns its result as a DataFrame. Jobs that only
read return lazy DataFrames. Jobs that write put their tables in a fresh folder below
the session's shared storage root (see :mod:`clinicflow.storage`) and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.parsing import lenient_double
from clinicflow.operators import quality as q
from clinicflow.operators.cleaning import coerce_types, fill_defaults, latest_per_key, standardize_text
from clinicflow.operators.features import add_age_band, add_time_features
from clinicflow.plans import admissions as adm
from clinicflow.plans import appointment_marts as marts
from clinicflow.plans import appointments as appt
from clinicflow.plans import billing, checks, doctors, facts, gold, histories, load_drift, nightly, patient_flow, patients, refresh, strict_typing, warehouse
from clinicflow.plans.upserts import upsert
from clinicflow.run import RunContext, version_tag
from clinicflow.settings import APPOINTMENTS
from clinicflow.sources.layers import BATCH, LayerStore
from clinicflow.sources.tables import HOSPITAL_TABLES, ensure_namespace, raw_tables, read_parquet_table, register_table
from clinicflow.storage import exists, fresh_location

S = APPOINTMENTS
#: Session setting that names the folder of a lasting layer store.
STORE_SETTING = "clinicflow.store"
#: Catalog namespace in which raw tables are registered.
RAW_NAMESPACE = "hospital_raw"
#: Session setting that makes a full refresh refuse text that typing would lose.
STRICT_SETTING = "clinicflow.strict"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One hospital table from the tables folder."""
    return read_parquet_table(spark, tables_dir, name)


def raw_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw appointments feed."""
    return table(spark, tables_dir, S.raw_table)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver appointments: as published in the lasting store that the session names, if it
    holds any, else computed from the raw feed."""
    if lasting := spark.conf.get(STORE_SETTING, None):
        store = LayerStore(spark, lasting.rstrip("/"))
        if store.current_version_location("silver", S.silver_table):
            return store.read_current("silver", S.silver_table)
    return appt.silver_from_raw(raw_appointments(spark, tables_dir))


def completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed silver appointments."""
    return appt.completed(silver(spark, tables_dir))


def new_store(spark: SparkSession, purpose: str) -> LayerStore:
    """The lasting layer store that the session names, or one in a fresh folder."""
    if lasting := spark.conf.get(STORE_SETTING, None):
        return LayerStore(spark, lasting.rstrip("/"))
    return LayerStore(spark, fresh_location(spark, purpose))


# Cleaning steps, each shown on its own over the raw feed.

def coerce_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with amounts, ratings, ages, waits and visit times typed leniently."""
    typed = appt.typed_rows(raw_appointments(spark, tables_dir))
    return typed.select("_ingest_seq", "appointment_id", "bill_amount", "rating", "age", "wait_time_mins", "visit_date")


def drop_invalid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that have a key, a doctor and a finite positive amount."""
    raw = raw_appointments(spark, tables_dir)
    typed = coerce_types(raw, double_cols=("bill_amount",))
    return appt.valid_rows(typed).select("_ingest_seq", "appointment_id", "doctor_id", "bill_amount")


def fill_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with missing or NaN ratings set to 4.0 and tips to 0.0."""
    typed = coerce_types(raw_appointments(spark, tables_dir), double_cols=("rating",))
    return fill_defaults(typed, S.fill_values).select("_ingest_seq", "rating", "tip_amount")


def dedup_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each appointment, all raw columns."""
    return latest_per_key(raw_appointments(spark, tables_dir), S.key, S.version_col)


def standardize_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw labels trimmed; department and city title-cased, status and gender lower-cased."""
    std = standardize_text(raw_appointments(spark, tables_dir), S.title_cols, S.lower_cols)
    return std.select("_ingest_seq", "department", "city", "status", "gender")


def time_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, month, date, weekend flag and part of day of each visit."""
    typed = coerce_types(raw_appointments(spark, tables_dir), ts_cols=S.ts_cols)
    return add_time_features(typed, S.event_ts).select(
        "_ingest_seq", "event_hour", "event_month", "event_date", "is_weekend", "time_of_day"
    )


def age_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed age and its Child / Adult / Senior band per raw row."""
    typed = coerce_types(raw_appointments(spark, tables_dir), int_cols=(S.age,))
    return add_age_band(typed, S.age).select("_ingest_seq", "age", "age_group")


def cleaning_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering silver, removed as invalid, removed as duplicates, and kept."""
    return appt.cleaning_funnel(raw_appointments(spark, tables_dir))


def distinct_key_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct appointment keys and surplus rows of the raw feed."""
    return marts.distinct_key_count(raw_appointments(spark, tables_dir), S.key)


def duplicate_versions_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments delivered more than once, with versions, copies and status changes."""
    return marts.duplicate_versions_report(raw_appointments(spark, tables_dir))


# Gold marts.

def entity_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor leaderboard over completed silver appointments."""
    return gold.entity_kpis(completed(spark, tables_dir))


def category_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department summary over completed silver appointments."""
    return gold.category_kpis(completed(spark, tables_dir))


def daily_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completed appointments and revenue with running total and trend."""
    return gold.daily_trends(completed(spark, tables_dir))


# Appointment analytics.

def patient_visit_summary_job(spark, tables_dir):
    """Per patient: visits, completed visits, first and last visit, billed total, doctors."""
    return marts.patient_visit_summary(silver(spark, tables_dir))


def patient_demographics_job(spark, tables_dir):
    """Completed appointments, patients and mean bill by age group and gender."""
    return marts.patient_demographics(completed(spark, tables_dir))


def city_department_matrix_job(spark, tables_dir):
    """Completed appointments per city (rows) and department (columns)."""
    return marts.city_department_matrix(completed(spark, tables_dir))


def doctor_rating_trend_job(spark, tables_dir):
    """Monthly mean rating per doctor and change from the previous observed month."""
    return marts.doctor_rating_trend(completed(spark, tables_dir))


def patient_cohort_retention_job(spark, tables_dir):
    """Share of each first-visit cohort seen again k months later."""
    return marts.patient_cohort_retention(completed(spark, tables_dir))


def doctor_daily_workload_job(spark, tables_dir):
    """Appointments by outcome and waits per doctor and day."""
    return marts.doctor_daily_workload(silver(spark, tables_dir))


def no_show_rate_by_department_job(spark, tables_dir):
    """Monthly no-show and cancellation rates per department."""
    return marts.no_show_rate_by_department(silver(spark, tables_dir))


def wait_time_by_department_job(spark, tables_dir):
    """Exact wait statistics per department, median included."""
    return marts.wait_time_by_department(silver(spark, tables_dir))


def wait_time_quantiles_job(spark, tables_dir):
    """Approximate wait percentiles per department."""
    return marts.wait_time_quantiles(silver(spark, tables_dir))


def top_doctors_per_department_job(spark, tables_dir):
    """The three highest-earning doctors per department, ties kept."""
    return marts.top_doctors_per_department(completed(spark, tables_dir))


def late_arrivals_report_job(spark, tables_dir):
    """How late records arrive after the visit, per visit month."""
    typed = coerce_types(raw_appointments(spark, tables_dir), ts_cols=S.ts_cols)
    return marts.late_arrivals_report(typed)


def monthly_department_revenue_job(spark, tables_dir):
    """Completed appointments and revenue per department and month."""
    return marts.monthly_department_revenue(completed(spark, tables_dir))


def revenue_rollup_job(spark, tables_dir):
    """Revenue by department and treatment with subtotals and a grand total."""
    return marts.revenue_rollup(completed(spark, tables_dir))


def treatment_trends_job(spark, tables_dir):
    """Daily trend of completed appointments and revenue per treatment."""
    return marts.treatment_trends(completed(spark, tables_dir))


def approx_total_patients_job(spark, tables_dir):
    """Approximate distinct patients overall and per department."""
    return marts.approx_total_patients(silver(spark, tables_dir))


def total_patients_job(spark, tables_dir):
    """Registered patients, patients seen, and patients with a completed visit."""
    return marts.total_patients(table(spark, tables_dir, "patients"), silver(spark, tables_dir))


# Admissions.

def admissions_silver_job(spark, tables_dir):
    """Cleaned admissions, written as the admissions silver table and read back."""
    store = new_store(spark, "admissions")
    store.write(adm.admissions_silver(table(spark, tables_dir, "admissions")), "silver", "admissions")
    return store.read("silver", "admissions")


def length_of_stay_by_department_job(spark, tables_dir):
    """Admissions, open and impossible stays, mean and longest stay per department."""
    return adm.length_of_stay_by_department(adm.admissions_silver(table(spark, tables_dir, "admissions")))


def daily_bed_census_job(spark, tables_dir):
    """Admissions, discharges and patients in hospital per calendar day."""
    return adm.daily_bed_census(table(spark, tables_dir, "admissions"))


def readmissions_30d_job(spark, tables_dir):
    """For each completed stay, the next admission of the patient within 30 days."""
    return adm.readmissions_30d(table(spark, tables_dir, "admissions"))


def department_admissions_job(spark, tables_dir):
    """Admissions, patients and open stays per department, type and month."""
    return adm.department_admissions(table(spark, tables_dir, "admissions"))


def diagnosis_top_k_job(spark, tables_dir):
    """The five most frequent diagnoses per department."""
    return adm.diagnosis_top_k(table(spark, tables_dir, "admissions"))


# Billing.

def billing_analysis_job(spark, tables_dir):
    """Monthly billing per payment method and currency."""
    return billing.billing_analysis(table(spark, tables_dir, "invoices"))


def outstanding_balance_by_patient_job(spark, tables_dir):
    """Billed, paid and outstanding amounts per patient and currency."""
    return billing.outstanding_balance_by_patient(table(spark, tables_dir, "invoices"))


def appointment_invoice_reconciliation_job(spark, tables_dir):
    """Completed appointments reconciled with their invoices."""
    return billing.appointment_invoice_reconciliation(silver(spark, tables_dir), table(spark, tables_dir, "invoices"))


# Patients and doctors.

def patient_dimension_job(spark, tables_dir):
    """Current patient dimension, written as a silver table and read back."""
    store = new_store(spark, "patients")
    store.write(patients.patient_dimension(table(spark, tables_dir, "patients")), "silver", "patient_dimension")
    return store.read("silver", "patient_dimension")


def patient_history_scd2_job(spark, tables_dir):
    """Patient version history, written as a silver table and read back."""
    store = new_store(spark, "patients")
    store.write(patients.patient_history_scd2(table(spark, tables_dir, "patients")), "silver", "patient_history")
    return store.read("silver", "patient_history")


def patient_record_linkage_job(spark, tables_dir):
    """Person ids linking patient records through shared phone or e-mail."""
    return patients.patient_record_linkage(table(spark, tables_dir, "patients"))


def doctor_dimension_job(spark, tables_dir):
    """Doctor dimension with appointment counts, written as a silver table and read back."""
    store = new_store(spark, "doctors")
    dim = doctors.doctor_dimension(table(spark, tables_dir, "doctors"), silver(spark, tables_dir))
    store.write(dim, "silver", "doctor_dimension")
    return store.read("silver", "doctor_dimension")


def doctor_performance_job(spark, tables_dir):
    """Outcomes, completion rate, revenue and rating per doctor, with the register name."""
    return doctors.doctor_performance(silver(spark, tables_dir), table(spark, tables_dir, "doctors"))


def appointment_fact_job(spark, tables_dir):
    """Appointment fact table, written to the gold layer and read back."""
    pts = table(spark, tables_dir, "patients")
    fact = facts.appointment_fact(
        silver(spark, tables_dir),
        table(spark, tables_dir, "doctors"),
        patients.patient_dimension(pts),
        patients.patient_record_linkage(pts),
    )
    store = new_store(spark, "facts")
    store.write(fact, "gold", "appointment_fact")
    return store.read("gold", "appointment_fact")


# Quality reports.

def hospital_tables(spark, tables_dir) -> dict[str, DataFrame]:
    """Every hospital table by name."""
    return {name: table(spark, tables_dir, name) for name in HOSPITAL_TABLES}


def bronze_quality_report_job(spark, tables_dir):
    """Bronze gate report over the raw feed."""
    return checks.bronze_quality_report(raw_appointments(spark, tables_dir))


def silver_quality_report_job(spark, tables_dir):
    """Silver gate report over the silver appointments."""
    return checks.silver_quality_report(silver(spark, tables_dir))


def check_not_empty_job(spark, tables_dir):
    """Row count and pass flag per hospital table."""
    return checks.check_not_empty(hospital_tables(spark, tables_dir))


def null_profile_job(spark, tables_dir):
    """NULL count per raw appointment column."""
    return checks.null_profile(raw_appointments(spark, tables_dir))


def check_positive_job(spark, tables_dir):
    """Values at most zero per money column."""
    t = hospital_tables(spark, tables_dir)
    raw = t["raw_appointments"].select(lenient_double(F.col("bill_amount")).alias("bill_amount"))
    cols = [("raw_appointments", raw, "bill_amount")] + [
        (name, t[name], col) for name, col in checks.MONEY_COLUMNS if name != "raw_appointments"
    ]
    return checks.check_positive(cols)


def check_unique_key_job(spark, tables_dir):
    """Surplus rows per identifying column."""
    t = hospital_tables(spark, tables_dir)
    return checks.check_unique_key([(name, t[name], col) for name, col in checks.UNIQUE_COLUMNS])


def check_allowed_values_job(spark, tables_dir):
    """Each distinct raw status with its count and whether it is allowed."""
    return checks.check_allowed_values(raw_appointments(spark, tables_dir), S.status, S.allowed_status)


def orphan_references_job(spark, tables_dir):
    """References that match no row of their target table."""
    return checks.orphan_references(hospital_tables(spark, tables_dir))


def quality_gate_job(spark, tables_dir):
    """Run the raw-appointment check suite as one gate and return the written report.

    The report is written before the gate decides. This job returns the report whatever
    the outcome; :func:`enforce_quality_gate` runs the same suite and raises
    :class:`QualityGateError` naming the table when a check failed."""
    report, _ = run_quality_gate(spark, tables_dir)
    return report


def run_quality_gate(spark, tables_dir):
    """Write the raw check report, then return it with the gate error, if any."""
    raw = raw_appointments(spark, tables_dir)
    typed = raw.withColumn("bill_amount", lenient_double(F.col("bill_amount")))
    store = new_store(spark, "quality")
    store.write(checks.silver_quality_report(typed), "gold", "raw_quality_report")
    written = store.read("gold", "raw_quality_report")
    try:
        q.enforce(written.collect(), S.raw_table)
        return written, None
    except q.QualityGateError as err:
        return written, err


def enforce_quality_gate(spark, tables_dir):
    """Like :func:`quality_gate_job`, but raises when a check failed."""
    report, err = run_quality_gate(spark, tables_dir)
    if err is not None:
        raise err
    return report


def gold_consistency_check_job(spark, tables_dir):
    """Completed silver rows against the record totals of the three gold tables, all as stored.
    Without a lasting store that holds them, they are built aside first."""
    store = new_store(spark, "consistency")
    if store.current_version_location("silver", S.silver_table) is None:
        store, version = LayerStore(spark, fresh_location(spark, "consistency")), version_tag(RunContext())
        store.write_version(silver(spark, tables_dir), "silver", S.silver_table, version)
        store.publish_version("silver", S.silver_table, version)
        refresh.publish_gold(store)
    return checks.gold_consistency(store)


# Layer writes and the refresh.

def bronze_landing_job(spark, tables_dir):
    """Land raw appointments as bronze (gated) and return the stored bronze rows."""
    store = new_store(spark, "refresh")
    refresh.land_bronze(raw_appointments(spark, tables_dir), store, RunContext())
    return store.read("bronze", S.bronze_table).drop(BATCH)


def silver_appointments_job(spark, tables_dir):
    """Land bronze, then clean, gate and publish silver; returns the published silver."""
    store = new_store(spark, "refresh")
    run = RunContext()
    refresh.land_bronze(raw_appointments(spark, tables_dir), store, run)
    refresh.publish_silver(store, run)
    return store.read_current("silver", S.silver_table)


def silver_quarantine_job(spark, tables_dir):
    """Bronze rows silver does not keep, with the first rejection reason, written next
    to silver and read back."""
    store = new_store(spark, "refresh")
    store.write(appt.quarantine_rows(raw_appointments(spark, tables_dir)), "silver", S.quarantine_table)
    return store.read("silver", S.quarantine_table)


def gold_publish_job(spark, tables_dir):
    """Publish the three gold tables from silver; returns what each stored table holds."""
    store = new_store(spark, "refresh")
    run = RunContext()
    refresh.land_bronze(raw_appointments(spark, tables_dir), store, run)
    refresh.publish_silver(store, run)
    refresh.publish_gold(store)
    return refresh.gold_report(store)


def full_refresh_job(spark, tables_dir):
    """One full refresh; returns its audit row. The session setting ``clinicflow.strict`` stops
    it for text that typing would lose."""
    strict = spark.conf.get(STRICT_SETTING, "false") == "true"
    return refresh.full_refresh(raw_appointments(spark, tables_dir), new_store(spark, "refresh"), strict=strict)


def incremental_refresh_job(spark, tables_dir):
    """One nightly run: land what is new, merge it into stored silver and publish gold. Returns
    its audit row. Meant for a lasting store; in a fresh one everything is new."""
    return nightly.incremental_refresh(raw_appointments(spark, tables_dir), new_store(spark, "nightly"))


def warehouse_refresh_job(spark, tables_dir):
    """Refresh all six tables from the catalog, a CSV folder or Parquet tables, and return the
    department scorecard. Tables given as Parquet are entered into the catalog first."""
    source = tables_dir
    if not tables_dir.isidentifier() and exists(spark, f"{tables_dir}/{S.raw_table}.parquet"):
        source = RAW_NAMESPACE
        ensure_namespace(spark, source)
        for name in HOSPITAL_TABLES:
            register_table(spark, f"{source}.{name}", f"{tables_dir.rstrip('/')}/{name}.parquet")
    store = new_store(spark, "warehouse")
    warehouse.warehouse_refresh(raw_tables(spark, source), store)
    return store.read("gold", warehouse.SCORECARD_TABLE)


def patient_flow_job(spark, tables_dir):
    """New, returning and lost patients between any two quarters, from stored monthly sketches."""
    store = new_store(spark, "patient_months")
    patient_flow.add_months(store, silver(spark, tables_dir))
    return patient_flow.quarterly_flow(store)


def load_drift_gate_job(spark, tables_dir):
    """Profile each monthly load against the one before and return the written report;
    :func:`clinicflow.plans.load_drift.enforce_load_drift` raises for what has drifted."""
    return load_drift.load_drift_report(raw_appointments(spark, tables_dir), new_store(spark, "load_drift"))


def run_audit_job(spark, tables_dir):
    """Two full refreshes of the same input into one store; returns the audit table."""
    store = new_store(spark, "refresh")
    raw = raw_appointments(spark, tables_dir)
    refresh.full_refresh(raw, store)
    refresh.full_refresh(raw, store)
    return refresh.audit_rows(store)


def appointment_change_merge_job(spark, tables_dir):
    """Apply the change feed to the silver appointments, publish them with all their columns,
    and return what a change can touch."""
    from clinicflow.plans import changes

    summary = changes.change_summary(table(spark, tables_dir, "appointment_changes"))
    store = new_store(spark, "changes")
    stored = store.current_version_location("silver", S.silver_table) is not None
    upsert(store, RunContext(), None if stored else silver(spark, tables_dir), summary)
    if store.current_version_location("silver", S.silver_table) is None:  # nothing to publish
        return changes.apply_changes(silver(spark, tables_dir), summary).select(*changes.MERGED_COLUMNS)
    return store.read_current("silver", S.silver_table).select(*changes.MERGED_COLUMNS)


def raw_schema_check_job(spark, tables_dir):
    """Validate the raw feed's columns and types; raises naming any unacceptable column."""
    from clinicflow.plans.storage_jobs import check_schema

    return check_schema(spark, raw_appointments(spark, tables_dir).schema)


def table_roundtrip_job(spark, tables_dir):
    """Write silver as a named table at an explicit location, read it back, and rewrite
    it from a new session; returns one row of findings."""
    from clinicflow.plans.storage_jobs import table_roundtrip

    store = new_store(spark, "roundtrip")
    store.ensure_namespaces()
    return table_roundtrip(
        lambda session: silver(session, tables_dir),
        spark,
        store.name("silver", "appointments_roundtrip"),
        store.location("silver", "appointments_roundtrip"),
    )


def silver_month_export_job(spark, tables_dir):
    """Export silver partitioned by visit month and read it back."""
    from clinicflow.plans.storage_jobs import export_by_month, read_month_export

    location = fresh_location(spark, "exports") + "/appointments_by_month"
    slv = silver(spark, tables_dir)
    export_by_month(slv, location)
    schema = slv.withColumn("visit_month", F.date_format("event_date", "yyyy-MM")).schema
    back = read_month_export(spark, location, schema)
    return back.select("appointment_id", "visit_month", "bill_amount", "status")


def sql_analytics_job(spark, tables_dir):
    """A full refresh, then the department scorecard in SQL over its catalog tables."""
    from clinicflow.plans.sql_analytics import department_scorecard

    store = new_store(spark, "refresh")
    refresh.full_refresh(raw_appointments(spark, tables_dir), store)
    return department_scorecard(
        spark,
        store.name("bronze", S.bronze_table),
        store.name("silver", S.silver_table),
        store.name("gold", S.entity_table),
    )


def invoice_aging_job(spark, tables_dir):
    """Open invoice balances by currency and age bucket."""
    return billing.invoice_aging(table(spark, tables_dir, "invoices"))


def ward_occupancy_job(spark, tables_dir):
    """Daily admissions, discharges and occupied beds per ward."""
    return adm.ward_occupancy(table(spark, tables_dir, "admissions"))


def doctor_patient_continuity_job(spark, tables_dir):
    """Share of each patient's completed visits seen by their most frequent doctor."""
    return marts.doctor_patient_continuity(completed(spark, tables_dir))


def strict_typing_job(spark, tables_dir):
    """Raw text values that typing would turn into NULL, written as a report and read back."""
    return strict_typing.report_lost_values(raw_appointments(spark, tables_dir), new_store(spark, "typing"))


def visit_load_profile_job(spark, tables_dir):
    """Appointments, no-shows and waits by department, weekend, part of day and age group."""
    return marts.visit_load_profile(silver(spark, tables_dir))


def doctor_utilisation_job(spark, tables_dir):
    """Completed appointments per working day of every active doctor."""
    return doctors.doctor_utilisation(completed(spark, tables_dir), table(spark, tables_dir, "doctors"))


def invoices_silver_job(spark, tables_dir):
    """Cleaned invoices, written as the invoices silver table and read back."""
    store = new_store(spark, "invoices")
    store.write(billing.invoices_silver(table(spark, tables_dir, "invoices")), "silver", "invoices")
    return store.read("silver", "invoices")


def stay_cost_by_diagnosis_job(spark, tables_dir):
    """What hospital stays cost per diagnosis and currency."""
    return billing.stay_cost_by_diagnosis(table(spark, tables_dir, "admissions"), table(spark, tables_dir, "invoices"))


def revenue_restatement_job(spark, tables_dir):
    """Completed appointments and revenue per month, at its close and now."""
    return histories.revenue_restatement(raw_appointments(spark, tables_dir))


def patient_timeline_job(spark, tables_dir):
    """Appointments, stays and invoices of each patient in order."""
    return histories.patient_timeline(
        silver(spark, tables_dir), table(spark, tables_dir, "admissions"), table(spark, tables_dir, "invoices")
    )


def person_master_job(spark, tables_dir):
    """One best record per person; writes it and the person of every patient id as silver tables."""
    store, rows = new_store(spark, "persons"), table(spark, tables_dir, "patients")
    store.write(patients.patient_record_linkage(rows).select("patient_id", "person_id"), "silver", "patient_persons")
    store.write(patients.person_master(rows, store.read("silver", "patient_persons")), "silver", "person_master")
    return store.read("silver", "person_master")
