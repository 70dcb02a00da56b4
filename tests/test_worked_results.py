"""Results worked out by hand from a few made-up rows."""

import datetime as dt

import pytest

from clinicflow import jobs
from clinicflow.operators.quality import QualityGateError
from clinicflow.plans import appointment_marts, billing, checks, doctors, facts, histories, sql_analytics


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_fact_table_keeps_appointments_without_doctor_or_patient(spark):
    silver = spark.createDataFrame(
        [("a1", 1, 1), ("a2", 9, None), ("a3", None, 7), ("a4", 1, 2)], "appointment_id string, doctor_id long, patient_id long"
    ).selectExpr("*", "'Ent' AS department", "'completed' AS status", "5D AS bill_amount", "DATE'2024-01-01' AS event_date")
    register = spark.createDataFrame([(1, "Dr A"), (2, "Dr B")], "doctor_id long, full_name string")
    current = spark.createDataFrame([(1, "Pune", "Gold"), (3, "Goa", None)], "patient_id long, city string, insurance_plan string")
    persons = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "patient_id long, person_id long")
    found = facts.appointment_fact(silver, register, current, persons)
    rest = ("Ent", "completed", 5.0, dt.date(2024, 1, 1))
    assert rows(found, "appointment_id") == [
        ("a1", 1, "Dr A", 1, 1, "Pune", "Gold", *rest),
        ("a2", 9, None, None, None, None, None, *rest),
        ("a3", None, None, 7, None, None, None, *rest),
        ("a4", 1, "Dr A", 2, 1, None, None, *rest),
    ]


def scorecard(spark, silver):
    spark.createDataFrame([(" ENT ",), ("ent",), ("Ent",), ("lab",)], "department string").createOrReplaceTempView("landed")
    spark.createDataFrame(silver, "department string, status string, bill_amount double, doctor_id long").createOrReplaceTempView("cleaned")
    spark.createDataFrame([(1, 1), (2, 2)], "doctor_id long, rank int").createOrReplaceTempView("leaders")
    return rows(sql_analytics.department_scorecard(spark, "landed", "cleaned", "leaders"), "department")


def test_department_scorecard(spark):
    ent = [("Ent", "completed", 10.0, 1), ("Ent", "completed", 20.0, 2), ("Ent", "cancelled", 500.0, 1)]
    assert scorecard(spark, [*ent, ("Lab", "completed", 90.0, 1)]) == [
        ("Ent", 3, 3, 2, 30.0, 25.0, 2, 2),
        ("Lab", 1, 1, 1, 90.0, 75.0, 1, 1),
    ]
    # A placeholder amount and one that rounds to nothing.
    assert scorecard(spark, [("Lab", "completed", 1e20, 1)]) == [("Lab", 1, 1, 1, 1e20, 100.0, 1, 1)]
    assert scorecard(spark, [("Lab", "completed", 0.00004, 1)]) == [("Lab", 1, 1, 1, 0.0, None, 1, 1)]


def test_scorecard_counts_the_landed_rows_of_the_catalog(spark, sf0001):
    landed = sum(r["bronze_rows"] for r in jobs.sql_analytics_job(spark, sf0001).collect())
    assert landed == jobs.raw_appointments(spark, sf0001).count()


def test_quality_gate_names_the_table_that_fails(spark, sf0001):
    with pytest.raises(QualityGateError, match="raw_appointments"):
        jobs.enforce_quality_gate(spark, sf0001)


def test_timeline_orders_events_of_all_kinds(spark):
    visits = spark.createDataFrame(
        [(1, at(1, 12), "a1", "Ent", 10.0), (1, None, "a2", "Ent", 1.0), (None, at(1), "a3", "Ent", 1.0)],
        "patient_id long, visit_date timestamp_ntz, appointment_id string, department string, bill_amount double",
    )
    stays = spark.createDataFrame(
        [(1, 7, at(2), at(3, 12), " cardiology "), (2, 8, at(5), at(4), None)],
        "patient_id long, admission_id long, admitted_at timestamp_ntz, discharged_at timestamp_ntz, department string",
    )
    bills = spark.createDataFrame(
        [(1, 9, at(3, 12), "Paid", 30.0), (1, 10, at(3), " VOID", 99.0)],
        "patient_id long, invoice_id long, issued_at timestamp_ntz, status string, amount double",
    )
    assert rows(histories.patient_timeline(visits, stays, bills), "patient_id", "position") == [
        (1, 1, at(1, 12), "appointment", "a1", None, "Ent", 10.0),
        (1, 2, at(2), "admission", "7", 0.5, "Cardiology", None),
        (1, 3, at(3, 12), "discharge", "7", 1.5, "Cardiology", None),
        (1, 4, at(3, 12), "invoice", "9", 0.0, None, 30.0),
        (2, 1, at(5), "admission", "8", None, None, None),
    ]


def test_stay_costs_count_each_stay_once(spark):
    stays = spark.createDataFrame(
        [(1, "DX-1", at(1), at(3)), (2, "DX-1", at(1), None), (3, "DX-1", at(1), at(2)), (4, "DX-2", at(2), at(1))],
        "admission_id long, diagnosis_code string, admitted_at timestamp_ntz, discharged_at timestamp_ntz",
    )
    bills = spark.createDataFrame(
        [(1, "usd", 100.0, "paid"), (1, "USD ", 50.0, "open"), (1, "USD", 999.0, "Void"), (2, "USD", 30.0, None), (4, "EUR", 10.0, "paid")],
        "admission_id long, currency string, amount double, status string",
    )
    assert rows(billing.stay_cost_by_diagnosis(stays, bills), "diagnosis_code") == [
        ("DX-1", "USD", 3, 2, 180.0, 90.0, 75.0),
        ("DX-2", "EUR", 1, 1, 10.0, 10.0, None),
    ]


def test_utilisation_includes_idle_doctors_and_leaves_out_weekends(spark):
    monday, tuesday, saturday = (dt.date(2024, 1, day) for day in (1, 2, 6))
    done = [(1, monday), (1, monday), (1, tuesday), (2, monday), (2, saturday), (4, tuesday)]
    register = [(1, "A", True), (2, "B", True), (3, "C", True), (4, "D", False)]
    found = doctors.doctor_utilisation(
        spark.createDataFrame(done, "doctor_id long, event_date date"),
        spark.createDataFrame(register, "doctor_id long, full_name string, is_active boolean"),
    )
    assert rows(found, "doctor_id") == [
        pytest.approx((1, "A", 3, 2, 2, 2, 1.5, 2.25)),
        pytest.approx((2, "B", 1, 1, 1, 2, 0.5, 0.75)),
        (3, "C", 0, 0, 0, 2, 0.0, 0.0),
    ]


def test_load_profile_labels_missing_times_and_ages(spark):
    silver = spark.createDataFrame(
        [("Ent", at(6, 9), 30, "completed", 10), ("Ent", at(6, 11), 40, "no_show", 15), ("Ent", None, None, "cancelled", None)],
        "department string, visit_date timestamp_ntz, age int, status string, wait_time_mins int",
    )
    assert rows(appointment_marts.visit_load_profile(silver), "time_of_day") == [
        ("Ent", True, "Morning", "Adult", 2, 1, 1, 12.5),
        ("Ent", None, "Unknown", "Unknown", 1, 0, 0, None),
    ]


def test_invoices_with_odd_payments(spark):
    given = [
        (1, 5, "A1", None, at(1), at(3, 12), 100.0, 60.5, float("nan"), "usd ", " Card", "PAID"),
        (2, 5, None, 8, at(2), at(1), -20.0, None, None, "EUR", None, "Open "),
    ]
    schema = (
        "invoice_id long, patient_id long, appointment_id string, admission_id long, issued_at timestamp_ntz, paid_at timestamp_ntz, "
        "amount double, insurer_paid double, patient_paid double, currency string, payment_method string, status string"
    )
    assert rows(billing.invoices_silver(spark.createDataFrame(given, schema)), "invoice_id") == [
        (1, 5, "A1", None, at(1), at(3, 12), 100.0, 60.5, 39.5, "USD", "card", "paid", False, False, 2.5),
        (2, 5, None, 8, at(2), at(1), -20.0, 0.0, -20.0, "EUR", None, "open", True, True, None),
    ]


def test_store_wide_checks_read_each_table_once(spark, sf0001):
    tables = jobs.hospital_tables(spark, sf0001)
    columns = [(name, tables[name], column) for name, column in checks.UNIQUE_COLUMNS]
    for report in (checks.orphan_references(tables), checks.check_unique_key(columns)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == len(tables)


def test_duplicate_report_makes_no_copies_of_rows(spark):
    from clinicflow.plans.appointment_marts import duplicate_versions_report

    rows = [("A", 1, " Completed"), ("A", 2, "completed"), ("B", 3, None), ("B", 4, "cancelled"), ("C", 5, "completed"), ("C", 6, "no_show"), ("D", 7, None), ("D", 7, None)]
    report = duplicate_versions_report(spark.createDataFrame(rows, "appointment_id string, _ingest_seq long, status string"))
    assert {r["appointment_id"]: (r["versions"], r["status_changed"]) for r in report.collect()} == {
        "A": (2, False), "B": (2, False), "C": (2, True), "D": (1, False)
    }
    assert "Expand" not in report._jdf.queryExecution().toString()
