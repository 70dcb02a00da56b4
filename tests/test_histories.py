"""Strict loads, person records, changes applied to stored silver, and rows without input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow import jobs
from clinicflow.plans import appointment_marts as marts
from clinicflow.plans import histories, refresh
from clinicflow.plans.changes import apply_changes, change_summary
from clinicflow.plans.strict_typing import REPORT_TABLE, StrictTypingError
from clinicflow.sources.layers import LayerStore
from clinicflow.storage import exists, fresh_location

from .edge_rows import frame


def test_strict_load_reports_lost_text_and_changes_no_layer(spark):
    store = LayerStore(spark, fresh_location(spark, "test-strict"))
    with pytest.raises(StrictTypingError) as stopped:
        refresh.full_refresh(frame(spark), store, strict=True)
    assert stopped.value.columns == ["bill_amount", "visit_date", "wait_time_mins"]
    lost = {(r["column_name"], r["value"], r["rows"], r["first_seq"]) for r in store.read("gold", REPORT_TABLE).collect()}
    assert lost == {("bill_amount", "N/A", 1, 13), ("visit_date", "2024-01-11", 1, 9), ("wait_time_mins", "abc", 1, 9)}
    assert not exists(spark, store.location("bronze", "appointments"))
    assert refresh.audit_rows(store).first()["status"] == "failed"


def test_every_patient_row_belongs_to_one_person(spark, sf0001):
    rows = jobs.table(spark, sf0001, "patients")
    sums = jobs.person_master_job(spark, sf0001).agg(F.sum("records"), F.sum("patient_ids")).first()
    assert tuple(sums) == (rows.count(), rows.select("patient_id").distinct().count())


def test_changes_reach_stored_silver_with_all_columns_and_repeat_safely(spark, sf0001):
    silver = jobs.silver(spark, sf0001)
    summary = change_summary(jobs.table(spark, sf0001, "appointment_changes"))
    once = apply_changes(silver, summary)
    assert once.columns == [*silver.columns, "last_change_at"]
    twice = apply_changes(once, summary)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_late_versions_restate_a_closed_month(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [
        (1, "a", "1", "completed", "10.00", "2024-01-31 10:00:00", at(1, 31)),
        (2, "a", "1", "completed", "12.50", "2024-01-31 10:00:00", at(2, 1)),
        (3, "b", "1", "completed", "5", "2024-01-02 10:00:00", at(1, 3)),
        (4, "b", "1", "cancelled", "5", "2024-01-02 10:00:00", at(2, 2)),
        (5, "c", "1", "completed", "7", "2024-02-02 10:00:00", at(3, 1)),
        (6, "c", "1", "completed", "-7", "2024-02-02 10:00:00", at(3, 2)),
    ]
    schema = (
        "_ingest_seq long, appointment_id string, doctor_id string, status string, bill_amount string, visit_date string, "
        "received_at timestamp_ntz, rating string, age string, wait_time_mins string"
    )
    raw = spark.createDataFrame([(*r, None, None, None) for r in rows], schema)
    found = [tuple(r) for r in histories.revenue_restatement(raw).orderBy("month").collect()]
    assert found == [(dt.date(2024, 1, 1), 2, 1, 15.0, 12.5, -2.5), (dt.date(2024, 2, 1), 0, 1, 0.0, 7.0, 7.0)]


def test_totals_remain_without_appointments(spark, sf0001):
    none = jobs.silver(spark, sf0001).limit(0)
    assert [tuple(r) for r in marts.revenue_rollup(none).collect()] == [("total", None, None, 0, 0.0)]
    assert [tuple(r) for r in marts.approx_total_patients(none).collect()] == [("all", None, 0.0, 0)]
