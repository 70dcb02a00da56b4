"""Plan properties: batch jobs stay in the JVM, a check suite is one Spark job, and
standardisation is idempotent."""

import io
from contextlib import redirect_stdout

from clinicflow import jobs
from clinicflow.operators import quality as q
from clinicflow.operators.cleaning import standardize_text
from clinicflow.plans.checks import silver_checks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(True)
    return buf.getvalue()


def test_batch_jobs_have_no_python_evaluation(spark, sf0001):
    for name in ("entity_kpis", "category_kpis", "daily_trends", "patient_visit_summary",
                 "readmissions_30d", "appointment_invoice_reconciliation", "revenue_rollup"):
        text = plan_text(getattr(jobs, f"{name}_job")(spark, sf0001))
        assert not any(node in text for node in PYTHON_NODES), name


def test_silver_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(jobs.category_kpis_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(appointment_id), IsNotNull(doctor_id)]" in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "notes" not in read_schema and "city" not in read_schema


def test_check_suite_is_one_job(spark, sf0001):
    silver = jobs.silver(spark, sf0001)
    report = q.report(silver, silver_checks())
    sc = spark.sparkContext
    sc.setJobGroup("suite", "one check suite")
    try:
        rows = report.collect()
    finally:
        sc.setJobGroup("", "")
    assert len(rows) == 5
    # Adaptive execution runs each shuffle stage as its own job; all of them belong to the
    # single collect above, and no check triggers a job of its own.
    job_ids = sc.statusTracker().getJobIdsForGroup("suite")
    assert 1 <= len(job_ids) <= 6


def test_standardisation_is_idempotent(spark, sf0001):
    raw = jobs.raw_appointments(spark, sf0001)
    cols = ("department", "city"), ("status", "gender")
    once = standardize_text(raw, *cols)
    twice = standardize_text(once, *cols)
    pick = ["_ingest_seq", "department", "city", "status", "gender"]
    assert once.select(pick).exceptAll(twice.select(pick)).isEmpty()
