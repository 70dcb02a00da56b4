"""Damaged CSV deliveries, drifting loads, and patients compared from monthly sketches."""

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinicflow import jobs
from clinicflow.plans import appointments as appt
from clinicflow.plans import load_drift, patient_flow
from clinicflow.plans.damaged_csv import BROKEN_TABLE, land_damaged_csv
from clinicflow.sources.layers import LayerStore
from clinicflow.storage import fresh_location

from .test_landing import arrivals

# A made-up delivery: quotes, separators and line breaks inside text, a record without its last
# field, one with a further field, one with a single field, and one with both quotes and a further field.
RECORDS = [
    '1,A1,"said ""fine"", then left",12',
    '2,A2,"line one\nline two",7',
    "3,A3,short",
    "4,A4,plain,8,extra",
    "x",
    '6,A6,"a, ""b""\nc",9,"more, still"',
    "7,A7,,",
]


def test_broken_records_are_set_aside(spark, tmp_path):
    header = "_ingest_seq,appointment_id,notes,age"
    for file, records in (("a.csv", RECORDS[:4]), ("b.csv", RECORDS[4:])):
        (tmp_path / file).write_text("\n".join([header, *records]) + "\n")
    store = LayerStore(spark, fresh_location(spark, "test-damaged"))
    assert land_damaged_csv(spark, str(tmp_path), store) == 3
    bronze = store.read("bronze", "appointments")
    assert dict(bronze.dtypes)["age"] == "bigint"
    good = {tuple(r) for r in bronze.select("_ingest_seq", "appointment_id", "notes", "age").collect()}
    assert good == {(1, "A1", 'said "fine", then left', 12), (2, "A2", "line one\nline two", 7), (7, "A7", None, None)}
    broken = {(r["fields"], r["file"], r["record_text"]) for r in store.read("bronze", BROKEN_TABLE).collect()}
    want = {(len(next(csv.reader(io.StringIO(t)))), "a.csv" if t in RECORDS[:4] else "b.csv", t) for t in RECORDS if t[0] in "34x6"}
    assert broken == want


def test_loads_in_cents_are_caught(spark):
    rows = arrivals(spark)

    def load(month, factor=1):
        amount = F.when(F.col("bill_amount").rlike("^[0-9.]+$"), (F.col("bill_amount").cast("double") * factor).cast("string"))
        return rows.withColumns({"received_at": F.lit(dt.datetime(2024, month, 3)), "bill_amount": amount})

    store = LayerStore(spark, fresh_location(spark, "test-drift"))
    load_drift.enforce_load_drift(load(1), store)
    load_drift.enforce_load_drift(load(2), store)
    with pytest.raises(load_drift.LoadDriftError, match="bill_amount of 2024-03-01") as caught:
        load_drift.enforce_load_drift(load(3, 100), store)
    assert caught.value.drifted == [("2024-03-01", "bill_amount")]
    assert store.read("gold", load_drift.REPORT_TABLE).where("drifted").count() == 1


def test_medians_split_the_values(spark, sf001):
    raw = jobs.raw_appointments(spark, sf001)
    typed = appt.typed_rows(raw).withColumn("load", F.trunc("received_at", "month"))
    values = defaultdict(list)
    for row in typed.select("load", *load_drift.PROFILED).collect():
        for c in load_drift.PROFILED:
            if row[c] is not None and abs(row[c]) < float("inf"):
                values[row["load"], c].append(row[c])
    for r in jobs.load_drift_gate_job(spark, sf001).collect():
        found = values[r["load"], r["column_name"]]
        assert r["rows"] - r["missing"] == len(found) and r["median"] in found
        assert sum(v < r["median"] for v in found) <= 0.51 * len(found) and sum(v <= r["median"] for v in found) >= 0.49 * len(found)


def test_patient_flow_is_within_its_error(spark, sf001):
    silver = jobs.silver(spark, sf001).where("patient_id IS NOT NULL AND event_date IS NOT NULL")
    seen = defaultdict(set)
    for month, patient in silver.select(F.trunc("event_date", "month"), "patient_id").collect():
        seen[month].add(patient)
    quarter = lambda day: day.replace(month=(day.month - 1) // 3 * 3 + 1)
    quarters = defaultdict(set)
    for month, patients in seen.items():
        quarters[quarter(month)] |= patients
    rows = jobs.patient_flow_job(spark, sf001).collect()
    assert {(r["earlier"], r["later"]) for r in rows} == {(a, b) for a in quarters for b in quarters if a < b}
    for r in rows:
        a, b = quarters[r["earlier"]], quarters[r["later"]]
        for got, want in zip(r[2:], (a, b, a & b, a - b, b - a)):
            assert abs(got - len(want)) <= 0.05 * len(a | b)

    # A month that comes later adds its sketch; any sets of months can be compared.
    store = LayerStore(spark, fresh_location(spark, "test-flow"))
    months = sorted(seen)
    patient_flow.add_months(store, silver.where(F.col("event_date") < months[5]))
    before = {r["month"]: bytes(r["patients"]) for r in store.read("gold", patient_flow.MONTHS_TABLE).collect()}
    patient_flow.add_months(store, silver)
    after = {r["month"]: bytes(r["patients"]) for r in store.read("gold", patient_flow.MONTHS_TABLE).collect()}
    assert before.items() <= after.items() and set(after) == set(months)
    row = patient_flow.flow_between(store, [months[0], months[3]], [months[1]]).first()
    assert abs(row["new_patients"] - len(seen[months[1]] - seen[months[0]] - seen[months[3]])) <= 0.05 * len(seen[months[0]] | seen[months[1]] | seen[months[3]])


def test_gate_needs_rows(spark, tmp_path):
    from clinicflow.operators.quality import QualityGateError

    (tmp_path / "a.csv").write_text("_ingest_seq,appointment_id\nonly\n")
    with pytest.raises(QualityGateError, match="not_empty"):
        land_damaged_csv(spark, str(tmp_path), LayerStore(spark, fresh_location(spark, "test-damaged")))
