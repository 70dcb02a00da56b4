"""The whole-store refresh from CSV folders, and what it leaves when it fails."""

import pytest

from clinicflow import jobs
from clinicflow.operators.quality import QualityGateError
from clinicflow.plans.refresh import audit_rows
from clinicflow.plans.warehouse import SCORECARD_TABLE, warehouse_refresh
from clinicflow.sources.layers import LayerStore
from clinicflow.sources.tables import HOSPITAL_TABLES, raw_tables, write_csv
from clinicflow.storage import fresh_location


def test_csv_folders_give_the_same_scorecard(spark, sf0001):
    folder = fresh_location(spark, "test-csv-tables")
    tables = raw_tables(spark, sf0001)
    for name in HOSPITAL_TABLES:
        write_csv(tables[name], f"{folder}/{name}")
    store = LayerStore(spark, fresh_location(spark, "test-warehouse"))
    warehouse_refresh(raw_tables(spark, folder), store)
    got, want = store.read("gold", SCORECARD_TABLE), jobs.warehouse_refresh_job(spark, sf0001)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    for name in HOSPITAL_TABLES:
        bronze = store.read("bronze", "appointments" if name == "raw_appointments" else name)
        assert bronze.count() == tables[name].count() and {"_loaded_at", "_batch_id"} <= set(bronze.columns)
    row = audit_rows(store).first()
    assert row["status"] == "success" and row["bronze"] == row["silver"] + row["dropped"]


def test_failed_refresh_is_audited(spark, sf0001):
    tables = raw_tables(spark, sf0001)
    tables["raw_appointments"] = tables["raw_appointments"].limit(0)
    store = LayerStore(spark, fresh_location(spark, "test-warehouse"))
    with pytest.raises(QualityGateError, match="not_empty"):
        warehouse_refresh(tables, store)
    assert audit_rows(store).first()["status"] == "failed"
