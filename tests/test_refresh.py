"""The full refresh: gates between layers, the audit row, reruns and failures."""

import pytest
from pyspark.sql import functions as F

from clinicflow.operators.quality import QualityGateError
from clinicflow.plans import refresh
from clinicflow.sources.layers import LayerStore
from clinicflow.storage import fresh_location

from .edge_rows import ROWS, frame


def new_store(spark):
    return LayerStore(spark, fresh_location(spark, "test-refresh"))


def audit(store):
    return refresh.audit_rows(store).orderBy("started").collect()


def counts(row):
    return (row["bronze"], row["silver"], row["gold"], row["dropped"], row["status"])


def test_success_counts_and_tables(spark):
    store = new_store(spark)
    row = refresh.full_refresh(frame(spark), store).first()
    assert counts(row) == (16, 10, 6, 6, "success") and row["error"] is None
    assert row["started"] <= row["ended"] and row["secs"] >= 0
    assert store.read("bronze", "appointments").count() == 16
    assert store.read_current("silver", "appointments").count() == 10
    report = {r["table_name"]: (r["rows"], r["records"]) for r in refresh.gold_report(store).collect()}
    assert report == {"entity_kpis": (6, 7), "category_kpis": (5, 7), "daily_trends": (6, 7)}


def test_rerun_appends_one_audit_row_and_replaces_layers(spark):
    store = new_store(spark)
    refresh.full_refresh(frame(spark), store)
    refresh.full_refresh(frame(spark), store)
    rows = audit(store)
    assert [counts(r) for r in rows] == [(16, 10, 6, 6, "success")] * 2
    assert rows[0]["run_id"] != rows[1]["run_id"] and rows[0]["ended"] <= rows[1]["started"]
    assert store.read("bronze", "appointments").count() == 16
    assert store.read_current("silver", "appointments").count() == 10


@pytest.mark.parametrize(
    "rows, layer",
    [
        ([], "bronze"),
        ([(1, None) + ROWS[0][2:]] + ROWS[1:], "bronze"),
    ],
)
def test_bronze_gate_failures(spark, rows, layer):
    store = new_store(spark)
    with pytest.raises(QualityGateError, match=layer):
        refresh.full_refresh(frame(spark, rows), store)
    row = audit(store)[0]
    assert counts(row) == (0, 0, 0, None, "failed") and layer in row["error"]


def test_silver_gate_failure_keeps_previous_silver_and_gold(spark):
    store = new_store(spark)
    refresh.full_refresh(frame(spark), store)
    before = sorted(map(str, store.read("gold", "daily_trends").collect()))
    bad = [r[:5] + ("No Show",) + r[6:] if r[1] == "A08" else r for r in ROWS]
    with pytest.raises(QualityGateError, match="silver"):
        refresh.full_refresh(frame(spark, bad), store)
    failed = audit(store)[-1]
    assert counts(failed) == (16, 0, 0, None, "failed") and "silver" in failed["error"]
    assert store.read_current("silver", "appointments").where(F.col("status") == "no show").count() == 0
    assert sorted(map(str, store.read("gold", "daily_trends").collect())) == before
    assert store.read("bronze", "appointments").where(F.col("status") == "No Show").count() == 1


def test_silver_gate_fails_when_every_amount_is_invalid(spark):
    store = new_store(spark)
    zero = [r[:9] + ("0",) + r[10:] for r in ROWS]
    with pytest.raises(QualityGateError, match="not_empty"):
        refresh.full_refresh(frame(spark, zero), store)
    assert counts(audit(store)[0]) == (16, 0, 0, None, "failed")


def test_missing_imputed_column_fails_after_bronze(spark):
    store = new_store(spark)
    with pytest.raises(Exception, match="tip_amount"):
        refresh.full_refresh(frame(spark).drop("tip_amount"), store)
    assert counts(audit(store)[0]) == (16, 0, 0, None, "failed")


def test_all_cancelled_gives_empty_gold(spark):
    store = new_store(spark)
    cancelled = [r[:5] + ("cancelled",) + r[6:] for r in ROWS]
    row = refresh.full_refresh(frame(spark, cancelled), store).first()
    assert counts(row) == (16, 10, 0, 6, "success")
    assert all(r["rows"] == 0 for r in refresh.gold_report(store).collect())


def test_rerun_from_new_session_over_same_storage(spark):
    store = new_store(spark)
    refresh.full_refresh(frame(spark), store)
    other = spark.newSession()
    again = LayerStore(other, store.root)
    row = refresh.full_refresh(frame(other), again).first()
    assert counts(row) == (16, 10, 6, 6, "success")
    assert [counts(r) for r in audit(again)] == [(16, 10, 6, 6, "success")] * 2
    assert again.read_current("silver", "appointments").count() == 10
    assert again.read("bronze", "appointments").count() == 16
