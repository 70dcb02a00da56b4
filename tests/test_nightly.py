"""Incremental refreshes: silver updated by key equals a full rebuild, whatever the order of runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import appointments as appt
from clinicflow.plans import gold, nightly, refresh
from clinicflow.plans.changes import apply_changes, change_summary
from clinicflow.plans.upserts import upsert
from clinicflow.run import RunContext
from clinicflow.sources.layers import LayerStore
from clinicflow.storage import fresh_location

from .test_landing import arrivals

CUTOFF = dt.datetime(2024, 7, 1)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rebuilt(raw):
    return appt.silver_from_raw(raw)


def layers(store):
    """What the three layers hold, and where."""
    found = [store.read("bronze", "appointments"), store.read_current("silver", "appointments"), store.read("gold", "entity_kpis")]
    return store.current_version_location("silver", "appointments"), [sorted(map(str, df.collect())) for df in found]


def check(store, raw):
    silver = store.read_current("silver", "appointments")
    want = rebuilt(raw)
    assert same(silver.select(want.columns), want)
    assert same(store.spark.table("hospital_silver.appointments").select(want.columns), want)
    kpis = gold.entity_kpis(appt.completed(want))
    assert same(store.read("gold", "entity_kpis"), kpis)
    assert same(store.read("bronze", "appointments").select(raw.columns), raw)


def test_nights_equal_a_rebuild_and_repeats_change_nothing(spark):
    raw, root = arrivals(spark), fresh_location(spark, "test-nights")
    nightly.incremental_refresh(raw.where(F.col("received_at") < CUTOFF), LayerStore(spark, root))
    check(LayerStore(spark, root), raw.where(F.col("received_at") < CUTOFF))
    first = {r["appointment_id"] for r in LayerStore(spark, root).read_current("silver", "appointments").collect()}
    store = LayerStore(spark.newSession(), root)
    row = nightly.incremental_refresh(raw, store).first()
    assert (row["bronze"], row["status"]) == (7, "success")
    check(LayerStore(spark, root), raw)
    for r in store.read_current("silver", "appointments").collect():
        assert r["first_batch"] == (1 if r["appointment_id"] in first else 2)
        assert r["batch_number"] == (1 if r["received_at"] < dt.datetime(2024, 7, 1) else 2)
    before = layers(store)
    assert nightly.incremental_refresh(raw, store).first()["bronze"] == 0
    assert layers(store) == before and refresh.audit_rows(store).count() == 3


def test_full_and_incremental_refreshes_share_a_store(spark):
    raw, store = arrivals(spark), LayerStore(spark, fresh_location(spark, "test-mixed"))
    early, middle = raw.where(F.col("received_at") < dt.datetime(2024, 6, 30)), raw.where(F.col("received_at") < CUTOFF)
    refresh.full_refresh(early, store)
    nightly.incremental_refresh(middle, store)
    check(store, middle)
    refresh.full_refresh(middle, store)
    nightly.incremental_refresh(raw, store)
    check(store, raw)


@pytest.mark.parametrize("stop", ["record_mark", "upsert", "publish_gold_once"])
def test_a_stopped_night_is_made_up_for(spark, monkeypatch, stop):
    raw, store = arrivals(spark), LayerStore(spark, fresh_location(spark, "test-stopped"))
    nightly.incremental_refresh(raw.where(F.col("received_at") < CUTOFF), store)

    def stopped(*args, **options):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(f"clinicflow.plans.{'landing' if stop == 'record_mark' else 'nightly'}.{stop}", stopped)
        with pytest.raises(KeyboardInterrupt):
            nightly.incremental_refresh(raw, store)
    nightly.incremental_refresh(raw, store)
    check(store, raw)


def test_changes_survive_refreshes_and_late_versions(spark):
    raw, store = arrivals(spark), LayerStore(spark, fresh_location(spark, "test-changes"))
    t = dt.datetime(2024, 7, 10)
    # Made-up changes: an update, a deletion, a deletion taken back, and one for an appointment yet to come.
    rows = [
        (1, "A01", "U", "cancelled", "77", t), (2, "A02", "D", None, None, t), (3, "A04", "D", None, None, t),
        (4, "A04", "U", None, "5", t + dt.timedelta(days=1)), (5, "A14", "U", "completed", None, t),
    ]
    feed = spark.createDataFrame(
        rows, "change_id long, appointment_id string, op string, new_status string, new_bill_amount string, changed_at timestamp_ntz"
    )
    want = apply_changes(rebuilt(raw), change_summary(feed)).select("appointment_id", "status", "bill_amount", "last_change_at")

    def found():
        return store.read_current("silver", "appointments").select(want.columns)

    early = raw.where(F.col("appointment_id") != "A14")
    upsert(store, RunContext(), rebuilt(early), change_summary(feed.where("change_id <> 4")))
    assert found().where("appointment_id IN ('A02', 'A04', 'A14')").isEmpty()
    upsert(store, RunContext(), changes=change_summary(feed))
    upsert(store, RunContext(), rebuilt(raw))
    assert same(found(), want)
    refresh.full_refresh(raw, store)
    assert same(found(), want)


def test_first_silver_is_not_scattered_over_small_files(spark):
    store = LayerStore(spark, fresh_location(spark, "scattered"))
    rows = spark.range(3000, numPartitions=100).selectExpr("concat('A', id) AS appointment_id", "id AS _ingest_seq")
    assert upsert(store, RunContext(), rows) == 3000
    parts, pieces = 16, max(16, spark.sparkContext.defaultParallelism)
    assert len(store.read_stored("silver", "appointments").inputFiles()) <= parts * pieces


def test_huge_amounts_do_not_stop_a_refresh(spark):
    raw = arrivals(spark).withColumn("bill_amount", F.when(F.col("appointment_id") == "A01", "9" * 20).otherwise(F.col("bill_amount")))
    store = LayerStore(spark, fresh_location(spark, "test-huge"))
    refresh.full_refresh(raw, store)
    revenue = {r["doctor_id"]: r["total_revenue"] for r in store.read("gold", "entity_kpis").collect()}
    assert revenue["D1"] == 1e20 and revenue["D2"] == 300.5


def test_changes_alone_do_not_rank_stored_versions(spark):
    from clinicflow.plans.upserts import _latest_versions

    stored = spark.createDataFrame([("A", 1, 1), ("B", 2, 1)], "appointment_id string, _ingest_seq long, part int")
    latest = _latest_versions(LayerStore(spark, fresh_location(spark, "test-alone")), stored, None)
    assert "Window" not in latest._jdf.queryExecution().toString() and latest.count() == 2
