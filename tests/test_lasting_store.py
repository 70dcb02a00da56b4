"""Tables that grow over several processes, interrupted landings, and large or tiny amounts."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from clinicflow.functions import money
from clinicflow.operators.linkage import connected_components
from clinicflow.plans.admissions import daily_bed_census, ward_occupancy
from clinicflow.plans.landing import land_increment
from clinicflow.sources.layers import LayerStore
from clinicflow.storage import fresh_location

from .test_landing import arrivals


def test_two_processes_extend_one_run_history(spark, sf0001, tmp_path):
    for _ in range(2):
        subprocess.run(
            [sys.executable, "-m", "clinicflow", "full_refresh", sf0001, "--store", str(tmp_path)],
            check=True, capture_output=True, timeout=300, env=os.environ | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        )
    assert LayerStore(spark, str(tmp_path)).read("gold", "pipeline_logs").count() == 2


def test_landing_repeats_a_batch_whose_mark_was_not_recorded(spark, monkeypatch):
    raw, store = arrivals(spark), LayerStore(spark, fresh_location(spark, "test-stop"))
    early = raw.where(F.col("received_at") < F.lit(dt.datetime(2024, 7, 1)))
    land_increment(early, store)

    def stop(*args, **options):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(LayerStore, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            land_increment(raw, store)
    land_increment(raw, store)
    bronze = store.read("bronze", "appointments")
    assert bronze.count() == raw.count() == bronze.select("_ingest_seq").distinct().count()


def test_large_and_tiny_amounts(spark):
    df = spark.createDataFrame([(1e15,), (0.25,)] + [(0.00004,)] * 1000, "x double")
    assert df.select(money.rounded_sum("x", 2)).first()[0] == 1e15 + 0.29
    assert df.where("x < 0.1").select(money.rounded_sum("x", 2)).first()[0] == 0.04


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(n, g) for g in range(299) for n in (g, g + 1)], "node long, `group` long")
    found = connected_components(links.select("node"), links)
    assert {r["component"] for r in found.collect()} == {0} and found.count() == 300


def test_ward_opened_after_the_census_ends(spark):
    rows = [(1, "N", dt.datetime(2025, 1, 3, 9), dt.datetime(2025, 1, 5, 9))]
    stays = spark.createDataFrame(rows, "admission_id long, ward string, admitted_at timestamp_ntz, discharged_at timestamp_ntz")
    days = [(r["day"].day, r["occupied"]) for r in ward_occupancy(stays).orderBy("day").collect()]
    assert days == [(3, 1), (4, 1), (5, 0)] and daily_bed_census(stays).count() == 0
