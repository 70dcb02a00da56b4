"""Every job runs on tables that have their columns but no rows."""

import inspect
import os
import tempfile

import pytest

from clinicflow import jobs
from clinicflow.operators.quality import QualityGateError
from clinicflow.sources.tables import HOSPITAL_TABLES

# Jobs whose gate must refuse an empty appointments table.
GATED = {"bronze_landing", "silver_appointments", "gold_publish", "full_refresh", "run_audit", "sql_analytics", "warehouse_refresh"}


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="clinicflow-empty-")
    for name in HOSPITAL_TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        df.limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


JOBS = sorted(name[:-4] for name, fn in inspect.getmembers(jobs, inspect.isfunction) if name.endswith("_job"))


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_tables, name):
    job = getattr(jobs, f"{name}_job")
    if name in GATED:
        with pytest.raises(QualityGateError, match="not_empty"):
            job(spark, empty_tables).collect()
        return
    rows = job(spark, empty_tables).collect()
    if name in ("cleaning_funnel", "distinct_key_count", "total_patients", "gold_consistency_check", "table_roundtrip"):
        assert len(rows) == 1
