"""The scheduled incremental refresh: only what is new is landed, merged and published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.plans import appointments as appt
from clinicflow.plans.landing import land_increment
from clinicflow.plans.refresh import audit_rows, audited, publish_gold_once
from clinicflow.plans.upserts import upsert
from clinicflow.run import RunContext
from clinicflow.sources.layers import LayerStore


def incremental_refresh(raw: DataFrame, store: LayerStore, run: RunContext | None = None) -> DataFrame:
    """Land rows that arrived since the last run, merge them into stored silver by key, publish
    gold from it, and return the run's audit row.

    A silver version notes how far bronze is merged into it, and which version gold comes from,
    so a run that stopped anywhere is made up for by the next one. Without new rows, no layer
    changes. The audit row counts the rows landed and those of the rewritten parts of silver.
    """
    run, s = run or RunContext(), store.settings
    with audited(store, run) as counts:
        counts.bronze = land_increment(raw, store, run=run)
        merged_until = store.notes("silver", s.silver_table).get("merged_until", -1)
        loaded = F.unix_micros("_loaded_at")
        pending = store.read("bronze", s.bronze_table).where(loaded > merged_until)
        newest = pending.agg(F.max(loaded)).first()[0]
        if newest is not None:
            counts.silver = upsert(store, run, appt.silver_rows(pending, s), gated=True, merged_until=newest)
        counts.silver_done = True
        counts.gold = publish_gold_once(store)
    return audit_rows(store).where(F.col("run_id") == run.run_id)
