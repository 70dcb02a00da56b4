"""The nightly full refresh: bronze landing, silver publishing and gold publishing with
quality gates between layers, and one audit row per run.

A run issues eight Spark actions and reads the raw table once: the bronze write (its row
and NULL-key counts are observed during the write and feed the bronze gate), the silver
version write, the silver gate (one aggregation over the written version), the checkpoint
of the per-doctor aggregate the leaderboard rank reads, three gold writes, and the audit
append. Silver and gold read the stored layer below them, never
the raw input again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators import quality as q
from clinicflow.plans import appointments as appt
from clinicflow.plans import gold
from clinicflow.plans.arrivals import forget_marks
from clinicflow.plans.checks import silver_checks
from clinicflow.plans.strict_typing import require_typed
from clinicflow.plans.upserts import merged_changes, upsert
from clinicflow.run import RunContext, micros, version_tag
from clinicflow.sources.layers import BATCH, LayerStore
from clinicflow.storage import exists, write_text

#: Marks a silver version from which gold has been published.
IN_GOLD = "_IN_GOLD"

AUDIT_SCHEMA = (
    "run_id string, project string, started timestamp, ended timestamp, secs long, "
    "bronze long, silver long, gold long, dropped long, status string, error string"
)


@dataclass
class RunCounts:
    bronze: int = 0
    silver: int = 0
    gold: int = 0
    silver_done: bool = False
    dropped: int | None = None


def land_bronze(raw: DataFrame, store: LayerStore, run: RunContext) -> int:
    """Replace the bronze table with every raw row plus lineage, then gate it: the table
    must have rows and no NULL key. The written table stays even when the gate fails."""
    s = store.settings
    forget_marks(store)
    bronze = appt.bronze_rows(raw, s, run)
    m = store.replace_batches(bronze, "bronze", s.bronze_table, null_keys=F.count_if(F.col(s.key).isNull()))
    report = [
        {"check": "not_empty", "column": None, "violations": 0 if m["rows"] > 0 else 1},
        {"check": "no_nulls", "column": s.key, "violations": m["null_keys"]},
    ]
    for r in report:
        r["passed"] = r["violations"] == 0
    q.enforce(report, f"bronze ({store.name('bronze', s.bronze_table)})")
    return m["rows"]


def publish_silver(store: LayerStore, run: RunContext) -> int:
    """Clean the stored bronze table into a new silver version, gate it, and only then
    make it the current silver table. Changes that were merged into silver earlier apply to the
    new rows too."""
    s = store.settings
    bronze = store.read("bronze", s.bronze_table).drop(BATCH)
    if (merged := merged_changes(store)) is not None:
        return upsert(store, run, appt.silver_rows(bronze, s), merged, replace=True, gated=True, merged_until=micros(run))
    version = version_tag(run)
    m = store.write_version(appt.silver_rows(bronze, s), "silver", s.silver_table, version)
    staged = store.read_version("silver", s.silver_table, version)
    q.gate(staged, silver_checks(s), f"silver ({store.name('silver', s.silver_table)})")
    store.publish_version("silver", s.silver_table, version, merged_until=micros(run))
    return m["rows"]


def publish_gold(store: LayerStore) -> list[tuple[str, int, int]]:
    """Replace the three gold tables from the current silver table. Returns
    ``(table, rows, records)`` per table, observed during the writes."""
    s = store.settings
    done = appt.completed(store.read_current("silver", s.silver_table), s)
    return publish_sums(store, *[gold.sums(done, key, s) for key in (s.entity, s.category, "event_date")])


def publish_sums(store: LayerStore, entities: DataFrame, categories: DataFrame, days: DataFrame) -> list[tuple[str, int, int]]:
    """Replace the three gold tables by those made from these sums, see :func:`publish_gold`."""
    s = store.settings
    marts = (
        (s.entity_table, gold.entity_ranking(entities, s), "total_records"),
        (s.category_table, gold.category_summary(categories, s), "total_records"),
        (s.daily_table, gold.daily_series(days), "daily_records"),
    )
    out = []
    for table, df, records in marts:
        m = store.write(df, "gold", table, records=F.coalesce(F.sum(records), F.lit(0)))
        out.append((table, m["rows"], m["records"]))
    return out


def gold_report(store: LayerStore) -> DataFrame:
    """Rows and record totals of the three stored gold tables, read back from storage."""
    s = store.settings
    frames = [
        store.read("gold", table).agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(records), F.lit(0)).cast("long").alias("records")
        ).select(F.lit(table).alias("table_name"), "rows", "records")
        for table, records in (
            (s.entity_table, "total_records"),
            (s.category_table, "total_records"),
            (s.daily_table, "daily_records"),
        )
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def append_audit(store: LayerStore, run: RunContext, ended: datetime, counts: RunCounts, status: str, error: str | None) -> None:
    s = store.settings
    secs = int((ended - run.started).total_seconds())
    row = (
        run.run_id,
        s.project,
        run.started,
        ended,
        secs,
        counts.bronze,
        counts.silver,
        counts.gold,
        counts.dropped,
        status,
        error,
    )
    audit = store.spark.createDataFrame([row], AUDIT_SCHEMA)
    store.write(audit, "gold", s.audit_table, mode="append")


@contextmanager
def audited(store: LayerStore, run: RunContext) -> Iterator[RunCounts]:
    """Append one audit row for what happens inside. On failure it records the error and the
    counts of finished layers, and the original error is raised again."""
    counts = RunCounts()
    try:
        yield counts
    except Exception as exc:
        if not counts.silver_done:
            counts.silver = 0
        try:
            append_audit(store, run, datetime.now(timezone.utc), counts, "failed", str(exc))
        except Exception as audit_exc:
            exc.add_note(f"the audit row could not be written: {audit_exc}")
        raise
    append_audit(store, run, datetime.now(timezone.utc), counts, "success", None)


def full_refresh(raw: DataFrame, store: LayerStore, run: RunContext | None = None, strict: bool = False) -> DataFrame:
    """Land, clean, publish and audit; returns the run's audit row. With ``strict``, text that
    typing would lose stops the run before any layer changes."""
    run = run or RunContext()
    with audited(store, run) as counts:
        if strict:
            require_typed(raw, store)
        counts.bronze = land_bronze(raw, store, run)
        counts.silver = publish_silver(store, run)
        counts.silver_done = True
        counts.dropped = counts.bronze - counts.silver
        counts.gold = publish_gold_once(store)
    return audit_rows(store).where(F.col("run_id") == run.run_id)


def publish_gold_once(store: LayerStore) -> int:
    """Publish gold unless the current silver version has been published already, and note that.
    Returns the rows of the daily table, 0 if there was nothing to do."""
    s = store.settings
    version = store.current_version_location("silver", s.silver_table)
    noted = f"{version}/{IN_GOLD}"
    if version is None or exists(store.spark, noted):
        return 0
    rows = {table: rows for table, rows, _ in publish_gold(store)}
    write_text(store.spark, noted, "")
    return rows[s.daily_table]


def audit_rows(store: LayerStore) -> DataFrame:
    return store.read("gold", store.settings.audit_table)
