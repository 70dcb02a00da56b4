"""Silver appointments that are updated by key.

Stored silver is dealt to parts by a hash of the appointment id. An update rewrites the parts
that hold its appointments and leaves the others alone. Arriving versions and changes of an
appointment meet what is stored under the same rules as in a full rebuild: the highest ingestion
sequence wins, and the latest change decides per field. Both are maxima, so neither order, delay
nor repetition changes the result.

For that, silver also keeps what readers don't see: the summary of each appointment's changes,
deleted appointments (a later change may bring them back), and changes of appointments that
haven't arrived yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators import quality as q
from clinicflow.operators.cleaning import latest_per_key
from clinicflow.plans.changes import merge_summaries
from clinicflow.plans.checks import silver_checks
from clinicflow.run import RunContext, version_tag
from clinicflow.sources.layers import BATCH, HIDDEN, PART, LayerStore, visible

#: Parts that silver is dealt to. More parts make small updates cheaper and files smaller.
PARTS_SETTING, DEFAULT_PARTS = "clinicflow.silver.parts", "16"
CHANGES = "_kept_changes"
#: Landing batch with which an appointment first reached silver.
FIRST_BATCH = "first_batch"


def merged_changes(store: LayerStore, stored: DataFrame | None = None) -> DataFrame | None:
    """Summaries of the changes that stored silver has taken in, if there are any."""
    s = store.settings
    if stored is None and store.current_version_location("silver", s.silver_table):
        stored = store.read_stored("silver", s.silver_table)
    if stored is None or CHANGES not in stored.columns:
        return None
    return stored.where(F.col(CHANGES).isNotNull()).select(s.key, f"{CHANGES}.*")


def _together(*frames: DataFrame | None) -> DataFrame | None:
    out = None
    for frame in frames:
        if frame is not None:
            out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    return out


def _latest_versions(store: LayerStore, stored: DataFrame | None, rows: DataFrame | None) -> DataFrame:
    """The latest version of each appointment, with the batch that brought the first one."""
    s, alone = store.settings, stored is None or rows is None  # either side has one row per appointment
    if stored is not None:
        kept = [c for c in stored.columns if not c.startswith("_kept_") and c not in (PART, "last_change_at")]
        stored = stored.where(F.col(s.version_col).isNotNull()).select(kept)
    every = _together(stored, rows)
    if BATCH not in every.columns:
        return every if alone else latest_per_key(every, s.key, s.version_col)
    # Rows of a full refresh have no number; they came before all others.
    first = F.coalesce(*[c for c in (FIRST_BATCH, BATCH) if c in every.columns], F.lit(1))
    if alone:
        return every.withColumn(FIRST_BATCH, first)
    every = every.withColumn(FIRST_BATCH, F.min(first).over(Window.partitionBy(s.key))).withColumn("_age", -F.col(BATCH))
    # Of equal copies, the one that landed first stays.
    return latest_per_key(every, s.key, s.version_col, ["_age"]).drop("_age")


def _with_changes(store: LayerStore, versions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Versions as their changes leave them; hidden where deleted, or where no version is known."""
    s = store.settings
    deleted = F.coalesce(F.col("last_change.v.op") == "D", F.lit(False))
    return versions.join(summaries, s.key, "full").withColumns({
        s.status: F.coalesce("last_status.v", s.status),
        s.measure: F.coalesce("last_amount.v", s.measure),
        "last_change_at": F.col("last_change.v.changed_at"),
        CHANGES: F.when(F.col("last_change").isNotNull(), F.struct("last_change", "last_status", "last_amount")),
        HIDDEN: F.col(s.version_col).isNull() | deleted,
    }).drop("last_change", "last_status", "last_amount")


def upsert(
    store: LayerStore,
    run: RunContext,
    rows: DataFrame | None = None,
    changes: DataFrame | None = None,
    replace: bool = False,
    gated: bool = False,
    before_publish: Callable[[str, DataFrame | None, DataFrame], None] | None = None,
    **notes,
) -> int:
    """Merge silver rows, one per appointment, and change summaries into stored silver and publish
    the result. Returns the visible rows of the rewritten parts; without rows and changes, nothing
    is written.

    With ``replace``, nothing stored stays. With ``gated``, the silver gate decides before the new
    parts become current. ``before_publish`` gets the new version's name and the visible rows of
    the rewritten parts before and after.
    """
    s, table = store.settings, store.settings.silver_table
    known = store.notes("silver", table)
    count = int(known.get("dealt_to", store.spark.conf.get(PARTS_SETTING, DEFAULT_PARTS)))
    part = F.pmod(F.xxhash64(s.key), F.lit(count)).cast("int")
    incoming = [frame.persist() for frame in (rows, changes) if frame is not None]
    try:
        keys = _together(*[frame.select(part.alias(PART)) for frame in incoming])
        touched = [r[0] for r in keys.distinct().collect()]  # at most ``count``
        if not touched:
            return 0
        stored = None
        if not replace and store.current_version_location("silver", table):
            split = store.parts("silver", table) is not None
            stored = store.read_stored("silver", table, touched if split else None)
            touched = touched if split else range(count)
        else:
            touched = range(count)
        merged = _latest_versions(store, stored, rows)
        summaries = _together(None if stored is None else merged_changes(store, stored), changes)
        if summaries is not None:
            merged = _with_changes(store, merged, merge_summaries(summaries))
        version = version_tag(run)
        shown = F.count_if(~F.col(HIDDEN)) if HIDDEN in merged.columns else F.count(F.lit(1))
        # Rows are together by key here; moving them again, by part, would only make fewer files.
        if stored is None:  # persisted rows come in as many pieces as the shuffle had, however small
            merged = merged.coalesce(max(count, store.spark.sparkContext.defaultParallelism))
        written = store.write_version(merged.withColumn(PART, part), "silver", table, version, (PART,), shown=shown)
        new = store.read_version("silver", table, version)
        if gated:
            q.gate(new, silver_checks(s), f"silver ({store.name('silver', table)})")
        if before_publish is not None:
            before_publish(version, None if stored is None else visible(stored), new)
        store.publish_version("silver", table, version, touched, **(known | {"dealt_to": count} | notes))
        return written["shown"]
    finally:
        for frame in incoming:
            frame.unpersist()
