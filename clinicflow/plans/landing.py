"""Landing variants: a folder of CSV files, and incremental batches with a high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans import appointments as appt
from clinicflow.plans.arrivals import last_landed, record_mark
from clinicflow.plans.refresh import land_bronze
from clinicflow.run import RunContext
from clinicflow.sources.layers import LayerStore
from clinicflow.sources.tables import has_whole_lines, read_csv


def land_csv_folder(spark: SparkSession, folder: str, store: LayerStore, run: RunContext | None = None) -> int:
    """Read a folder of header CSV files (types inferred from all values) and land the rows
    as bronze, gated as any bronze landing. Several tasks share a large file, unless its text holds
    line breaks."""
    raw = read_csv(spark, folder, multi_line=not has_whole_lines(spark, folder))
    return land_bronze(raw, store, run or RunContext())


def land_increment(raw: DataFrame, store: LayerStore, arrival_col: str = "received_at", run: RunContext | None = None) -> int:
    """Append to bronze the raw rows that arrived after the highest arrival time already
    landed (all rows on the first run), tagged with the next batch number; record the new
    high-water mark. A run with nothing new leaves bronze as it is. Returns rows appended.

    Each batch has a folder of its own, and its mark is taken from the rows written, during
    the write. A run that stops before its mark is recorded is repeated under the same batch
    number and replaces what it left behind."""
    run = run or RunContext()
    s = store.settings
    last, high_water = last_landed(store, arrival_col)
    new = raw if high_water is None else raw.where(F.col(arrival_col) > F.lit(high_water))
    if last and new.isEmpty():
        return 0
    written = store.write_batch(
        appt.bronze_rows(new, s, run), "bronze", s.bronze_table, last + 1, high_water=F.max(F.col(arrival_col).cast("string"))
    )
    if written["rows"]:
        record_mark(store, run, last + 1, written["high_water"], written["rows"])
    return written["rows"]
