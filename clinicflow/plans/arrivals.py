"""What of the raw feed has been landed: the number of the last batch and its high-water mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from clinicflow.run import RunContext
from clinicflow.sources.layers import BATCH, LayerStore
from clinicflow.storage import exists

MARKS_TABLE = "appointments_watermarks"
MARKS_SCHEMA = "batch_number int, batch_id string, high_water timestamp_ntz, rows long, landed_at timestamp"


def forget_marks(store: LayerStore) -> None:
    """Called before bronze is replaced: marks of its earlier batches no longer hold."""
    if exists(store.spark, store.location("bronze", MARKS_TABLE)):
        store.write(store.spark.createDataFrame([], MARKS_SCHEMA), "bronze", MARKS_TABLE)


def record_mark(store: LayerStore, run: RunContext, batch: int, high_water: str, rows: int) -> None:
    row = (batch, run.batch_id, high_water, rows, run.started)
    mark = store.spark.createDataFrame([row], MARKS_SCHEMA.replace("timestamp_ntz", "string"))
    store.write(mark.withColumn("high_water", F.col("high_water").cast("timestamp_ntz")), "bronze", MARKS_TABLE, mode="append")


def last_landed(store: LayerStore, arrival_col: str) -> tuple[int, datetime | None]:
    """Number and high-water mark of the last landed batch; 0 and None for an empty store.

    Without marks, as after a full refresh, both come from the stored rows, provided that they
    were written to the end.
    """
    spark, bronze = store.spark, store.settings.bronze_table
    found = None
    if exists(spark, store.location("bronze", MARKS_TABLE)):
        marks = spark.read.schema(MARKS_SCHEMA).parquet(store.location("bronze", MARKS_TABLE))
        found = marks.agg(F.max("batch_number"), F.max("high_water")).first()
    if (found is None or found[0] is None) and exists(spark, f"{store.location('bronze', bronze)}/_SUCCESS"):
        found = store.read("bronze", bronze).agg(F.max(BATCH), F.max(arrival_col)).first()
    return (found[0] or 0, found[1]) if found else (0, None)
