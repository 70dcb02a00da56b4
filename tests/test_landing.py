"""CSV round trip, incremental landing with a high-water mark, and streaming jobs on
small made-up inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clinicflow.plans import appointments as appt
from clinicflow.plans import gold
from clinicflow.plans.changes import MERGED_COLUMNS, apply_changes, change_summary
from clinicflow.plans.landing import land_csv_folder, land_increment
from clinicflow.plans.upserts import upsert
from clinicflow.run import RunContext
from clinicflow.sources.layers import LayerStore
from clinicflow.sources.tables import has_whole_lines, read_csv, write_csv
from clinicflow.storage import fresh_location
from clinicflow.streaming.landing import land_stream, read_landed
from clinicflow.streaming.live import keep_current

from .edge_rows import ROWS, SCHEMA, frame

# Made-up notes with quotes, commas, a line break, padding and non-ASCII letters.
NOTES_SCHEMA = "id long, note string, amount string, seen timestamp_ntz"
NOTES = [
    (1, 'said "fine", then left', " 12.50 ", dt.datetime(2024, 1, 1, 8, 0, 0)),
    (2, "line one\nline two", "N/A", dt.datetime(2024, 1, 2, 9, 30, 0)),
    (3, "  padded  ", None, None),
    (4, "café, naïve", "", dt.datetime(2024, 1, 3, 23, 59, 59)),
]


def test_csv_round_trip_keeps_text(spark):
    folder = fresh_location(spark, "test-csv")
    write_csv(spark.createDataFrame(NOTES, NOTES_SCHEMA), folder, files=2)
    back = {r["id"]: r for r in read_csv(spark, folder).collect()}
    assert dict(read_csv(spark, folder).dtypes) == {"id": "bigint", "note": "string", "amount": "string", "seen": "timestamp"}
    assert back[1]["note"] == 'said "fine", then left' and back[1]["amount"] == " 12.50 "
    assert back[2]["note"] == "line one\nline two"
    assert back[3]["note"] == "  padded  " and back[3]["amount"] is None and back[3]["seen"] is None
    assert back[4]["note"] == "café, naïve" and back[4]["amount"] is None
    assert back[4]["seen"] == dt.datetime(2024, 1, 3, 23, 59, 59)


def test_tasks_share_a_large_csv_file(spark, sf0001):
    folder = fresh_location(spark, "test-large-csv")
    write_csv(spark.read.parquet(f"{sf0001}/raw_appointments.parquet"), folder, files=1)
    store = LayerStore(spark, fresh_location(spark, "test-csv-store"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        land_csv_folder(spark, folder, store)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bronze = store.read("bronze", "appointments")
    assert len(bronze.inputFiles()) > 1
    assert bronze.drop("batch_number", "_loaded_at", "_source", "_layer", "_batch_id").exceptAll(read_csv(spark, folder)).isEmpty()


def test_lines_that_are_not_records_are_noticed(spark):
    # Made-up files: quoted fields closed on their line, then text over two lines, and a stray quote.
    for lines, whole in (['a,b', '1,"x, ""y"""', '"",""'], True), (['a,b', '1,"x', 'y"'], False), (['a,b', '1"2,"x', 'y"'], False):
        folder = fresh_location(spark, "test-lines")
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
        assert has_whole_lines(spark, folder) == whole


def arrivals(spark):
    base = dt.datetime(2024, 6, 28)
    rows = [r + (base + dt.timedelta(days=i % 6),) for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, SCHEMA + ", received_at timestamp_ntz")


def test_incremental_landing_appends_each_row_once(spark):
    raw = arrivals(spark)
    store = LayerStore(spark, fresh_location(spark, "test-incremental"))
    cutoff = F.lit(dt.datetime(2024, 7, 1))
    first = land_increment(raw.where(F.col("received_at") < cutoff), store)
    second = land_increment(raw, store)
    third = land_increment(raw, store)
    bronze = store.read("bronze", "appointments")
    assert (first, second, third) == (9, 7, 0)
    assert bronze.count() == 16 and bronze.select("_ingest_seq").distinct().count() == 16
    wrong = bronze.where(
        ((F.col("received_at") < cutoff) & (F.col("batch_number") != 1))
        | ((F.col("received_at") >= cutoff) & (F.col("batch_number") != 2))
    )
    assert wrong.isEmpty()


def stage(df, source, parts):
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("overwrite").parquet(f"{source}/arrived={i:03d}")


def run_twice(start, df, parts):
    root = fresh_location(df.sparkSession, "test-stream")
    source, target, checkpoint = f"{root}/source", f"{root}/target", f"{root}/checkpoint"
    half = len(parts) // 2
    stage(df, source, parts[:half])
    start(f"{source}/arrived=*", target, checkpoint).awaitTermination()
    stage_later = [(i + half, p) for i, p in enumerate(parts[half:])]
    for i, part in stage_later:
        df.where(part).coalesce(1).write.mode("overwrite").parquet(f"{source}/arrived={i:03d}")
    start(f"{source}/arrived=*", target, checkpoint).awaitTermination()
    assert os.path.isdir(checkpoint.replace("file:", ""))
    return target


def test_streams_equal_batch_results_after_restart(spark):
    raw = arrivals(spark)
    parts = [F.col("_ingest_seq") % 4 == k for k in range(4)]
    target = run_twice(lambda s, t, c: land_stream(spark, s, raw.schema, t, c), raw, parts)
    landed = read_landed(spark, target).select("_ingest_seq")
    assert sorted(r[0] for r in landed.collect()) == sorted(r[0] for r in ROWS)


def test_live_daily_table_with_late_versions_and_many_copies(spark):
    # Made-up re-deliveries: 300 copies of A02's first version, then its newer version.
    rows = ROWS + [ROWS[1]] * 300 + [(17,) + ROWS[1][1:]]
    at = dt.datetime(2024, 6, 28)
    raw = spark.createDataFrame([r + (at,) for r in rows], SCHEMA + ", received_at timestamp_ntz")
    # Rows arrive out of version order: the newer invalid A03 first, the older valid one later.
    order = [F.col("_ingest_seq").isin(15, 14, 16, 17), F.col("_ingest_seq").isin(1, 2, 3, 4, 5),
             F.col("_ingest_seq").isin(6, 7, 8, 9, 10), F.col("_ingest_seq").isin(11, 12, 13)]
    store = LayerStore(spark, fresh_location(spark, "test-live"))
    run_twice(lambda s, t, c: keep_current(spark, store, c, (s, raw.schema)), raw, order)
    done = appt.completed(appt.silver_from_raw(raw))
    for table, want in (("daily_trends", gold.daily_trends(done)), ("entity_kpis", gold.entity_kpis(done)), ("category_kpis", gold.category_kpis(done))):
        got = store.read("gold", table)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_change_stream_handles_late_and_repeated_changes(spark):
    raw = arrivals(spark)
    silver = appt.silver_from_raw(raw)
    t = dt.datetime(2024, 7, 10)
    changes = spark.createDataFrame(
        [
            (1, "A01", "U", " Cancelled", None, t, t),
            (2, "A01", "U", "completed", "120.00", t - dt.timedelta(days=1), t),  # older, arrives with it
            (3, "A02", "D", None, None, t, t),
            (3, "A02", "D", None, None, t, t + dt.timedelta(days=1)),  # re-delivered
            (4, "A04", "U", None, "-3", t, t),
            (5, "ZZZ", "U", "completed", None, t, t),  # unknown appointment
        ],
        "change_id long, appointment_id string, op string, new_status string, new_bill_amount string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz",
    )
    batch = apply_changes(silver, change_summary(changes)).select(*MERGED_COLUMNS)
    got = {r["appointment_id"]: (r["status"], r["bill_amount"]) for r in batch.collect()}
    assert "A02" not in got and "ZZZ" not in got
    assert got["A01"] == ("cancelled", 120.0) and got["A04"] == ("completed", 150.0)
    parts = [F.col("change_id").isin(1, 3), F.col("change_id").isin(2, 4, 5)]
    store = LayerStore(spark, fresh_location(spark, "test-live"))
    upsert(store, RunContext(), silver)
    run_twice(lambda s, t, c: keep_current(spark, store, c, changes=(s, changes.schema)), changes, parts)
    streamed = store.read_current("silver", "appointments").select(*MERGED_COLUMNS)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
    # Deleted and changed appointments left their old totals.
    want = gold.entity_kpis(appt.completed(store.read_current("silver", "appointments")))
    got = store.read("gold", "entity_kpis")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
