"""Silver cleaning and gold marts on the edge table."""

from clinicflow.plans import appointments as appt
from clinicflow.plans import gold

from .edge_rows import d, frame


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_silver_rows_follow_every_cleaning_rule(spark):
    silver = by_key(appt.silver_from_raw(frame(spark)).collect(), "appointment_id")
    assert sorted(silver) == ["A01", "A02", "A03", "A04", "A05", "A06", "A07", "A08", "A09", "A14"]
    expected = {
        "A01": ("Cardiology", "New York", "completed", 17, 10, 100.0, 5.0, d(5), 5, False, "Night", "Child"),
        "A02": ("Cardiology", "London", "completed", 18, 20, 200.5, 4.0, d(5), 6, False, "Morning", "Adult"),
        "A03": ("Ent", "Pune", "completed", 59, 5, 300.5, 3.0, d(6), 11, True, "Morning", "Adult"),
        "A04": ("Ob-gyn", "Pune", "completed", 60, 0, 150.0, 4.0, d(7), 12, True, "Afternoon", "Senior"),
        "A05": ("General Medicine", "Pune", "completed", None, 15, 150.0, 2.0, d(9), 16, False, "Afternoon", "Senior"),
        "A06": (None, "Pune", "completed", 40, 30, 450.0, 4.0, d(10), 17, False, "Evening", "Adult"),
        "A07": ("Cardiology", "Pune", "cancelled", 40, 30, 999.0, 1.0, d(10), 20, False, "Evening", "Adult"),
        "A08": ("Ent", "Pune", "no_show", 34, 30, 50.0, 1.0, d(10), 21, False, "Night", "Adult"),
        "A09": ("Ent", "Pune", "completed", 30, None, 10.0, 4.0, None, None, None, "Night", "Adult"),
        "A14": ("Ent", "Pune", None, 30, 5, 80.0, 4.0, d(11), 9, False, "Morning", "Adult"),
    }
    cols = ("department", "city", "status", "age", "wait_time_mins", "bill_amount", "rating",
            "event_date", "event_hour", "is_weekend", "time_of_day", "age_group")
    for key, want in expected.items():
        got = tuple(silver[key][c] for c in cols)
        assert got == want, (key, got, want)
    assert silver["A02"]["tip_amount"] == 2.5 and silver["A01"]["tip_amount"] == 0.0


def test_cleaning_funnel_accounts_for_every_row(spark):
    row = appt.cleaning_funnel(frame(spark)).first()
    assert (row.bronze_rows, row.invalid_rows, row.duplicate_rows, row.silver_rows) == (16, 5, 1, 10)


def test_quarantine_gives_first_reason_and_completes_silver(spark):
    rows = appt.quarantine_rows(frame(spark)).collect()
    reasons = {(r["_ingest_seq"], r["reason"]) for r in rows}
    assert reasons == {(10, "missing_doctor"), (11, "bad_amount"), (12, "bad_amount"), (13, "bad_amount"),
                       (15, "bad_amount"), (6, "superseded")}
    assert len(rows) + appt.silver_from_raw(frame(spark)).count() == 16


def test_entity_kpis_rank_with_gaps(spark):
    done = appt.completed(appt.silver_from_raw(frame(spark)))
    rows = {r["doctor_id"]: tuple(r)[1:] for r in gold.entity_kpis(done).collect()}
    assert rows == {
        "D5": (1, 450.0, 450.0, 4.0, 1, "Gold"),
        "D1": (2, 300.5, 150.25, 4.5, 2, "Gold"),
        "D2": (1, 300.5, 300.5, 3.0, 2, "Gold"),
        "D3": (1, 150.0, 150.0, 4.0, 4, "Silver"),
        "D4": (1, 150.0, 150.0, 2.0, 4, "Silver"),
        "D6": (1, 10.0, 10.0, 4.0, 6, "Silver"),
    }


def test_category_kpis_round_half_away_from_zero(spark):
    done = appt.completed(appt.silver_from_raw(frame(spark)))
    rows = {r["department"]: tuple(r)[1:] for r in gold.category_kpis(done).collect()}
    assert rows == {
        None: (1, 450.0, 450.0),
        "Ent": (2, 311.0, 155.25),
        "Cardiology": (2, 301.0, 150.25),
        "General Medicine": (1, 150.0, 150.0),
        "Ob-gyn": (1, 150.0, 150.0),
    }


def test_daily_trends_compare_with_previous_observed_day(spark):
    done = appt.completed(appt.silver_from_raw(frame(spark)))
    rows = [tuple(r) for r in gold.daily_trends(done).orderBy("event_date").collect()]
    assert rows == [
        (None, 1, 10.0, 10.0, None, "Same"),
        (d(5), 2, 300.5, 310.5, 10.0, "Up"),
        (d(6), 1, 300.5, 611.0, 300.5, "Same"),
        (d(7), 1, 150.0, 761.0, 300.5, "Down"),
        (d(9), 1, 150.0, 911.0, 150.0, "Same"),
        (d(10), 1, 450.0, 1361.0, 150.0, "Up"),
    ]


def test_silver_is_idempotent_and_partitioning_independent(spark):
    raw = frame(spark)
    once = appt.silver_from_raw(raw)
    again = appt.silver_from_raw(raw.repartition(5))
    cols = ["appointment_id", "department", "status", "bill_amount", "rating", "event_date"]
    assert sorted(once.select(cols).collect()) == sorted(again.select(cols).collect())


def test_quarantine_counts_copies_of_each_version(spark):
    from .edge_rows import ROWS

    # Made-up re-deliveries: 40 copies of the kept version of A02, 25 of an older version,
    # and 10 copies of an invalid row.
    newer = (17,) + ROWS[1][1:]
    rows = ROWS + [ROWS[1]] * 25 + [newer] * 40 + [ROWS[10]] * 10
    bronze = frame(spark, rows)
    out = appt.quarantine_rows(bronze)
    got = {}
    for r in out.collect():
        got[(r["_ingest_seq"], r["reason"])] = got.get((r["_ingest_seq"], r["reason"]), 0) + 1
    assert got[(2, "superseded")] == 26
    assert got[(17, "superseded")] == 39
    assert got[(11, "bad_amount")] == 11
    assert out.count() + appt.silver_from_raw(bronze).count() == len(rows)


def test_lineage_uses_one_clock_reading(spark):
    import datetime as dt

    from clinicflow.run import RunContext

    run = RunContext(started=dt.datetime(2024, 3, 1, 12, 34, 56, tzinfo=dt.timezone.utc), run_id="fixed")
    bronze = appt.bronze_rows(frame(spark), run=run)
    rows = bronze.select("_loaded_at", "_source", "_layer", "_batch_id").distinct().collect()
    assert len(rows) == 1
    assert (rows[0]["_source"], rows[0]["_layer"], rows[0]["_batch_id"]) == ("hospital_app", "bronze", "20240301_123456")
    assert bronze.count() == 16
