"""A 16-row appointments table covering every cleaning edge: day-part and age
boundaries, NULL and NaN ratings, unparsable numbers and dates, duplicate keys where the
newer version is valid or invalid, NULL doctor, zero, negative and unparsable amounts,
and a NULL status. All values are made up for the tests."""

import datetime as dt

SCHEMA = (
    "_ingest_seq long, appointment_id string, doctor_id string, department string, city string, "
    "status string, gender string, age string, wait_time_mins string, bill_amount string, "
    "rating string, tip_amount double, visit_date string"
)

ROWS = [
    (1, "A01", "D1", " cardiology ", "new york", "Completed", "F", "17", "10", "100.00", "5", None, "2024-01-05 05:59:59"),
    (2, "A02", "D1", "CARDIOLOGY", " LONDON", " COMPLETED ", "M", "18", "20", "200.50", None, 2.5, "2024-01-05 06:00:00"),
    (3, "A03", "D2", "ENT", "pune", "completed", "f", "59", "5", "300.50", "3", None, "2024-01-06 11:59:59"),
    (4, "A04", "D3", "ob-gyn", "pune", "completed", "f", "60", "0", "150", "NaN", None, "2024-01-07 12:00:00"),
    (5, "A05", "D4", "general MEDICINE", "pune", "completed", "m", None, "15", "150", "2", None, "2024-01-09 16:59:59"),
    (6, "A06", "D5", None, "pune", "completed", "m", "40", "30", "400", "4", None, "2024-01-10 17:00:00"),
    (7, "A07", "D1", "cardiology", "pune", "Cancelled", "m", "40", "30", "999", "1", None, "2024-01-10 20:59:59"),
    (8, "A08", "D2", "ent", "pune", "NO_SHOW", "f", "34.7", "30", "50", "1", None, "2024-01-10 21:00:00"),
    (9, "A09", "D6", "ent", "pune", "completed", "f", "30", "abc", "10", "4", None, "2024-01-11"),
    (10, "A10", None, "ent", "pune", "completed", "f", "30", "5", "70", "4", None, "2024-01-11 09:00:00"),
    (11, "A11", "D1", "ent", "pune", "completed", "f", "30", "5", "0", "4", None, "2024-01-11 09:00:00"),
    (12, "A12", "D1", "ent", "pune", "completed", "f", "30", "5", "-5", "4", None, "2024-01-11 09:00:00"),
    (13, "A13", "D1", "ent", "pune", "completed", "f", "30", "5", "N/A", "4", None, "2024-01-11 09:00:00"),
    (14, "A06", "D5", None, "pune", "completed", "m", "40", "30", "450", "4", None, "2024-01-10 17:00:00"),
    (15, "A03", "D2", "ENT", "pune", "completed", "f", "59", "5", "-1", "3", None, "2024-01-06 11:59:59"),
    (16, "A14", "D2", "ent", "pune", None, "f", "30", "5", "80", "4", None, "2024-01-11 09:00:00"),
]


def frame(spark, rows=None):
    return spark.createDataFrame(ROWS if rows is None else rows, SCHEMA)


def d(day: int) -> dt.date:
    return dt.date(2024, 1, day)
