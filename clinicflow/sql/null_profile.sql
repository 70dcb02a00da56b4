-- NULL count per raw column; empty text, 'N/A', 'unknown' and NaN are values.
WITH t AS (SELECT count(*) AS n FROM raw_appointments),
u AS (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE _ingest_seq IS NULL) AS _ingest_seq,
    count(*) FILTER (WHERE appointment_id IS NULL) AS appointment_id,
    count(*) FILTER (WHERE doctor_id IS NULL) AS doctor_id,
    count(*) FILTER (WHERE patient_id IS NULL) AS patient_id,
    count(*) FILTER (WHERE department IS NULL) AS department,
    count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE status IS NULL) AS status,
    count(*) FILTER (WHERE gender IS NULL) AS gender,
    count(*) FILTER (WHERE age IS NULL) AS age,
    count(*) FILTER (WHERE wait_time_mins IS NULL) AS wait_time_mins,
    count(*) FILTER (WHERE bill_amount IS NULL) AS bill_amount,
    count(*) FILTER (WHERE rating IS NULL) AS rating,
    count(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount,
    count(*) FILTER (WHERE visit_date IS NULL) AS visit_date,
    count(*) FILTER (WHERE treatment IS NULL) AS treatment,
    count(*) FILTER (WHERE received_at IS NULL) AS received_at,
    count(*) FILTER (WHERE notes IS NULL) AS notes
  FROM raw_appointments) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(t.n AS BIGINT) AS total_rows, null_count = 0 AS passed
FROM u, t
