-- Silver appointments: typed, valid, imputed, latest version per key, standardised, with features.
WITH typed AS (
  SELECT
    _ingest_seq, appointment_id, doctor_id, patient_id, department, city, status, gender,
    CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(age, ' ') AS DOUBLE)) AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(trim(wait_time_mins, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(wait_time_mins, ' ') AS DOUBLE)) AS INTEGER) END AS wait_time_mins,
    CASE WHEN regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trim(bill_amount, ' ') AS DOUBLE)
         WHEN trim(bill_amount, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS bill_amount,
    CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trim(rating, ' ') AS DOUBLE)
         WHEN trim(rating, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS rating,
    tip_amount,
    CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(visit_date, '%Y-%m-%d %H:%M:%S') END AS visit_date,
    treatment, received_at, notes
  FROM raw_appointments
),
valid AS (
  SELECT * REPLACE (
    CASE WHEN rating IS NULL OR isnan(rating) THEN 4.0 ELSE rating END AS rating,
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0.0 ELSE tip_amount END AS tip_amount)
  FROM typed
  WHERE appointment_id IS NOT NULL AND doctor_id IS NOT NULL
    AND bill_amount > 0 AND isfinite(bill_amount)
),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY _ingest_seq DESC) = 1
)
SELECT
  _ingest_seq, appointment_id, doctor_id, patient_id,
  array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department,
  array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
  lower(trim(status, ' ')) AS status,
  lower(trim(gender, ' ')) AS gender,
  age, wait_time_mins, bill_amount, rating, tip_amount, visit_date, treatment, received_at, notes,
  CAST(hour(visit_date) AS INTEGER) AS event_hour,
  CAST(month(visit_date) AS INTEGER) AS event_month,
  CAST(visit_date AS DATE) AS event_date,
  isodow(visit_date) >= 6 AS is_weekend,
  CASE WHEN hour(visit_date) BETWEEN 6 AND 11 THEN 'Morning'
       WHEN hour(visit_date) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN hour(visit_date) BETWEEN 17 AND 20 THEN 'Evening'
       ELSE 'Night' END AS time_of_day,
  CASE WHEN age < 18 THEN 'Child' WHEN age < 60 THEN 'Adult' ELSE 'Senior' END AS age_group
FROM latest
