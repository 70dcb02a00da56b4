-- Lenient typing of the raw text columns.
SELECT _ingest_seq, appointment_id,
  CASE WHEN regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bill_amount, ' ') AS DOUBLE)
       WHEN trim(bill_amount, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS bill_amount,
  CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating, ' ') AS DOUBLE)
       WHEN trim(rating, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS rating,
  CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(age, ' ') AS DOUBLE)) AS INTEGER) END AS age,
  CASE WHEN regexp_full_match(trim(wait_time_mins, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(wait_time_mins, ' ') AS DOUBLE)) AS INTEGER) END AS wait_time_mins,
  CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(visit_date, '%Y-%m-%d %H:%M:%S') END AS visit_date
FROM raw_appointments
