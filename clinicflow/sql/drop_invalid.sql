-- Rows with a key, a doctor and a finite positive amount; copies kept.
WITH t AS (
  SELECT _ingest_seq, appointment_id, doctor_id,
    CASE WHEN regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bill_amount, ' ') AS DOUBLE)
         WHEN trim(bill_amount, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS bill_amount
  FROM raw_appointments
)
SELECT * FROM t
WHERE appointment_id IS NOT NULL AND doctor_id IS NOT NULL AND bill_amount > 0 AND isfinite(bill_amount)
