-- Bronze rows silver does not keep, with the first reason each was rejected.
WITH t AS (
  SELECT _ingest_seq, appointment_id, doctor_id, bill_amount,
    CASE WHEN regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bill_amount, ' ') AS DOUBLE)
         WHEN trim(bill_amount, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS amt
  FROM raw_appointments
), r AS (
  SELECT *,
    CASE WHEN appointment_id IS NULL THEN 'missing_key'
         WHEN doctor_id IS NULL THEN 'missing_doctor'
         WHEN NOT coalesce(amt > 0 AND isfinite(amt), false) THEN 'bad_amount' END AS why
  FROM t
), k AS (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY why IS NULL DESC, _ingest_seq DESC) AS rn FROM r
)
SELECT _ingest_seq, appointment_id, bill_amount, coalesce(why, 'superseded') AS reason
FROM k WHERE why IS NOT NULL OR rn > 1
