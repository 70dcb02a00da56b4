-- Rows entering silver, removed as invalid, removed as duplicates, and kept.
WITH t AS (
  SELECT appointment_id,
         appointment_id IS NOT NULL AND doctor_id IS NOT NULL AND coalesce(
           CASE WHEN regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(bill_amount, ' ') AS DOUBLE) > 0
                     AND isfinite(TRY_CAST(trim(bill_amount, ' ') AS DOUBLE)) END, false) AS ok
  FROM raw_appointments
)
SELECT CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS invalid_rows,
       CAST(count(*) FILTER (WHERE ok) - count(DISTINCT appointment_id) FILTER (WHERE ok) AS BIGINT) AS duplicate_rows,
       CAST(count(DISTINCT appointment_id) FILTER (WHERE ok) AS BIGINT) AS silver_rows
FROM t
