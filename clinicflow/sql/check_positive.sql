-- Values at most zero per money column; NULL, NaN and infinity pass.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bill_amount, ' ') AS DOUBLE)
              WHEN trim(bill_amount, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS v
  FROM raw_appointments
), u AS (
  SELECT 'raw_appointments.bill_amount' AS "column", count(*) FILTER (WHERE v <= 0 AND NOT isnan(v)) AS n FROM r
  UNION ALL SELECT 'invoices.amount', count(*) FILTER (WHERE amount <= 0 AND NOT isnan(amount)) FROM invoices
  UNION ALL SELECT 'invoices.insurer_paid', count(*) FILTER (WHERE insurer_paid <= 0 AND NOT isnan(insurer_paid)) FROM invoices
  UNION ALL SELECT 'invoices.patient_paid', count(*) FILTER (WHERE patient_paid <= 0 AND NOT isnan(patient_paid)) FROM invoices
  UNION ALL SELECT 'doctors.consult_fee', count(*) FILTER (WHERE consult_fee <= 0 AND NOT isnan(consult_fee)) FROM doctors
)
SELECT "column", CAST(n AS BIGINT) AS violations, n = 0 AS passed FROM u
