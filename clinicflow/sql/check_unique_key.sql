-- Rows, distinct values (NULL as one value) and surplus rows per identifying column.
WITH u AS (
  SELECT 'raw_appointments._ingest_seq' AS "column", count(*) AS rows, count(DISTINCT _ingest_seq) + max(CASE WHEN _ingest_seq IS NULL THEN 1 ELSE 0 END) AS d FROM raw_appointments
  UNION ALL SELECT 'raw_appointments.appointment_id', count(*), count(DISTINCT appointment_id) + max(CASE WHEN appointment_id IS NULL THEN 1 ELSE 0 END) FROM raw_appointments
  UNION ALL SELECT 'doctors.doctor_id', count(*), count(DISTINCT doctor_id) + max(CASE WHEN doctor_id IS NULL THEN 1 ELSE 0 END) FROM doctors
  UNION ALL SELECT 'doctors.doctor_code', count(*), count(DISTINCT doctor_code) + max(CASE WHEN doctor_code IS NULL THEN 1 ELSE 0 END) FROM doctors
  UNION ALL SELECT 'patients.patient_id', count(*), count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) FROM patients
  UNION ALL SELECT 'admissions.admission_id', count(*), count(DISTINCT admission_id) + max(CASE WHEN admission_id IS NULL THEN 1 ELSE 0 END) FROM admissions
  UNION ALL SELECT 'invoices.invoice_id', count(*), count(DISTINCT invoice_id) + max(CASE WHEN invoice_id IS NULL THEN 1 ELSE 0 END) FROM invoices
  UNION ALL SELECT 'appointment_changes.change_id', count(*), count(DISTINCT change_id) + max(CASE WHEN change_id IS NULL THEN 1 ELSE 0 END) FROM appointment_changes
)
SELECT "column", CAST(rows AS BIGINT) AS rows, CAST(d AS BIGINT) AS distinct_values,
       CAST(rows - d AS BIGINT) AS violations, rows = d AS passed
FROM u
