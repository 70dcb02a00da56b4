-- References matching no row of their target, per reference column.
WITH r AS (
  SELECT 'raw_appointments.doctor_id' AS reference, CAST(doctor_id AS VARCHAR) AS v, doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) AS orphan FROM raw_appointments WHERE doctor_id IS NOT NULL
  UNION ALL SELECT 'admissions.doctor_id', CAST(doctor_id AS VARCHAR), doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) FROM admissions WHERE doctor_id IS NOT NULL
  UNION ALL SELECT 'raw_appointments.patient_id', CAST(patient_id AS VARCHAR), patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) FROM raw_appointments WHERE patient_id IS NOT NULL
  UNION ALL SELECT 'admissions.patient_id', CAST(patient_id AS VARCHAR), patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) FROM admissions WHERE patient_id IS NOT NULL
  UNION ALL SELECT 'invoices.patient_id', CAST(patient_id AS VARCHAR), patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) FROM invoices WHERE patient_id IS NOT NULL
  UNION ALL SELECT 'invoices.admission_id', CAST(admission_id AS VARCHAR), admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL) FROM invoices WHERE admission_id IS NOT NULL
  UNION ALL SELECT 'invoices.appointment_id', appointment_id, appointment_id NOT IN (SELECT appointment_id FROM raw_appointments WHERE appointment_id IS NOT NULL) FROM invoices WHERE appointment_id IS NOT NULL
  UNION ALL SELECT 'appointment_changes.appointment_id', appointment_id, appointment_id NOT IN (SELECT appointment_id FROM raw_appointments WHERE appointment_id IS NOT NULL) FROM appointment_changes WHERE appointment_id IS NOT NULL
)
SELECT reference, CAST(count(*) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT v) FILTER (WHERE orphan) AS BIGINT) AS orphan_values
FROM r GROUP BY reference
