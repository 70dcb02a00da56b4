-- Registered patients, patients seen, patients with a completed appointment.
SELECT (SELECT CAST(count(DISTINCT patient_id) AS BIGINT) FROM patients) AS registered_patients,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients_seen,
       CAST(count(DISTINCT patient_id) FILTER (WHERE status = 'completed') AS BIGINT) AS patients_completed
FROM {silver}
