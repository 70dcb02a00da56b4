-- Row count and pass flag per landed table.
SELECT 'raw_appointments' AS table_name, CAST(count(*) AS BIGINT) AS rows, count(*) > 0 AS passed FROM raw_appointments
UNION ALL SELECT 'doctors', count(*), count(*) > 0 FROM doctors
UNION ALL SELECT 'patients', count(*), count(*) > 0 FROM patients
UNION ALL SELECT 'admissions', count(*), count(*) > 0 FROM admissions
UNION ALL SELECT 'invoices', count(*), count(*) > 0 FROM invoices
UNION ALL SELECT 'appointment_changes', count(*), count(*) > 0 FROM appointment_changes
