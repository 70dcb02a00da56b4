-- Bronze gate report: non-empty table and no NULL key.
SELECT 'not_empty' AS "check", CAST(NULL AS VARCHAR) AS "column",
       CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations, count(*) > 0 AS passed
FROM raw_appointments
UNION ALL
SELECT 'no_nulls', 'appointment_id', CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT),
       count(*) FILTER (WHERE appointment_id IS NULL) = 0
FROM raw_appointments
