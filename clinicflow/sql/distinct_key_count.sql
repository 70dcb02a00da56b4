-- Total rows, distinct keys (NULL as one value) and surplus rows.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT appointment_id) + max(CASE WHEN appointment_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT appointment_id) - max(CASE WHEN appointment_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS surplus_rows
FROM raw_appointments
