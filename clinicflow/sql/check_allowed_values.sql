-- Each distinct raw status with its row count and whether it is allowed (NULL is).
SELECT status, CAST(count(*) AS BIGINT) AS rows,
       status IS NULL OR status IN ('completed', 'cancelled', 'no_show') AS allowed
FROM raw_appointments GROUP BY status
