-- Appointments by outcome and waits per doctor and day.
SELECT doctor_id, event_date,
       CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       CASE WHEN count(wait_time_mins) > 0 THEN
         CAST(sign(sum(wait_time_mins)) * ((2 * abs(sum(wait_time_mins)) * 100 + count(wait_time_mins)) // (2 * count(wait_time_mins))) AS DOUBLE) / 100
       END AS avg_wait_mins,
       max(wait_time_mins) AS max_wait_mins
FROM {silver} GROUP BY ALL
