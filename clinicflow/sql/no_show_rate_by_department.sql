-- Monthly no-show and cancellation rates per department.
WITH a AS (
  SELECT department, CAST(date_trunc('month', event_date) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS appointments,
         CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
         CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancellations
  FROM {silver} GROUP BY ALL
)
SELECT *,
       CAST((2 * no_shows * 10000 + appointments) // (2 * appointments) AS DOUBLE) / 10000 AS no_show_rate,
       CAST((2 * cancellations * 10000 + appointments) // (2 * appointments) AS DOUBLE) / 10000 AS cancel_rate
FROM a
