-- Appointments, outcomes and waits by department, weekend, part of day and age group.
SELECT department, is_weekend,
  CASE WHEN visit_date IS NULL THEN 'Unknown' ELSE time_of_day END AS time_of_day,
  CASE WHEN age IS NULL THEN 'Unknown' ELSE age_group END AS age_group,
  CAST(count(*) AS BIGINT) AS appointments,
  CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
  CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
  CAST(round(sum(CAST(wait_time_mins AS DECIMAL(18,0))) / count(wait_time_mins), 2) AS DOUBLE) AS avg_wait_mins
FROM {silver}
GROUP BY ALL
