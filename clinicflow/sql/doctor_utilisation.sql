-- Completed appointments per working day of every active doctor.
WITH daily AS (
  SELECT doctor_id, event_date, count(*) AS n FROM {completed}
  WHERE isodow(event_date) < 6 GROUP BY ALL
),
active AS (
  SELECT d.doctor_id, any_value(d.full_name) AS full_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS completed,
    CAST(count(n) AS BIGINT) AS days_worked, CAST(coalesce(max(n), 0) AS BIGINT) AS busiest_day
  FROM doctors d LEFT JOIN daily USING (doctor_id) WHERE is_active GROUP BY d.doctor_id
),
days AS (SELECT CAST(count(DISTINCT event_date) AS BIGINT) AS working_days FROM daily)
SELECT active.*, working_days, completed / nullif(working_days, 0) AS per_working_day,
  completed / nullif((SELECT avg(completed) FROM active), 0) AS load
FROM active, days
