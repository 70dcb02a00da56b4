-- Outcomes, completion rate, completed revenue and mean rating per doctor, with the register name.
WITH a AS (
  SELECT doctor_id, CAST(count(*) AS BIGINT) AS appointments,
         CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
         CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
         CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_show,
         sum(CAST(bill_amount AS DECIMAL(18,4))) FILTER (WHERE status = 'completed') AS rev,
         sum(CAST(rating AS DECIMAL(18,4))) FILTER (WHERE status = 'completed') AS rs
  FROM {silver} GROUP BY doctor_id
)
SELECT a.doctor_id, d.full_name, appointments, completed, cancelled, no_show,
       CAST((2 * completed * 10000 + appointments) // (2 * appointments) AS DOUBLE) / 10000 AS completion_rate,
       CAST(coalesce(round(rev, 2), 0) AS DOUBLE) AS revenue,
       CASE WHEN completed > 0 THEN CAST((2 * CAST(rs * 10000 AS HUGEINT) + 100 * completed) // (200 * completed) AS DOUBLE) / 100 END AS avg_rating
FROM a LEFT JOIN doctors d USING (doctor_id)
