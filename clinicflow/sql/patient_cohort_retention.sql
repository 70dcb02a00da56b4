-- Of patients first seen in a month, how many return k months later.
WITH a AS (
  SELECT DISTINCT patient_id, CAST(date_trunc('month', event_date) AS DATE) AS month
  FROM {completed} WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
), c AS (
  SELECT *, min(month) OVER (PARTITION BY patient_id) AS cohort FROM a
), g AS (
  SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS month_offset, CAST(count(*) AS BIGINT) AS active
  FROM c GROUP BY ALL
), s AS (
  SELECT *, max(CASE WHEN month_offset = 0 THEN active END) OVER (PARTITION BY cohort) AS cohort_size FROM g
)
SELECT cohort, month_offset, cohort_size, active,
       CAST((2 * active * 10000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10000 AS retention
FROM s
