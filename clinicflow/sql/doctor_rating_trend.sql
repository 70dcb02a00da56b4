-- Monthly mean rating per doctor and change from the doctor's previous observed month.
WITH m AS (
  SELECT doctor_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS records,
         CAST((2 * CAST(sum(CAST(rating AS DECIMAL(18,4))) * 10000 AS HUGEINT) + 100 * count(rating))
              // (200 * count(rating)) AS DOUBLE) / 100 AS avg_rating
  FROM {completed} WHERE event_date IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, lag(avg_rating) OVER (PARTITION BY doctor_id ORDER BY month) AS prev_rating FROM m
)
SELECT doctor_id, month, records, avg_rating, prev_rating,
       CAST(round(CAST(avg_rating AS DECIMAL(18,4)) - CAST(prev_rating AS DECIMAL(18,4)), 2) AS DOUBLE) AS change
FROM p
