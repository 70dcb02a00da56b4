-- Doctor leaderboard: exact decimal sums and means, rank with gaps, tier by rank.
WITH per AS (
  SELECT doctor_id,
         CAST(count(*) AS BIGINT) AS total_records,
         sum(CAST(bill_amount AS DECIMAL(18,4))) AS s, count(bill_amount) AS n,
         sum(CAST(rating AS DECIMAL(18,4))) AS rs, count(rating) AS rn
  FROM {completed} GROUP BY doctor_id
), kpi AS (
  SELECT doctor_id, total_records,
         CAST(round(s, 2) AS DOUBLE) AS total_revenue,
         CAST((2 * CAST(s * 10000 AS HUGEINT) + 100 * n) // (200 * n) AS DOUBLE) / 100 AS avg_amount,
         CAST((2 * CAST(rs * 10000 AS HUGEINT) + 100 * rn) // (200 * rn) AS DOUBLE) / 100 AS avg_rating
  FROM per
)
SELECT doctor_id, total_records, total_revenue, avg_amount, avg_rating,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS rank,
       CASE WHEN rank() OVER (ORDER BY total_revenue DESC) <= 3 THEN 'Gold'
            WHEN rank() OVER (ORDER BY total_revenue DESC) <= 10 THEN 'Silver'
            ELSE 'Bronze' END AS tier
FROM kpi
