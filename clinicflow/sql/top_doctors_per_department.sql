-- Three highest-earning doctors per department, ties kept.
WITH p AS (
  SELECT department, doctor_id, CAST(count(*) AS BIGINT) AS records,
         CAST(round(sum(CAST(bill_amount AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue
  FROM {completed} GROUP BY ALL
)
SELECT department, doctor_id, records, revenue,
       CAST(rank() OVER (PARTITION BY department ORDER BY revenue DESC) AS INTEGER) AS dept_rank
FROM p
QUALIFY rank() OVER (PARTITION BY department ORDER BY revenue DESC) <= 3
