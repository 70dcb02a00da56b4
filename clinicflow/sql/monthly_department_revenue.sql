-- Completed appointments and revenue per department and month.
SELECT department, CAST(date_trunc('month', event_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS records,
       CAST(round(sum(CAST(bill_amount AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue,
       CAST((2 * CAST(sum(CAST(bill_amount AS DECIMAL(18,4))) * 10000 AS HUGEINT) + 100 * count(bill_amount))
            // (200 * count(bill_amount)) AS DOUBLE) / 100 AS avg_amount
FROM {completed}
GROUP BY ALL
