-- Department summary: revenue rounded to whole units (as double), mean amount to 2 places.
SELECT department,
       CAST(count(*) AS BIGINT) AS total_records,
       CAST(round(sum(CAST(bill_amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_revenue,
       CAST((2 * CAST(sum(CAST(bill_amount AS DECIMAL(18,4))) * 10000 AS HUGEINT) + 100 * count(bill_amount))
            // (200 * count(bill_amount)) AS DOUBLE) / 100 AS avg_amount
FROM {completed}
GROUP BY department
