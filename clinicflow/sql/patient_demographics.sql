-- Completed appointments, distinct patients and mean bill by age group and gender.
SELECT age_group, lower(trim(gender, ' ')) AS gender,
       CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
       CAST((2 * CAST(sum(CAST(bill_amount AS DECIMAL(18,4))) * 10000 AS HUGEINT) + 100 * count(bill_amount))
            // (200 * count(bill_amount)) AS DOUBLE) / 100 AS avg_bill
FROM {completed} GROUP BY ALL
