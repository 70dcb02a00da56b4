-- Per patient: visits, completed visits, first and last visit, billed total, distinct doctors.
SELECT patient_id,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       min(visit_date) AS first_visit, max(visit_date) AS last_visit,
       CAST(coalesce(round(sum(CAST(bill_amount AS DECIMAL(18,4))) FILTER (WHERE status = 'completed'), 2), 0) AS DOUBLE) AS total_billed,
       CAST(count(DISTINCT doctor_id) AS BIGINT) AS doctors
FROM {silver} WHERE patient_id IS NOT NULL GROUP BY patient_id
