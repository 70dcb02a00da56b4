-- Per patient: completed visits, distinct doctors, the most frequent doctor and its share.
WITH p AS (
  SELECT patient_id, doctor_id, count(*) AS n FROM {completed} WHERE patient_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY patient_id) AS visits, count(*) OVER (PARTITION BY patient_id) AS doctors,
         row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, doctor_id) AS rn
  FROM p
)
SELECT patient_id, CAST(visits AS BIGINT) AS visits, CAST(doctors AS BIGINT) AS doctors,
       doctor_id AS main_doctor_id, CAST(n AS BIGINT) AS main_doctor_visits,
       CAST((2 * n * 10000 + visits) // (2 * visits) AS DOUBLE) / 10000 AS continuity
FROM r WHERE rn = 1
