-- For each completed stay, the same patient's next admission within 720 hours.
WITH idx AS (
  SELECT admission_id, patient_id, discharged_at FROM admissions
  WHERE discharged_at IS NOT NULL AND discharged_at >= admitted_at
), cand AS (
  SELECT i.admission_id, a.admission_id AS next_id, a.admitted_at,
         row_number() OVER (PARTITION BY i.admission_id ORDER BY a.admitted_at, a.admission_id) AS rn
  FROM idx i JOIN admissions a
    ON a.patient_id = i.patient_id AND a.admission_id <> i.admission_id
   AND a.admitted_at > i.discharged_at AND a.admitted_at <= i.discharged_at + INTERVAL 720 HOUR
)
SELECT i.admission_id, i.patient_id, c.next_id IS NOT NULL AS readmitted, c.next_id AS next_admission_id,
       CAST(epoch_us(c.admitted_at) - epoch_us(i.discharged_at) AS DOUBLE) / 86400000000 AS gap_days
FROM idx i LEFT JOIN cand c ON c.admission_id = i.admission_id AND c.rn = 1
