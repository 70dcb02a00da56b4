-- Patients in hospital at the end of each day, with admissions and discharges that day.
WITH v AS (
  SELECT * FROM admissions WHERE NOT coalesce(discharged_at < admitted_at, false)
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(admitted_at) AS DATE), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM v
)
SELECT day,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE CAST(admitted_at AS DATE) = day) AS admitted,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE CAST(discharged_at AS DATE) = day) AS discharged,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE admitted_at < day + INTERVAL 1 DAY
      AND (discharged_at IS NULL OR discharged_at >= day + INTERVAL 1 DAY)) AS in_hospital
FROM days
