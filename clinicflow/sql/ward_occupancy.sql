-- Per ward and day: admissions, discharges and occupied beds at the end of the day.
WITH v AS (
  SELECT * FROM admissions WHERE NOT coalesce(discharged_at < admitted_at, false)
), days AS (
  SELECT ward, CAST(unnest(generate_series(CAST(min(admitted_at) AS DATE), (SELECT CAST(max(greatest(admitted_at, discharged_at)) AS DATE) FROM v), INTERVAL 1 DAY)) AS DATE) AS day
  FROM v GROUP BY ward
)
SELECT d.ward, d.day,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.ward = d.ward AND CAST(admitted_at AS DATE) = d.day) AS admitted,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.ward = d.ward AND CAST(discharged_at AS DATE) = d.day) AS discharged,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.ward = d.ward AND admitted_at < d.day + INTERVAL 1 DAY
      AND (discharged_at IS NULL OR discharged_at >= d.day + INTERVAL 1 DAY)) AS occupied
FROM days d
