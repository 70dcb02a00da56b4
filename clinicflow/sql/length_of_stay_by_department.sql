-- Stay length per department: admissions, open and impossible stays, mean and longest stay.
WITH a AS (
  SELECT array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department,
         discharged_at IS NULL AS is_open, coalesce(discharged_at < admitted_at, false) AS invalid_stay,
         CASE WHEN discharged_at >= admitted_at THEN epoch_us(discharged_at) - epoch_us(admitted_at) END AS us
  FROM admissions
)
SELECT department, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS open_stays,
       CAST(count(*) FILTER (WHERE invalid_stay) AS BIGINT) AS invalid_stays,
       CASE WHEN count(us) > 0 THEN
         CAST((2 * CAST(sum(us) AS HUGEINT) * 100 + 86400000000 * count(us)) // (2 * 86400000000 * count(us)) AS DOUBLE) / 100
       END AS avg_stay_days,
       CAST(max(us) AS DOUBLE) / 86400000000 AS max_stay_days
FROM a GROUP BY department
