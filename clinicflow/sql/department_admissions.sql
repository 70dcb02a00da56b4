-- Admissions, distinct patients and open stays per department, admission type and month.
SELECT array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department,
       lower(trim(admission_type, ' ')) AS admission_type,
       CAST(date_trunc('month', admitted_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE discharged_at IS NULL) AS BIGINT) AS still_open
FROM admissions
GROUP BY ALL
