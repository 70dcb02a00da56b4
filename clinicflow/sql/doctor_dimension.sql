-- Doctor register rows with standardised labels and silver appointment counts.
SELECT d.doctor_id, d.doctor_code, d.full_name,
  array_to_string(list_transform(string_split(lower(trim(d.department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department,
  d.specialty,
  array_to_string(list_transform(string_split(lower(trim(d.city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
  d.hired_on, d.is_active, coalesce(c.n, 0) AS appointments
FROM doctors d
LEFT JOIN (SELECT doctor_id, CAST(count(*) AS BIGINT) AS n FROM {silver} GROUP BY doctor_id) c USING (doctor_id)
