-- Completed appointments per city and department, with other and total columns.
SELECT city,
  CAST(count(*) FILTER (WHERE department = 'Cardiology') AS BIGINT) AS cardiology,
  CAST(count(*) FILTER (WHERE department = 'Ent') AS BIGINT) AS ent,
  CAST(count(*) FILTER (WHERE department = 'Ob-gyn') AS BIGINT) AS ob_gyn,
  CAST(count(*) FILTER (WHERE department = 'General Medicine') AS BIGINT) AS general_medicine,
  CAST(count(*) FILTER (WHERE department = 'Neurology') AS BIGINT) AS neurology,
  CAST(count(*) FILTER (WHERE department = 'Orthopedics') AS BIGINT) AS orthopedics,
  CAST(count(*) FILTER (WHERE department = 'Pediatrics') AS BIGINT) AS pediatrics,
  CAST(count(*) FILTER (WHERE department = 'Oncology') AS BIGINT) AS oncology,
  CAST(count(*) FILTER (WHERE department = 'Dermatology') AS BIGINT) AS dermatology,
  CAST(count(*) FILTER (WHERE department = 'Emergency') AS BIGINT) AS emergency,
  CAST(count(*) FILTER (WHERE department IS NULL OR department NOT IN ('Cardiology', 'Ent', 'Ob-gyn',
       'General Medicine', 'Neurology', 'Orthopedics', 'Pediatrics', 'Oncology', 'Dermatology', 'Emergency')) AS BIGINT) AS other,
  CAST(count(*) AS BIGINT) AS total
FROM {completed} GROUP BY city
