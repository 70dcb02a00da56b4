-- Five most frequent diagnosis codes per department, ties by code.
WITH c AS (
  SELECT array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department,
         diagnosis_code, CAST(count(*) AS BIGINT) AS admissions
  FROM admissions WHERE diagnosis_code IS NOT NULL GROUP BY ALL
)
SELECT department, CAST(row_number() OVER (PARTITION BY department ORDER BY admissions DESC, diagnosis_code) AS INTEGER) AS position,
       diagnosis_code, admissions
FROM c
QUALIFY row_number() OVER (PARTITION BY department ORDER BY admissions DESC, diagnosis_code) <= 5
