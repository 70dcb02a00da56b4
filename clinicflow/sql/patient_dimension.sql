-- Latest version of each patient with standardised text and its version count.
SELECT patient_id, trim(full_name, ' ') AS full_name, lower(trim(gender, ' ')) AS gender, birth_date,
  array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
  phone, lower(trim(email, ' ')) AS email, insurance_plan, registered_at, updated_at,
  CAST(count(*) OVER (PARTITION BY patient_id) AS BIGINT) AS versions
FROM patients
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC, full_name DESC NULLS LAST,
  gender DESC NULLS LAST, birth_date DESC NULLS LAST, city DESC NULLS LAST, phone DESC NULLS LAST,
  email DESC NULLS LAST, insurance_plan DESC NULLS LAST, registered_at DESC NULLS LAST) = 1
