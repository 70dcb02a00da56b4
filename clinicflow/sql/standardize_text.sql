-- Labels trimmed; department and city title-cased per space-separated word; status and gender lower-cased.
SELECT _ingest_seq,
  array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS department,
  array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
  lower(trim(status, ' ')) AS status,
  lower(trim(gender, ' ')) AS gender
FROM raw_appointments
