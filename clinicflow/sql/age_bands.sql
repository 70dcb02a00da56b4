-- Parsed age and its band: Child below 18, Adult below 60, Senior otherwise (NULL included).
WITH t AS (
  SELECT _ingest_seq,
    CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(age, ' ') AS DOUBLE)) AS INTEGER) END AS age
  FROM raw_appointments
)
SELECT _ingest_seq, age, CASE WHEN age < 18 THEN 'Child' WHEN age < 60 THEN 'Adult' ELSE 'Senior' END AS age_group
FROM t
