-- Text values that lenient typing turns into NULL, with their rows and first sequence.
WITH texts AS (
  SELECT _ingest_seq, 'bill_amount' AS column_name, bill_amount AS value, trim(bill_amount, ' ') AS t FROM raw_appointments
  UNION ALL SELECT _ingest_seq, 'rating', rating, trim(rating, ' ') FROM raw_appointments
  UNION ALL SELECT _ingest_seq, 'age', age, trim(age, ' ') FROM raw_appointments
  UNION ALL SELECT _ingest_seq, 'wait_time_mins', wait_time_mins, trim(wait_time_mins, ' ') FROM raw_appointments
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows, min(_ingest_seq) AS first_seq
FROM texts
WHERE value IS NOT NULL
  AND NOT (regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') OR (t = 'NaN' AND column_name IN ('bill_amount', 'rating')))
GROUP BY ALL
UNION ALL
SELECT 'visit_date', visit_date, CAST(count(*) AS BIGINT), min(_ingest_seq)
FROM raw_appointments
WHERE visit_date IS NOT NULL
  AND (NOT regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       OR try_strptime(visit_date, '%Y-%m-%d %H:%M:%S') IS NULL)
GROUP BY ALL
