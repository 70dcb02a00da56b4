-- Hour, month, date, weekend flag and part of day of the parsed visit time.
WITH t AS (
  SELECT _ingest_seq,
    CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(visit_date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM raw_appointments
)
SELECT _ingest_seq,
  CAST(hour(ts) AS INTEGER) AS event_hour,
  CAST(month(ts) AS INTEGER) AS event_month,
  CAST(ts AS DATE) AS event_date,
  isodow(ts) >= 6 AS is_weekend,
  CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'Morning' WHEN hour(ts) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN hour(ts) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day
FROM t
