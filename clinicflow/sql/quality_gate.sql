-- The raw-appointment check suite with amounts parsed and status as delivered.
WITH s AS (
  SELECT appointment_id, status,
    CASE WHEN regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bill_amount, ' ') AS DOUBLE)
         WHEN trim(bill_amount, ' ') = 'NaN' THEN 'NaN'::DOUBLE END AS bill_amount
  FROM raw_appointments
), c AS (
  SELECT CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS ne,
         count(*) FILTER (WHERE appointment_id IS NULL) AS nn,
         count(*) FILTER (WHERE bill_amount <= 0 AND NOT isnan(bill_amount)) AS pos,
         count(*) - count(DISTINCT appointment_id) - max(CASE WHEN appointment_id IS NULL THEN 1 ELSE 0 END) AS uq,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'no_show')) AS av
  FROM s
)
SELECT "check", "column", CAST(coalesce(v, 0) AS BIGINT) AS violations, coalesce(v, 0) = 0 AS passed FROM (
  SELECT 'not_empty' AS "check", CAST(NULL AS VARCHAR) AS "column", ne AS v FROM c UNION ALL
  SELECT 'no_nulls', 'appointment_id', nn FROM c UNION ALL
  SELECT 'positive', 'bill_amount', pos FROM c UNION ALL
  SELECT 'unique', 'appointment_id', uq FROM c UNION ALL
  SELECT 'allowed_values', 'status', av FROM c)
