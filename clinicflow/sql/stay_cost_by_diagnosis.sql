-- Amounts invoiced for hospital stays per diagnosis and currency.
WITH stays AS (
  SELECT admission_id, diagnosis_code,
    CASE WHEN discharged_at >= admitted_at THEN epoch_us(discharged_at) - epoch_us(admitted_at) END AS us
  FROM admissions
),
bills AS (
  SELECT admission_id, upper(trim(currency, ' ')) AS currency, sum(CAST(amount AS DECIMAL(28,10))) AS billed
  FROM invoices WHERE isfinite(amount) AND coalesce(lower(trim(status, ' ')) <> 'void', true) GROUP BY ALL
)
SELECT diagnosis_code, currency,
  (SELECT CAST(count(*) AS BIGINT) FROM stays s WHERE s.diagnosis_code IS NOT DISTINCT FROM stays.diagnosis_code) AS all_stays,
  CAST(count(*) AS BIGINT) AS stays, CAST(round(sum(billed), 2) AS DOUBLE) AS invoiced,
  CAST(sum(billed) AS DOUBLE) / count(*) AS per_stay,
  CAST(sum(billed) FILTER (WHERE us IS NOT NULL) AS DOUBLE) / nullif(CAST(sum(us) AS DOUBLE) / 86400000000, 0) AS per_day
FROM stays JOIN bills USING (admission_id)
GROUP BY diagnosis_code, currency
