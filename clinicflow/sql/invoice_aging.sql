-- Open balances per currency and age bucket, aged from the latest issue date.
WITH live AS (
  SELECT * FROM invoices WHERE coalesce(lower(trim(status, ' ')) <> 'void', true)
), o AS (
  SELECT upper(trim(currency, ' ')) AS currency,
         datediff('day', CAST(issued_at AS DATE), (SELECT max(CAST(issued_at AS DATE)) FROM live)) AS age,
         CAST(amount AS DECIMAL(18,4)) - coalesce(CAST(insurer_paid AS DECIMAL(18,4)), 0) - coalesce(CAST(patient_paid AS DECIMAL(18,4)), 0) AS owed
  FROM live WHERE lower(trim(status, ' ')) IN ('open', 'partially_paid')
)
SELECT currency,
       CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 60 THEN '31-60'
            WHEN age BETWEEN 61 AND 90 THEN '61-90' ELSE 'over_90' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(round(sum(owed), 2) AS DOUBLE) AS outstanding,
       CAST(max(age) AS INTEGER) AS oldest_days
FROM o GROUP BY ALL
