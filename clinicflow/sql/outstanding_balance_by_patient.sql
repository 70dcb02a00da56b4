-- Billed, paid and outstanding per patient and currency over non-void invoices.
SELECT patient_id, upper(trim(currency, ' ')) AS currency,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(round(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS billed,
       CAST(round(sum(coalesce(CAST(insurer_paid AS DECIMAL(18,4)), 0) + coalesce(CAST(patient_paid AS DECIMAL(18,4)), 0)), 2) AS DOUBLE) AS paid,
       CAST(round(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0)
             - sum(coalesce(CAST(insurer_paid AS DECIMAL(18,4)), 0) + coalesce(CAST(patient_paid AS DECIMAL(18,4)), 0)), 2) AS DOUBLE) AS balance,
       CAST(count(*) FILTER (WHERE lower(trim(status, ' ')) IN ('open', 'partially_paid')) AS BIGINT) AS open_invoices
FROM invoices WHERE coalesce(lower(trim(status, ' ')) <> 'void', true)
GROUP BY ALL
