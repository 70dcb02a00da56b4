-- Monthly billing per payment method and currency over non-void invoices.
SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month,
       lower(trim(payment_method, ' ')) AS payment_method,
       upper(trim(currency, ' ')) AS currency,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(round(sum(CAST(amount AS DECIMAL(18,4))), 2) AS DOUBLE) AS billed,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS credit_notes,
       CAST(round(coalesce(sum(CAST(insurer_paid AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS insurer_paid,
       CAST(round(coalesce(sum(CAST(patient_paid AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS patient_paid
FROM invoices
WHERE coalesce(lower(trim(status, ' ')) <> 'void', true)
GROUP BY ALL
