-- Cleaned invoices with the amount paid, the balance and the time to payment.
WITH paid AS (
  SELECT *,
    CASE WHEN isfinite(insurer_paid) THEN CAST(insurer_paid AS DECIMAL(28,10)) ELSE 0 END
      + CASE WHEN isfinite(patient_paid) THEN CAST(patient_paid AS DECIMAL(28,10)) ELSE 0 END AS p
  FROM invoices
)
SELECT invoice_id, patient_id, appointment_id, admission_id, issued_at, paid_at, amount,
  CAST(round(p, 2) AS DOUBLE) AS paid,
  CAST(round(CASE WHEN isfinite(amount) THEN CAST(amount AS DECIMAL(28,10)) END - p, 2) AS DOUBLE) AS balance,
  upper(trim(currency, ' ')) AS currency, lower(trim(payment_method, ' ')) AS payment_method, lower(trim(status, ' ')) AS status,
  amount < 0 AS is_credit_note, coalesce(paid_at < issued_at, false) AS invalid_payment,
  CASE WHEN paid_at >= issued_at THEN CAST(epoch_us(paid_at) - epoch_us(issued_at) AS DOUBLE) / 86400000000 END AS days_to_pay
FROM paid
