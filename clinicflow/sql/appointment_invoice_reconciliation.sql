-- Completed appointments and billed appointment ids with the invoiced total and a state.
WITH inv AS (
  SELECT appointment_id, sum(CAST(amount AS DECIMAL(18,4))) AS s, CAST(count(*) AS BIGINT) AS n
  FROM invoices WHERE coalesce(lower(trim(status, ' ')) <> 'void', true) AND appointment_id IS NOT NULL
  GROUP BY appointment_id
), s AS (SELECT appointment_id, status, bill_amount FROM {silver})
SELECT coalesce(s.appointment_id, inv.appointment_id) AS appointment_id,
       s.bill_amount,
       CAST(round(inv.s, 2) AS DOUBLE) AS invoiced,
       coalesce(inv.n, 0) AS invoice_count,
       CASE WHEN s.appointment_id IS NULL THEN 'no_appointment'
            WHEN s.status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN inv.n IS NULL THEN 'missing_invoice'
            WHEN round(inv.s, 2) = round(CAST(s.bill_amount AS DECIMAL(18,4)), 2) THEN 'matched'
            ELSE 'mismatch' END AS state
FROM s FULL OUTER JOIN inv ON s.appointment_id = inv.appointment_id
WHERE s.status = 'completed' OR inv.appointment_id IS NOT NULL
