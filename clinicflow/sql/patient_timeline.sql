-- Appointments, admissions, discharges and invoices of each patient in order.
WITH silver AS (SELECT * FROM {silver}),
events AS (
  SELECT patient_id, visit_date AS event_at, 'appointment' AS event, appointment_id AS source_id, department, bill_amount AS amount FROM silver
  UNION ALL
  SELECT patient_id, unnest([admitted_at, CASE WHEN discharged_at >= admitted_at THEN discharged_at END]), unnest(['admission', 'discharge']),
    CAST(admission_id AS VARCHAR),
    array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL
  FROM admissions
  UNION ALL
  SELECT patient_id, issued_at, 'invoice', CAST(invoice_id AS VARCHAR), NULL, amount
  FROM invoices WHERE coalesce(lower(trim(status, ' ')) <> 'void', true)
)
SELECT patient_id, CAST(row_number() OVER w AS BIGINT) AS position, event_at, event, source_id,
  CAST(epoch_us(event_at) - epoch_us(lag(event_at) OVER w) AS DOUBLE) / 86400000000 AS gap_days, department, amount
FROM events
WHERE patient_id IS NOT NULL AND event_at IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY event_at, event, source_id)
