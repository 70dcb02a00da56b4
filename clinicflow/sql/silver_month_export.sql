-- Silver rows with their visit month as written to the month-partitioned export.
SELECT appointment_id, strftime(event_date, '%Y-%m') AS visit_month, bill_amount, status FROM {silver}
