-- Completed appointments and revenue per month as known at its end, and as known now.
WITH valid AS (
  SELECT appointment_id, _ingest_seq, received_at, lower(trim(status, ' ')) AS status,
    TRY_CAST(trim(bill_amount, ' ') AS DECIMAL(28,10)) AS amount,
    CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(date_trunc('month', try_strptime(visit_date, '%Y-%m-%d %H:%M:%S')) AS DATE) END AS month
  FROM raw_appointments
  WHERE regexp_full_match(trim(bill_amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    AND TRY_CAST(trim(bill_amount, ' ') AS DOUBLE) > 0 AND appointment_id IS NOT NULL AND doctor_id IS NOT NULL
),
months AS (SELECT DISTINCT month AS m FROM valid WHERE month IS NOT NULL),
states AS (
  SELECT m, 'close' AS state, valid.* FROM months JOIN valid ON received_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, appointment_id ORDER BY _ingest_seq DESC) = 1
  UNION ALL
  SELECT month, 'now', * FROM (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY _ingest_seq DESC) = 1)
),
sums AS (
  SELECT m AS month,
    count(*) FILTER (WHERE state = 'close') AS a, count(*) FILTER (WHERE state = 'now') AS b,
    round(coalesce(sum(amount) FILTER (WHERE state = 'close'), 0), 2) AS c, round(coalesce(sum(amount) FILTER (WHERE state = 'now'), 0), 2) AS d
  FROM states WHERE m = month AND status = 'completed' GROUP BY m
)
SELECT month, CAST(a AS BIGINT) AS records_at_close, CAST(b AS BIGINT) AS records_now,
  CAST(c AS DOUBLE) AS revenue_at_close, CAST(d AS DOUBLE) AS revenue_now, CAST(d - c AS DOUBLE) AS restated
FROM sums
