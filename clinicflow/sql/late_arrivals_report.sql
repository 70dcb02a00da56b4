-- Arrival delay per visit month: late rows (over a day), share, longest delay, early rows.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(visit_date, '%Y-%m-%d %H:%M:%S') END AS ts, received_at
  FROM raw_appointments
), d AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, epoch_us(received_at) - epoch_us(ts) AS us
  FROM t WHERE ts IS NOT NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE us > 86400000000) AS BIGINT) AS late_rows,
       CAST((2 * count(*) FILTER (WHERE us > 86400000000) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS late_share,
       CAST(max(us) AS DOUBLE) / 86400000000 AS max_delay_days,
       CAST(count(*) FILTER (WHERE us < 0) AS BIGINT) AS early_rows
FROM d GROUP BY month
