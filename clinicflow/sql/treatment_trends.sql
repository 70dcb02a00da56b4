-- Daily trend per standardised treatment, NULL date first within each treatment.
WITH t AS (
  SELECT array_to_string(list_transform(string_split(lower(trim(treatment, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS treatment,
         event_date, bill_amount
  FROM {completed}
), d AS (
  SELECT treatment, event_date, CAST(count(*) AS BIGINT) AS daily_records,
         CAST(round(sum(CAST(bill_amount AS DECIMAL(18,4))), 2) AS DOUBLE) AS daily_revenue
  FROM t GROUP BY ALL
), w AS (
  SELECT *,
    CAST(round(sum(CAST(daily_revenue AS DECIMAL(18,4))) OVER (PARTITION BY treatment ORDER BY event_date ASC NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_total,
    lag(daily_revenue) OVER (PARTITION BY treatment ORDER BY event_date ASC NULLS FIRST) AS prev
  FROM d
)
SELECT treatment, event_date, daily_records, daily_revenue, running_total, prev,
       CASE WHEN daily_revenue > prev THEN 'Up' WHEN daily_revenue < prev THEN 'Down' ELSE 'Same' END AS trend
FROM w
